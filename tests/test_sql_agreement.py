"""Tests that every job with an exact result matches its DuckDB reference query."""

from __future__ import annotations

from importlib import import_module

import pytest

from cabstand.cli.reports import SNAPSHOT_JOBS
from cabstand.operators.lookup import BROADCAST_LIMIT_KEY
from cabstand.sources.tables import GRAIN_SETTING
from tests.comparing import assert_matches_sql, get_physical_plan

_PLAN_PACKAGES = ("export", "ingest", "quality", "reports", "rollups", "store", "zones")
_SQL = {
    name.lower(): query
    for package in _PLAN_PACKAGES
    for name, query in vars(import_module(f"cabstand.plans.{package}.sql")).items()
    if name.lower() in SNAPSHOT_JOBS
}
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", _SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = SNAPSHOT_JOBS[name](spark, data_dir)

    assert_matches_sql(result_df, data_dir, _SQL[name])
    assert not [
        operator
        for operator in _UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize(
    "name",
    ["stage_2010_trips", "setup_trip_store", "chunk_inventory", "sync_export_target"],
)
def test_job_matches_reference_sql_with_daily_partitions_and_no_broadcast(
    spark, configure, odd_dir, name
):
    configure(GRAIN_SETTING, "day")
    configure(BROADCAST_LIMIT_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    assert_matches_sql(SNAPSHOT_JOBS[name](spark, odd_dir), odd_dir, _SQL[name])
