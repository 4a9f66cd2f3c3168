"""Tests for the nightly job and the catalog that exposes its results to SQL users."""

from __future__ import annotations

from datetime import date

import pytest

from cabstand.plans.export.outbox import Outbox
from cabstand.plans.store.compression import list_uncompressed_files
from cabstand.plans.store.nightly import run_nightly_job
from cabstand.plans.store.publishing import profile_columns, publish_catalog
from cabstand.sources.tables import Table
from cabstand.sources.trip_table import TripTable
from tests import building
from tests.building import (
    NAN,
    at,
    make_lookup_df,
    staged_line,
    stopped_at,
    trip,
    make_trips_df,
)
from tests.comparing import assert_same_rows

_NOON = "2023-04-14 12:00"


@pytest.fixture
def night(spark, tmp_path, store):
    existing_trips = [
        trip(fare=1.0, miles=NAN, inserted="2023-05-01"),
        trip("2023-04-13", inserted=_NOON),
    ]
    store.setup(make_lookup_df(spark), make_trips_df(spark, existing_trips))
    # The truncated line is synthetic.
    building.write_lines(
        tmp_path / "stage/a/1.csv", *map(staged_line, (2, 2, 7)), "1.5,"
    )
    delivered_df = make_trips_df(spark, [trip(miles=1.5, fare=7.0, minutes=0)])
    return lambda: run_nightly_job(
        store, tmp_path / "stage", tmp_path / "outbox", at(_NOON), delivered_df
    )


def _make_expected_report(loaded):
    return [
        (date(2023, 1, 10), loaded, 1, 4, 3, 3.0),
        (date(2023, 4, 13), 0, 1, 1, 1, 10.0),
    ]


def test_nightly_job_loads_refreshes_compresses_and_exports_idempotently(store, night):
    assert_same_rows(night(), _make_expected_report(loaded=3))
    assert_same_rows(night(), _make_expected_report(loaded=0))

    uncompressed_partitions = {
        store.trip.partition_of(file.path)
        for file in list_uncompressed_files(store.trip)
    }
    assert uncompressed_partitions == {"2023-04-01"}
    assert store.rejected_lines.read().count() == 1


def test_nightly_job_recovers_from_interruption_at_each_step(night):
    for failure_point in [
        (Table, "append"),
        (TripTable, "caught_up"),
        (Table, "rewrite"),
        (Outbox, "send"),
    ]:
        with stopped_at(*failure_point):
            night()

    assert_same_rows(night(), _make_expected_report(loaded=0))


def test_published_catalog_exposes_public_columns_and_reflects_later_loads(
    spark, store
):
    store.setup(make_lookup_df(spark))
    publish_catalog(store, "published")
    other_session = spark.newSession()

    def read_summary():
        return other_session.table("published.pickup_location_daily_summary")

    assert read_summary().isEmpty() and other_session.table("published.trip").isEmpty()

    building.append(store.trip, [trip(fare=1.0), trip(fare=2.0, riders=3)])
    store.refresh_rollups()

    assert_same_rows(
        read_summary(), [(1, date(2023, 1, 10), 2.0, 1, 3, 1.5, 1.0, 2.0, 2)]
    )
    assert other_session.table("published.trip").dtypes == store.trips().dtypes


def test_column_profiles_ignore_nan_and_handle_empty_tables(spark):
    df = make_trips_df(spark, [trip(fare=fare) for fare in (1.0, 4.0, NAN, None)])
    df = df.select("fare_amount", "inserted_at")

    assert_same_rows(
        profile_columns("t", df).drop("table_name", "data_type"),
        [
            ("fare_amount", 1, 4, 2, 1.0, 4.0, 2.5),
            ("inserted_at", 2, 4, 0, None, None, None),
        ],
    )
    assert [row.num_rows for row in profile_columns("t", df.limit(0)).collect()] == [
        0,
        0,
    ]
