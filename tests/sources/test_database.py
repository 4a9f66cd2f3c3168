"""Tests for relational database loads, using a SQLite file as the target."""

from __future__ import annotations

import sqlite3
from dataclasses import replace
from functools import partial

import pytest
from pyspark import TaskContext

from cabstand.plans.ingest.provisioning import (
    load_into_database,
    prepare_database,
    provision_database,
    read_zone_totals,
)
from cabstand.session import create_metadata_df
from cabstand.sources.database import Database
from tests.building import at, make_lookup_df, staged_line, write_lines
from tests.comparing import assert_same_rows

_FARES = [(float(fare),) for fare in range(12)]
_RECEIPTS = [("large.csv", 10, None), ("small.csv", 2, None), ("torn.csv", 0, None)]
_NON_TERMINATING_QUERY = "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n) SELECT max(i) FROM n"


@pytest.fixture
def database(spark, tmp_path):
    database = Database.of("sqlite3", str(tmp_path / "trips.sqlite"))
    prepare_database(database, make_lookup_df(spark))
    return database


@pytest.fixture
def lines(spark):
    rows = [
        ("large.csv" if fare < 10 else "small.csv", staged_line(fare))
        for (fare,) in _FARES
    ]
    # The truncated line is synthetic test data.
    return create_metadata_df(
        spark, [*rows, ("torn.csv", "1.5,1")], "stage_file string, line_text string"
    )


def test_load_is_idempotent_for_single_and_multi_batch_files(
    configure, database, lines, zone_ids
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)

    for _ in range(2):
        assert_same_rows(load_into_database(lines, zone_ids, database), _RECEIPTS)

    assert_same_rows(database.select("SELECT fare_amount FROM trip"), _FARES)


@pytest.mark.parametrize("by_row_number", [True, False])
def test_read_zone_totals_reads_trips_on_executors(
    spark, database, lines, zone_ids, by_row_number
):
    def deny_fare_access(action, table, column, *_):
        return sqlite3.SQLITE_DENY if column == "fare_amount" else sqlite3.SQLITE_OK

    def connect():
        connection = database.connect()
        if TaskContext.get() is None:
            connection.set_authorizer(deny_fare_access)
        return connection

    load_into_database(lines, zone_ids, database)
    restricted_db = (
        replace(database, connect=connect) if by_row_number else Database(connect)
    )

    totals_df = read_zone_totals(spark, restricted_db).drop("zone_name")

    active_zone_rows = [
        (1, 12, 0, 66.0, at("2023-01-10 08:00")),
        (2, 0, 12, None, None),
    ]
    assert_same_rows(
        totals_df, [*active_zone_rows, (3, 0, 0, None, None), (None, 0, 0, None, None)]
    )


def test_reports_file_changed_since_previous_load(database, lines, zone_ids):
    load_into_database(lines, zone_ids, database)

    modified_df = lines.union(lines.filter("stage_file = 'small.csv'"))
    receipts_df = load_into_database(modified_df, zone_ids, database, attempts=1)

    assert [row.stage_file for row in receipts_df.collect() if row.problem] == [
        "small.csv"
    ]


def test_task_retry_after_commit_does_not_duplicate_rows(database, lines, zone_ids):
    class FailAfterCommitConnection(sqlite3.Connection):
        def commit(self):
            super().commit()
            if (
                task_context := TaskContext.get()
            ) and task_context.attemptNumber() == 0:
                raise RuntimeError("lost")

    flaky_db = replace(
        database, connect=partial(database.connect, factory=FailAfterCommitConnection)
    )

    assert_same_rows(load_into_database(lines, zone_ids, flaky_db), _RECEIPTS)
    assert_same_rows(database.select("SELECT fare_amount FROM trip"), _FARES)


def test_partial_load_is_rolled_back_and_retried_on_timeout(
    configure, tmp_path, database, lines, zone_ids
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    timeout_marker = tmp_path / "timed-out"

    def write_and_time_out_once(cursor, table, batch):
        assert len(batch) <= 3
        fares = batch["fare_amount"].to_pylist()
        cursor.executemany(
            f"INSERT INTO {table} VALUES (0, ?, 1, 1, 1, '', '')", zip(fares)
        )
        if len(batch) == 1 and not timeout_marker.exists():
            timeout_marker.touch()
            raise TimeoutError

    receipts_df = load_into_database(
        lines, zone_ids, replace(database, bulk_writer=write_and_time_out_once)
    )

    assert timeout_marker.exists()
    assert_same_rows(receipts_df, _RECEIPTS)
    assert_same_rows(database.select("SELECT fare_amount FROM trip"), _FARES)


def test_foreign_key_constraint_rejects_unknown_zones(database, lines, zone_ids):
    def write_unknown_zone(cursor, table, batch):
        cursor.execute(f"INSERT INTO {table} VALUES (0, 0, 1, 1, 99, '', '')")

    with pytest.raises(Exception, match="FOREIGN KEY"):
        load_into_database(
            lines, zone_ids, replace(database, bulk_writer=write_unknown_zone)
        )


def test_timed_out_file_is_reported_and_loaded_on_next_run(spark, tmp_path):
    write_lines(
        tmp_path / "lookup.csv",
        "id,b,z,s",
        "1,a,One,s",
        "2,a,Two,s",
        f"3,{'x' * 51},z,s",
    )
    write_lines(
        tmp_path / "stage/a.csv",
        staged_line(1),
        staged_line(2).replace(",1,2,", ",,2,"),
    )
    write_lines(
        tmp_path / "stage/b.csv", staged_line(4), staged_line(8).replace(",2,", ",3,")
    )
    database = Database.of("sqlite3", str(tmp_path / "new.sqlite"))
    committed_paths = []

    def run_blocking_query(cursor, table, batch):
        cursor.execute(_NON_TERMINATING_QUERY)

    def provision(target_db):
        lookup_path = str(tmp_path / "lookup.csv")
        stage_dir = tmp_path / "stage"
        return provision_database(
            spark, target_db, lookup_path, stage_dir, committed_paths.extend
        )

    timeout_result = provision(
        replace(database, bulk_writer=run_blocking_query, seconds_per_file=0.2)
    )
    assert (
        timeout_result.receipts.filter("problem IS NOT NULL").count() == 2
        and not committed_paths
    )

    pickup = at("2023-01-10 08:00")
    assert_same_rows(
        provision(database).zones,
        [
            (1, "One", 2, 0, 5.0, pickup),
            (2, "Two", 0, 3, None, None),
            (None, None, 1, 0, 2.0, pickup),
        ],
    )
    assert sorted(path.name for path in committed_paths) == ["a.csv", "b.csv"]
