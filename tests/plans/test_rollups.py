"""Tests for refreshing and auditing the stored rollups."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from cabstand import schemas
from cabstand.plans.rollups import audits
from cabstand.plans.rollups.sketches import DistanceSketches
from cabstand.plans.rollups.summary import DailySummary, compute_daily_statistics
from cabstand.session import create_metadata_df
from cabstand.sources.trip_table import TripTable
from tests.building import NAN, append, list_data_files, stopped_at, trip, make_trips_df
from tests.comparing import assert_same_rows

_INITIAL_TRIPS = [
    trip("2020-05-01", fare=4.0),
    trip("2020-05-02"),
    trip("2023-01-10", fare=NAN),
]
_LATE_ARRIVING_TRIPS = [
    trip("2020-05-01", fare=8.0, riders=None, inserted="2023-02-01")
]
_EXPECTED_SUMMARY = [
    (1, date(2020, 5, 1), 1.0, 1, 1, 6.0, 4.0, 8.0, 2),
    (1, date(2020, 5, 2), 1.0, 1, 1, 10.0, 10.0, 10.0, 1),
    (1, date(2023, 1, 10), 1.0, 1, 1, None, None, None, 1),
]


@pytest.fixture
def table(warehouse):
    table = TripTable(warehouse, followers=[DailySummary.name])
    append(table, _INITIAL_TRIPS)
    return table


@pytest.fixture
def summary(warehouse, table):
    summary = DailySummary(warehouse)
    summary.refresh(table)
    return summary


def test_refresh_reads_and_recomputes_only_days_with_new_rows(table, summary):
    files_before = list_data_files(summary.table, ["2023-01-01"])
    append(table, _LATE_ARRIVING_TRIPS)
    # Corrupt the unaffected partition so the refresh fails if it reads it.
    for entry in table.data_files(["2023-01-01"]):
        Path(entry.path.plain).write_text("not Parquet")

    assert summary.refresh(table) == [date(2020, 5, 1)]

    assert_same_rows(compute_daily_statistics(summary.read()), _EXPECTED_SUMMARY)
    assert list_data_files(summary.table, ["2023-01-01"]) == files_before
    assert summary.refresh(table) == []


def test_both_rollups_include_rows_with_equal_or_older_insertion_time(store):
    for inserted_at in ("2023-02-01", "2023-02-01", "2023-01-15"):
        append(store.trip, [trip(inserted=inserted_at)])
        store.refresh_rollups()

    assert [rollup.read().first().num_trips for rollup in store.rollups] == [3, 3]


def test_read_inserted_prunes_unaffected_partitions(table):
    append(table, _LATE_ARRIVING_TRIPS)

    inserted_df = table.read_inserted([date(2023, 2, 1)])

    assert_same_rows(inserted_df.drop(table.partition_by), _LATE_ARRIVING_TRIPS)
    assert all("=2020-05-01" in path for path in inserted_df.inputFiles())
    assert not table.read_inserted([date(2023, 2, 2)]).inputFiles()


def test_interrupted_refresh_can_be_retried(table, summary):
    append(table, _LATE_ARRIVING_TRIPS)
    with stopped_at(TripTable, "caught_up"):
        summary.refresh(table)

    summary.refresh(table)

    assert_same_rows(compute_daily_statistics(summary.read()), _EXPECTED_SUMMARY)


def test_rebuild_replaces_all_rows(spark, summary):
    summary.rebuild(make_trips_df(spark, _INITIAL_TRIPS[:2] + _LATE_ARRIVING_TRIPS))

    assert_same_rows(compute_daily_statistics(summary.read()), _EXPECTED_SUMMARY[:2])


def test_audit_detects_deleted_trips_and_changed_zones(spark, summary):
    modified_df = make_trips_df(
        spark, [trip("2020-05-01", route=(None, 2)), _INITIAL_TRIPS[2]]
    )

    assert_same_rows(
        audits.summary_drift(summary.read(), modified_df),
        [(date(2020, 5, 1), 1, 1, 2), (date(2020, 5, 2), 1, 0, 1)],
    )


def test_audit_aggregates_entries_before_classifying_mismatches(spark):
    day = date(2023, 1, 10)
    stored_fares = {
        None: (0.1, 0.2),
        2: (0.1, 0.2, 0.2),
        3: (0.1, 0.21),
        4: (0.0, 0.3),
        5: (1.0,),
    }
    entries = [
        (0, zone, day, 1, 1, 1, 1, 1, 1, fare, fare, fare, None)
        for zone, fares in stored_fares.items()
        for fare in fares
    ]
    rows = [
        trip(fare=fare, route=(zone, 1))
        for zone in (None, 1, 2, 3, 4)
        for fare in (0.1, 0.2)
    ]

    mismatches_df = audits.find_summary_mismatches(
        create_metadata_df(spark, entries, schemas.SUMMARY_ENTRY),
        make_trips_df(spark, rows),
    )

    assert_same_rows(
        mismatches_df.drop("day"),
        [
            (1, "missing", 0, 2),
            (2, "count", 3, 2),
            (3, "totals", 2, 2),
            (4, "extremes", 2, 2),
        ]
        + [(5, "orphaned", 1, 0)],
    )


def test_audit_measures_rank_error_of_stale_sketch(spark):
    rows = [trip(miles=float(miles)) for miles in range(1, 201)]
    stale_sketches_df = DistanceSketches.summarize(make_trips_df(spark, rows[:100]))

    errors_df = audits.sketch_errors(
        stale_sketches_df, make_trips_df(spark, [*rows, trip(miles=NAN)])
    )

    assert_same_rows(
        errors_df.drop("pickup_month"),
        [(200, 50, 50.0, 0.25), (200, 90, 90.0, 0.45), (200, 99, 99.0, 0.495)],
    )


def test_current_sketches_are_accurate(spark, data_dir):
    errors = audits.sketch_accuracy_by_month(spark, data_dir).collect()

    assert errors
    assert all(0 <= row.rank_error <= 0.01 for row in errors)
