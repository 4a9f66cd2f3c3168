"""Tests for trip store setup, maintenance and reads."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from cabstand.errors import ConstraintError
from cabstand.plans.rollups.audits import summary_drift
from cabstand.plans.store import access, upkeep
from cabstand.plans.store.trip_store import TripStore
from cabstand.sources.tables import GRAIN_SETTING
from tests.building import (
    LOOKUP_ROWS,
    NAN,
    at,
    list_data_files,
    make_lookup_df,
    trip,
    make_trips_df,
)
from tests.comparing import assert_same_rows, get_physical_plan

_JANUARY = date(2023, 1, 1)
_FEBRUARY = date(2023, 2, 1)
_TRIPS = [
    trip("2023-01-10", fare=-5.0),
    trip("2023-01-10", fare=8.0),
    trip("2023-01-10", fare=None),
    trip("2023-01-11", fare=-1.0),
    trip("2023-02-01", fare=NAN, route=(None, 3)),
    trip("2023-02-01", fare=NAN, route=(None, 3), inserted="2023-03-01"),
]


@pytest.fixture(params=["month", "day"])
def filled(request, spark, tmp_path, configure):
    configure(GRAIN_SETTING, request.param)
    store = TripStore(spark, tmp_path / "store")
    store.setup(make_lookup_df(spark), make_trips_df(spark, _TRIPS))
    return store


def _get_row_counts(store):
    return [(row.num_rows, row.rejected_rows) for row in store.describe().collect()]


def test_setup_enforces_constraints_and_is_repeatable_before_and_after_drop(
    spark, store
):
    zones_df = make_lookup_df(spark, [*LOOKUP_ROWS, (4, "x" * 51, None, None)])
    null_timestamp_trip = (*trip()[:5], None, None, at("2023-01-01"))
    trips_df = make_trips_df(spark, [*_TRIPS, trip(route=(1, 4)), null_timestamp_trip])
    expected = [(3, 1), (6, 2), (3, 0), (3, 0)]

    for _ in range(2):
        store.setup(zones_df, trips_df)
        assert _get_row_counts(store) == expected

    assert store.drop_trips().exists()
    assert _get_row_counts(store) == [(3, 1), (0, 0), (0, 0), (0, 0)]

    store.setup(zones_df, trips_df)
    assert _get_row_counts(store) == expected


@pytest.mark.parametrize("zone_id", [None, 1])
def test_load_locations_rejects_null_or_duplicate_id(spark, store, zone_id):
    with pytest.raises(ConstraintError, match=str(zone_id)):
        store.load_locations(
            make_lookup_df(spark, [*LOOKUP_ROWS, (zone_id, "a", "b", "c")])
        )

    assert store.location.read().isEmpty()


def test_location_removal_preserves_referential_integrity(spark, store, zone_ids):
    store.setup(make_lookup_df(spark), make_trips_df(spark, [trip(route=(1, 2))]))

    with pytest.raises(ConstraintError, match=r"refer to \[2\]"):
        store.setup(make_lookup_df(spark, LOOKUP_ROWS[:1]))
    assert store.location.read().count() == 3

    store.setup(make_lookup_df(spark, LOOKUP_ROWS[:2]))
    with store.warehouse.change() as txn:
        store.insert(txn, make_trips_df(spark, [trip(route=(3, 1))]), zone_ids)
    assert _get_row_counts(store)[:2] == [(2, 0), (1, 1)]


def test_delete_recomputes_minimums_and_drops_empty_days(filled):
    files_before = [
        list_data_files(table, [_FEBRUARY])
        for table in (filled.trip, filled.summary.table)
    ]

    deleted_df = upkeep.delete_trips(
        filled.trip, F.col("fare_amount") < 0, filled.rollups
    )

    assert_same_rows(deleted_df, [(1, date(2023, 1, 10), 1), (1, date(2023, 1, 11), 1)])
    assert_same_rows(filled.trips(), _TRIPS[1:3] + _TRIPS[4:])
    assert_same_rows(
        filled.summary.read().select("day", "min_fare_amount", "num_trips"),
        [(date(2023, 1, 10), 8.0, 2), (_FEBRUARY, None, 2)],
    )
    assert filled.sketches.read().count() == 2
    assert [
        list_data_files(t, [_FEBRUARY]) for t in (filled.trip, filled.summary.table)
    ] == files_before


def test_replace_month_overwrites_entire_month(spark, filled):
    files_before = list_data_files(filled.trip, [_FEBRUARY])
    new_rows = [trip("2023-01-31", fare=1.0)]
    invalid_rows = [trip(route=(999, 1)), (*trip()[:6], None, at("2023-01-01"))]

    for _ in range(2):
        upkeep.replace_month(
            filled, _JANUARY, make_trips_df(spark, new_rows + invalid_rows)
        )

    assert_same_rows(filled.rejected_trips.read().drop("reason"), invalid_rows)
    assert_same_rows(filled.trips(), new_rows + _TRIPS[4:])
    assert list_data_files(filled.trip, [_FEBRUARY]) == files_before
    assert summary_drift(filled.summary.read(), filled.trips()).isEmpty()


def test_deduplicate_table_removes_duplicates_in_place(filled):
    assert upkeep.deduplicate_table(filled.trip, filled.rollups) == [_FEBRUARY]

    assert_same_rows(filled.trips(), _TRIPS[:-1])
    assert summary_drift(filled.summary.read(), filled.trips()).isEmpty()
    assert upkeep.deduplicate_table(filled.trip, filled.rollups) == []


def test_dump_files_respect_row_limit_and_sort_by_name(spark, tmp_path):
    rows = [trip(f"2023-01-{28 - i % 28:02}", fare=float(i % 3)) for i in range(300)]

    access.dump_in_pickup_order(make_trips_df(spark, rows), str(tmp_path / "dump"), 15)

    paths = sorted((tmp_path / "dump").glob("*.parquet"))
    rows_by_file = [pyarrow.parquet.read_table(path).to_pylist() for path in paths]
    dumped_rows = [row for file_rows in rows_by_file for row in file_rows]
    assert max(map(len, rows_by_file)) <= 15
    assert [row["trip_no"] for row in dumped_rows] == list(range(1, 301))
    assert [
        (row["pickup_datetime"], row["fare_amount"]) for row in dumped_rows
    ] == sorted((pickup, fare) for _, fare, _, _, _, pickup, _, _ in rows)


def test_dump_raises_when_file_names_would_not_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(access, "_MAX_DUMP_TASKS", 2)

    with pytest.raises(ValueError, match="would not sort"):
        access.dump_in_pickup_order(
            make_trips_df(spark, [trip()] * 200), str(tmp_path / "dump"), 1
        )


def test_latest_trips_per_route_applies_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(access.latest_trips_per_route(spark, odd_dir))

    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_preview_returns_stored_rows_and_is_read_only(spark, store, tmp_path):
    rows = [trip(miles=float(miles), fare=miles / 3) for miles in range(1, 31)]
    store.setup(
        make_lookup_df(spark), make_trips_df(spark, [*rows, trip(miles=NAN, fare=NAN)])
    )
    files_before = set(tmp_path.rglob("*"))

    sections = {}
    for row in sorted(access.to_json_rows(access.preview_store(store)).collect()):
        sections.setdefault(row.section, {})[row.row_no] = json.loads(row.row_json)

    assert list(sections["location"]) == [1, 2, 3]
    assert list(sections["trip"]) == [1, 2, 3, 4, 5]
    assert {row["trip_distance"] for row in sections["long_trip"].values()} == {
        28,
        29,
        30,
    }
    [summary] = sections["summary"].values()
    assert (summary["avg_fare_amount"], summary["num_trips"]) == (5.17, 31)
    assert set(tmp_path.rglob("*")) == files_before
