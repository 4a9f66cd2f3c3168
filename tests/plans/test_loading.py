"""Tests for loading and merging staged files. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from cabstand.errors import ConstraintError
from cabstand.plans.ingest.loading import LINE_OUTCOMES, load_stage, merge_lines
from cabstand.sources.stage import Stage
from tests.building import append, at, staged_line, stopped_at, trip, write_lines
from tests.comparing import assert_same_rows

_PICKUP_DROPOFF_TIMES = "2023-01-10 08:00:00,2023-01-10 08:10:00"
_UNKNOWN_ZONE_LINE = f"1,1,1,1,99,{_PICKUP_DROPOFF_TIMES}"


@pytest.fixture
def stage(spark, tmp_path):
    write_lines(
        tmp_path / "stage/a/1.csv",
        staged_line(1),
        staged_line(1),
        f",NaN, 2.7,,,{_PICKUP_DROPOFF_TIMES}",
    )
    write_lines(
        tmp_path / "stage/a/2.csv",
        "",
        "1.5,2",
        f"1,1,two,1,1,{_PICKUP_DROPOFF_TIMES}",
        "1,1,1,1,1,,",
    )
    write_lines(tmp_path / "stage/b/1.csv", _UNKNOWN_ZONE_LINE, staged_line(2))
    return Stage(spark, tmp_path / "stage")


def _read_fares(store):
    return store.trips().select("fare_amount")


def test_records_outcome_of_every_line(stage, store, zone_ids):
    load_stage(stage, store, zone_ids)

    assert_same_rows(_read_fares(store), [(1.0,), (1.0,), (None,), (2.0,)])
    assert_same_rows(
        store.ledger.read().select("stage_file", *LINE_OUTCOMES),
        [
            ("stage/a/1.csv", 0, 0, 0, 0, 3),
            ("stage/a/2.csv", 2, 1, 1, 0, 0),
            ("stage/b/1.csv", 0, 0, 0, 1, 1),
        ],
    )
    assert_same_rows(
        store.rejected_lines.read().select("line_text", "reason"),
        [
            ("", "malformed"),
            ("1.5,2", "malformed"),
            (_UNKNOWN_ZONE_LINE, "unknown_zone"),
        ],
    )


def test_externally_staged_files_are_retained_but_not_reloaded(stage, store, zone_ids):
    load_stage(stage, store, zone_ids)

    assert load_stage(stage, store, zone_ids) == []
    assert stage.files().count() == 3
    assert store.trips().count() == 4


def test_on_loaded_reports_files_after_load_and_again_on_retry(stage, store, zone_ids):
    staged_paths = sorted(stage.paths(stage.files()))
    reported_paths = []

    with stopped_at(Stage, "read_lines", call=2):
        load_stage(
            stage, store, zone_ids, on_loaded=reported_paths.extend, bytes_per_load=1
        )
    assert sorted(reported_paths) == staged_paths[:2]
    assert store.trips().count() == 3

    reported_paths.clear()
    load_stage(stage, store, zone_ids, on_loaded=reported_paths.extend)
    assert sorted(reported_paths) == staged_paths
    assert store.trips().count() == 4


def test_parsing_is_independent_of_file_name(spark, tmp_path, store, zone_ids):
    names = ["loose.csv", "a b+%/x.typed.csv", "deep/er/part-00000.c000.csv"]
    for name in names:
        write_lines(
            tmp_path / "in" / name,
            f"NaN,Infinity,2.7,1,1,{_PICKUP_DROPOFF_TIMES}",
            "1,1,1,1,1,2020,2020",
        )

    load_stage(Stage(spark, tmp_path / "in"), store, zone_ids)

    loaded_df = store.trips().select("trip_distance", "fare_amount", "passenger_count")
    assert_same_rows(loaded_df, [(None, None, 2)] * len(names))
    assert load_stage(Stage(spark, tmp_path / "in"), store, zone_ids) == []


def test_loads_new_file_in_loaded_directory_and_rejects_modified_file(
    tmp_path, stage, store, zone_ids
):
    load_stage(stage, store, zone_ids)
    write_lines(tmp_path / "stage/a/3.csv", staged_line(3))
    load_stage(stage, store, zone_ids)
    write_lines(tmp_path / "stage/a/3.csv", staged_line(3), staged_line(4))

    with pytest.raises(ConstraintError, match="stage/a/3.csv"):
        load_stage(stage, store, zone_ids, on_loaded=pytest.fail)

    assert store.trips().count() == 5


def test_merge_inserts_only_missing_trips(stage, store, zone_ids):
    existing_trip = trip(miles=1.5, fare=2.0, minutes=0)
    append(store.trip, [existing_trip])
    lines_df = stage.read_lines()

    inserted_df = merge_lines(store, lines_df, zone_ids)

    assert_same_rows(
        inserted_df.select("fare_amount", "num_lines"), [(1.0, 2), (None, 1)]
    )
    assert merge_lines(store, lines_df, zone_ids).isEmpty()
    old_row, *new_rows = sorted(
        store.trips().collect(), key=lambda row: row.inserted_at
    )
    assert tuple(old_row) == existing_trip
    assert [row.inserted_at > at("2024-01-01") for row in new_rows] == [True, True]
