"""End-to-end ETL tests, from raw files of every schema era to the trip table."""

from __future__ import annotations

import shutil
from unittest.mock import patch

import pytest

from cabstand.errors import SchemaError, SkippedFilesError
from cabstand.plans.ingest.etl import run_etl
from cabstand.plans.ingest.loading import load_stage
from cabstand.plans.ingest.staging import PickupBounds
from cabstand.sources.eras import ERA_2009, ERA_2010
from cabstand.sources.paths import StorePath
from cabstand.sources.stage import ROWS_PER_FILE_SETTING, Stage
from cabstand.sources.tables import Table
from tests.building import (
    NAN,
    at,
    make_coordinate_record,
    list_data_files,
    make_lookup_df,
    make_shapes_df,
    staged_line,
    stopped_at,
    write_lines,
    write_parquet,
    make_zoned_record,
)
from tests.comparing import assert_same_rows

_EXPECTED_LOADED_ROWS = [
    (at("2009-05-01 08:00"), 1, 2, 1.0),
    (at("2010-05-01 08:00"), 2, 2, 2.0),
    (at("2023-01-10 08:00"), 1, 2, 3.0),
    (at("2023-01-10 08:00"), 1, 2, 3.0),
    (at("2023-03-31 00:00"), 1, 3, NAN),
]


@pytest.fixture
def raw(tmp_path):
    """Create a raw directory with the ``_EXPECTED_LOADED_ROWS`` trips; each file ends with invalid rows."""
    files = {
        "Pre2011/trips_2009-05.parquet": [
            make_coordinate_record(ERA_2009, 1, 2, fare=1.0),
            make_coordinate_record(ERA_2009, 1, 3),
        ],
        "mirror/Pre2011/trips_2010-05.parquet": [
            make_coordinate_record(ERA_2010, 2, 2, fare=2.0),
            make_coordinate_record(ERA_2010, None, 2),
        ],
        "Post2011/trips_2023-01.parquet": [
            make_zoned_record(fare=3.0),
            make_zoned_record("2023-01-10 08:00:00.9", fare=3.0),
            make_zoned_record("2023-03-31", fare=NAN, DOLocationID=3),
            make_zoned_record("2023-03-31 00:00:00.1"),
            make_zoned_record(PULocationID=264),
            make_zoned_record(PULocationID=99),
            make_zoned_record(passenger_count=NAN),
        ],
    }
    for name, records in files.items():
        write_parquet(tmp_path / "raw" / name, records)
    return tmp_path / "raw"


@pytest.fixture
def run(spark, tmp_path, raw, store):
    def run_pipeline(stage="stage", **options):
        zone_dfs = make_lookup_df(spark), make_shapes_df(spark)
        return run_etl(raw, tmp_path / stage, store, *zone_dfs, **options)

    return run_pipeline


def _read_stored_trips(store):
    return store.trips().select(
        "pickup_datetime", "pulocationid", "dolocationid", "fare_amount"
    )


def test_loads_all_eras_once_and_new_files_incrementally(tmp_path, raw, store, run):
    first_run = run()
    assert_same_rows(_read_stored_trips(store), _EXPECTED_LOADED_ROWS)
    assert sum(row.loaded for row in first_run.loaded_files().collect()) == len(
        _EXPECTED_LOADED_ROWS
    )
    assert [row.reason for row in store.rejected_lines.read().collect()] == [
        "unknown_zone"
    ]
    assert not list((tmp_path / "stage").rglob("*.csv"))

    files_before = list_data_files(store.trip)
    assert run().transformed == run(stage="another stage").transformed == []
    assert list_data_files(store.trip) == files_before

    write_parquet(raw / "Post2011/trips_2023-02.parquet", [make_zoned_record(fare=4.0)])
    assert_same_rows(
        run().loaded_trips().select("origin", "fare_amount"), [("raw", 4.0)]
    )
    assert store.trips().count() == len(_EXPECTED_LOADED_ROWS) + 1


@pytest.mark.parametrize(
    "stop",
    [
        (StorePath, "move_to", 3),
        (Table, "append_as_distributed", 2),
        (Stage, "discard", 1),
    ],
    ids=["while staging", "while loading", "after loading"],
)
def test_rerun_completes_interrupted_run(store, run, stop):
    with stopped_at(*stop):
        run()

    run()

    assert_same_rows(_read_stored_trips(store), _EXPECTED_LOADED_ROWS)


def test_applies_pickup_bounds_and_loads_in_batches(store, run):
    result = run(bounds=PickupBounds(at("2010-01-01"), at("2023-02-01")), wave_bytes=1)

    assert_same_rows(_read_stored_trips(store), _EXPECTED_LOADED_ROWS[1:-1])
    assert len(result.new_loads) == 2


def test_invalid_files_fail_run_unless_skipping_is_allowed(raw, store, run):
    write_parquet(raw / "Pre2011/trips_2015-01.parquet", [make_zoned_record()])
    write_lines(
        raw / "Post2011/trips_2023-02.parquet",
        "a cut-off download, made up for the test",
    )
    write_lines(raw / "Post2011/trips_2023-03.parquet")

    with pytest.raises(
        SkippedFilesError, match="trips_2023-02.parquet: not readable"
    ) as exc_info:
        run()
    assert not store.trip.data_files()

    assert run(allow_skipped=True).skipped == exc_info.value.skipped
    assert len(exc_info.value.skipped) == 3
    assert_same_rows(_read_stored_trips(store), _EXPECTED_LOADED_ROWS)


def test_loads_files_with_same_name_within_and_across_runs(raw, store, run):
    write_parquet(
        raw / "mirror/Post2011/trips_2023-01.parquet", [make_zoned_record(fare=3.0)]
    )
    run()
    write_parquet(
        raw / "later/Post2011/trips_2023-01.parquet", [make_zoned_record(fare=3.0)]
    )

    assert run().transformed == ["raw/later/Post2011/trips_2023-01.parquet"]

    assert_same_rows(
        _read_stored_trips(store), _EXPECTED_LOADED_ROWS + _EXPECTED_LOADED_ROWS[2:4]
    )


def test_moved_raw_directory_is_not_reloaded_and_modified_file_is_reported(
    spark, tmp_path, store
):
    def run(raw_dir):
        return run_etl(
            tmp_path / raw_dir, tmp_path / "stage", store, make_lookup_df(spark), None
        )

    write_parquet(tmp_path / "first/Post2011/a_2023-01.parquet", [make_zoned_record()])
    run("first")
    shutil.copytree(tmp_path / "first", tmp_path / "moved")
    write_parquet(
        tmp_path / "first/Post2011/a_2023-01.parquet",
        [make_zoned_record(extra="column")],
    )

    assert run("moved").transformed == []
    with pytest.raises(SkippedFilesError, match="a_2023-01.parquet: changed since"):
        run("first")


def test_loads_pending_staged_files_and_skips_only_fully_staged_raw_files(
    spark, tmp_path, store, zone_ids, run
):
    stage_dir, reported_paths = tmp_path / "stage", []
    write_lines(stage_dir / "trips_2023-01/early.csv", staged_line(7))
    load_stage(Stage(spark, stage_dir), store, zone_ids)
    write_lines(stage_dir / "trips_2023-01/unfinished.csv", staged_line(8))
    write_lines(stage_dir / "without a raw file/a.csv", staged_line(9))
    write_lines(stage_dir / "trips_2009-05/_SUCCESS")

    loaded_df = (
        run(on_loaded=reported_paths.extend)
        .loaded_trips()
        .select("origin", "fare_amount")
    )

    expected_raw_rows = [("raw", fare) for *_, fare in _EXPECTED_LOADED_ROWS[1:]]
    assert_same_rows(loaded_df, [("staged", 8.0), ("staged", 9.0), *expected_raw_rows])
    assert sorted(path.name for path in reported_paths) == [
        "a.csv",
        "early.csv",
        "unfinished.csv",
    ]
    assert run(stage="another stage").transformed == []


def test_filesystem_calls_do_not_scale_with_staged_file_count(configure, raw, run):
    configure(ROWS_PER_FILE_SETTING, 1)
    run()

    def count_filesystem_calls(month, num_rows):
        write_parquet(
            raw / f"Post2011/trips_2022-{month}.parquet",
            [make_zoned_record()] * num_rows,
        )
        calls, get_path = [], StorePath._path.fget
        with patch.object(
            StorePath, "_path", property(lambda p: calls.append(p) or get_path(p))
        ):
            assert run().loaded_files().count() == num_rows
        return len(calls)

    assert count_filesystem_calls("01", 1) >= count_filesystem_calls("02", 60) - 5


def test_missing_column_fails_run_before_any_trips_are_written(raw, store, run):
    incomplete_record = {
        name: value
        for name, value in make_zoned_record().items()
        if name != "fare_amount"
    }
    write_parquet(raw / "Post2011/trips_2023-02.parquet", [incomplete_record])

    with pytest.raises(
        SchemaError, match=r"trips_2023-02.parquet: fare_amount \(missing\)"
    ):
        run()

    assert not store.trip.data_files()
