"""Tests that compaction and compression rewrite a table's files without changing its rows."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet
import pytest

from cabstand import schemas
from cabstand.plans.sql import MONTH
from cabstand.plans.store import compression
from cabstand.plans.store.chunks import ChunkArchive, compress_trip_chunks
from cabstand.plans.store.compaction import compact, compact_and_report
from cabstand.plans.store.sql import COMPRESSED_CHUNK_CONTENTS
from cabstand.session import create_metadata_df
from cabstand.sources.paths import StorePath
from tests.building import append, at, list_data_files, stopped_at, trip, make_trips_df
from tests.comparing import assert_matches_sql, assert_same_rows

_JANUARY = date(2023, 1, 1)
_FEBRUARY = date(2023, 2, 1)
_TRIP_BATCHES = [
    [
        trip("2023-01-10", route=(2, 1)),
        trip("2023-01-11", route=(1, 1)),
        trip("2023-02-01"),
    ],
    [trip("2023-01-12", route=(2, 1)), trip("2023-01-11", route=(1, 1), minutes=20)],
    [trip("2023-01-10", route=(1, 1), inserted="2023-03-01")],
]
_TRIPS = [row for batch in _TRIP_BATCHES for row in batch]


@pytest.fixture
def table(store):
    for batch in _TRIP_BATCHES:
        append(store.trip, batch)
    return store.trip


def _assert_compressed(table, partition):
    files = [
        pyarrow.parquet.ParquetFile(e.path.plain) for e in table.data_files([partition])
    ]
    rows = [row for file in files for row in file.read().to_pylist()]
    newest_first = sorted(
        rows, key=lambda r: (r["pickup_datetime"], r["dropoff_datetime"])
    )[::-1]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    assert rows == sorted(
        newest_first, key=lambda r: (r["pulocationid"], r["dolocationid"])
    )


def test_compaction_merges_only_partitions_with_multiple_small_files(table):
    february_files = list_data_files(table, [_FEBRUARY])

    report = {row.pickup_month: row for row in compact_and_report(table).collect()}

    assert_same_rows(table.read().drop(table.partition_by), _TRIPS)
    assert report[_JANUARY].files_before >= len(_TRIP_BATCHES)
    assert (report[_JANUARY].files_after, report[_JANUARY].num_loads) == (1, 2)
    assert list_data_files(table, [_FEBRUARY]) == february_files
    assert compact(table) == 0


def test_compaction_skips_files_above_target_size(table):
    assert compact(table, target_bytes=100) == 0


@pytest.mark.parametrize("move", [1, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, move):
    with stopped_at(StorePath, "move_to", move):
        compact(table)

    assert_same_rows(table.read().drop(table.partition_by), _TRIPS)


def test_compresses_partition_one_day_after_it_ends_and_after_late_arrivals(table):
    assert compression.compress_partitions(table, at("2023-02-01 23:59:59")) == []
    assert compression.compress_partitions(table, at("2023-02-02")) == [_JANUARY]
    assert compression.compress_partitions(table, at("2023-02-02")) == []

    late_trips = [trip("2023-01-20", route=(1, 1), inserted="2023-04-01")]
    append(table, late_trips)
    assert compact(table) == 0
    assert compression.compress_partitions(table, merge=True) == [_JANUARY, _FEBRUARY]

    _assert_compressed(table, _JANUARY)
    assert_same_rows(table.read().drop(table.partition_by), _TRIPS + late_trips)


def test_compresses_late_arrivals_separately_and_reports_reclaimable_bytes(
    store, table
):
    replaced_bytes = sum(entry.size_bytes for entry in table.data_files())
    compression.compress_partitions(table)
    compressed_files = list_data_files(table)
    late_trips = [trip("2023-01-20", inserted="2023-04-01")]
    append(table, late_trips)
    store.refresh_rollups()

    assert compression.compress_partitions(table) == [_JANUARY]

    assert compressed_files < list_data_files(
        table
    ) and not compression.list_uncompressed_files(table)
    assert_same_rows(store.trips(), _TRIPS + late_trips)
    assert store.summary.refresh(table) == []
    assert sum(row.size_bytes for row in store.reclaimable().collect()) > replaced_bytes


def test_closed_months_are_reported_as_compressed(spark, odd_dir):
    report_df = compression.compress_settled_partitions(spark, odd_dir)

    assert_matches_sql(
        report_df.drop("num_files", "stored_bytes"),
        odd_dir,
        f"""SELECT {MONTH} AS pickup_month, count(*) AS num_trips,
            count(*) FILTER (pickup_datetime < '2023-03-01') AS compressed_trips
        FROM trips GROUP BY 1""",
    )


def test_chunk_compression_skips_compressed_chunks_and_is_idempotent(spark, tmp_path):
    chunk_starts = {1: at("2023-01-09"), 2: at("2023-01-30"), 3: at("2023-06-05")}
    catalog = [
        (
            chunk_id,
            "trip",
            "s",
            f"c{chunk_id}",
            start,
            start + timedelta(7),
            chunk_id == 2,
        )
        for chunk_id, start in chunk_starts.items()
    ]
    archive = ChunkArchive(spark, tmp_path)
    trips_df = make_trips_df(spark, _TRIPS)
    archive.register(create_metadata_df(spark, catalog, schemas.CHUNK))

    report_df = archive.compress(trips_df, due_as_of=at("2023-03-01"))

    assert_same_rows(
        report_df.select("chunk", "num_trips", "num_segments"), [("s.c1", 5, 2)]
    )
    _assert_compressed(archive.trip, 1)
    assert_same_rows(
        archive.compress(trips_df).select("chunk", "num_trips"), [("s.c3", 0)]
    )
    archive.register(create_metadata_df(spark, catalog, schemas.CHUNK))
    assert archive.compress(trips_df).isEmpty()
    assert_same_rows(archive.trip.read().drop("chunk_id"), _TRIPS[:2] + _TRIPS[3:])


def test_compressed_chunk_contents_match_reference_sql(spark, data_dir):
    report_df = compress_trip_chunks(spark, data_dir)

    assert_matches_sql(
        report_df.drop("stored_bytes"), data_dir, COMPRESSED_CHUNK_CONTENTS
    )
    assert all(
        (row.stored_bytes > 0) == (row.num_trips > 0) for row in report_df.collect()
    )
