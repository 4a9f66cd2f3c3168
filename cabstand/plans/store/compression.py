"""Compressed storage for trip partitions that rarely change.

Trips are clustered by route and sorted by time descending. This reduces file size and lets
queries use Parquet statistics to skip other routes.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import month_of
from cabstand.plans.store.trip_store import TripStore
from cabstand.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from cabstand.sources.paths import ListingEntry
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.tables import PickupTable, Table

# Delay after a period ends before it is considered complete and due for compression.
COMPRESSION_DELAY = timedelta(days=1)

_CODEC = "zstd"
_COMPRESSED_SUFFIX = f".{_CODEC}.parquet"


def compressed(table: Table) -> Table:
    """Return ``table`` configured to write with the compression codec and sort order."""
    return table.written_as(
        _CODEC, sort_by=[*ROUTE_COLUMNS, *map(F.desc, TIME_COLUMNS)]
    )


def list_uncompressed_files(
    table: Table, max_bytes: int | None = None
) -> list[ListingEntry]:
    """List data files that are not zstd-compressed, filtering in Spark before collecting."""
    files = table.file_listing().filter(
        ~F.col("relative_path").endswith(_COMPRESSED_SUFFIX)
    )
    if max_bytes is not None:
        files = files.filter(F.col("size_bytes") <= max_bytes)
    return [
        ListingEntry(table.folder / path, False, size)
        for path, size in sorted(files.collect())
    ]


def compress_partitions(
    table: PickupTable, due_as_of: datetime | None = None, merge: bool = False
) -> list[date]:
    """Compress the table's uncompressed files and return the affected partitions.

    If ``due_as_of`` is set, only partitions due by then are compressed. When late-arriving trips
    add files to an old partition, only those files are rewritten. With ``merge``, they are sorted
    together with the partition's compressed files, which costs more but produces fewer files.
    """
    files = [file.path for file in list_uncompressed_files(table)]
    if due_as_of:
        [cutoff_partition] = table.partitions_holding(
            [(due_as_of - COMPRESSION_DELAY).date()]
        )
        files = [
            file
            for file in files
            if table.partition_of(file) < cutoff_partition.isoformat()
        ]
    partitions = sorted(
        {date.fromisoformat(table.partition_of(file)) for file in files}
    )
    if merge:
        files = [file.path for file in table.data_files(partitions)]
    if files:
        compressed_table = compressed(table)
        with table.warehouse.change() as txn:
            compressed_table.rewrite(
                txn, files, compressed_table.arrange(table.read_paths(files))
            )
    return partitions


def summarize_storage_by_month(table: PickupTable) -> DataFrame:
    """Return total and compressed trip counts, file count and stored bytes per pickup month."""
    is_compressed = F.col("file_path").endswith(_COMPRESSED_SUFFIX)
    return (
        table.read()
        .select(table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .groupBy(table.partition_by, "file_path", "file_size")
        .count()
        .groupBy(month_of(table.partition_by).alias("pickup_month"))
        .agg(
            F.sum("count").alias("num_trips"),
            F.sum(F.when(is_compressed, F.col("count")).otherwise(0)).alias(
                "compressed_trips"
            ),
            F.count("*").alias("num_files"),
            F.sum("file_size").alias("stored_bytes"),
        )
    )


def compress_settled_partitions(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 3, 31)
) -> DataFrame:
    """Store the trips, apply the one-day compression policy and report storage by month."""
    store = TripStore.in_scratch(spark, read_snapshot(spark, data_dir, "trips"))
    compress_partitions(store.trip, as_of)
    return summarize_storage_by_month(store.trip)
