"""Compact the small files that incremental loads leave in a table's partitions."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import month_of
from cabstand.functions.trips import fare, pickup_month
from cabstand.operators.lookup import Lookup
from cabstand.plans.store.compression import list_uncompressed_files
from cabstand.session import get_parallelism, materialize
from cabstand.sources.paths import ListingEntry, StorePath
from cabstand.sources.tables import PickupTable, Table

# The default target file size aims for one file per core, clamped to these bounds.
_MIN_TARGET_BYTES = 8 * 1024 * 1024
_MAX_TARGET_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return a materialized snapshot of ``num_files`` and ``stored_bytes`` per partition."""
    partition_col = table.partition_by
    partition_value = F.substring_index(
        F.substring_index("relative_path", "/", 1), "=", -1
    )
    return materialize(
        table.file_listing()
        .groupBy(
            partition_value.try_cast(table.schema[partition_col].dataType).alias(
                partition_col
            )
        )
        .agg(F.count("*").alias("num_files"), F.sum("size_bytes").alias("stored_bytes"))
    )


def _plan_compaction_groups(
    files: Iterable[ListingEntry], target_bytes: int
) -> list[list[StorePath]]:
    """Bin-pack each partition's small files into groups of two or more, up to ``target_bytes``."""
    small_files = sorted(
        entry for entry in files if entry.size_bytes <= target_bytes // 2
    )
    groups = []
    for _, entries in groupby(small_files, key=lambda entry: entry.path.parent):
        remaining_bytes = -1
        for entry in entries:
            if entry.size_bytes > remaining_bytes:
                groups.append([])
                remaining_bytes = target_bytes
            groups[-1].append(entry.path)
            remaining_bytes -= entry.size_bytes
    return [group for group in groups if len(group) > 1]


def compact(table: Table, target_bytes: int | None = None) -> int:
    """Compact small files into files of up to ``target_bytes`` and return how many were merged.

    Large files, compressed files and partitions with only one small file are not read. Each output
    file is written by its own task, so even a large partition is distributed across the cluster.
    """
    files = list_uncompressed_files(table, (target_bytes or _MAX_TARGET_BYTES) // 2)
    bytes_per_core = sum(file.size_bytes for file in files) // get_parallelism(
        table.spark
    )
    target_bytes = target_bytes or min(
        max(bytes_per_core, _MIN_TARGET_BYTES), _MAX_TARGET_BYTES
    )
    groups = _plan_compaction_groups(files, target_bytes)
    group_id_by_file = {
        file: group_id for group_id, group in enumerate(groups) for file in group
    }
    if not group_id_by_file:
        return 0
    lookup_rows = [
        (file.relative_to(table.folder), group_id)
        for file, group_id in group_id_by_file.items()
    ]
    source_df = table.read_paths(list(group_id_by_file)).withColumn(
        "_file", table.folder.path_of_row()
    )
    repartitioned_df = (
        Lookup.of_values(table.spark, lookup_rows, "file string, _bundle int")
        .attach(source_df, {"file": F.col("_file")})
        .select(*table.schema.names, "_bundle")
        .repartitionById(len(groups), "_bundle")
        .drop("_bundle")
    )
    with table.warehouse.change() as txn:
        table.rewrite(txn, group_id_by_file, repartitioned_df)
    return len(group_id_by_file)


def _count_files_by_month(table: PickupTable, count_col: str) -> DataFrame:
    month = month_of(table.partition_by).alias("pickup_month")
    return (
        get_partition_file_stats(table)
        .groupBy(month)
        .agg(F.sum("num_files").alias(count_col))
    )


def compact_and_report(
    table: PickupTable, target_bytes: int | None = None
) -> DataFrame:
    """Compact a trip table and return monthly totals with file counts before and after."""
    file_counts_before = _count_files_by_month(table, "files_before")
    compact(table, target_bytes)
    return (
        table.read()
        .groupBy(pickup_month())
        .agg(
            F.count("*").alias("num_trips"),
            F.count_distinct(month_of("inserted_at")).alias("num_loads"),
            F.sum(fare()).alias("total_fare"),
        )
        .join(file_counts_before, "pickup_month")
        .join(_count_files_by_month(table, "files_after"), "pickup_month")
    )
