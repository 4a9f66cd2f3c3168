"""Running totals and row numbers without a window over an entire group.

Rows are range-partitioned by sort key. Each partition is processed independently, then offset by
the totals of the preceding partitions, so a large group costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.session import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_COUNTER_BITS = 33


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order: str, weight: str
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``weight``; ``order`` must be unique per group."""
    # Range bounds are sampled, so both passes must read the same materialized result.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # A segment is a group's rows within one partition. Using a struct makes its join key null-safe.
    segment_key = F.struct(*group_cols, "_range").alias("_piece")

    group_window = Window.partitionBy(*group_cols)
    # Only groups that cross a partition boundary need an offset: at most two rows per partition.
    offsets = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            segment_key,
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_by"),
            F.sum("_weight").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )

    segment_window = Window.partitionBy(*group_cols, "_range").orderBy(order)
    frame_start = Window.unboundedPreceding
    segment_totals = partitioned_df.select(
        *df.columns,
        F.sum(weight)
        .over(segment_window.rowsBetween(frame_start, Window.currentRow))
        .alias("_so_far"),
        F.sum(weight)
        .over(segment_window.rowsBetween(frame_start, Window.unboundedFollowing))
        .alias("_in_piece"),
        "_range",
    )
    return (
        segment_totals.select("*", segment_key)
        .join(F.broadcast(offsets), "_piece", "left")
        .select(
            *df.columns,
            (F.col("_so_far") + null_to_zero("_by")).alias("running_total"),
            F.coalesce("_total", "_in_piece").alias("group_total"),
        )
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, ranges: int
) -> DataFrame:
    """Number rows from 1 in ascending ``order``; output is sorted across and within partitions."""
    # Break ties by input partition id, so that duplicate rows can span several range partitions.
    sort_keys = [*order, "_tie"]
    sorted_df = materialize(
        df.withColumn("_tie", F.spark_partition_id())
        .repartitionByRange(ranges, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_tie")
    ).withColumns(
        {
            "_range": F.spark_partition_id(),
            "_position": F.monotonically_increasing_id() % (1 << _ROW_COUNTER_BITS),
        }
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    partition_offsets = (
        sorted_df.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    return sorted_df.join(F.broadcast(partition_offsets), "_range").select(
        (F.col("_before") + F.col("_position") + 1).alias(output_col), *df.columns
    )
