"""Exact percentiles from value counts, and approximate ones from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.ordering import with_running_total

# KLL sketches of this size have a rank error below 0.3% and use at most about 25 kB.
SKETCH_SIZE = 1000


def value_counts(
    df: DataFrame, group_cols: Sequence[Column | str], value: Column
) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``value`` per group."""
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )


def exact_percentiles(
    counts_df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles from :func:`value_counts` output, at any value cardinality.

    ``p90`` is the smallest value with at least 90% of the group's values at or below it, and
    ``num_over_p90`` counts the values above it. Also returns ``num_values`` and ``num_distinct``.
    """
    aggregations = [
        F.sum("occurrences").alias("num_values"),
        F.count("*").alias("num_distinct"),
    ]
    running_total = F.col("running_total")
    group_total = F.col("group_total")
    for percentile in percentiles:
        # Use integer arithmetic, because 0.9 * n can round to just above an exact rank.
        reaches_rank = running_total * 100 >= group_total * percentile
        aggregations += [
            F.min(F.when(reaches_rank, F.col("value"))).alias(f"p{percentile}"),
            F.max(F.when(reaches_rank, group_total - running_total)).alias(
                f"num_over_p{percentile}"
            ),
        ]
    cumulative_df = with_running_total(
        counts_df, group_cols, order="value", weight="occurrences"
    )
    return cumulative_df.groupBy(*group_cols).agg(*aggregations)


def build_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a KLL sketch."""
    return F.kll_sketch_agg_double(value, SKETCH_SIZE)


def merge_sketches(sketch_col: str) -> Column:
    """Merge KLL sketches into a single sketch of all their values."""
    return F.kll_merge_agg_double(sketch_col, SKETCH_SIZE)


def sketch_percentiles(sketch_col: str, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate percentiles named ``p50``, ``p90``, etc.; null for an empty sketch."""
    has_values = F.kll_sketch_get_n_double(sketch_col) > 0
    return [
        F.when(
            has_values, F.kll_sketch_get_quantile_double(sketch_col, F.lit(p / 100))
        ).alias(f"p{p}")
        for p in percentiles
    ]
