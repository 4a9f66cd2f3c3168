"""Tests of exact and approximate percentiles."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cabstand.operators import percentiles
from cabstand.session import create_metadata_df
from tests.comparing import assert_approx_quantile, assert_same_rows


def _compute_exact_percentile_row(group, values, percents):
    values = sorted(values)
    row = [group, len(values), len(set(values))]
    for percent in percents:
        percentile_value = values[-(-len(values) * percent // 100) - 1]
        row += [percentile_value, sum(value > percentile_value for value in values)]
    return tuple(row)


def test_exact_percentiles_with_skewed_group_sizes(spark):
    rng = random.Random(3)
    groups = {
        "large": [rng.uniform(-5, 5) for _ in range(3000)],
        "narrow": [1 + step * 1e-13 for step in range(2000)],
        None: [float(rng.randint(0, 300)) for _ in range(1500)],
        "ties": [2.0] * 95 + [3.0] * 5,
        "seventy": [float(value) for value in range(70)],
        "extremes": [-math.inf, -1e300, 0.0, 5e-324, 1e300, math.inf],
        "one": [4.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    values_df = create_metadata_df(
        spark, [*rows, ("no values", None)], "name string, x double"
    )

    counts_df = percentiles.value_counts(values_df, ["name"], F.col("x"))
    percentiles_df = percentiles.exact_percentiles(counts_df, ["name"], [50, 90, 99])

    assert_same_rows(
        percentiles_df,
        [
            _compute_exact_percentile_row(*group, [50, 90, 99])
            for group in groups.items()
        ],
    )


def test_merged_sketches_stay_small_and_accurate(spark):
    values_df = spark.range(400_000).select(
        (F.col("id") % 40).alias("day"), F.sqrt("id").alias("x")
    )
    daily_sketches_df = values_df.groupBy("day").agg(
        percentiles.build_sketch(F.col("x")).alias("sketch")
    )
    merged_df = daily_sketches_df.agg(
        percentiles.merge_sketches("sketch").alias("sketch")
    )

    row = merged_df.select(
        "sketch", *percentiles.sketch_percentiles("sketch", [50, 99])
    ).first()

    assert len(row.sketch) < 30_000
    assert_approx_quantile(row.p50, 0.50, map(math.sqrt, range(400_000)))
    assert_approx_quantile(row.p99, 0.99, map(math.sqrt, range(400_000)))
