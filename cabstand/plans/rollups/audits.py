"""Data quality audits for the rollups: summary freshness and sketch accuracy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.functions.times import month_of, wall_clock
from cabstand.functions.trips import distance, pickup_day, pickup_month
from cabstand.operators.lookup import Lookup
from cabstand.operators.percentiles import sketch_percentiles
from cabstand.operators.stacking import union_by_name
from cabstand.plans.rollups.sketches import REPORTED_PERCENTILES, DistanceSketches
from cabstand.plans.rollups.summary import DailySummary
from cabstand.sources.snapshots import read_snapshot

_MEASURES = {
    "count": ("num_trips",),
    "totals": ("num_passenger_counts", "total_passengers", "num_fares", "total_fare"),
    "extremes": (
        *("min_passenger_count", "max_passenger_count"),
        *("min_fare_amount", "max_fare_amount"),
    ),
}
_SUM_TOLERANCE = 1e-9


def summary_drift(summary: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the days on which a stored :class:`DailySummary` has a wrong trip count for any zone.

    A refresh detects only newly inserted rows. This check also catches rows that other tools
    deleted, moved or backdated.
    """
    counts = union_by_name(
        [
            summary.select(
                "day", "pulocationid", F.col("num_trips").alias("summarized")
            ),
            trips.select(pickup_day(), "pulocationid", F.lit(1).alias("stored")),
        ]
    )
    return (
        counts.groupBy("day", "pulocationid")
        .agg(
            *[
                null_to_zero(F.sum(side)).alias(side)
                for side in ("summarized", "stored")
            ]
        )
        .groupBy("day")
        .agg(
            F.sum("summarized").alias("summarized_trips"),
            F.sum("stored").alias("stored_trips"),
            F.count_if(F.col("summarized") != F.col("stored")).alias("stale_zones"),
        )
        .filter(F.col("stale_zones") > 0)
    )


def _measure_differs(name: str) -> Column:
    """Flag a mismatched measure, tolerating summation-order rounding error in ``total_fare``."""
    actual = F.col(f"held.{name}")
    expected = F.col(f"real.{name}")
    is_close = F.abs(actual - expected) <= _SUM_TOLERANCE * F.greatest(
        F.abs(expected), F.lit(1.0)
    )
    return ~(
        actual.eqNullSafe(expected)
        | (is_close.eqNullSafe(True) & F.lit(name == "total_fare"))
    )


def find_summary_mismatches(summary: DataFrame, trips: DataFrame) -> DataFrame:
    """Merge ``summary`` rows by day and zone and return the groups that do not match ``trips``.

    ``problem`` is the first case that applies: the group is 'missing' from the summary, is
    'orphaned' (has no trips), or has the wrong 'count', 'totals' or 'extremes'.
    """
    keys = DailySummary.keys
    measures = [name for names in _MEASURES.values() for name in names]
    renamed = summary.withColumnsRenamed(
        {"sum_passenger_count": "total_passengers", "sum_fare_amount": "total_fare"}
    ).withColumns(
        dict.fromkeys(("first_inserted_at", "last_inserted_at"), F.col("refreshed_at"))
    )
    actual, expected = (
        df.select(F.struct(*keys).alias("group"), F.struct(*measures).alias(side))
        for side, df in (
            ("held", DailySummary.merge(renamed, *keys)),
            ("real", DailySummary.summarize(trips)),
        )
    )
    problem = F.coalesce(
        F.when(F.isnull("held"), "missing").when(F.isnull("real"), "orphaned"),
        *[
            F.when(_measure_differs(name), kind)
            for kind, names in _MEASURES.items()
            for name in names
        ],
    )
    return (
        actual.join(expected, "group", "full")
        .select(
            "group.*",
            problem.alias("problem"),
            null_to_zero("held.num_trips").alias("summarized_trips"),
            null_to_zero("real.num_trips").alias("stored_trips"),
        )
        .dropna(subset="problem")
    )


def _rank_error(percent: int) -> Column:
    """Build an aggregate expression for the normalized rank error of estimate ``p<percent>``."""
    estimate = F.col(f"p{percent}")
    target_rank = percent / 100
    lower_rank = F.count_if(distance() < estimate) / F.count("*")
    upper_rank = F.count_if(distance() <= estimate) / F.count("*")
    return F.struct(
        F.lit(percent).alias("percent"),
        F.max(estimate).alias("estimate"),
        F.greatest(
            lower_rank - target_rank, target_rank - upper_rank, F.lit(0.0)
        ).alias("rank_error"),
    )


def sketch_errors(sketches: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the sketch ``estimate`` and its exact ``rank_error`` per month and ``percent``.

    Counting the trips on either side of an estimate takes a single pass and avoids a sort.
    """
    monthly_sketches = DistanceSketches.merge(sketches, month_of("day").alias("month"))
    estimates = Lookup(
        monthly_sketches.select(
            "month", *sketch_percentiles("sketch", REPORTED_PERCENTILES)
        )
    )
    return (
        estimates.attach(trips, {"month": month_of("pickup_datetime")}, "inner")
        .filter(distance().isNotNull())
        .groupBy(pickup_month())
        .agg(
            F.count("*").alias("num_distances"),
            F.array(*map(_rank_error, REPORTED_PERCENTILES)).alias("errors"),
        )
        .select("pickup_month", "num_distances", F.inline("errors"))
    )


def stale_summary_days(
    spark: SparkSession, data_dir: str, last_refresh: datetime = datetime(2023, 3, 15)
) -> DataFrame:
    """Report stale days and their count drift for a summary last refreshed at ``last_refresh``."""
    trips = read_snapshot(spark, data_dir, "trips")
    summary = DailySummary.in_scratch(
        trips.filter(F.col("inserted_at") < wall_clock(last_refresh))
    )
    return summary_drift(summary.read(), trips)


def drifted_summary_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored daily summary with the trips, classifying mismatches by zone and day."""
    summary = read_snapshot(spark, data_dir, "stored_daily_summary")
    return find_summary_mismatches(summary, read_snapshot(spark, data_dir, "trips"))


def sketch_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rank error of monthly percentiles estimated from the stored daily sketches."""
    trips = read_snapshot(spark, data_dir, "trips")
    return sketch_errors(DistanceSketches.in_scratch(trips).read(), trips)
