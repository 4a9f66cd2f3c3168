"""Expressions over the seven trip columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.functions.numbers import nan_to_null
from cabstand.functions.times import day_of, month_of
from cabstand.schemas import TRIP_COLUMNS


def pickup_day() -> Column:
    """Return the pickup date, aliased as ``day``."""
    return day_of("pickup_datetime").alias("day")


def pickup_month() -> Column:
    """Return the first day of the pickup month, aliased as ``pickup_month``."""
    return month_of("pickup_datetime").alias("pickup_month")


def distance() -> Column:
    """Return the trip distance in miles, with NaN replaced by null."""
    return nan_to_null("trip_distance")


def fare() -> Column:
    """Return the fare amount, with NaN replaced by null."""
    return nan_to_null("fare_amount")


def _trip_duration() -> Column:
    return F.col("dropoff_datetime") - F.col("pickup_datetime")


def duration_seconds() -> Column:
    """Return the trip duration in whole seconds, truncated toward zero."""
    return _trip_duration().cast("bigint")


def exact_duration_seconds() -> Column:
    """Return the trip duration in seconds, including the fractional part."""
    return _trip_duration().cast("decimal(18, 6)").cast("double")


def distance_exceeds(threshold: Column) -> Column:
    """Check if the distance is strictly above ``threshold``; a literal is pushed down to Parquet."""
    return (F.col("trip_distance") > threshold) & ~F.isnan("trip_distance")


def fingerprint(*columns: str, seed: int = 0) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, distinguishes (null, 1) from (1, null)."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def trip_key() -> Column:
    """Hash the trip columns into a deterministic 32-digit hex key, since trips have no ID."""
    hashes = [fingerprint(*TRIP_COLUMNS, seed=seed) for seed in (1, 2)]
    return F.concat(*[F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes])
