"""Numeric cleaning that behaves the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INT_LIMIT = 2.0**31
_BIGINT_LIMIT = 2.0**63


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark aggregates and comparisons treat NaN as the largest value."""
    return F.nanvl(value, F.lit(None).cast("double"))


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero to an int; null for NaN or on overflow."""
    # A failing try_cast raises and catches an exception, which is slow if many values are invalid.
    return F.when(F.abs(value.cast("double")) < _INT_LIMIT + 1, value.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null if invalid or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def parse_bigint(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; null if invalid or on overflow."""
    value = text.try_cast("double")
    truncated = F.when(F.abs(value) < _BIGINT_LIMIT, value.try_cast("bigint"))
    # Cast integers directly, because a double has only 53 bits of precision.
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL_PATTERN), truncated
    )


def parse_int(text: Column) -> Column:
    """Parse like :func:`parse_bigint`, but limited to the int range."""
    return parse_bigint(text).try_cast("int")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the type."""
    return F.coalesce(value, F.lit(0))
