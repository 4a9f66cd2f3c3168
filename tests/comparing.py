"""Helpers for comparing Spark results with DuckDB and validating approximate quantiles."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from pathlib import Path

import duckdb

from cabstand.sources.snapshots import SNAPSHOT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for name in SNAPSHOT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row):
    """Sort by non-float values first, so rounding errors in averages cannot reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-6)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists have the same rows, counting duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows if isinstance(rows, list) else rows.collect()),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def assert_approx_quantile(estimate, quantile, values):
    """Assert that ``estimate`` is the ``quantile`` of ``values``, within a rank error of 1% + 1."""
    values = sorted(values)
    if not values:
        assert estimate is None
        return
    assert values[0] <= estimate <= values[-1]
    assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
