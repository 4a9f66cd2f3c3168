"""Tests that compare approximate aggregates with exact values grouped in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from cabstand.plans.quality.sql import EXACT_DISTINCT_TRIPS
from cabstand.plans.quality.stored import distinct_trips_estimate
from cabstand.plans.rollups import sketches
from cabstand.sources.snapshots import read_snapshot
from tests.comparing import (
    assert_approx_quantile,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

_PERIOD_STARTS = {
    "week": lambda day: day - timedelta(day.weekday()),
    "month": lambda day: day.replace(day=1),
    "year": lambda day: day.replace(month=1, day=1),
}


@pytest.fixture
def trips(spark, data_dir):
    return read_snapshot(spark, data_dir, "trips").collect()


def _get_pickup_date(trip):
    return trip.pickup_datetime.date()


def _group_values_by(trips, key_func, column="trip_distance"):
    groups = defaultdict(list)
    for trip in trips:
        if trip[column] is not None and not math.isnan(trip[column]):
            groups[key_func(trip)].append(trip[column])
    return groups


def _assert_percentiles(row, values):
    for percentile in sketches.REPORTED_PERCENTILES:
        assert_approx_quantile(row[f"p{percentile}"], percentile / 100, values)


def test_daily_percentiles(spark, data_dir, trips):
    distances = _group_values_by(trips, _get_pickup_date)

    rows = sketches.trip_distance_daily(spark, data_dir).collect()

    assert sorted(row.day for row in rows) == sorted(set(map(_get_pickup_date, trips)))
    assert sum(row.num_trips for row in rows) == len(trips)
    for row in rows:
        values = distances[row.day]
        expected = len(values), min(values, default=None), max(values, default=None)
        assert (row.num_distances, row.min_distance, row.max_distance) == expected
        _assert_percentiles(row, values)


def test_filters_trips_above_approximate_p90(spark, configure, data_dir, trips):
    configure("spark.sql.maxMetadataStringLength", 1000)
    result_df = sketches.trips_over_p90_approx(spark, data_dir)
    [(threshold,)] = result_df.select("threshold").distinct().collect()

    assert_approx_quantile(
        threshold, 0.9, _group_values_by(trips, lambda _: "all")["all"]
    )
    long_trips = [trip for trip in trips if (trip.trip_distance or 0) > threshold]
    assert_same_rows(result_df, [(*trip[:-1], threshold) for trip in long_trips])
    assert f"GreaterThan(trip_distance,{threshold})" in get_physical_plan(result_df)


def test_percentiles_by_horizon(spark, data_dir, trips):
    by_day = _group_values_by(trips, _get_pickup_date)
    by_period = defaultdict(list)
    for day, values in by_day.items():
        by_period["all", min(by_day)] += values
        for horizon, get_period_start in _PERIOD_STARTS.items():
            by_period[horizon, get_period_start(day)] += values

    rows = sketches.distance_percentiles_by_horizon(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in by_period.items()]
    )
    for row in rows:
        _assert_percentiles(row, by_period[row.horizon, row.period_start])


def test_rolling_percentile(spark, data_dir, trips):
    by_day = _group_values_by(trips, _get_pickup_date)
    rows = sketches.rolling_distance_p90(spark, data_dir).collect()

    assert sorted(row.day for row in rows) == sorted(by_day)
    for row in rows:
        window_days = [day for day in by_day if 0 <= (row.day - day).days < 30]
        values = [value for day in window_days for value in by_day[day]]
        assert (row.num_days, row.num_distances) == (len(window_days), len(values))
        assert_approx_quantile(row.p90, 0.9, values)


def test_distance_percentile_ranks(spark, data_dir, trips):
    by_month = _group_values_by(
        trips, lambda trip: _get_pickup_date(trip).replace(day=1)
    )

    rows = sketches.distance_percentile_ranks(spark, data_dir).collect()

    thresholds = (1, 2, 5, 10, 20)
    expected = [
        (month, threshold, len(v))
        for month, v in by_month.items()
        for threshold in thresholds
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for month, threshold, count, rank in rows:
        tolerance = 0.01 + 1 / count
        assert (
            rank
            >= sum(miles < threshold for miles in by_month[month]) / count - tolerance
        )
        assert (
            rank
            <= sum(miles <= threshold for miles in by_month[month]) / count + tolerance
        )


def test_fare_percentiles(spark, data_dir, trips):
    by_zone = _group_values_by(trips, lambda trip: trip.pulocationid, "fare_amount")

    rows = sketches.zone_fare_percentiles(spark, data_dir).collect()

    assert_same_rows(
        [row[:2] for row in rows], [(zone, len(v)) for zone, v in by_zone.items()]
    )
    for row in rows:
        _assert_percentiles(row, by_zone[row.pulocationid])


def test_approximate_distinct_trip_and_route_counts(spark, data_dir):
    _, exact_rows = run_sql(data_dir, EXACT_DISTINCT_TRIPS)

    rows = distinct_trips_estimate(spark, data_dir).collect()

    for actual, expected in zip(sorted(rows), sorted(exact_rows), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)
