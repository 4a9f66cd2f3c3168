"""Tests that compare models with NumPy reference solutions and naive baselines on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import numpy
import pytest
from pyspark.sql import functions as F

from cabstand.plans.models import duration, forecast, tariff, zone_kinds
from cabstand.sources.snapshots import read_snapshot
from tests.building import NAN, at, trip, make_trips_df
from tests.comparing import assert_same_rows


def _get_duration_minutes(row):
    return (row.dropoff_datetime - row.pickup_datetime).total_seconds() / 60


def test_tariffs_match_least_squares_solution(spark, data_dir):
    rows_by_year = defaultdict(list)
    for row in read_snapshot(spark, data_dir, "trips").collect():
        values = row.trip_distance, _get_duration_minutes(row), row.fare_amount
        if all(
            0 < (value or 0) <= limit for value, limit in zip(values, (100, 180, 500))
        ):
            rows_by_year[row.pickup_datetime.year].append((1, *values))
    expected = []
    for year, rows in rows_by_year.items():
        features = numpy.array(rows)[:, :3]
        fares = numpy.array(rows)[:, 3]
        coefficients = numpy.linalg.lstsq(features, fares)[0]
        if len(rows) >= 30:
            rmse = math.sqrt(fmean((features @ coefficients - fares) ** 2))
            expected.append((year, len(rows), *coefficients.tolist(), rmse))

    assert expected
    assert_same_rows(tariff.fare_model_by_year(spark, data_dir), expected)


def test_tariff_is_null_when_distance_and_duration_are_collinear(spark):
    collinear_trips = [
        trip("2021-01-01", miles=n / 10, minutes=n * 0.3, fare=n + 2.0)
        for n in range(1, 41)
    ]
    rows = (
        collinear_trips
        + [trip("2022-01-01", miles=0.1)] * 40
        + [trip("2023-01-01")] * 29
    )

    null_fit = (None,) * 4
    assert_same_rows(
        tariff.fit_tariffs(make_trips_df(spark, rows)),
        [(2021, 40, *null_fit), (2022, 40, *null_fit)],
    )


def test_duration_model_beats_median_baseline_on_held_out_month(spark, sample_dir):
    prepared_rows = duration.prepare_duration_data(
        read_snapshot(spark, sample_dir, "trips")
    ).collect()
    train_durations = [
        row.actual_seconds
        for row in prepared_rows
        if row.pickup_datetime < at("2023-03-01")
    ]
    baseline = median(train_durations)

    predictions = duration.trip_duration_model(spark, sample_dir).collect()

    assert len(predictions) == len(prepared_rows) - len(train_durations)
    mae = fmean(abs(row.predicted_seconds - row.actual_seconds) for row in predictions)
    assert mae <= 0.6 * fmean(abs(baseline - row.actual_seconds) for row in predictions)


@pytest.mark.parametrize("history", [[], [trip()] * 3], ids=["no history", "one trip"])
def test_predicts_durations_for_unseen_zones_and_extreme_distances(spark, history):
    model = duration.fit_duration_model(
        duration.prepare_duration_data(make_trips_df(spark, history))
    )
    rows = [trip(route=(None, 999), miles=100.0), trip(miles=1e-9), trip(miles=NAN)]

    predictions_df = duration.predict_durations(
        model, duration.prepare_duration_data(make_trips_df(spark, rows))
    )

    assert [
        0 < row.predicted_seconds < math.inf for row in predictions_df.collect()
    ] == [True, True]


def test_forecasts_beat_seasonal_naive_baseline(spark, sample_dir):
    trips = (
        read_snapshot(spark, sample_dir, "trips")
        .dropna(subset="pulocationid")
        .collect()
    )
    counts = Counter((row.pulocationid, row.pickup_datetime.date()) for row in trips)
    zones = {
        zone for zone, day in counts if date(2022, 10, 1) <= day < date(2023, 3, 1)
    }
    days = [date(2023, 3, day) for day in range(1, 29)]

    rows = forecast.zone_demand_forecast(spark, sample_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows], [(z, d, counts[z, d]) for z in zones for d in days]
    )
    baseline = [
        counts[z, date(2023, 2, 22) + timedelta((d.day - 1) % 7)] for z, d, _, _ in rows
    ]
    actual, predicted = zip(*[row[2:] for row in rows])
    assert math.dist(predicted, actual) <= math.dist(baseline, actual)


def test_forecasts_do_not_leak_future_data(spark, data_dir):
    trips_df = read_snapshot(spark, data_dir, "trips")

    def collect_forecasts(df):
        train_period = date(2022, 10, 1), date(2023, 2, 28)
        return (
            forecast.forecast_demand(df, *train_period, days=28)
            .drop("actual_trips")
            .collect()
        )

    history_only_forecasts = collect_forecasts(
        trips_df.filter(F.col("pickup_datetime") < "2023-03-01")
    )

    assert_same_rows(collect_forecasts(trips_df), history_only_forecasts)
    assert all(0 <= row.forecast_trips < math.inf for row in history_only_forecasts)


def test_every_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: numpy.zeros(24))
    for row in (
        read_snapshot(spark, data_dir, "trips").dropna(subset="pulocationid").collect()
    ):
        hourly_counts[row.pulocationid][row.pickup_datetime.hour] += 1
    profiles = {
        zone: counts / counts.sum()
        for zone, counts in hourly_counts.items()
        if counts.sum() >= 20
    }

    rows = zone_kinds.zone_usage_clusters(spark, data_dir).collect()

    clusters = defaultdict(list)
    for row in rows:
        clusters[row.cluster_id].append(row.pulocationid)
    centroids = {
        min(zones): numpy.mean([profiles[z] for z in zones], 0)
        for zones in clusters.values()
    }
    assert sorted(row.pulocationid for row in rows) == sorted(profiles)
    assert centroids.keys() == clusters.keys() and len(clusters) == 4
    for zone, num_trips, peak_hour, cluster_id, distance in rows:
        assert (num_trips, peak_hour) == (
            hourly_counts[zone].sum(),
            hourly_counts[zone].argmax(),
        )
        assert distance == pytest.approx(
            math.dist(profiles[zone], centroids[cluster_id]), abs=1e-9
        )
        assert (
            distance
            <= min(math.dist(profiles[zone], c) for c in centroids.values()) + 1e-9
        )


def test_identical_profiles_produce_fewer_clusters(spark):
    hour_by_zone = {1: "08", 2: "08", 3: "23"}
    rows = [
        trip(f"2023-01-10 {hour}:00", route=(zone, 1))
        for zone, hour in hour_by_zone.items()
    ] * 20

    clusters_df = zone_kinds.cluster_zones(
        zone_kinds.build_hourly_profiles(make_trips_df(spark, rows))
    )

    assert_same_rows(
        clusters_df, [(1, 20, 8, 1, 0.0), (2, 20, 8, 1, 0.0), (3, 20, 23, 3, 0.0)]
    )


@pytest.mark.parametrize("start", ["2023-01-01", "2023-02-15"])
def test_forecasts_beat_baseline_with_partial_history(spark, sample_dir, start):
    trips_df = read_snapshot(spark, sample_dir, "trips").filter(
        f"pickup_datetime >= '{start}'"
    )
    counts = Counter(
        (row.pulocationid, row.pickup_datetime.date()) for row in trips_df.collect()
    )

    rows = forecast.forecast_demand(
        trips_df, date(2022, 10, 1), date(2023, 2, 28), 28
    ).collect()

    def predict_baseline(row):
        return counts[
            row.pulocationid, date(2023, 2, 22) + timedelta((row.day.day - 1) % 7)
        ]

    squared_error = sum((row.forecast_trips - row.actual_trips) ** 2 for row in rows)
    assert squared_error <= sum(
        (predict_baseline(row) - row.actual_trips) ** 2 for row in rows
    )


def test_duration_model_handles_high_cardinality_zones(spark):
    rows = [
        trip(route=(zone, zone), minutes=5 + 40 * (zone % 2)) for zone in range(400)
    ]
    train_df = duration.prepare_duration_data(make_trips_df(spark, rows))

    predictions_df = duration.predict_durations(
        duration.fit_duration_model(train_df), train_df
    )

    assert (
        predictions_df.select("actual_seconds", F.round("predicted_seconds"))
        .distinct()
        .count()
        == 2
    )
