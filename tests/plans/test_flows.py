"""Tests for how trips are filtered and aggregated into the zone graph."""

from __future__ import annotations

from cabstand.plans.reports.flows import rank_zones, travel_times
from tests.building import trip, make_trips_df
from tests.comparing import assert_same_rows


def test_zone_ranking_excludes_trips_with_null_zones(spark):
    rows = [trip(route=(1, 2))] * 3 + [trip(route=(None, 1)), trip(route=(3, None))]

    # Zone 2 is a dangling node, so zone 1's PageRank is (0.15 + 0.85 * (1 - score)) / 2.
    score = 1 / 2.85
    assert_same_rows(
        rank_zones(make_trips_df(spark, rows)), [(1, 3, 0, score), (2, 0, 3, 1 - score)]
    )


def test_travel_times_sum_median_durations_of_routes_with_enough_trips(spark):
    minutes_by_route = {
        (1, 2): [1, 2, 3, 4],
        (2, 3): [5, 5, 5],
        (1, 3): [30, 30, 30],
        (3, 4): [1, 1, 0, -1, 0.01],
        (3, 3): [1, 1, 1],
        (None, 1): [1, 1, 1],
    }
    rows = [
        trip(route=route, minutes=m)
        for route, values in minutes_by_route.items()
        for m in values
    ]

    assert_same_rows(
        travel_times(make_trips_df(spark, rows)),
        [(1, 2, 120, 1, 120), (2, 3, 300, 1, 300), (1, 3, 420, 2, 1800)],
    )
