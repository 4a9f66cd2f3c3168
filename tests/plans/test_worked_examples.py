"""Tests for reports and audits on a small city dataset with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cabstand import schemas
from cabstand.cli.reports import SNAPSHOT_JOBS
from cabstand.plans.quality.raw import quarantine_rejected_rows, with_rejection_reason
from cabstand.plans.rollups.exact import compute_long_trip_shares
from cabstand.session import create_metadata_df
from cabstand.sources.eras import ERA_2009, ERA_2010, ERA_ZONED
from cabstand.sources.snapshots import read_raw
from tests import building
from tests.building import (
    NAN,
    at,
    make_coordinate_record,
    make_square_ring,
    trip,
    write_parquet,
    make_zoned_record,
)
from tests.comparing import assert_same_rows

_JAN, _MAR = date(2023, 1, 1), date(2023, 3, 1)
_A = "a_2009-05.parquet"
_B = "b_2010-07.parquet"
_C = "c_2023-01.parquet"

_TRIPS = [
    trip("2023-01-10 08:00"),
    trip("2023-01-10 08:00"),
    trip(
        "2023-01-10 08:30",
        miles=NAN,
        fare=NAN,
        riders=None,
        route=(2, 1),
        inserted="2023-01-11",
    ),
    trip(
        "2023-01-17",
        miles=0,
        fare=-4,
        riders=0,
        route=(2, 2),
        minutes=0,
        inserted="2023-01-19",
    ),
    trip(
        "2023-01-16T23",
        miles=10,
        fare=None,
        route=(None, 4),
        minutes=6,
        inserted="2023-01-19",
    ),
    trip(
        "2023-03-01 09:00",
        miles=10,
        fare=30,
        route=(9, 9),
        minutes=5,
        inserted="2023-02-28",
    ),
]

# Field overrides applied to a valid zoned record, keyed by expected rejection reason.
_ZONED_VALIDATION_CASES = {
    None: {"tpep_pickup_datetime": at("2023-03-31"), "trip_distance": None},
    "no_zone": {"PULocationID": None, "DOLocationID": 264},
    "unknown_zone": {"DOLocationID": 264, "tpep_pickup_datetime": None},
    "no_pickup": {"tpep_pickup_datetime": None},
    "pickup_out_of_range": {"tpep_pickup_datetime": at("2023-03-31 00:00:00.000001")},
    "no_passenger_count": {"passenger_count": NAN, "tpep_dropoff_datetime": None},
    "no_dropoff": {"tpep_dropoff_datetime": None, "PULocationID": 3},
    "zone_not_listed": {"PULocationID": 263},
}

_EXPECTED = {
    "borough_monthly_summary": [
        ("borough", _JAN, "Centre", 4, 2, 16.0, 16 / 3),
        ("borough", _JAN, None, 1, 1, None, None),
        ("borough", _MAR, None, 1, 1, 30.0, 30.0),
        ("month", _JAN, None, 5, 3, 16.0, 16 / 3),
        ("month", _MAR, None, 1, 1, 30.0, 30.0),
        ("total", None, None, 6, 4, 46.0, 11.5),
    ],
    "busiest_zones_by_month": [
        (_JAN, 1, 1, "Market", 2, 0.5),
        (_JAN, 2, 2, "Harbour", 2, 0.5),
        (_MAR, 1, 9, None, 1, 1.0),
    ],
    "implausible_trip_counts": [
        (_JAN, 5, 1, 1, 1, 1, 0, 1, 16 / 3, 10.0),
        (_MAR, 1, 0, 0, 0, 0, 1, 1, 30.0, None),
    ],
    "arrival_lag_profile": [
        (date(2023, 1, 10), 2, 0, 1, 0, 0),
        (date(2023, 1, 11), 1, 0, 1, 1, 1),
        (date(2023, 1, 19), 2, 2, 2, 3, 3),
        (date(2023, 2, 28), 1, 0, 1, -1, -1),
    ],
    "zone_key_audit": [
        (2, "several_shapes", 2, 4),
        (4, "no_shape", 0, 1),
        (9, "not_in_lookup", 1, 1),
    ],
    "export_missed_dates": [(date(2023, 1, 10), 2, 1), (date(2023, 1, 19), 2, 2)],
    "chunk_inventory": [
        (1, "s.c1", at("2023-01-10"), False, 4, 1, at("2023-01-19"), True),
        (2, "s.c2", at("2023-01-17"), True, 1, 0, at("2023-01-19"), False),
        (3, "s.c3", at("2023-03-23"), False, 0, 0, None, True),
        (4, "s.c4", at("2023-03-23 00:00:01"), False, 0, 0, None, False),
    ],
    "zone_flow_matrix": [
        (1, 2, 2, 1, 1.0, 10.0, 600),
        (2, 1, 1, 2, 0.5, None, 600),
        (2, 2, 1, 1, 0.5, -4.0, None),
        (9, 9, 1, 1, 1.0, 30.0, 300),
    ],
    "zone_hourly_profile": [
        (1, 2, 8, 1.0, 1, 1, 10.0, 10.0, 10.0, 2, 1.0),
        (2, 2, 8, None, None, None, None, None, None, 1, 0.5),
        (2, 2, 0, 0.0, 0, 0, -4.0, -4.0, -4.0, 1, 0.5),
        (None, 1, 23, 1.0, 1, 1, None, None, None, 1, 1.0),
        (9, 3, 9, 1.0, 1, 1, 30.0, 30.0, 30.0, 1, 1.0),
    ],
    "contiguous_service_areas": [
        (1, "Yellow Zone", 1, 2, 4),
        (2, "Yellow Zone", 1, 2, 4),
        (3, "Outer Zone", 3, 1, 0),
    ],
    "coordinate_era_losses": [(_A, 4, 1, 1, 1, 0, 1, 2), (_B, 1, 0, 0, 0, 1, 0, 0)],
    "overlapping_zone_matches": [(2, 4, 2, 2, 1, 2)],
    "yearly_trend_across_eras": [
        (2009, 1, 10.0, 1.5),
        (2010, 1, None, 1.5),
        (2023, 2, 2.5, 1.5),
    ],
    "foreign_key_audit": [
        ("dropoff", 264, 2, 1, at("2023-01-10 08:00"), at("2023-01-10 08:00"), False),
        ("pickup", 263, 1, 1, at("2023-01-10 08:00"), at("2023-01-10 08:00"), True),
    ],
    "misfiled_trips_by_month": [
        (_A, date(2009, 5, 1), 0, 3, 0.75),
        (_A, None, None, 1, 0.25),
        (_B, date(2010, 5, 1), 2, 1, 1.0),
        (_C, _JAN, 0, 4, 0.5),
        (_C, _MAR, -2, 2, 0.25),
        (_C, None, None, 2, 0.25),
    ],
    "pickup_hotspots": [(-73980, 40730, 1, 3, -73.98, 40.73)],
}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("city")
    chunk_starts = [
        "2023-01-10",
        "2023-01-17",
        "2023-03-23",
        "2023-03-23 00:00:01",
        "2023-01-10",
    ]
    tables = {
        ("trips", schemas.STORED_TRIP): _TRIPS,
        ("zone_lookup", schemas.LOCATION): [
            *building.LOOKUP_ROWS,
            (4, None, "Fen", "Outer Zone"),
        ],
        ("zone_shapes", schemas.ZONE_SHAPE): [
            *building.CITY_SHAPES,
            (4, *building.CITY_SHAPES[1][1:]),
            (
                5,
                9,
                f"POLYGON ({make_square_ring(0, 0, 10)}, {make_square_ring(2, 2, 3)})",
            ),
        ],
        ("export_runs", schemas.EXPORT_REQUEST): [
            (run_id, at("2023-01-12"), requested_date)
            for run_id, requested_date in enumerate([None, " 2023-02-28 ", "2023-1-19"])
        ],
        ("trip_chunks", schemas.CHUNK): [
            (
                n,
                "other" if n == 5 else "trip",
                "s",
                f"c{n}",
                start,
                start + timedelta(7),
                n == 2,
            )
            for n, start in enumerate(map(at, chunk_starts), 1)
        ],
    }
    for (name, schema), rows in tables.items():
        create_metadata_df(spark, rows, schema).coalesce(1).write.parquet(
            str(base_dir / f"{name}.parquet")
        )
    raw_records = {
        (ERA_2009, _A): [
            *(
                make_coordinate_record(ERA_2009, *route)
                for route in [(1, 2), (3, 1), (1, None)]
            ),
            make_coordinate_record(ERA_2009, 1, 1)
            | {"Trip_Pickup_Datetime": "2009-02-30 08:00:00"},
        ],
        (ERA_2010, _B): [
            make_coordinate_record(ERA_2010, 2, 2, NAN) | {"Passenger_Count": 2**31}
        ],
        (ERA_ZONED, _C): [
            make_zoned_record(fare=float(i), **overrides)
            for i, overrides in enumerate(_ZONED_VALIDATION_CASES.values())
        ],
    }
    for (era, source), records in raw_records.items():
        records_with_source = [record | {"source_file": source} for record in records]
        write_parquet(base_dir / f"raw_trips_{era.name}.parquet", records_with_source)
    return str(base_dir)


@pytest.mark.parametrize("name", _EXPECTED)
def test_job_returns_expected_rows(spark, city, name):
    assert_same_rows(SNAPSHOT_JOBS[name](spark, city), _EXPECTED[name])


def test_daily_series_zero_fills_days_only_in_loaded_months(spark, city):
    series = {
        row[:2]: row[2:]
        for row in SNAPSHOT_JOBS["zone_daily_series"](spark, city).collect()
    }

    assert len(series) == 3 * 62
    assert [series[1, date(2023, 1, day)] for day in (10, 17)] == [
        (2, 2 / 7, 2),
        (0, 0, -2),
    ]
    march_metrics = [series[9, date(2023, 3, day)] for day in (1, 2, 8)]
    assert march_metrics == [(1, 1, None), (0, 0.5, None), (0, 0, -1)]


def test_raw_rows_are_accepted_or_quarantined_with_first_rejection_reason(
    spark, city, warehouse, zone_ids
):
    raw_df = read_raw(spark, city, ERA_ZONED)

    accepted, quarantine = quarantine_rejected_rows(
        with_rejection_reason(raw_df, zone_ids), warehouse
    )

    expected_reasons = [
        (float(i), reason) for i, reason in enumerate(_ZONED_VALIDATION_CASES) if reason
    ]
    assert_same_rows(
        quarantine.read().select("fare_amount", "reason"), expected_reasons
    )
    assert_same_rows(accepted.read().union(quarantine.read().drop("reason")), raw_df)


def test_required_field_audit_counts_null_and_unusable_values_separately(spark, city):
    audit_rows = SNAPSHOT_JOBS["required_field_audit"](spark, city).collect()

    assert len(audit_rows) == 15
    assert_same_rows(
        [row for row in audit_rows if row.num_null or row.num_unusable],
        [
            (_A, "pickup_datetime", True, 4, 0, 1),
            (_B, "fare_amount", False, 1, 0, 1),
            (_B, "passenger_count", True, 1, 0, 1),
            (_C, "trip_distance", False, 8, 1, 0),
            (_C, "passenger_count", True, 8, 0, 1),
            (_C, "pickup_datetime", True, 8, 2, 0),
            (_C, "dropoff_datetime", True, 8, 2, 0),
        ],
    )


def test_assign_trip_zones_returns_min_zone_id_and_shape_match_count(spark, city):
    zones_df = SNAPSHOT_JOBS["assign_trip_zones"](spark, city)

    assert_same_rows(
        zones_df.select(zones_df.columns[-4:]),
        [(1, 2, 1, 2), (3, 1, 1, 1), (1, None, 1, 0), (1, 1, 1, 1), (2, 2, 2, 2)],
    )


def test_polygon_hole_reduces_area_and_increases_perimeter(spark, city):
    measures_df = SNAPSHOT_JOBS["zone_shape_measures"](spark, city).filter(
        "objectid = 5"
    )

    assert_same_rows(measures_df, [(5, 9, 1, 1, 8, 0.0, 0.0, 10.0, 10.0, 91.0, 52.0)])


def test_long_trip_threshold_is_exclusive(spark):
    rows = [trip(miles=2.0)] * 18 + [
        trip(miles=3.0),
        trip(miles=4.0, fare=NAN, route=(None, 1)),
    ]
    trips_df = building.make_trips_df(spark, [*rows, trip(miles=NAN, route=(3, 1))])

    assert_same_rows(
        compute_long_trip_shares(trips_df, building.make_lookup_df(spark)),
        [
            (1, "Centre", "Market", 19, 1, 1 / 19, 10.0),
            (None, None, None, 1, 1, 1.0, 0.0),
        ],
    )
