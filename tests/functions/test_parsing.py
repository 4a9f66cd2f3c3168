"""Tests for parsing numbers, timestamps and file names. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cabstand.functions import numbers, times
from cabstand.functions.filenames import file_month
from cabstand.functions.trips import duration_seconds, exact_duration_seconds, trip_key
from cabstand.session import create_metadata_df
from tests.building import NAN, at, trip, make_trips_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper asserting that an expression on ``given`` maps each case key to its value."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(expression, input_type, cases):
        rows = (
            create_metadata_df(spark, zip(cases), f"given {input_type}")
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return assert_outputs


def test_parse_double_accepts_only_finite_decimals(check):
    valid = {"2.5": 2.5, "-3.": -3.0, "+.5": 0.5, "1E2": 100.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e400",
        "1d",
        "0x1p3",
        "1 2",
        "1\n",
        "٣",
    ]
    check(
        numbers.parse_double(F.col("given")), "string", valid | dict.fromkeys(invalid)
    )


def test_parse_bigint_truncates_toward_zero_and_keeps_integer_precision(check):
    valid = {
        "2.7": 2,
        "-2.7": -2,
        "1e3": 1000,
        "+7": 7,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [None, "", "two", "NaN", "1e19", "9223372036854775808", "1f", "\t1", "-"]
    check(
        numbers.parse_bigint(F.col("given")), "string", valid | dict.fromkeys(invalid)
    )


def test_truncate_to_int_returns_null_when_out_of_range(check):
    valid = {2.7: 2, -0.9: 0, 2147483647.9: 2**31 - 1, -2147483648.9: -(2**31)}
    invalid = [None, NAN, float("inf"), 2147483648.0, -2147483649.0]
    check(
        numbers.truncate_to_int(F.col("given")),
        "double",
        valid | dict.fromkeys(invalid),
    )


def test_parse_time_requires_exact_format_and_valid_timestamp(check):
    valid = {text: at(text) for text in ("2020-02-29 23:59:59", "2023-03-12 02:30:00")}
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "2023-1-1 0:00:00",
        "2023-01-01T00:00:00",
        "2023-01-01 00:00:00.5",
        "2023-01-01 00:00:00\n",
        "2023-01-01",
        "0000-01-01 00:00:00",
    ]
    check(times.parse_time(F.col("given")), "string", valid | dict.fromkeys(invalid))


def test_truncates_fractional_seconds_without_shifting_timestamp(check):
    cases = {
        at("2023-03-12 02:30:00.999999"): "2023-03-12 02:30:00",
        at("1969-12-31 23:59:59.5"): "1969-12-31 23:59:59",
        at("2023-01-01"): "2023-01-01 00:00:00",
        None: None,
    }
    check(times.format_time("given"), "timestamp_ntz", cases)
    check(
        times.truncate_to_seconds("given"),
        "timestamp_ntz",
        {k: at(v) for k, v in cases.items()},
    )


def test_is_on_dates_uses_midnight_boundaries(check):
    cases = {
        at("2023-01-01"): True,
        at("2023-01-02"): False,
        at("2023-01-03 23:59:59.999999"): True,
        at("2023-01-04"): False,
    }
    check(
        times.is_on_dates("given", [date(2023, 1, 3), date(2023, 1, 1)]),
        "timestamp_ntz",
        cases,
    )
    check(times.is_on_dates("given", []), "timestamp_ntz", dict.fromkeys(cases, False))


def test_parses_month_from_file_name(check):
    cases = {
        "raw/Pre2011/yellow_tripdata_2009-04.parquet": date(2009, 4, 1),
        "raw/2015-07.parquet": date(2015, 7, 1),
        "raw/a_2009-13.parquet": None,
        "raw/a_2009-04 (1).parquet": None,
        "raw/a_2009-04/b.parquet": None,
    }
    check(file_month(F.col("given")), "string", cases)


def test_durations_ignore_dst_transition(spark):
    trips_df = make_trips_df(spark, [trip("2023-03-12 01:30", minutes=120.0125)])

    assert trips_df.select(duration_seconds(), exact_duration_seconds()).first() == (
        7200,
        7200.75,
    )


def test_trip_keys_match_only_for_duplicate_trips(spark):
    duplicates = [trip(), trip(inserted="2023-04-01")]
    distinct = [
        trip(route=(None, 1)),
        trip(route=(1, None)),
        trip(fare=None),
        trip(fare=NAN),
    ]

    keys = [
        row[0]
        for row in make_trips_df(spark, duplicates + distinct)
        .select(trip_key())
        .collect()
    ]

    assert keys[0] == keys[1]
    assert len(set(keys)) == 1 + len(distinct)
