"""Generate a small edge-case dataset. All rows, including the corrupted ones, are synthetic.

Each column is sampled from a short list of typical and edge-case values, so ties, duplicate keys
and combinations of invalid values are frequent. A third of each large table duplicates one row.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy

from cabstand.schemas import TRIP_COLUMNS
from cabstand.sources.eras import COORDINATE_ERAS, ERA_ZONED
from tests.building import NAN, at, ring, make_square_ring, write_parquet

_NUM_ROWS = 400

_DISTANCES = [
    None,
    NAN,
    0.0,
    -1.5,
    1e6,
    0.4,
    1.0,
    1.0,
    1.25,
    2.5,
    3.0,
    7.75,
    12.5,
    18.0,
    25.0,
]
_FARES = [None, NAN, 0.0, -4.5, 1e5, 5.5, 8.0, 8.0, 12.5, 52.0]
_PASSENGER_COUNTS = [None, *map(numpy.int32, (0, -1, 1, 1, 2, 6))]
_ZONE_IDS = [None, -1, 6, 9, 264, *[1, 2, 3] * 4, 4, 5]
_PICKUP_TIMES = [
    "2009-01-01 00:00:00",
    "2020-02-29 23:59:59.999999",
    "2022-12-23 17:59:59",
    "2022-12-23 18:00:00",
    "2022-12-31 23:59:59",
    "2023-01-09 00:00:00",
    "2023-01-09 00:00:00.000001",
    "2023-03-12 02:30:00",
    "2023-03-31 00:00:00",
]
_DURATIONS_SECONDS = [-60, 0, 0.5, 30, 299.9, 600, 600, 3600, 90_000]
_INSERTION_TIMES = [
    "2022-12-24 03:00",
    "2023-01-10 00:00",
    "2023-03-14 23:59:59",
    "2023-03-15 00:00",
]
_INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "2009-02-30 10:00:00",
    "2009-5-1 8:00:00",
    "2071-01-01 00:00:00",
]
_INVALID_COORDINATES = [
    (0.0, 0.0),
    (None, 40.73),
    (-73.98, NAN),
    (40.73, -73.98),
    (1e300, -1e300),
]

# South-west corner of the test city in EPSG:2263 feet, near longitude -74 and latitude 40.716.
_X, _Y = 984_250, 200_000


def _to_records(column_names, rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _with_duplicates(rows, duplicate_row):
    return rows + [duplicate_row] * (len(rows) // 2)


def _generate_trip(rng):
    pickup = at(rng.choice(_PICKUP_TIMES))
    dropoff = pickup + timedelta(seconds=rng.choice(_DURATIONS_SECONDS))
    numeric_values = map(
        rng.choice, (_DISTANCES, _FARES, _PASSENGER_COUNTS, _ZONE_IDS, _ZONE_IDS)
    )
    return dict(zip(TRIP_COLUMNS, (*numeric_values, pickup, dropoff)))


def _generate_stored_and_exported_trips(rng):
    trips = [_generate_trip(rng) for _ in range(_NUM_ROWS)]
    stored_trips = _with_duplicates(trips + trips[:60], trips[0])
    modified_trips = [row | {"fare_amount": 999.0} for row in trips[100:110]]
    exported_trips = _with_duplicates(
        trips[30:100] + trips[30:40] + modified_trips, trips[31]
    )
    return {
        "trips": [
            row | {"inserted_at": at(rng.choice(_INSERTION_TIMES))}
            for row in stored_trips
        ],
        "exported_trips": [
            {"record_id": -i, **row, "export_date": date(2023, 1, 10)}
            for i, row in enumerate(exported_trips)
        ],
    }


def _generate_raw_record(rng, era, source_file, values):
    values |= {
        "trip_distance": rng.choice(_DISTANCES),
        "fare_amount": rng.choice(_FARES),
    }
    source_fields = {era.published_name(name): value for name, value in values.items()}
    extra_fields = {
        "vendor_code": "A",
        "payment_type": "cash",
        "tip_amount": rng.choice(_FARES),
    }
    return {"source_file": source_file} | source_fields | extra_fields


def _generate_coordinate_record(rng, era):
    timestamps = [
        f"{era.name}-{suffix}"
        for suffix in ("01-01 00:00:00", "03-08 02:30:00", "12-31 23:59:59")
    ]
    values = {"passenger_count": rng.choice([None, 2**31, 0, 1, 1, 2])}
    for endpoint in ("pickup", "dropoff"):
        point = rng.uniform(-74.003, -73.955), rng.uniform(40.713, 40.74)
        values[f"{endpoint}_datetime"] = rng.choice(
            timestamps * 8 + _INVALID_TIMESTAMP_STRINGS
        )
        values[f"{endpoint}_longitude"], values[f"{endpoint}_latitude"] = rng.choice(
            [point] * 40 + _INVALID_COORDINATES
        )
    file_stem = rng.choice(
        [f"yellow_tripdata_{era.name}-03", f"odd name+%_{era.name}-13"]
    )
    return _generate_raw_record(rng, era, f"raw/Pre2011/{file_stem}.parquet", values)


def _generate_zoned_record(rng):
    values = {
        "pickup_datetime": at(
            rng.choice([*_PICKUP_TIMES, None, "2023-03-31 00:00:00.5"])
        ),
        "dropoff_datetime": at(rng.choice([*_PICKUP_TIMES, None])),
        "passenger_count": rng.choice([None, NAN, 1e12, -0.9, 2.7, 1.0, 1.0, 1.0, 2.0]),
        "pulocationid": rng.choice(_ZONE_IDS),
        "dolocationid": rng.choice(_ZONE_IDS),
    }
    file_stem = rng.choice(
        ["yellow_tripdata_2022-12", "yellow_tripdata_2023-01", "größe=[1]"]
    )
    return _generate_raw_record(
        rng, ERA_ZONED, f"raw/Post2011/{file_stem}.parquet", values
    )


def _generate_staged_lines(rng):
    amounts = ["", "NaN", "1e400", "0x10", "1d", " 2.5 ", "1e1", ".5", "-3.", "8.0"]
    passenger_counts = ["", "two", "2147483648", "2.7", "-0.5", "+1", *["1", "2"] * 4]
    zone_ids = ["", "9", "1e30", "2.9", *["1", "2", "3"] * 2]
    timestamps = [
        "",
        "2023-02-29 00:00:00",
        *["2023-03-12 02:30:00", " 2022-12-23 18:00:00 "] * 6,
    ]
    field_choices = (
        amounts,
        amounts,
        passenger_counts,
        zone_ids,
        zone_ids,
        timestamps,
        timestamps,
    )
    lines = [",".join(map(rng.choice, field_choices)) for _ in range(_NUM_ROWS)]
    valid_line = "1.0,8.0,1,1,2,2022-12-23 18:00:00,2022-12-23 18:10:00"
    lines += [
        "",
        ",,,,,,",
        valid_line[:20],
        valid_line + valid_line,
        f'"a,b",{valid_line}',
    ]
    files = [
        "stage/yellow_tripdata_2022-12/a.csv",
        "stage/other/b c.csv",
        "stage/other/_c.csv",
    ]
    numbered_lines = enumerate(_with_duplicates(lines, valid_line), start=1)
    rows = [(rng.choice(files), *line) for line in numbered_lines] + [
        ("stage/other/blank.csv", 1, "")
    ]
    return _to_records("stage_file line_no line_text", rows)


def _make_zone_tables():
    lookup = [
        (1, "Centre", 'Market, "Old"', "Yellow Zone"),
        (2, "Centre", " Hafenstraße ", "Yellow Zone"),
        (3, None, "NULL", "Yellow Zone"),
        (4, "NA", "", "yellow zone"),
        (5, "Hills", "é" * 51, None),
        (6, "Hills", "é" * 50, "Outer Zone"),
        (264, "N/A", None, "N/A"),
    ]
    triangle = ring((_X + 8000, _Y), (_X + 12000, _Y + 500), (_X + 9000, _Y + 7000))
    shapes = [
        (
            1,
            1,
            f"POLYGON ({make_square_ring(_X, _Y, 4000)}, {make_square_ring(_X + 1000, _Y + 1000, 1500)})",
        ),
        (2, 2, f"POLYGON ({make_square_ring(_X + 4000, _Y, 4000)})"),
        (
            3,
            3,
            f"MULTIPOLYGON (({make_square_ring(_X, _Y + 4500, 3500)}), ({triangle}))",
        ),
        (4, 2, f"POLYGON ({make_square_ring(_X + 3000, _Y + 2000, 4000)})"),
        (5, 4, f"POLYGON ({make_square_ring(_X + 5000, _Y + 5000, 3000)})"),
        (6, None, f"POLYGON ({make_square_ring(_X + 6000, _Y + 1000, 3000)})"),
        (7, 9, f"POLYGON ({make_square_ring(_X + 10500, _Y + 5500, 1500)})"),
    ]
    return {
        "zone_lookup": _to_records("locationid borough zone_name service_zone", lookup),
        "zone_shapes": _to_records("objectid locationid wkt", shapes),
    }


def _make_file_listing():
    def make_footer_fields(era, **type_overrides):
        fields = [
            (name.upper(), type_overrides.get(name, data_type))
            for name, data_type in era.fields.values()
        ]
        return _to_records(
            "field_name field_type", [field for field in fields if field[1]]
        )

    files = [
        (
            "raw/Pre2011/yellow_tripdata_2009-03.parquet",
            make_footer_fields(COORDINATE_ERAS[0], end_lat=None),
        ),
        (
            "raw/Pre2011/yellow_tripdata_2010-03.parquet",
            make_footer_fields(COORDINATE_ERAS[1]),
        ),
        ("raw/Pre2011/yellow_tripdata_2011-01.parquet", make_footer_fields(ERA_ZONED)),
        (
            "raw/Post2011/yellow_tripdata_2022-12.parquet",
            make_footer_fields(ERA_ZONED, fare_amount="float"),
        ),
        ("raw/Post2011/old/yellow_tripdata_2022-12.parquet", []),
        ("raw/Post2011/yellow_tripdata_2023-02.parquet", None),
        ("raw/Post2011/yellow_tripdata_2023-03.PARQUET", None),
        ("raw/2015-07.parquet", None),
        ("stage/yellow_tripdata_2022-12/_SUCCESS", None),
    ]
    rows = [(path, len(path), at("2023-04-01"), fields) for path, fields in files]
    return _to_records("file_path size_bytes modified_at footer_fields", rows)


def _make_chunks():
    range_starts = [
        "2009-01-01",
        "2020-02-23",
        "2022-12-23 18:00",
        "2023-01-02",
        "2023-03-23",
    ]
    rows = [
        (
            chunk_id,
            table,
            "slices",
            f"c{chunk_id}",
            at(start),
            at(start) + timedelta(7),
            chunk_id == 1,
        )
        for chunk_id, (table, start) in enumerate(
            (t, s) for t in ("trip", "Trip") for s in range_starts
        )
    ]
    column_names = "chunk_id parent_table chunk_schema chunk_name range_start range_end is_compressed"
    return _to_records(column_names, rows)


def _make_export_requests():
    nightly_runs = [
        (1, at("2022-12-25 00:00"), None),
        (2, at("2023-01-11 23:59"), None),
    ]
    date_params = [
        " 2023-03-14 ",
        *["2023-01-10"] * 2,
        "",
        "2023-3-15",
        "2023-02-30",
        "1999-01-01",
    ]
    backfill_runs = [
        (10 + i, at("2023-04-01"), date_param)
        for i, date_param in enumerate(date_params)
    ]
    return _to_records("run_id fired_at date_param", nightly_runs * 2 + backfill_runs)


def write_edge_case_tables(data_dir):
    """Write all edge-case tables to ``data_dir`` as Parquet."""
    rng = random.Random(7)
    zoned_records = [_generate_zoned_record(rng) for _ in range(_NUM_ROWS)]
    tables = _generate_stored_and_exported_trips(rng) | _make_zone_tables()
    tables |= {
        "raw_trips_zoned": _with_duplicates(zoned_records, zoned_records[0]),
        "staged_lines": _generate_staged_lines(rng),
        "store_listing": _make_file_listing(),
        "trip_chunks": _make_chunks(),
        "export_runs": _make_export_requests(),
    }
    for era in COORDINATE_ERAS:
        rows = [_generate_coordinate_record(rng, era) for _ in range(_NUM_ROWS)]
        tables[f"raw_trips_{era.name}"] = _with_duplicates(rows, rows[0])
    for name, records in tables.items():
        write_parquet(data_dir / f"{name}.parquet", records)
