"""Test helpers for building trips, zones and files, and for injecting job failures."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow
import pyarrow.parquet
import pytest

from cabstand import schemas
from cabstand.session import create_metadata_df
from cabstand.sources.zone_files import shapes_from_wkt

NAN = float("nan")

LOOKUP_ROWS = [
    (1, "Centre", "Market", "Yellow Zone"),
    (2, "Centre", "Harbour", "Yellow Zone"),
    (3, "Hills", "Orchards", "Outer Zone"),
]

# (longitude, latitude) of a point well inside each CITY_SHAPES zone; None is outside all zones.
POINT_BY_ZONE = {
    1: (-73.98, 40.73),
    2: (-73.945, 40.73),
    3: (-73.91, 40.73),
    None: (-73.98, 40.6),
}


def at(text):
    """Parse an ISO string as a wall-clock datetime, passing ``None`` through."""
    return None if text is None else datetime.fromisoformat(text)


def trip(
    pickup="2023-01-10 08:00",
    *,
    miles=1.0,
    fare=10.0,
    riders=1,
    route=(1, 2),
    **time_overrides,
):
    """Build a stored trip row. Duration ``minutes`` defaults to 10, ``inserted`` to ``pickup``."""
    pickup_time = at(pickup)
    dropoff_time = pickup_time + timedelta(minutes=time_overrides.get("minutes", 10))
    return (
        miles,
        fare,
        riders,
        *route,
        pickup_time,
        dropoff_time,
        at(time_overrides.get("inserted", pickup)),
    )


def make_trips_df(spark, rows):
    """Create a DataFrame of stored trips."""
    return create_metadata_df(spark, rows, schemas.STORED_TRIP)


def make_lookup_df(spark, rows=LOOKUP_ROWS):
    """Create a zone lookup DataFrame."""
    return create_metadata_df(spark, rows, schemas.LOCATION)


def ring(*vertices):
    """Return the WKT for a closed ring."""
    return "(" + ", ".join(f"{x} {y}" for x, y in (*vertices, vertices[0])) + ")"


def make_square_ring(x, y, size):
    """Return the WKT ring for a square with its lower-left corner at (x, y)."""
    return ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


# Three adjacent squares, in EPSG:2263 feet.
CITY_SHAPES = [
    (
        zone,
        zone,
        f"POLYGON ({make_square_ring(974_250 + 10_000 * zone, 200_000, 10_000)})",
    )
    for zone in (1, 2, 3)
]


def make_shapes_df(spark, rows=CITY_SHAPES):
    """Create a shapes DataFrame from (objectid, locationid, wkt) rows."""
    return shapes_from_wkt(create_metadata_df(spark, rows, schemas.ZONE_SHAPE))


def append(table, rows):
    """Append stored trip rows in a single transaction."""
    with table.warehouse.change() as txn:
        table.append(txn, make_trips_df(table.spark, rows))


def list_data_files(table, partitions=None):
    """Return a table's data file paths. Rewritten files always get new paths."""
    return {entry.path.uri for entry in table.data_files(partitions)}


def write_parquet(path, records, schema=None):
    """Write dictionaries as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(records, schema), path)


def write_lines(path, *lines):
    """Write a text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def staged_line(fare=10.0, pickup="2023-01-10 08:00:00"):
    """Build a valid CSV line for a staged file."""
    return f"1.5,{fare},1,1,2,{pickup},{pickup}"


def make_zoned_record(pickup="2023-01-10 08:00", fare=10.0, **overrides):
    """Build a raw trip record in the schema used from 2011 onward."""
    return {
        "tpep_pickup_datetime": at(pickup),
        "tpep_dropoff_datetime": at(pickup) + timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 1.5,
        "PULocationID": 1,
        "DOLocationID": 2,
        "fare_amount": fare,
    } | overrides


def make_coordinate_record(era, pickup_zone, dropoff_zone, fare=10.0):
    """Build a raw 2009 or 2010 record for a trip between two points in ``POINT_BY_ZONE``."""
    record = {
        "pickup_datetime": f"{era.name}-05-01 08:00:00",
        "dropoff_datetime": f"{era.name}-05-01 08:10:00",
        "passenger_count": 1,
        "trip_distance": 1.5,
        "fare_amount": fare,
    }
    record["pickup_longitude"], record["pickup_latitude"] = POINT_BY_ZONE[pickup_zone]
    record["dropoff_longitude"], record["dropoff_latitude"] = POINT_BY_ZONE[
        dropoff_zone
    ]
    return {era.published_name(name).title(): value for name, value in record.items()}


@contextmanager
def stopped_at(owner, method, call=1):
    """Patch ``method`` to fail from invocation ``call`` onward and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) >= call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_or_delegate):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
