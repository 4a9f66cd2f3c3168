"""DuckDB reference queries for the store jobs."""

from cabstand.plans.sql import (
    DAY,
    FARE,
    LOCATIONS,
    STATISTICS,
    TRIP,
    known_zones_predicate,
)

SETUP_TRIP_STORE = f"""
WITH locations AS {LOCATIONS}, stored AS (
    SELECT {DAY} AS day, pulocationid FROM trips WHERE {known_zones_predicate("locations")}
)
SELECT 'location' AS table_name, count(*) AS num_rows,
    (SELECT count(*) FROM zone_lookup) - count(*) AS rejected_rows,
    NULL::DATE AS first_day, NULL::DATE AS last_day
FROM locations
UNION ALL
SELECT 'trip', count(*), (SELECT count(*) FROM trips) - count(*), min(day), max(day) FROM stored
UNION ALL
SELECT 'pickup_location_daily_summary', count(*), 0, min(day), max(day)
FROM (SELECT DISTINCT * FROM stored)
UNION ALL
SELECT 'trip_distance_daily', count(DISTINCT day), 0, min(day), max(day) FROM stored
"""

_PUBLISHED_COLUMNS = {
    "location": "locationid bigint, borough string, zone_name string, service_zone string",
    "trip": "trip_distance double, fare_amount double, passenger_count int, pulocationid bigint, "
    "dolocationid bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "inserted_at timestamp_ntz",
    "pickup_location_daily_summary": "pulocationid bigint, day date, avg_passenger_count double, "
    "min_passenger_count int, max_passenger_count int, avg_fare_amount double, "
    "min_fare_amount double, max_fare_amount double, num_trips bigint",
}


def _column_profile_sql(table: str, position: int, column: str, data_type: str) -> str:
    numeric_expr = column if data_type in ("int", "bigint", "double") else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
    '{data_type}' AS data_type, count(*) AS num_rows,
    count(*) FILTER (given IS NULL OR isnan(x)) AS num_missing,
    min(x) FILTER (NOT isnan(x)) AS min_value, max(x) FILTER (NOT isnan(x)) AS max_value,
    avg(x) FILTER (NOT isnan(x)) AS mean_value
FROM (SELECT {column} AS given, {numeric_expr}::DOUBLE AS x FROM {table})"""


PUBLISH_STORE_CATALOG = f"""
WITH location AS {LOCATIONS}, trip AS (FROM trips WHERE {known_zones_predicate("location")}),
pickup_location_daily_summary AS (
    SELECT pulocationid, {DAY} AS day, {STATISTICS} FROM trip GROUP BY 1, 2
)""" + " UNION ALL ".join(
    _column_profile_sql(table, position, *column_ddl.split())
    for table, schema_ddl in _PUBLISHED_COLUMNS.items()
    for position, column_ddl in enumerate(schema_ddl.split(", "), 1)
)

DEDUPE_TRIP_TABLE = f"""
SELECT {TRIP}, min(inserted_at) AS inserted_at, max(inserted_at) AS last_inserted_at,
    count(*) AS num_copies
FROM trips GROUP BY {TRIP}
"""

REFRESH_AFTER_DELETE = f"""
WITH deleted AS (
    SELECT pulocationid, {DAY} AS day, count(*) AS deleted_trips
    FROM trips WHERE {FARE} < 0 GROUP BY ALL
), remaining AS (
    SELECT pulocationid, {DAY} AS day, {STATISTICS}
    FROM trips WHERE ({FARE} < 0) IS NOT TRUE GROUP BY ALL
)
SELECT d.*, r.* EXCLUDE (pulocationid, day, num_trips), coalesce(num_trips, 0) AS num_trips
FROM deleted d
LEFT JOIN remaining r ON d.pulocationid IS NOT DISTINCT FROM r.pulocationid AND d.day = r.day
"""

_CHUNKED_TRIPS = """
FROM trip_chunks LEFT JOIN trips ON range_start <= pickup_datetime AND pickup_datetime < range_end
WHERE parent_table = 'trip'"""

CHUNK_INVENTORY = f"""
SELECT chunk_id, chunk_schema || '.' || chunk_name AS chunk, range_start, is_compressed,
    count(pickup_datetime) AS num_trips,
    count(*) FILTER (inserted_at > range_end + INTERVAL 24 HOURS) AS late_trips,
    max(inserted_at) AS last_insert,
    NOT is_compressed AND range_end + INTERVAL 24 HOURS <= TIMESTAMP '2023-03-31' AS policy_due
{_CHUNKED_TRIPS}
GROUP BY ALL
"""

# Expected output of compress_trip_chunks, excluding on-disk sizes.
COMPRESSED_CHUNK_CONTENTS = f"""
SELECT chunk_id, chunk_schema || '.' || chunk_name AS chunk, count(pickup_datetime) AS num_trips,
    count(DISTINCT (pulocationid, dolocationid)) FILTER (pickup_datetime IS NOT NULL)
        AS num_segments,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
{_CHUNKED_TRIPS} AND NOT is_compressed
GROUP BY ALL
"""

READ_PICKUP_PERIOD = f"""
SELECT {TRIP} FROM trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2022-12-23 18:00:00' AND TIMESTAMP '2023-01-09'
"""

LATEST_TRIPS_PER_ROUTE = """
SELECT pulocationid, dolocationid,
    CAST(row_number() OVER (PARTITION BY pulocationid, dolocationid
        ORDER BY pickup_datetime DESC, dropoff_datetime DESC, trip_distance DESC NULLS LAST,
            fare_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS INTEGER) AS recency,
    pickup_datetime, dropoff_datetime, trip_distance, fare_amount, passenger_count
FROM trips QUALIFY recency <= 5
"""

TRIPS_IN_PICKUP_ORDER = f"""
SELECT row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime, pulocationid NULLS FIRST,
        dolocationid NULLS FIRST, trip_distance NULLS FIRST, fare_amount NULLS FIRST,
        passenger_count NULLS FIRST) AS trip_no,
    {TRIP}
FROM trips
"""
