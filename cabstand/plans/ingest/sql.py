"""DuckDB SQL reference queries for the ingest jobs."""

from cabstand.plans.sql import (
    IN_BOUNDS,
    MATCHED_TRIPS,
    RAW_TRIPS,
    STAGED_LINES,
    TRIP,
    parse_date_sql,
    same_trip_predicate,
)

PLAN_MISSING_DOWNLOADS = """
WITH months AS (
    SELECT m::DATE AS file_month,
        'raw/' || if(year(m) < 2011, 'Pre2011', 'Post2011')
            || strftime(m, '/yellow_tripdata_%Y-%m.parquet') AS file_path
    FROM generate_series(DATE '2009-01-01', DATE '2023-03-01', INTERVAL 1 MONTH) AS series(m)
)
SELECT file_month, months.file_path,
    CASE WHEN listed.file_path IS NULL THEN 'missing'
        WHEN footer_fields IS NULL THEN 'unreadable' ELSE 'present' END AS status,
    size_bytes, listed.file_path IS NULL AS to_fetch
FROM months LEFT JOIN store_listing listed ON months.file_path = listed.file_path
"""

ROUTE_RAW_FILES = f"""
WITH {RAW_TRIPS}, files AS (
    SELECT file_path, string_split(file_path, '/')[-2] AS folder,
        left(string_split(file_path, '/')[-1], -8) AS stem,
        {parse_date_sql("string_split(stem, '_')[-1] || '-01'")} AS file_month
    FROM store_listing
    WHERE starts_with(file_path, 'raw/') AND ends_with(file_path, '.parquet')
)
SELECT file_path, file_month,
    CASE WHEN folder = 'Post2011' THEN 'zoned'
        WHEN folder = 'Pre2011' AND year(file_month) IN (2009, 2010) THEN year(file_month)::VARCHAR
        ELSE 'unroutable' END AS era,
    'stage/' || stem AS stage_folder,
    count(*) OVER (PARTITION BY stem) > 1 AS stage_clash,
    (SELECT count(*) FROM raw_trips WHERE source_file = file_path) AS num_rows
FROM files
"""

SCHEMA_CONTRACT_AUDIT = """
WITH eras AS (
    SELECT file_path, footer_fields, CASE
        WHEN starts_with(file_path, 'raw/Post2011/') THEN ['tpep_pickup_datetime',
            'tpep_dropoff_datetime', 'pulocationid', 'dolocationid', 'fare_amount']
        WHEN NOT starts_with(file_path, 'raw/Pre2011/') THEN NULL
        WHEN contains(file_path, '_2009-') THEN ['trip_pickup_datetime', 'trip_dropoff_datetime',
            'start_lon', 'start_lat', 'end_lon', 'end_lat', 'fare_amt']
        WHEN contains(file_path, '_2010-') THEN ['pickup_datetime', 'dropoff_datetime',
            'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
            'fare_amount']
        END AS names
    FROM store_listing WHERE footer_fields IS NOT NULL
), needed AS (
    SELECT file_path, footer_fields, unnest(names || ['trip_distance', 'passenger_count']) AS wanted
    FROM eras WHERE names IS NOT NULL
), matched AS (
    SELECT *, [f FOR f IN footer_fields IF lower(f.field_name) = wanted][1] AS found FROM needed
)
SELECT file_path, wanted AS field_name, if(found IS NULL, 'missing', 'wrong_type') AS problem,
    found.field_type AS found_type
FROM matched
WHERE found IS NULL OR (wanted IN ('trip_distance', 'fare_amount', 'fare_amt')
    AND found.field_type IS DISTINCT FROM 'double')
"""

_STAGED_SELECT = """
SELECT source_file, trip_distance, fare_amount, passenger_count, pulocationid, dolocationid,
    strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
    strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime"""

STAGE_2009_TRIPS = (
    f"WITH {MATCHED_TRIPS} {_STAGED_SELECT} FROM core_trips WHERE era = '2009'"
)

STAGE_2010_TRIPS = (
    f"WITH {MATCHED_TRIPS} {_STAGED_SELECT} FROM core_trips WHERE era = '2010'"
)

STAGE_ZONED_TRIPS = f"""
WITH {RAW_TRIPS} {_STAGED_SELECT}
FROM zoned_trips WHERE pulocationid <= 263 AND dolocationid <= 263 AND {IN_BOUNDS}
"""

STAGED_LOAD_COUNTS = f"""
WITH {STAGED_LINES}
SELECT stage_file, count(*) AS num_lines,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'no_passenger_count') AS no_passenger_count,
    count(*) FILTER (outcome = 'no_time') AS no_time,
    count(*) FILTER (outcome = 'unknown_zone') AS unknown_zone,
    count(*) FILTER (outcome = 'loaded') AS loaded
FROM staged GROUP BY stage_file
"""

MERGE_STAGED_TRIPS = f"""
WITH {STAGED_LINES}
SELECT {TRIP}, count(*) AS num_lines
FROM staged
WHERE outcome = 'loaded' AND NOT EXISTS (FROM trips WHERE {same_trip_predicate("trips", "staged")})
GROUP BY ALL
"""
