"""DuckDB SQL reference queries for the data quality audits."""

from cabstand.plans.sql import (
    DAY,
    DISTANCE,
    DURATION_SECONDS,
    FARE,
    IN_BOUNDS,
    MATCHED_TRIPS,
    MONTH,
    RAW_TRIPS,
    TRIP,
    parse_date_sql,
    percentile,
    parse_time_sql,
    known_zones_predicate,
)

QUARANTINE_ZONED_TRIPS = f"""
WITH {RAW_TRIPS}, judged AS (
    SELECT *, CASE
        WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'no_zone'
        WHEN pulocationid > 263 OR dolocationid > 263 THEN 'unknown_zone'
        WHEN pickup_datetime IS NULL THEN 'no_pickup'
        WHEN NOT {IN_BOUNDS} THEN 'pickup_out_of_range'
        WHEN passenger_count IS NULL THEN 'no_passenger_count'
        WHEN dropoff_datetime IS NULL THEN 'no_dropoff'
        WHEN NOT ({known_zones_predicate("zone_lookup")}) THEN 'zone_not_listed' END AS reason
    FROM zoned_trips
)
SELECT source_file, reason, pickup_datetime AS tpep_pickup_datetime,
    dropoff_datetime AS tpep_dropoff_datetime, pulocationid, dolocationid,
    trip_distance, fare_amount
FROM judged WHERE reason IS NOT NULL
"""

COORDINATE_ERA_LOSSES = f"""
WITH {MATCHED_TRIPS}, counted AS (
    SELECT *, (SELECT count(*) FROM core_holders WHERE x = pickup_x AND y = pickup_y) AS pickups,
        (SELECT count(*) FROM core_holders WHERE x = dropoff_x AND y = dropoff_y) AS dropoffs
    FROM located_trips
), fates AS (
    SELECT *, CASE WHEN ({IN_BOUNDS}) IS NOT TRUE THEN 1 WHEN pickups = 0 THEN 2
        WHEN dropoffs = 0 THEN 3
        WHEN dropoff_datetime IS NULL OR passenger_count IS NULL THEN 4 ELSE 5 END AS fate
    FROM counted
)
SELECT source_file, count(*) AS rows_read,
    count(*) FILTER (fate = 1) AS bad_pickup_time, count(*) FILTER (fate = 2) AS pickup_outside,
    count(*) FILTER (fate = 3) AS dropoff_outside, count(*) FILTER (fate = 4) AS incomplete,
    count(*) FILTER (fate = 5) AS rows_kept,
    sum(if(fate = 5, pickups * dropoffs, 0))::BIGINT AS trips_loaded
FROM fates GROUP BY source_file
"""


def _field_checks_sql(
    table: str, fare_col: str, time_prefix: str, has_string_timestamps: bool
) -> str:
    field_checks = {
        "trip_distance": ("trip_distance", "isnan(trip_distance)"),
        "fare_amount": (fare_col, f"isnan({fare_col})"),
        "passenger_count": (
            "passenger_count",
            "TRY_CAST(trunc(passenger_count) AS INT) IS NULL",
        ),
    }
    for name in ("pickup_datetime", "dropoff_datetime"):
        column = time_prefix + name
        field_checks[name] = (
            column,
            f"{parse_time_sql(column)} IS NULL" if has_string_timestamps else "false",
        )
    return " UNION ALL ".join(
        f"SELECT source_file, '{name}' AS field_name, {column} IS NULL AS is_null, "
        f"{invalid_predicate} AS is_bad FROM {table}"
        for name, (column, invalid_predicate) in field_checks.items()
    )


REQUIRED_FIELD_AUDIT = f"""
SELECT source_file, field_name, field_name NOT IN ('trip_distance', 'fare_amount') AS is_required,
    count(*) AS num_rows, count(*) FILTER (is_null) AS num_null,
    count(*) FILTER (is_bad AND NOT is_null) AS num_unusable
FROM (
    {_field_checks_sql("raw_trips_2009", "fare_amt", "trip_", True)} UNION ALL
    {_field_checks_sql("raw_trips_2010", "fare_amount", "", True)} UNION ALL
    {_field_checks_sql("raw_trips_zoned", "fare_amount", "tpep_", False)}
)
GROUP BY ALL
"""

FOREIGN_KEY_AUDIT = """
SELECT side, locationid, count(*) AS num_rows, count(DISTINCT source_file) AS num_files,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    locationid <= 263 AS passes_zone_filter
FROM (
    SELECT 'pickup' AS side, pulocationid AS locationid, * FROM raw_trips_zoned
    UNION ALL SELECT 'dropoff', dolocationid, * FROM raw_trips_zoned
)
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid FROM zone_lookup)
GROUP BY side, locationid
"""

_FILE_MONTH = parse_date_sql(
    r"regexp_extract(source_file, '_([^_]*)\.parquet$', 1) || '-01'"
)

MISFILED_TRIPS_BY_MONTH = f"""
WITH {RAW_TRIPS}, months AS (
    SELECT source_file, {MONTH} AS pickup_month, count(*) AS num_rows FROM raw_trips GROUP BY ALL
)
SELECT source_file, pickup_month,
    date_diff('month', pickup_month, {_FILE_MONTH})::INTEGER AS months_late,
    num_rows, num_rows / sum(num_rows) OVER (PARTITION BY source_file) AS share
FROM months
"""

IMPLAUSIBLE_TRIP_COUNTS = f"""
WITH flagged AS (
    SELECT *, dropoff_datetime <= pickup_datetime AS a, {DISTANCE} <= 0 AS b, {FARE} < 0 AS c,
        passenger_count <= 0 AS d, {DURATION_SECONDS} > 0 AND {DURATION_SECONDS} < 36 * {DISTANCE} AS e,
        (a OR b OR c OR d OR e) IS TRUE AS any_flag
    FROM trips
)
SELECT {MONTH} AS pickup_month, count(*) AS num_trips,
    count(*) FILTER (a) AS bad_duration, count(*) FILTER (b) AS bad_distance,
    count(*) FILTER (c) AS negative_fare, count(*) FILTER (d) AS no_passengers,
    count(*) FILTER (e) AS too_fast, count(*) FILTER (any_flag) AS num_flagged,
    avg({FARE}) AS avg_fare_all, avg({FARE}) FILTER (NOT any_flag) AS avg_fare_plausible
FROM flagged GROUP BY 1
"""

# Exact counts that distinct_trips_estimate approximates.
EXACT_DISTINCT_TRIPS = f"""
SELECT {MONTH} AS pickup_month, count(*) AS num_rows, count(DISTINCT ({TRIP})) AS distinct_trips,
    count(DISTINCT (pulocationid, dolocationid)) AS distinct_routes
FROM trips GROUP BY 1
"""

ARRIVAL_LAG_PROFILE = f"""
WITH lags AS (
    SELECT inserted_at::DATE AS insert_date, {DAY} AS day, (insert_date - day)::INTEGER AS days_late
    FROM trips
)
SELECT insert_date, count(*) AS num_rows, count(*) FILTER (days_late > 1) AS late_rows,
    count(DISTINCT day) AS days_touched, {percentile("days_late", 90)} AS p90_lag_days,
    max(days_late) AS max_lag_days
FROM lags GROUP BY insert_date
"""

ZONE_KEY_AUDIT = """
WITH problems AS (
    SELECT locationid, 'no_shape' AS problem
    FROM zone_lookup ANTI JOIN zone_shapes USING (locationid)
    UNION
    SELECT locationid, 'not_in_lookup' FROM zone_shapes ANTI JOIN zone_lookup USING (locationid)
    UNION
    SELECT locationid, 'several_shapes' FROM zone_shapes GROUP BY locationid HAVING count(*) > 1
)
SELECT locationid, problem,
    (SELECT count(*) FROM zone_shapes s WHERE s.locationid = p.locationid) AS num_shapes,
    (SELECT count(*) FROM trips WHERE p.locationid IN (pulocationid, dolocationid)) AS num_trips
FROM problems p WHERE locationid IS NOT NULL
"""
