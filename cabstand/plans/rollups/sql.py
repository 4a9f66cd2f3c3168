"""DuckDB reference queries for the rollup jobs with exact results."""

from cabstand.plans.sql import (
    DAY,
    DISTANCE,
    FARE,
    MONTH,
    RAW_TRIPS,
    STATISTICS,
    TRIP,
    percentile,
)

PICKUP_LOCATION_DAILY_SUMMARY = f"""
SELECT pulocationid, {DAY} AS day, {STATISTICS} FROM trips GROUP BY ALL
"""

PICKUP_LOCATION_SUMMARY = f"""
SELECT pulocationid, {STATISTICS},
    count(DISTINCT {DAY}) AS active_days, min({DAY}) AS first_day, max({DAY}) AS last_day
FROM trips GROUP BY pulocationid
"""

ZONE_HOURLY_PROFILE = f"""
SELECT pulocationid, isodow(pickup_datetime)::INTEGER AS pickup_weekday,
    hour(pickup_datetime)::INTEGER AS pickup_hour, {STATISTICS},
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share
FROM trips GROUP BY 1, 2, 3
"""

LATE_DATA_REFRESH = f"""
SELECT pulocationid, {DAY} AS day, {STATISTICS},
    CASE count(*) FILTER (inserted_at >= TIMESTAMP '2023-03-15')
        WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change_kind
FROM trips GROUP BY ALL
"""

DISTANCE_PERCENTILES_EXACT = f"""
WITH distances AS (
    SELECT {MONTH} AS pickup_month, {DISTANCE} AS miles FROM trips WHERE miles IS NOT NULL
), months AS (
    SELECT pickup_month, count(*) AS num_distances, count(DISTINCT miles) AS num_distinct,
        {percentile("miles", 50)} AS p50,
        {percentile("miles", 90)} AS p90,
        {percentile("miles", 99)} AS p99
    FROM distances GROUP BY pickup_month
)
SELECT months.*, count(*) FILTER (miles > p90) AS num_over_p90
FROM months JOIN distances USING (pickup_month) GROUP BY ALL
"""

_THRESHOLD = f"(SELECT {percentile(DISTANCE, 90)} AS threshold FROM trips)"

TRIPS_OVER_P90_EXACT = f"""
SELECT {TRIP}, threshold FROM trips JOIN {_THRESHOLD} ON {DISTANCE} > threshold
"""

TRIPS_OVER_P90_PER_FILE = f"""
WITH {RAW_TRIPS}, thresholds AS (
    SELECT source_file, {percentile(DISTANCE, 90)} AS threshold FROM raw_trips GROUP BY source_file
)
SELECT source_file, pickup_datetime, dropoff_datetime, trip_distance, fare_amount, threshold
FROM raw_trips JOIN thresholds USING (source_file) WHERE {DISTANCE} > threshold
"""

TRIPS_OVER_P90_BY_MONTH = f"""
WITH thresholds AS (
    SELECT {MONTH} AS pickup_month, {percentile(DISTANCE, 90)} AS threshold FROM trips GROUP BY 1
)
SELECT pickup_month, {TRIP}, threshold
FROM trips JOIN thresholds ON pickup_month = {MONTH} WHERE {DISTANCE} > threshold
"""

LONG_TRIP_SHARE_BY_ZONE = f"""
SELECT pulocationid, borough, zone_name, count(*) AS num_trips,
    count(*) FILTER (trip_distance > threshold) AS long_trips, long_trips / num_trips AS long_share,
    coalesce(sum({FARE}) FILTER (trip_distance > threshold), 0) AS long_fare
FROM trips LEFT JOIN zone_lookup ON pulocationid = locationid, {_THRESHOLD}
WHERE {DISTANCE} IS NOT NULL GROUP BY 1, 2, 3
"""

STALE_SUMMARY_DAYS = f"""
WITH zones AS (
    SELECT {DAY} AS day, count(*) AS in_table,
        count(*) FILTER (inserted_at < TIMESTAMP '2023-03-15') AS in_summary
    FROM trips GROUP BY 1, pulocationid
)
SELECT day, sum(in_summary)::BIGINT AS summarized_trips, sum(in_table)::BIGINT AS stored_trips,
    count(*) FILTER (in_summary <> in_table) AS stale_zones
FROM zones GROUP BY day HAVING stale_zones > 0
"""
