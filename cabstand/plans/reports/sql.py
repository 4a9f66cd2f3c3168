"""DuckDB reference queries for the reports."""

from cabstand.plans.sql import (
    CORE_ZONES,
    DAY,
    DISTANCE,
    DURATION_SECONDS,
    FARE,
    IN_BOUNDS,
    MATCHED_TRIPS,
    MONTH,
    percentile,
)

BOROUGH_MONTHLY_SUMMARY = f"""
SELECT CASE grouping(pickup_month, borough) WHEN 0 THEN 'borough' WHEN 1 THEN 'month'
        ELSE 'total' END AS level,
    pickup_month, borough, count(*) AS num_trips, sum(passenger_count)::BIGINT AS total_passengers,
    sum({FARE}) AS total_fare, avg({FARE}) AS avg_fare_amount
FROM (SELECT *, {MONTH} AS pickup_month FROM trips)
LEFT JOIN zone_lookup ON pulocationid = locationid
GROUP BY ROLLUP (pickup_month, borough)
"""

BUSIEST_ZONES_BY_MONTH = f"""
WITH counts AS (
    SELECT {MONTH} AS pickup_month, pulocationid, count(*) AS num_trips
    FROM trips WHERE pulocationid IS NOT NULL GROUP BY ALL
)
SELECT pickup_month,
    CAST(rank() OVER (PARTITION BY pickup_month ORDER BY num_trips DESC, pulocationid) AS INTEGER)
        AS place,
    pulocationid, zone_name, num_trips,
    num_trips / sum(num_trips) OVER (PARTITION BY pickup_month) AS share
FROM counts LEFT JOIN zone_lookup ON pulocationid = locationid
QUALIFY place <= 10
"""

ZONE_DAILY_SERIES = f"""
WITH calendar AS (
    SELECT unnest(generate_series(first, last_day(first), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT {MONTH} AS first FROM trips)
), series AS (
    SELECT z.pulocationid, day, count(pickup_datetime) AS num_trips
    FROM (SELECT DISTINCT pulocationid FROM trips WHERE pulocationid IS NOT NULL) z
    JOIN calendar ON true
    LEFT JOIN trips ON trips.pulocationid = z.pulocationid AND {DAY} = day
    GROUP BY ALL
)
SELECT s.*,
    avg(s.num_trips) OVER (PARTITION BY s.pulocationid ORDER BY s.day
        RANGE INTERVAL 6 DAYS PRECEDING) AS avg_trips_7d,
    s.num_trips - earlier.num_trips AS week_change
FROM series s
LEFT JOIN series earlier ON earlier.pulocationid = s.pulocationid AND earlier.day = s.day - 7
"""

YEARLY_TREND_ACROSS_ERAS = f"""
WITH {MATCHED_TRIPS}, in_core AS (
    SELECT pickup_datetime, fare_amount, trip_distance FROM located_trips
    WHERE EXISTS (FROM core_holders WHERE x = pickup_x AND y = pickup_y)
        AND EXISTS (FROM core_holders WHERE x = dropoff_x AND y = dropoff_y)
    UNION ALL
    SELECT pickup_datetime, fare_amount, trip_distance FROM zoned_trips
    WHERE pulocationid IN {CORE_ZONES} AND dolocationid IN {CORE_ZONES}
)
SELECT year(pickup_datetime)::INTEGER AS pickup_year, count(*) AS num_trips,
    avg({FARE}) AS avg_fare_amount, avg({DISTANCE}) AS avg_trip_distance
FROM in_core WHERE {IN_BOUNDS} GROUP BY 1
"""

# Trip count and median positive duration per route, used as input to the graph jobs.
ROUTE_TOTALS = f"""
SELECT pulocationid, dolocationid, count(*) AS num_trips, avg({FARE}) AS avg_fare_amount,
    count(duration) AS num_timed, {percentile("duration", 50)} AS median_seconds
FROM (SELECT *, nullif(greatest(floor({DURATION_SECONDS}), 0), 0)::BIGINT AS duration FROM trips)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
"""

ZONE_FLOW_MATRIX = f"""
WITH routes AS ({ROUTE_TOTALS})
SELECT r.pulocationid, r.dolocationid, r.num_trips, coalesce(back.num_trips, 0) AS return_trips,
    r.num_trips / sum(r.num_trips) OVER (PARTITION BY r.pulocationid) AS origin_share,
    r.avg_fare_amount, r.median_seconds
FROM routes r
LEFT JOIN routes back ON back.pulocationid = r.dolocationid AND back.dolocationid = r.pulocationid
"""
