"""Shared DuckDB SQL fragments used by the ``sql`` modules of several packages.

They use the simplest algorithm available, such as testing a point against every edge of a shape,
and share no code with the Spark jobs, so the two implementations can validate each other.
"""

TRIP = (
    "trip_distance, fare_amount, passenger_count, pulocationid, dolocationid, "
    "pickup_datetime, dropoff_datetime"
)
DAY = "CAST(pickup_datetime AS DATE)"
MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"
# DuckDB may resolve a comparison from Parquet statistics, which exclude NaN; isnan always runs.
FARE = "if(isnan(fare_amount), NULL, fare_amount)"
DISTANCE = "if(isnan(trip_distance), NULL, trip_distance)"
DURATION_SECONDS = "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)"
IN_BOUNDS = "pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2023-03-31'"
LOCATIONS = """(
    FROM zone_lookup
    WHERE greatest(0, length(borough), length(zone_name), length(service_zone)) <= 50
)"""
CORE_ZONES = "(SELECT locationid FROM zone_lookup WHERE service_zone = 'Yellow Zone')"

STATISTICS = f"""
    avg(passenger_count) AS avg_passenger_count,
    min(passenger_count) AS min_passenger_count,
    max(passenger_count) AS max_passenger_count,
    avg({FARE}) AS avg_fare_amount,
    min({FARE}) AS min_fare_amount,
    max({FARE}) AS max_fare_amount,
    count(*) AS num_trips"""


def known_zones_predicate(table: str) -> str:
    """Build a predicate checking that both zone IDs are either null or present in ``table``."""
    return " AND ".join(
        f"({zone_col} IS NULL OR {zone_col} IN (SELECT locationid FROM {table}))"
        for zone_col in ("pulocationid", "dolocationid")
    )


def same_trip_predicate(left: str, right: str) -> str:
    """Build a null-safe equality predicate over all trip columns of two tables."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in TRIP.split(", ")
    )


def parse_time_sql(expr: str) -> str:
    """Build SQL that parses a ``YYYY-MM-DD HH:MM:SS`` timestamp, yielding null if invalid."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') "
        f"AND {expr} >= '0001' THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a ``YYYY-MM-DD`` date, yielding null if invalid."""
    midnight_sql = parse_time_sql(f"({expr} || ' 00:00:00')")
    return f"CAST({midnight_sql} AS DATE)"


def _parse_number_sql(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"
    )


# CTEs located_trips, zoned_trips and raw_trips: raw rows with normalized column names and types.
RAW_TRIPS = f"""
located_trips AS (
    SELECT '2009' AS era, source_file, trip_distance, fare_amt AS fare_amount,
        TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
        {parse_time_sql("trip_pickup_datetime")} AS pickup_datetime,
        {parse_time_sql("trip_dropoff_datetime")} AS dropoff_datetime,
        start_lon AS pickup_x, start_lat AS pickup_y, end_lon AS dropoff_x, end_lat AS dropoff_y
    FROM raw_trips_2009
    UNION ALL
    SELECT '2010', source_file, trip_distance, fare_amount, TRY_CAST(passenger_count AS INTEGER),
        {parse_time_sql("pickup_datetime")}, {parse_time_sql("dropoff_datetime")},
        pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
    FROM raw_trips_2010
), zoned_trips AS (
    SELECT source_file, trip_distance, fare_amount,
        TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, pulocationid, dolocationid,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        tip_amount
    FROM raw_trips_zoned
), raw_trips AS (
    SELECT * FROM located_trips UNION ALL BY NAME SELECT * FROM zoned_trips
)"""

# CTE staged: each staged line with its parsed values and load outcome.
STAGED_LINES = f"""
staged_fields AS (
    SELECT stage_file, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f
    FROM staged_lines
), staged_values AS (
    SELECT stage_file, len(f) AS num_fields,
        {_parse_number_sql("f[1]")} AS trip_distance,
        {_parse_number_sql("f[2]")} AS fare_amount,
        TRY_CAST(trunc({_parse_number_sql("f[3]")}) AS INTEGER) AS passenger_count,
        TRY_CAST(trunc({_parse_number_sql("f[4]")}) AS BIGINT) AS pulocationid,
        TRY_CAST(trunc({_parse_number_sql("f[5]")}) AS BIGINT) AS dolocationid,
        {parse_time_sql("f[6]")} AS pickup_datetime,
        {parse_time_sql("f[7]")} AS dropoff_datetime
    FROM staged_fields
), staged AS (
    SELECT *, CASE
        WHEN num_fields <> 7 THEN 'malformed'
        WHEN passenger_count IS NULL THEN 'no_passenger_count'
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'no_time'
        WHEN NOT ({known_zones_predicate("zone_lookup")}) THEN 'unknown_zone'
        ELSE 'loaded' END AS outcome
    FROM staged_values
)"""

# CTE cone: EPSG:2263 projection constants in Snyder's notation, with lengths in US survey feet.
_CONIC_PROJECTION = """
ellipsoid AS (
    SELECT 6378137 / (1200 / 3937) AS a, sqrt((2 - 1 / 298.257222101) / 298.257222101) AS e,
        [radians(41 + 2 / 60), radians(40 + 40 / 60), radians(40 + 10 / 60)] AS latitudes
), parallels AS (
    SELECT a, e, [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN latitudes] AS m,
        [tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2)
            FOR p IN latitudes] AS t
    FROM ellipsoid
), cone AS (
    SELECT e, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, a * m[1] / (n * pow(t[1], n)) AS af,
        af * pow(t[3], n) AS rho0, 300000 / (1200 / 3937) AS x0
    FROM parallels
)"""

# CTEs vertices_ft and vertices_deg: every vertex listed in each shape's WKT, as (x, y).
VERTICES = rf"""
{_CONIC_PROJECTION}, outlines AS (
    SELECT objectid, locationid, regexp_extract_all(wkt, '\(\s*(\([^()]*\)[\s,]*)+\)') AS parts
    FROM zone_shapes
), polygons AS (
    SELECT objectid, locationid, generate_subscripts(parts, 1)::INTEGER AS polygon_no,
        regexp_extract_all(unnest(parts), '\(([^()]*)\)', 1) AS parts
    FROM outlines
), rings AS (
    SELECT objectid, locationid, polygon_no, generate_subscripts(parts, 1)::INTEGER AS ring_no,
        string_split(unnest(parts), ',') AS parts
    FROM polygons
), vertex_texts AS (
    SELECT objectid, locationid, polygon_no, ring_no,
        generate_subscripts(parts, 1)::INTEGER AS vertex_no,
        regexp_extract_all(unnest(parts), '\S+') AS xy
    FROM rings
), vertices_ft AS (
    SELECT * EXCLUDE (xy), xy[1]::DOUBLE AS x, xy[2]::DOUBLE AS y FROM vertex_texts
), vertices_deg AS (
    SELECT objectid, locationid, polygon_no, ring_no, vertex_no,
        degrees(atan2(v.x - x0, rho0 - v.y) / n) - 74 AS x,
        degrees(list_reduce([0.7::DOUBLE FOR step IN range(10)], lambda p, step:
            pi() / 2 - 2 * atan(pow(sqrt(pow(v.x - x0, 2) + pow(rho0 - v.y, 2)) / af, 1 / n)
                * pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2)))) AS y
    FROM vertices_ft v, cone
)"""


def edges_cte(vertices_table: str) -> str:
    """Build the ``edges`` CTE by pairing consecutive vertices from ``vertices_table``."""
    return f"""
edges AS (
    SELECT objectid, polygon_no, ring_no, vertex_no AS edge_no, locationid,
        x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
    FROM {vertices_table}
    WINDOW ring AS (PARTITION BY objectid, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
)"""


# CTE holders: each point paired with every shape that contains it. Requires points and edges.
CONTAINING_SHAPES = """
boxes AS (
    SELECT objectid, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM edges GROUP BY objectid
), holders AS (
    SELECT DISTINCT x, y, objectid, locationid
    FROM points
    JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
    JOIN edges USING (objectid)
    WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY x, y, objectid, locationid, polygon_no
    HAVING count_if((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)"""

# The RAW_TRIPS CTEs, holders for their points, and core_trips: one row per trip in the valid date
# range and pair of core shapes containing its pickup and drop-off points.
MATCHED_TRIPS = f"""
{RAW_TRIPS}, {VERTICES}, {edges_cte("vertices_deg")}, points AS (
    SELECT pickup_x AS x, pickup_y AS y FROM located_trips
    UNION SELECT dropoff_x, dropoff_y FROM located_trips
), {CONTAINING_SHAPES}, core_holders AS (
    SELECT * FROM holders WHERE locationid IN {CORE_ZONES}
), core_trips AS (
    SELECT t.*, p.locationid AS pulocationid, d.locationid AS dolocationid
    FROM located_trips t
    JOIN core_holders p ON p.x = pickup_x AND p.y = pickup_y
    JOIN core_holders d ON d.x = dropoff_x AND d.y = dropoff_y
    WHERE {IN_BOUNDS}
)"""


def percentile(expr: str, percent: int) -> str:
    """Build SQL for the nearest-rank percentile of ``expr`` within a group, ignoring nulls."""
    return f"list_sort(list({expr}))[(count({expr}) * {percent} + 99) // 100]"
