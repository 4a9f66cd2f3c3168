"""DuckDB reference queries that define the expected results of the zone jobs."""

from cabstand.plans.sql import (
    FARE,
    CONTAINING_SHAPES,
    MATCHED_TRIPS,
    RAW_TRIPS,
    TRIP,
    VERTICES,
    edges_cte,
)

TRIPS_WITH_ZONE_NAMES = f"""
SELECT {TRIP},
    p.borough AS pickup_borough, p.zone_name AS pickup_zone, p.service_zone AS pickup_service_zone,
    d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
    d.service_zone AS dropoff_service_zone
FROM trips
LEFT JOIN zone_lookup p ON pulocationid = p.locationid
LEFT JOIN zone_lookup d ON dolocationid = d.locationid
"""

PREPARE_SERVICE_ZONES = f"""
WITH {VERTICES}
SELECT objectid, polygon_no, ring_no, vertex_no, locationid, borough, zone_name,
    x AS longitude, y AS latitude
FROM vertices_deg JOIN zone_lookup USING (locationid) WHERE service_zone = 'Yellow Zone'
"""

ZONE_SHAPE_MEASURES = f"""
WITH {VERTICES}, {edges_cte("vertices_ft")}, ring_areas AS (
    SELECT objectid, if(ring_no = 1, 1, -1) * abs(sum((x2 - x1) * (y2 + y1))) / 2 AS area
    FROM edges GROUP BY objectid, polygon_no, ring_no
)
SELECT objectid, locationid, count(DISTINCT polygon_no)::INTEGER AS num_polygons,
    (count(DISTINCT (polygon_no, ring_no)) - num_polygons)::INTEGER AS num_holes,
    count(*)::INTEGER AS num_edges,
    min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y,
    (SELECT sum(area) FROM ring_areas r WHERE r.objectid = edges.objectid) AS area_sq_ft,
    sum(sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS perimeter_ft
FROM edges GROUP BY objectid, locationid
"""

ASSIGN_TRIP_ZONES = f"""
WITH {MATCHED_TRIPS}, zones AS (
    SELECT x, y, min(locationid) AS locationid, count(locationid)::INTEGER AS matches
    FROM holders GROUP BY x, y
)
SELECT source_file, pickup_datetime, dropoff_datetime, trip_distance,
    p.locationid AS pulocationid, d.locationid AS dolocationid,
    coalesce(p.matches, 0) AS pickup_matches, coalesce(d.matches, 0) AS dropoff_matches
FROM located_trips
LEFT JOIN zones p ON p.x = pickup_x AND p.y = pickup_y
LEFT JOIN zones d ON d.x = dropoff_x AND d.y = dropoff_y
"""

PICKUP_ZONE_COUNTS = f"""
WITH {MATCHED_TRIPS}
SELECT era, locationid, count(*) AS num_pickups, avg({FARE}) AS avg_fare_amount
FROM located_trips
LEFT JOIN (SELECT DISTINCT x, y, locationid FROM holders WHERE locationid IS NOT NULL)
    ON x = pickup_x AND y = pickup_y
GROUP BY era, locationid
"""

OVERLAPPING_ZONE_MATCHES = f"""
WITH {MATCHED_TRIPS}, ends AS (
    SELECT true AS is_pickup, pickup_x AS x, pickup_y AS y FROM located_trips
    UNION ALL SELECT false, dropoff_x, dropoff_y FROM located_trips
)
SELECT a.objectid AS objectid_a, b.objectid AS objectid_b,
    a.locationid AS locationid_a, b.locationid AS locationid_b,
    count(*) FILTER (is_pickup) AS num_pickups, count(*) FILTER (NOT is_pickup) AS num_dropoffs
FROM ends JOIN holders a USING (x, y) JOIN holders b USING (x, y)
WHERE a.objectid < b.objectid GROUP BY ALL
"""

_ZONE_EDGES = edges_cte("(FROM vertices_ft WHERE locationid IS NOT NULL)")

SNAP_UNMATCHED_PICKUPS = f"""
WITH {RAW_TRIPS}, {VERTICES}, {_ZONE_EDGES}, valid AS MATERIALIZED (
    FROM located_trips WHERE pickup_x BETWEEN -180 AND 180 AND pickup_y > -90 AND pickup_y < 90
), pickups AS (
    SELECT source_file, pickup_x, pickup_y, radians(pickup_y) AS p,
        af * pow(tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2), n) AS rho,
        x0 + rho * sin(n * radians(pickup_x + 74)) AS x,
        rho0 - rho * cos(n * radians(pickup_x + 74)) AS y
    FROM valid, cone
), points AS (
    SELECT DISTINCT x, y FROM pickups
), {CONTAINING_SHAPES}, distances AS (
    SELECT x, y, locationid, x2 - x1 AS dx, y2 - y1 AS dy,
        least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0))) AS t,
        sqrt(pow(x1 + t * dx - x, 2) + pow(y1 + t * dy - y, 2)) AS feet
    FROM (FROM points ANTI JOIN holders USING (x, y))
    JOIN boxes ON x BETWEEN west - 501 AND east + 501 AND y BETWEEN south - 501 AND north + 501
    JOIN edges USING (objectid)
), nearest AS (
    SELECT x, y, min(locationid) AS locationid, min(feet) AS distance_ft
    FROM (FROM distances QUALIFY feet <= min(feet) OVER (PARTITION BY x, y) + 0.001)
    GROUP BY x, y
)
SELECT source_file, pickup_x AS longitude, pickup_y AS latitude, locationid, distance_ft
FROM pickups JOIN nearest USING (x, y) WHERE distance_ft <= 500
"""

CONTIGUOUS_SERVICE_AREAS = f"""
WITH RECURSIVE {VERTICES}, {edges_cte("vertices_ft")}, borders AS (
    SELECT locationid, service_zone, list_sort([[x1, y1], [x2, y2]]) AS ends
    FROM edges JOIN zone_lookup USING (locationid) WHERE service_zone IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.locationid AS here, b.locationid AS there
    FROM borders a JOIN borders b USING (service_zone, ends)
), reached AS (
    SELECT here AS locationid, there FROM neighbours
    UNION
    SELECT r.locationid, n.there FROM reached r JOIN neighbours n ON r.there = n.here
), areas AS (
    SELECT locationid, min(there) AS area_id, count(*) AS area_zones FROM reached GROUP BY 1
)
SELECT locationid, service_zone, area_id, area_zones,
    (SELECT count(*) FROM trips
        JOIN areas p ON p.locationid = pulocationid JOIN areas d ON d.locationid = dolocationid
        WHERE p.area_id = areas.area_id AND d.area_id = p.area_id) AS area_trips
FROM areas JOIN zone_lookup USING (locationid)
"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE {RAW_TRIPS}, pickups AS (
    SELECT pickup_x, pickup_y, [TRY_CAST(floor(round(pickup_x * 1e6) / 1000) AS INTEGER),
        TRY_CAST(floor(round(pickup_y * 1e6) / 1000) AS INTEGER)] AS cell
    FROM located_trips WHERE pickup_x BETWEEN -75 AND -73 AND pickup_y BETWEEN 40 AND 42
        AND NOT isnan(pickup_x + pickup_y)
), dense AS (
    SELECT cell FROM pickups GROUP BY cell
    HAVING count(*) >= 3 AND count(*) * 4000 >= (SELECT count(*) FROM pickups)
), neighbours AS (
    SELECT a.cell AS here, b.cell AS there
    FROM dense a JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reached AS (
    SELECT here AS cell, there FROM neighbours
    UNION
    SELECT r.cell, n.there FROM reached r JOIN neighbours n ON r.there = n.here
)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(DISTINCT cell) AS num_cells,
    count(*) AS num_pickups, avg(pickup_x) AS longitude, avg(pickup_y) AS latitude
FROM pickups JOIN (SELECT cell, min(there) AS corner FROM reached GROUP BY cell) USING (cell)
GROUP BY corner
"""
