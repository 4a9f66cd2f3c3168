"""DuckDB SQL equivalents of the export jobs."""

from cabstand.plans.sql import DAY, TRIP, parse_date_sql, same_trip_predicate

_NIGHTLY_DATES = (
    "SELECT fired_at::DATE - 1 AS asked FROM export_runs WHERE date_param IS NULL"
)
_BACKFILL_DATES = f"""
SELECT {parse_date_sql("trim(date_param, ' ')")} AS asked FROM export_runs WHERE asked IS NOT NULL"""


def build_undelivered_trips_query(condition: str) -> str:
    """Build a query for the distinct trips that match ``condition`` and are missing downstream."""
    return f"""
SELECT min(inserted_at)::DATE AS export_date, {TRIP}
FROM trips
WHERE {condition} AND NOT EXISTS (FROM exported_trips e WHERE {same_trip_predicate("e", "trips")})
GROUP BY ALL
"""


DAILY_EXPORT = build_undelivered_trips_query(f"inserted_at::DATE IN ({_NIGHTLY_DATES})")

EXPORT_BACKFILL = build_undelivered_trips_query(
    f"inserted_at::DATE IN ({_BACKFILL_DATES})"
)

EXPORT_MISSED_DATES = f"""
WITH dated AS (
    SELECT *, inserted_at::DATE AS insert_date,
        insert_date IN ({_NIGHTLY_DATES} UNION {_BACKFILL_DATES}) AS is_covered
    FROM trips
), missed AS (
    SELECT *, NOT EXISTS (FROM dated other WHERE other.is_covered AND {same_trip_predicate("other", "dated")})
        AS is_stranded
    FROM dated WHERE NOT is_covered
)
SELECT insert_date, count(*) AS num_rows,
    count(DISTINCT ({TRIP})) FILTER (is_stranded) AS stranded_trips
FROM missed GROUP BY insert_date
"""

EXPORT_RECONCILIATION = f"""
WITH stored AS (SELECT DISTINCT {TRIP} FROM trips),
records AS (SELECT {TRIP} FROM exported_trips),
kinds AS (
    SELECT 'record' AS kind, * FROM records
    UNION ALL SELECT 'matched', * FROM (FROM stored INTERSECT FROM records)
    UNION ALL SELECT 'missing', * FROM (FROM stored EXCEPT FROM records)
    UNION ALL SELECT 'unmatched', * FROM (FROM records EXCEPT FROM stored)
)
SELECT {DAY} AS day,
    count(*) FILTER (kind IN ('matched', 'missing')) AS stored_trips,
    count(*) FILTER (kind = 'record') AS exported_records,
    count(*) FILTER (kind = 'matched') AS matched_trips,
    count(*) FILTER (kind = 'missing') AS missing_trips,
    count(*) FILTER (kind = 'unmatched') AS unmatched_trips,
    exported_records - matched_trips - unmatched_trips AS surplus_records
FROM kinds GROUP BY 1
"""

SYNC_EXPORT_TARGET = f"""
WITH records AS (
    SELECT *, EXISTS (FROM trips WHERE {same_trip_predicate("trips", "e")}) AS is_stored,
        row_number() OVER (PARTITION BY {TRIP} ORDER BY record_id) AS copy_no
    FROM exported_trips e
)
SELECT if(is_stored, 'delete_copy', 'delete_unmatched') AS action, record_id, {TRIP}
FROM records WHERE NOT is_stored OR copy_no > 1
UNION ALL
SELECT 'insert', NULL, * FROM (SELECT {TRIP} FROM trips EXCEPT SELECT {TRIP} FROM exported_trips)
"""
