"""Validate and enrich trips by joining them with the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.lookup import Lookup
from cabstand.schemas import ROUTE_COLUMNS, TRIP_COLUMNS
from cabstand.sources.snapshots import read_snapshot

CORE_SERVICE_ZONE = "Yellow Zone"

# Higher ids are placeholders for "unknown", not real locations.
LAST_REAL_ZONE = 263

TRIP_ENDS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def filter_by_service_zone(
    zone_lookup: DataFrame, service_zone: str = CORE_SERVICE_ZONE
) -> DataFrame:
    """Filter the lookup to one service zone. The match is case- and whitespace-sensitive."""
    return zone_lookup.filter(F.col("service_zone") == service_zone)


class ZoneIds:
    """The set of valid zone ids that trips may reference."""

    def __init__(self, zone_lookup: DataFrame) -> None:
        ids = zone_lookup.select("locationid").distinct()
        self._ids = Lookup(ids.withColumn("_listed", F.lit(True)))

    def flag_unlisted(self, trips: DataFrame) -> DataFrame:
        """Add ``has_unlisted_zone``. As with a foreign key, a null id is not a violation."""
        trips = trips.withColumn("has_unlisted_zone", F.lit(False))
        for zone_id in map(F.col, ROUTE_COLUMNS):
            is_unlisted = zone_id.isNotNull() & F.isnull("_listed")
            trips = (
                self._ids.attach(trips, {"locationid": zone_id})
                .withColumn(
                    "has_unlisted_zone", F.col("has_unlisted_zone") | is_unlisted
                )
                .drop("_listed")
            )
        return trips


def with_pickup_zone(zone_stats: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Left-join the lookup to rows aggregated by pickup zone, where the join key is not skewed."""
    return zone_stats.join(
        zone_lookup, F.col("pulocationid") == F.col("locationid"), "left"
    )


def with_zone_names(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Add the pickup and drop-off borough, zone and service zone; null for null or unknown ids."""
    zones = Lookup(zone_lookup)
    for endpoint, zone_col in TRIP_ENDS.items():
        aliases = {
            "borough": f"{endpoint}_borough",
            "zone_name": f"{endpoint}_zone",
            "service_zone": f"{endpoint}_service_zone",
        }
        trips = zones.attach(trips, {"locationid": F.col(zone_col)}, names=aliases)
    return trips


def trips_with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored trips enriched with their pickup and drop-off zone names."""
    trips = read_snapshot(spark, data_dir, "trips").select(*TRIP_COLUMNS)
    return with_zone_names(trips, read_snapshot(spark, data_dir, "zone_lookup"))
