"""Normalize raw rows from any era to the seven trip columns and write them to staging."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.evaluation import with_pushdown_barrier
from cabstand.functions.times import format_time, wall_clock
from cabstand.operators.spatial import ShapeIndex
from cabstand.plans.zones.directory import LAST_REAL_ZONE
from cabstand.plans.zones.layer import read_core_zone_index
from cabstand.plans.zones.matching import match_zones
from cabstand.schemas import ROUTE_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from cabstand.session import create_scratch_folder
from cabstand.sources.eras import ERA_2009, ERA_2010, ERA_ZONED, Era
from cabstand.sources.snapshots import read_raw
from cabstand.sources.stage import Stage


@dataclass(frozen=True)
class PickupBounds:
    """Inclusive range of pickup times to load. Values outside it are caused by clock errors."""

    first: datetime = datetime(2009, 1, 1)
    last: datetime = datetime(2023, 3, 31)

    def contain(self, pickup_time: Column) -> Column:
        """Return whether ``pickup_time`` is within the bounds, or null for null input."""
        return pickup_time.between(wall_clock(self.first), wall_clock(self.last))


DEFAULT_BOUNDS = PickupBounds()


def select_trips(
    raw_df: DataFrame,
    era: Era,
    zone_index: ShapeIndex | None = None,
    bounds: PickupBounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Return ``source_file`` and the trip columns for in-bounds rows with two valid zones.

    For eras with coordinates, zones are looked up in ``zone_index``.
    """
    trips = era.normalize(raw_df)
    pickup_time = F.col("pickup_datetime")
    if era.has_coordinates:
        parsed_df = trips.withColumn(
            "pickup_datetime", with_pushdown_barrier(pickup_time)
        )
        trips = match_zones(parsed_df.filter(bounds.contain(pickup_time)), zone_index)
    else:
        valid_pickup_zone, valid_dropoff_zone = (
            F.col(zone_col) <= LAST_REAL_ZONE for zone_col in ROUTE_COLUMNS
        )
        trips = trips.filter(
            bounds.contain(pickup_time) & valid_pickup_zone & valid_dropoff_zone
        )
    return trips.select("source_file", *TRIP_COLUMNS)


def to_staged_format(trips: DataFrame) -> DataFrame:
    """Format the timestamp columns as strings with second precision."""
    return trips.withColumns({name: format_time(name) for name in TIME_COLUMNS})


def list_source_files(raw_df: DataFrame) -> list[str]:
    """Return the distinct monthly source file names, sorted."""
    return sorted(row[0] for row in raw_df.select("source_file").distinct().collect())


def _stage_era(spark: SparkSession, data_dir: str, era: Era) -> DataFrame:
    raw_df = read_raw(spark, data_dir, era)
    zone_index = read_core_zone_index(spark, data_dir) if era.has_coordinates else None
    stage = Stage(spark, create_scratch_folder(spark, "stage"))
    folders = stage.write(
        to_staged_format(select_trips(raw_df, era, zone_index)),
        list_source_files(raw_df),
    )
    return stage.read_trips(folders)


def stage_2009_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the 2009 trips that begin and end in the core service zone, and read them back."""
    return _stage_era(spark, data_dir, ERA_2009)


def stage_2010_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the 2010 trips that begin and end in the core service zone, and read them back."""
    return _stage_era(spark, data_dir, ERA_2010)


def stage_zoned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trips from 2011 onward that begin and end in valid zones, and read them back."""
    return _stage_era(spark, data_dir, ERA_ZONED)
