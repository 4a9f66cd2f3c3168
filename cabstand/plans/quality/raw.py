"""Data quality audits of the raw files: which rows the load would reject or misfile, and why."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.filenames import file_month
from cabstand.functions.numbers import nan_to_null
from cabstand.functions.trips import pickup_month
from cabstand.operators.spatial import ShapeIndex
from cabstand.operators.stacking import union_by_name
from cabstand.plans.ingest.staging import DEFAULT_BOUNDS, PickupBounds
from cabstand.plans.zones.directory import LAST_REAL_ZONE, TRIP_ENDS, ZoneIds
from cabstand.plans.zones.layer import read_core_zone_index
from cabstand.plans.zones.matching import with_containing_shapes
from cabstand.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from cabstand.session import create_scratch_folder
from cabstand.sources.eras import COORDINATE_ERAS, ERA_ZONED, ERAS, Era
from cabstand.sources.snapshots import read_normalized, read_raw, read_snapshot
from cabstand.sources.tables import Table
from cabstand.sources.warehouse import Warehouse

_OPTIONAL_FIELDS = ("trip_distance", "fare_amount")
_REQUIRED_FIELDS = ("passenger_count", *TIME_COLUMNS)
_ROW_OUTCOMES = (
    "bad_pickup_time",
    "pickup_outside",
    "dropoff_outside",
    "incomplete",
    "rows_kept",
)


def with_rejection_reason(
    raw_zoned_df: DataFrame, zone_ids: ZoneIds, bounds: PickupBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Add ``reason``, the first validation rule a zoned row fails, or null if the row is valid."""
    pickup_time = ERA_ZONED.cleaned("pickup_datetime")
    reason = (
        F.when(F.isnull("pulocationid") | F.isnull("dolocationid"), "no_zone")
        .when(F.greatest(*ROUTE_COLUMNS) > LAST_REAL_ZONE, "unknown_zone")
        .when(pickup_time.isNull(), "no_pickup")
        .when(~bounds.contain(pickup_time), "pickup_out_of_range")
        .when(ERA_ZONED.cleaned("passenger_count").isNull(), "no_passenger_count")
        .when(ERA_ZONED.cleaned("dropoff_datetime").isNull(), "no_dropoff")
        .when(F.col("has_unlisted_zone"), "zone_not_listed")
    )
    return zone_ids.flag_unlisted(raw_zoned_df).select(
        *raw_zoned_df.columns, reason.alias("reason")
    )


def quarantine_rejected_rows(
    checked_df: DataFrame, warehouse: Warehouse
) -> tuple[Table, Table]:
    """Write rows with a null ``reason`` to the ``accepted`` table and the rest to ``quarantine``."""
    valid_df = checked_df.filter(F.isnull("reason")).drop("reason")
    accepted = Table(warehouse, "accepted", valid_df.schema.toDDL())
    quarantine = Table(warehouse, "quarantine", checked_df.schema.toDDL())
    with warehouse.change() as transaction:
        quarantine.replace(transaction, checked_df.filter(F.isnotnull("reason")))
        accepted.clear(transaction)
        # Nearly all rows are accepted, so the existing partitions give well-sized files without a shuffle.
        accepted.append_as_distributed(transaction, valid_df)
    return accepted, quarantine


def count_coordinate_rejections(
    trips: DataFrame, zone_index: ShapeIndex, bounds: PickupBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Count each file's rows by first failed rule, and the trips produced by its valid rows."""
    num_pickup_shapes = F.size("pickup_shapes")
    num_dropoff_shapes = F.size("dropoff_shapes")
    outcome = (
        F.when(
            ~bounds.contain(F.col("pickup_datetime")).eqNullSafe(True),
            "bad_pickup_time",
        )
        .when(num_pickup_shapes == 0, "pickup_outside")
        .when(num_dropoff_shapes == 0, "dropoff_outside")
        .when(F.isnull("dropoff_datetime") | F.isnull("passenger_count"), "incomplete")
        .otherwise("rows_kept")
    )
    trips_per_row = F.when(
        F.col("fate") == "rows_kept", num_pickup_shapes * num_dropoff_shapes
    ).otherwise(0)
    return (
        with_containing_shapes(trips, zone_index, *TRIP_ENDS)
        .withColumn("fate", outcome)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_read"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in _ROW_OUTCOMES],
            F.sum(trips_per_row).alias("trips_loaded"),
        )
    )


def _field_counts(era: Era, field: str) -> Column:
    raw_value = F.col(era.published_name(field))
    is_required = field in _REQUIRED_FIELDS
    cleaned_value = era.cleaned(field) if is_required else nan_to_null(raw_value)
    return F.struct(
        F.lit(field).alias("field_name"),
        F.lit(is_required).alias("is_required"),
        F.count("*").alias("num_rows"),
        F.count_if(raw_value.isNull()).alias("num_null"),
        (F.count(raw_value) - F.count(cleaned_value)).alias("num_unusable"),
    )


def count_invalid_values(raw_by_era: Mapping[Era, DataFrame]) -> DataFrame:
    """Count nulls and invalid non-null values per file and trip field."""
    fields = (*_OPTIONAL_FIELDS, *_REQUIRED_FIELDS)
    era_counts = union_by_name(
        raw_df.groupBy("source_file")
        .agg(F.array(*[_field_counts(era, field) for field in fields]).alias("fields"))
        .select("source_file", F.inline("fields"))
        for era, raw_df in raw_by_era.items()
    )
    return era_counts.groupBy("source_file", "field_name", "is_required").agg(
        *[F.sum(name).alias(name) for name in ("num_rows", "num_null", "num_unusable")]
    )


def find_unknown_zone_ids(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Return pickup and dropoff zone IDs missing from the lookup, with row and file counts."""
    endpoints = [
        F.struct(F.lit(side).alias("side"), F.col(zone_col).alias("locationid"))
        for side, zone_col in TRIP_ENDS.items()
    ]
    zone_stats = (
        trips.select("source_file", "pickup_datetime", F.inline(F.array(*endpoints)))
        .filter(F.isnotnull("locationid"))
        .groupBy("side", "locationid")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("source_file").alias("num_files"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            (F.col("locationid") <= LAST_REAL_ZONE).alias("passes_zone_filter"),
        )
    )
    return zone_stats.join(zone_lookup, "locationid", "left_anti").select(
        zone_stats.columns
    )


def count_by_file_and_month(trips: DataFrame) -> DataFrame:
    """Count rows per file and pickup month, with the lag from pickup month to file name month."""
    source_file = F.col("source_file")
    num_rows = F.col("num_rows")
    filename_month = F.when(
        source_file.rlike(r"_[^_/]*\.parquet\z"), file_month(source_file)
    )
    return (
        trips.groupBy(source_file, pickup_month())
        .agg(F.count("*").alias("num_rows"))
        .select(
            source_file,
            "pickup_month",
            F.months_between(filename_month, "pickup_month")
            .cast("int")
            .alias("months_late"),
            num_rows,
            (num_rows / F.sum(num_rows).over(Window.partitionBy(source_file))).alias(
                "share"
            ),
        )
    )


def quarantine_zoned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows from 2011 onward and return them with their rejection reasons."""
    zone_ids = ZoneIds(read_snapshot(spark, data_dir, "zone_lookup"))
    checked_df = with_rejection_reason(read_raw(spark, data_dir, ERA_ZONED), zone_ids)
    _, quarantine = quarantine_rejected_rows(
        checked_df, Warehouse(spark, create_scratch_folder(spark, "checked"))
    )
    return quarantine.read().select(
        "source_file",
        "reason",
        *map(ERA_ZONED.published_name, TIME_COLUMNS),
        *ROUTE_COLUMNS,
        *_OPTIONAL_FIELDS,
    )


def coordinate_era_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts for the 2009 and 2010 files: read, rejected per rule, and loaded."""
    trips = read_normalized(spark, data_dir, COORDINATE_ERAS)
    return count_coordinate_rejections(trips, read_core_zone_index(spark, data_dir))


def required_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values per monthly file and field, before any rows are dropped."""
    return count_invalid_values({era: read_raw(spark, data_dir, era) for era in ERAS})


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw zone IDs missing from the lookup and whether they pass the staging zone filter."""
    trips = read_normalized(spark, data_dir, [ERA_ZONED])
    return find_unknown_zone_ids(trips, read_snapshot(spark, data_dir, "zone_lookup"))


def misfiled_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pickup-month partitions each monthly file contains rows for."""
    return count_by_file_and_month(read_normalized(spark, data_dir))
