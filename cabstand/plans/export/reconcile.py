"""Reconcile the trip table with the downstream system and sync the differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.functions.times import day_of, is_on_dates
from cabstand.functions.trips import fingerprint, pickup_day
from cabstand.operators.stacking import union_by_name
from cabstand.plans.export.outbox import requested_date
from cabstand.schemas import TRIP_COLUMNS
from cabstand.session import create_scratch_folder, spill
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.tables import PickupTable, collect_distinct_dates, filter_by_days
from cabstand.sources.warehouse import Warehouse

# Each trip's records are salted across this many join keys, one per bit of a bigint bitmask.
_SALT_BUCKETS = 64

_JOIN_KEY_COLUMNS = ["key_hash", "key"]


def find_missed_dates(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Return row and ``stranded_trips`` counts for insertion dates not covered by any request.

    ``stranded_trips`` counts distinct trips with no duplicate inserted on a covered date.
    """
    insert_date = day_of("inserted_at")
    is_covered = is_on_dates(
        "inserted_at", collect_distinct_dates(requests, requested_date())
    )
    # Duplicates share a pickup day, so other days can be filtered out before the shuffle.
    pickup_days = collect_distinct_dates(trips.filter(~is_covered), pickup_day())
    has_covered_duplicate = F.max(F.isnull("insert_date")).over(
        Window.partitionBy(*TRIP_COLUMNS)
    )
    return (
        filter_by_days(trips, "pickup_datetime", pickup_days)
        .groupBy(*TRIP_COLUMNS, F.when(~is_covered, insert_date).alias("insert_date"))
        .count()
        .withColumn("is_stranded", ~has_covered_duplicate)
        .filter(F.isnotnull("insert_date"))
        .groupBy("insert_date")
        .agg(
            F.sum("count").alias("num_rows"),
            F.count_if("is_stranded").alias("stranded_trips"),
        )
    )


def _union_source_and_target(trips: DataFrame, records: DataFrame) -> DataFrame:
    """Tag and union both tables. Grouping the result is null-safe and pre-aggregates duplicates."""
    sides = ((trips, True), (records, False))
    return union_by_name(
        df.withColumn("is_stored", F.lit(is_stored)) for df, is_stored in sides
    )


def reconcile(trips: DataFrame, records: DataFrame) -> DataFrame:
    """Count distinct matched, missing and unmatched trips and duplicate records per pickup day."""
    is_stored = F.col("is_stored")
    is_exported = F.col("records") > 0
    return (
        _union_source_and_target(trips, records)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.max(is_stored).alias("is_stored"), F.count_if(~is_stored).alias("records")
        )
        .groupBy(pickup_day())
        .agg(
            F.count_if(is_stored).alias("stored_trips"),
            F.sum("records").alias("exported_records"),
            F.count_if(is_stored & is_exported).alias("matched_trips"),
            F.count_if(~is_exported).alias("missing_trips"),
            F.count_if(~is_stored).alias("unmatched_trips"),
            (F.sum("records") - F.count_if(is_exported)).alias("surplus_records"),
        )
    )


def _null_safe_join_keys(*columns: str) -> list[Column]:
    """Build null-safe join keys. The hash comes first because structs are slow to sort."""
    return [fingerprint(*columns).alias("key_hash"), F.struct(*columns).alias("key")]


def _find_records_to_delete(
    salted_records: DataFrame, mismatches: DataFrame
) -> DataFrame:
    """Return duplicate and unmatched records, replicating each trip only for the salts it uses."""
    is_stored = F.col("is_stored")
    join_keys = _null_safe_join_keys("salt", *TRIP_COLUMNS)
    salted_mismatches = (
        mismatches.filter(F.col("records") > 0)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))))
        .filter(F.getbit("salts", "salt") == 1)
        .select(*join_keys, is_stored, F.col("record_id").alias("kept_id"))
    )
    action = F.when(is_stored, "delete_copy").otherwise("delete_unmatched")
    return (
        salted_records.select(*join_keys, "record_id")
        .join(salted_mismatches, _JOIN_KEY_COLUMNS)
        .filter(~is_stored | ~F.col("record_id").eqNullSafe(F.col("kept_id")))
        .select(action.alias("action"), "record_id", "key.*")
        .drop("salt")
    )


def synchronize(target: PickupTable, trips: DataFrame) -> DataFrame:
    """Sync a copy of the downstream table to one record per distinct trip and return the changes.

    Deduplication keeps the record with the smallest ``record_id``. Inserted records have a null
    ``record_id`` because ids are assigned by the downstream system.
    """
    is_stored = F.col("is_stored")
    record_count = F.col("records")
    salted_records = target.read().withColumn(
        "salt", F.pmod(F.hash("record_id"), _SALT_BUCKETS)
    )
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("salt"))
    mismatches = spill(
        _union_source_and_target(trips, salted_records)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.max(is_stored).alias("is_stored"),
            F.count_if(~is_stored).alias("records"),
            F.min("record_id").alias("record_id"),
            F.bit_or(salt_bit).alias("salts"),
            F.min(day_of("inserted_at")).alias("export_date"),
        )
        .filter(~is_stored | (record_count != 1))
    )
    inserts = mismatches.filter(record_count == 0)
    deletes = spill(_find_records_to_delete(salted_records, mismatches))
    if partitions := target.partitions_holding(
        collect_distinct_dates(mismatches, pickup_day())
    ):
        join_keys = _null_safe_join_keys("record_id", *TRIP_COLUMNS)
        existing = target.read(partitions).select("*", *join_keys)
        retained = spill(
            existing.join(
                deletes.select(*join_keys), _JOIN_KEY_COLUMNS, "left_anti"
            ).drop(*_JOIN_KEY_COLUMNS)
        )
        with target.warehouse.change() as txn:
            target.replace(txn, union_by_name([retained, inserts]), partitions)
    return deletes.union(inserts.select(F.lit("insert"), "record_id", *TRIP_COLUMNS))


def export_missed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insertion dates that still need a backfill, with their pending trip counts."""
    trips = read_snapshot(spark, data_dir, "trips")
    return find_missed_dates(trips, read_snapshot(spark, data_dir, "export_runs"))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that are missing, modified or duplicated downstream, per pickup day."""
    trips = read_snapshot(spark, data_dir, "trips")
    return reconcile(trips, read_snapshot(spark, data_dir, "exported_trips"))


def sync_export_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a stored copy of the downstream records and return the applied inserts and deletes."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "downstream"))
    target = PickupTable(warehouse, "records", schemas.EXPORTED_TRIP)
    with warehouse.change() as txn:
        target.append(txn, read_snapshot(spark, data_dir, "exported_trips"))
    return synchronize(target, read_snapshot(spark, data_dir, "trips"))
