"""Trip table maintenance. Each operation updates the table and its rollups in one transaction."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.functions.numbers import null_to_zero
from cabstand.functions.trips import fare, pickup_day
from cabstand.plans.rollups.stored import DailyRollup
from cabstand.plans.rollups.summary import final_statistics
from cabstand.plans.store.trip_store import TripStore
from cabstand.session import materialize_with_metrics, create_scratch_folder, spill
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.tables import PickupTable, collect_distinct_dates
from cabstand.sources.warehouse import Warehouse

_DISTINCT_TRIP_SCHEMA = (
    f"{schemas.STORED_TRIP}, last_inserted_at timestamp_ntz, num_copies bigint"
)


def _overwrite_partitions(
    table: PickupTable,
    trips: DataFrame,
    days: list[date],
    rollups: Sequence[DailyRollup],
) -> None:
    """Overwrite the partitions containing ``days`` with ``trips`` and recompute the rollups."""
    if not days:
        return
    with table.warehouse.change() as txn:
        table.replace(txn, trips, table.partitions_holding(days))
        for rollup in rollups:
            rollup.recompute(txn, trips, days)


def delete_trips(
    table: PickupTable, condition: Column, rollups: Sequence[DailyRollup] = ()
) -> DataFrame:
    """Delete trips matching ``condition`` and return the deleted counts by pickup zone and day.

    A minimum cannot be updated by subtraction, so the rollups recompute the affected days.
    """
    deleted_counts, metrics = materialize_with_metrics(
        table.read()
        .filter(condition)
        .groupBy("pulocationid", pickup_day())
        .agg(F.count("*").alias("deleted_trips")),
        days=F.collect_set("day"),
    )
    stored = table.read(table.partitions_holding(metrics["days"]))
    _overwrite_partitions(
        table, stored.filter(~condition.eqNullSafe(True)), metrics["days"], rollups
    )
    return deleted_counts


def replace_month(store: TripStore, month: date, trips: DataFrame) -> None:
    """Overwrite ``month`` with ``trips``. A trip from another month fails the job.

    Trips that fail validation are quarantined, and rerunning the job does not duplicate them.
    """
    _, num_days = calendar.monthrange(month.year, month.month)
    days = [month.replace(day=offset + 1) for offset in range(num_days)]
    accepted, rejected = store.check(trips)
    with store.warehouse.change() as txn:
        store.trip.replace(txn, accepted, store.trip.partitions_holding(days))
        store.rejected_trips.append(
            txn, rejected.exceptAll(store.rejected_trips.read())
        )
        for rollup in store.rollups:
            if rollup.table.folder.entries():
                rollup.recompute(txn, accepted, days)


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its first and last insertion time and copy count.

    The result is range-partitioned by pickup time, ready to be written.
    """
    return (
        trips.groupBy(*schemas.TRIP_COLUMNS)
        .agg(
            F.min("inserted_at").alias("inserted_at"),
            F.max("inserted_at").alias("last_inserted_at"),
            F.count("*").alias("num_copies"),
        )
        .repartitionByRange(*schemas.PICKUP_ORDER)
    )


def deduplicate_table(
    table: PickupTable, rollups: Sequence[DailyRollup] = ()
) -> list[date]:
    """Keep only the earliest insertion of each trip, and return the days that had duplicates."""
    duplicates = (
        table.read().groupBy(*schemas.TRIP_COLUMNS).count().filter(F.col("count") > 1)
    )
    days = collect_distinct_dates(duplicates, pickup_day())
    if days:
        deduplicated = spill(
            deduplicate_trips(table.read(table.partitions_holding(days)))
        )
        _overwrite_partitions(table, deduplicated, days, rollups)
    return days


def compute_daily_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count, total fare and minimum fare per pickup day to reconcile a change."""
    return trips.groupBy(pickup_day()).agg(
        F.count("*").alias("num_trips"),
        F.sum(fare()).alias("total_fare"),
        F.min(fare()).alias("min_fare"),
    )


def dedupe_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip table without the duplicates from repeated loads, and read it back."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "distinct-trips"))
    table = PickupTable(warehouse, "trip", _DISTINCT_TRIP_SCHEMA)
    deduplicated = deduplicate_trips(read_snapshot(spark, data_dir, "trips"))
    with warehouse.change() as txn:
        table.append_as_distributed(txn, deduplicated)
    return table.read().drop(table.partition_by)


def refresh_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete refunds (negative fares) and return the updated summary of each affected group."""
    store = TripStore.in_scratch(spark, read_snapshot(spark, data_dir, "trips"))
    store.summary.rebuild(store.trip.read())
    deleted = delete_trips(store.trip, F.col("fare_amount") < 0, [store.summary])
    summary = store.summary.read()
    join_condition = [
        deleted.pulocationid.eqNullSafe(summary.pulocationid),
        deleted.day == summary.day,
    ]
    return (
        deleted.join(summary, join_condition, "left")
        .select(deleted.pulocationid, deleted.day, "deleted_trips", *final_statistics())
        .withColumn("num_trips", null_to_zero("num_trips"))
    )
