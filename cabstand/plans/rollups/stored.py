"""Aggregates materialized as tables and refreshed incrementally by day."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.session import materialize_with_metrics, create_scratch_folder
from cabstand.sources.tables import Grain, PickupTable, SmallPickupTable, filter_by_days
from cabstand.sources.trip_table import TripTable
from cabstand.sources.warehouse import Transaction, Warehouse


class StoredRollup(ABC):
    """A rollup table with one row per combination of ``keys``; the first key is a pickup date.

    Rows store partial aggregates, such as sums and counts instead of averages, so they can be
    merged across time periods and with new batches.
    """

    name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]
    table_type: ClassVar[type[PickupTable]] = SmallPickupTable

    def __init__(self, warehouse: Warehouse, grain: Grain = "month") -> None:
        self.warehouse = warehouse
        self.table = self.table_type(
            warehouse, self.name, self.schema, self.keys[0], grain
        )

    @abstractmethod
    def summarize(self, trips: DataFrame) -> DataFrame:
        """Aggregate ``trips`` into rollup rows."""

    @staticmethod
    @abstractmethod
    def merge(df: DataFrame, *keys: Column | str) -> DataFrame:
        """Merge partial aggregates into one row per combination of ``keys``."""

    def read(self) -> DataFrame:
        """Read the stored rows without the partition column."""
        return self.table.read().drop(self.table.partition_by)

    def add(self, txn: Transaction, new_trips: DataFrame) -> None:
        """Merge previously uncounted trips into the affected days without rereading older trips."""
        days = F.collect_set(self.keys[0])
        batch, metrics = materialize_with_metrics(self.summarize(new_trips), days=days)
        existing = self.table.read_days(metrics["days"]).drop(self.table.partition_by)
        merged = self.merge(existing.unionByName(batch), *self.keys)
        self.table.replace_days(txn, merged, metrics["days"])


class DailyRollup(StoredRollup):
    """A rollup by pickup ``day`` that can be recomputed from the trip table."""

    @classmethod
    def in_scratch(cls, trips: DataFrame) -> Self:
        """Build the rollup of ``trips`` in a scratch folder."""
        spark = trips.sparkSession
        rollup = cls(Warehouse(spark, create_scratch_folder(spark, cls.name)))
        rollup.rebuild(trips)
        return rollup

    def rebuild(self, trips: DataFrame) -> None:
        """Overwrite the table with the rollup of ``trips``."""
        with self.warehouse.change() as txn:
            self.table.replace(txn, self.summarize(trips))

    def refresh(self, trip_table: TripTable) -> list[date]:
        """Recompute and return the days with new rows since the last refresh, regardless of age.

        Reads only the affected partitions and does not rely on insertion timestamps.
        """
        days = trip_table.touched_days(self.name)
        if days:
            with self.warehouse.change() as txn:
                self.recompute(
                    txn, trip_table.read(trip_table.partitions_holding(days)), days
                )
                trip_table.caught_up(txn, self.name)
        return days

    def recompute(self, txn: Transaction, trips: DataFrame, days: list[date]) -> None:
        """Overwrite ``days`` with their rollup from ``trips``, removing groups with no trips."""
        aggregates = self.summarize(filter_by_days(trips, "pickup_datetime", days))
        self.table.replace_days(txn, aggregates, days)
