"""The trip table, which records the affected pickup days in each transaction."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.functions.times import day_of, is_on_dates
from cabstand.sources.paths import StorePath
from cabstand.sources.tables import PickupTable
from cabstand.sources.warehouse import Transaction, MetadataSet, Warehouse


def _arrivals() -> Column:
    """Aggregate distinct (insertion date, pickup day) pairs. The date range bounds their count."""
    date_pair = F.struct(
        day_of("inserted_at").alias("inserted"), day_of("pickup_datetime").alias("day")
    )
    pair_strings = F.transform(
        F.collect_set(date_pair), lambda x: F.concat_ws(" ", x.inserted, x.day)
    )
    return F.array_join(pair_strings, ",").alias("arrivals")


class TripTable(PickupTable):
    """Stored trips, tracking the days with new rows separately for each consumer in ``followers``.

    Rollups and exports use this metadata, so they neither scan the table to find new rows nor
    depend on the order of insertion timestamps.
    """

    def __init__(self, warehouse: Warehouse, followers: Sequence[str] = ()) -> None:
        super().__init__(warehouse, "trip", schemas.STORED_TRIP)
        self._arrivals = MetadataSet(warehouse, "trip/_arrivals")
        self._touched = {
            name: MetadataSet(warehouse, f"{name}/_touched_days") for name in followers
        }

    def append_as_distributed(self, txn: Transaction, df: DataFrame) -> StorePath:
        """Append ``df`` and record its dates, collected by an ``Observation`` during the write."""
        if not self._arrivals.read() and self.folder.entries():
            self.reindex(txn)
        observation = Observation()
        staging_path = super().append_as_distributed(
            txn, df.observe(observation, _arrivals())
        )
        if staging_path.entries():
            self._record(txn, observation.get["arrivals"])
        return staging_path

    def reindex(self, txn: Transaction) -> None:
        """Mark all stored rows as new. Required after an external tool writes to the table."""
        self._record(txn, self.read().agg(_arrivals()).first()[0])

    def touched_days(self, consumer: str) -> list[date]:
        """Return the pickup days with new rows that ``consumer`` has not yet processed."""
        return sorted(map(date.fromisoformat, self._touched[consumer].read()))

    def caught_up(self, txn: Transaction, consumer: str) -> None:
        """Clear the pending days for ``consumer`` as part of ``txn``."""
        self._touched[consumer].clear(txn)

    def read_inserted(self, dates: Iterable[date]) -> DataFrame:
        """Read the rows inserted on ``dates``, listing only the partitions that received them."""
        dates = list(dates)
        iso_dates = set(map(date.isoformat, dates))
        date_pairs = [entry.rpartition(" ") for entry in self._arrivals.read()]
        days = [
            date.fromisoformat(day)
            for inserted, _, day in date_pairs
            if inserted in iso_dates
        ]
        df = self.read(self.partitions_holding(days) if date_pairs else None)
        return df.filter(is_on_dates("inserted_at", dates))

    def _record(self, txn: Transaction, serialized_pairs: str) -> None:
        date_pairs = list(filter(None, serialized_pairs.split(",")))
        self._arrivals.add(txn, date_pairs)
        for pending_days in self._touched.values():
            pending_days.add(txn, (pair.rpartition(" ")[2] for pair in date_pairs))
