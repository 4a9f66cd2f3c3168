"""Streaming outputs from the trip table: downstream export and long-trip detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand import schemas
from cabstand.functions.times import wall_clock
from cabstand.plans.export.outbox import Outbox
from cabstand.plans.rollups.exact import compute_exact_threshold
from cabstand.plans.rollups.sketches import filter_above_threshold
from cabstand.sources.paths import Location
from cabstand.sources.tables import Table
from cabstand.sources.warehouse import MetadataValue, Warehouse
from cabstand.streaming.batches import apply_each_batch, create_checkpointed_writer


def export_continuously(
    outbox: Outbox, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Export each trip in an insertion-ordered stream once, however late its duplicates arrive.

    Deduplication uses the outbox's record of sent trips, which is shared with the nightly export.
    ``dropDuplicates`` would have to keep every trip ever seen in the state store.
    """
    return apply_each_batch(trips, outbox.warehouse, "export", outbox.send, every)


class LongTripMonitor:
    """Flags trips inserted from ``start`` onward that exceed the historical p90 distance."""

    def __init__(
        self, spark: SparkSession, location: Location, start: datetime
    ) -> None:
        self._warehouse = Warehouse(spark, location)
        self._is_history = F.col("inserted_at") < wall_clock(start)
        self._threshold = MetadataValue(self._warehouse, "_threshold")
        self.flagged = Table(
            self._warehouse, "flagged", f"{schemas.STORED_TRIP}, threshold double"
        )

    def threshold(self, stored_trips: DataFrame) -> float | None:
        """Return the distance threshold, or ``None`` if there are no historical trips.

        The value is persisted so that it stays fixed across restarts.
        """
        if self._threshold.read() is None:
            threshold_miles = compute_exact_threshold(
                stored_trips.filter(self._is_history)
            )
            with self._warehouse.change() as txn:
                self._threshold.write(
                    txn, "" if threshold_miles is None else repr(threshold_miles)
                )
        stored_threshold = self._threshold.read()
        return float(stored_threshold) if stored_threshold else None

    def watch(
        self, trips: DataFrame, stored_trips: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Stream ``trips`` above the threshold into ``flagged`` using Spark's file sink."""
        long_trips = filter_above_threshold(
            trips.filter(~self._is_history), self.threshold(stored_trips)
        )
        writer = create_checkpointed_writer(
            long_trips, self._warehouse.root / "_streams" / "long-trips", every
        )
        return writer.start(self.flagged.folder.uri, format="parquet")
