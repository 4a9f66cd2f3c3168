"""Streaming updates to stored rollups.

A watermark would drop trips that arrive years late, and without one Spark's state store would
retain every day indefinitely. The rollup table therefore serves as the state: each micro-batch is
aggregated and merged into the affected days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand import schemas
from cabstand.functions.numbers import null_to_zero
from cabstand.functions.times import day_of, month_of
from cabstand.functions.trips import fare, pickup_day
from cabstand.operators.spatial import ShapeIndex
from cabstand.plans.ingest.staging import DEFAULT_BOUNDS, PickupBounds, select_trips
from cabstand.plans.rollups.stored import StoredRollup
from cabstand.sources.eras import Era
from cabstand.sources.tables import PickupTable
from cabstand.sources.warehouse import Transaction, Warehouse
from cabstand.streaming.batches import apply_each_batch


def start_rollup_stream(
    rollup: StoredRollup, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of ``trips`` into ``rollup``, with no cutoff for late-arriving data."""
    return apply_each_batch(trips, rollup.warehouse, rollup.name, rollup.add, every)


class FinalizedDailyTotals(StoredRollup):
    """Daily totals whose on-time metrics are final once ``grace`` has elapsed after the day ends.

    Lateness is based on ``inserted_at`` rather than processing time, so replays produce the same
    totals. Late rows are also stored in full in ``late_trips`` for backfills.
    """

    name = "closed_days"
    keys = ("day",)
    schema = "day date, on_time_trips bigint, late_trips bigint, on_time_fare double"

    def __init__(
        self, warehouse: Warehouse, grace: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(warehouse)
        self.late_trips = PickupTable(warehouse, "late_trips", schemas.STORED_TRIP)
        day_start = day_of("pickup_datetime").cast("timestamp_ntz")
        self._is_late = F.col("inserted_at") >= day_start + (timedelta(days=1) + grace)

    def summarize(self, trips: DataFrame) -> DataFrame:
        return trips.groupBy(pickup_day()).agg(
            F.count_if(~self._is_late).alias("on_time_trips"),
            F.count_if(self._is_late).alias("late_trips"),
            null_to_zero(F.sum(F.when(~self._is_late, fare()))).alias("on_time_fare"),
        )

    @staticmethod
    def merge(df: DataFrame, *keys: Column | str) -> DataFrame:
        metric_columns = ("on_time_trips", "late_trips", "on_time_fare")
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in metric_columns]
        )

    def add(self, txn: Transaction, new_trips: DataFrame) -> None:
        super().add(txn, new_trips)
        self.late_trips.append(txn, new_trips.filter(self._is_late))


class MonthlyRouteCounts(StoredRollup):
    """Trip counts by pickup month, pickup zone and dropoff zone."""

    name = "monthly_route_counts"
    keys = ("month", *schemas.ROUTE_COLUMNS)
    schema = "month date, pulocationid bigint, dolocationid bigint, num_trips bigint"

    @staticmethod
    def summarize(trips: DataFrame) -> DataFrame:
        month = month_of("pickup_datetime").alias("month")
        return trips.groupBy(month, *schemas.ROUTE_COLUMNS).agg(
            F.count("*").alias("num_trips")
        )

    @staticmethod
    def merge(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("num_trips").alias("num_trips"))


def count_routes(
    route_counts: MonthlyRouteCounts,
    raw_trips: DataFrame,
    era: Era,
    shape_index: ShapeIndex,
    bounds: PickupBounds = DEFAULT_BOUNDS,
    every: str | None = None,
) -> StreamingQuery:
    """Map the coordinates in a ``raw_trips`` stream to zones and update ``route_counts``."""
    return start_rollup_stream(
        route_counts, select_trips(raw_trips, era, shape_index, bounds), every
    )
