"""Nightly trip store job: load, refresh, compress and export.

Each step detects its own pending work, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.functions.times import wall_clock
from cabstand.functions.trips import pickup_day
from cabstand.operators.stacking import union_by_name
from cabstand.plans.export.outbox import Outbox
from cabstand.plans.ingest.loading import OnLoadedCallback, load_stage
from cabstand.plans.rollups.summary import DailySummary, final_statistics
from cabstand.plans.store.compression import compress_partitions
from cabstand.plans.store.trip_store import TripStore
from cabstand.session import materialize
from cabstand.sources.paths import Location
from cabstand.sources.stage import Stage


def run_nightly_job(
    store: TripStore,
    stage_dir: Location,
    export_dir: Location,
    inserted_at: datetime,
    delivered_trips: DataFrame | None = None,
    on_loaded: OnLoadedCallback | None = None,
) -> DataFrame:
    """Load staged files as of ``inserted_at``, run store maintenance and export that date's trips.

    Returns one row per stored pickup day with the number of trips loaded by this run, the number
    in the run date's extract, and the rollup totals. ``delivered_trips`` contains trips that the
    downstream system already has.
    """
    run_date = inserted_at.date()

    def count_inserted_trips(count_col: str) -> DataFrame:
        run_date_trips = store.trip.read_inserted([run_date])
        batch_trips = run_date_trips.filter(
            F.col("inserted_at") == wall_clock(inserted_at)
        )
        return materialize(
            batch_trips.groupBy(pickup_day()).agg(F.count("*").alias(count_col))
        )

    counts_before = count_inserted_trips("before")
    stage = Stage(store.spark, stage_dir)
    load_stage(stage, store, store.zone_ids(), on_loaded, inserted_at=inserted_at)
    store.refresh_rollups()
    compress_partitions(store.trip, inserted_at)
    outbox = Outbox(store.spark, export_dir, delivered_trips)
    outbox.export_day(store.trip.read_inserted([run_date]), run_date)

    manifest = outbox.manifest.read().filter(F.col("export_date") == run_date)
    daily_counts = (
        union_by_name(
            [
                counts_before,
                count_inserted_trips("after"),
                manifest.select("day", F.col("num_trips").alias("sent")),
            ]
        )
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("before", "after", "sent")])
    )
    return (
        DailySummary.merge(store.summary.read(), "day")
        .select("day", *final_statistics())
        .join(store.sketches.read().select("day", "num_distances"), "day")
        .join(daily_counts, "day", "left")
        .select(
            "day",
            (null_to_zero("after") - null_to_zero("before")).alias("loaded_trips"),
            null_to_zero("sent").alias("sent_trips"),
            "num_trips",
            "num_distances",
            "avg_fare_amount",
        )
    )
