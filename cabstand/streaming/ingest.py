"""Streaming ingestion into the trip table. Set ``refresh`` to update rollups after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.filenames import parent_folder_name
from cabstand.functions.times import utc_now, wall_clock, truncate_to_seconds
from cabstand.plans.ingest.catalog import validate_schemas
from cabstand.plans.ingest.loading import (
    load_lines,
    filter_unloaded_lines,
    with_load_state,
)
from cabstand.plans.ingest.staging import DEFAULT_BOUNDS, PickupBounds, select_trips
from cabstand.plans.store.trip_store import TripStore
from cabstand.plans.zones.directory import ZoneIds
from cabstand.schemas import TIME_COLUMNS
from cabstand.session import materialize
from cabstand.sources.eras import COORDINATE_FOLDER, ERA_ZONED
from cabstand.sources.paths import Location
from cabstand.sources.raw_files import RawFolder
from cabstand.sources.stage import Stage
from cabstand.sources.warehouse import Transaction
from cabstand.streaming.batches import FILES_PER_BATCH, apply_each_batch


def ingest_zoned_files(
    landing_folder: Location,
    store: TripStore,
    zone_ids: ZoneIds,
    bounds: PickupBounds = DEFAULT_BOUNDS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    refresh: bool = False,
) -> StreamingQuery:
    """Ingest raw trip files from 2011 onward as they arrive, using the batch load's rules.

    The stream emits file names, and each file is validated and read using its own schema. An
    invalid file fails the query with an error naming it; the query can resume once the file is
    fixed or removed. Files already recorded by the batch load are skipped, and pre-2011 files are
    left to the batch load.
    """
    raw_folder = RawFolder(store.spark, landing_folder)
    is_zoned = parent_folder_name(F.col("source_file")) != COORDINATE_FOLDER

    def insert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        unloaded_parts = materialize(store.unloaded(materialize(batch_df)))
        files = raw_folder.files(unloaded_parts)
        validate_schemas(
            raw_folder.listing(files).withColumn("era", F.lit(ERA_ZONED.name))
        )
        trips = (
            select_trips(
                raw_folder.read(files, ERA_ZONED.schema), ERA_ZONED, bounds=bounds
            )
            .withColumns({name: truncate_to_seconds(name) for name in TIME_COLUMNS})
            .dropna(subset=["passenger_count", "dropoff_datetime"])
        )
        store.insert(
            txn, trips.withColumn("inserted_at", wall_clock(utc_now())), zone_ids
        )
        store.sources.append(
            txn, unloaded_parts.withColumn("folder", F.lit(None).cast("string"))
        )

    after_batch = store.refresh_rollups if refresh else None
    file_stream = raw_folder.parts(files_per_batch).filter(is_zoned)
    return apply_each_batch(
        file_stream, store.warehouse, "zoned-files", insert_batch, every, after_batch
    )


def load_staged_files(
    stage: Stage,
    store: TripStore,
    zone_ids: ZoneIds,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    refresh: bool = False,
) -> StreamingQuery:
    """Load staged files as they arrive, skipping any that a batch load recorded in the ledger."""

    def load_batch(txn: Transaction, lines: DataFrame) -> None:
        if store.ledger.folder.exists():
            files = lines.select("stage_file", "size_bytes").distinct()
            lines = filter_unloaded_lines(lines, with_load_state(files, store))
        load_lines(stage, store, txn, lines, zone_ids, utc_now())

    lines = stage.stream_lines(files_per_batch)
    after_batch = store.refresh_rollups if refresh else None
    return apply_each_batch(
        lines, store.warehouse, "staged-files", load_batch, every, after_batch
    )
