"""Main ETL job: stage monthly raw files and load them into the trip table.

The job can be interrupted at any point and safely restarted. The store keeps one ledger of
loaded staged files and another of loaded raw files. The raw file ledger is shared with the
streaming ingest and persists after the staging area is cleared.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.errors import SkippedFilesError
from cabstand.functions.filenames import file_stem
from cabstand.functions.times import wall_clock
from cabstand.operators.stacking import union_by_name
from cabstand.plans.ingest.catalog import UNROUTABLE, validate_schemas, route_files
from cabstand.plans.ingest.loading import (
    OnLoadedCallback,
    batch_by_size,
    read_ledger_entries,
    load_stage,
)
from cabstand.plans.ingest.staging import (
    DEFAULT_BOUNDS,
    PickupBounds,
    to_staged_format,
    select_trips,
)
from cabstand.plans.store.trip_store import TripStore
from cabstand.plans.zones.directory import CORE_SERVICE_ZONE, ZoneIds
from cabstand.plans.zones.layer import build_service_zone_index
from cabstand.schemas import TRIP_COLUMNS
from cabstand.session import materialize
from cabstand.sources.eras import ERAS, Era
from cabstand.sources.paths import Location
from cabstand.sources.raw_files import RawFile, RawFolder
from cabstand.sources.stage import Stage, stem_of

_log = logging.getLogger(__name__)

# Raw bytes per batch. Each batch is loaded before the next is staged, which caps staging storage.
LOAD_BATCH_BYTES = 1024**4


@dataclass(frozen=True)
class EtlRun:
    """Result of an ETL run. Each load is identified by the ``inserted_at`` of its rows.

    ``skipped`` maps each raw file that could not be loaded to the reason.
    """

    store: TripStore
    transformed: list[str]
    skipped: dict[str, str]
    leftover_loads: list[datetime]
    new_loads: list[datetime]

    def loaded_files(self) -> DataFrame:
        """Return the ledger entries for the staged files loaded by this run."""
        return read_ledger_entries(self.store, self.leftover_loads + self.new_loads)

    def loaded_trips(self) -> DataFrame:
        """Return this run's trips, with ``origin`` 'staged' if previously staged, else 'raw'."""
        is_leftover = F.col("inserted_at").isin(*map(wall_clock, self.leftover_loads))
        is_new = F.col("inserted_at").isin(*map(wall_clock, self.new_loads))
        origin = F.when(is_leftover, "staged").otherwise("raw").alias("origin")
        dates = {load_time.date() for load_time in self.leftover_loads + self.new_loads}
        trips = self.store.trip.read_inserted(dates)
        return trips.filter(is_leftover | is_new).select(origin, *TRIP_COLUMNS)


def _classify_files(
    raw: RawFolder, files: list[RawFile]
) -> tuple[dict[str, Era], dict[str, str]]:
    """Validate schemas, then return each loadable file's era and the skip reasons for the rest."""
    listing = raw.listing(files)
    skip_reason = F.when(
        F.col("era") == UNROUTABLE, "outside the folders and years of all eras"
    ).when(F.isnull("footer_fields"), "not readable Parquet")
    routed = route_files(listing).join(listing, "file_path")
    validate_schemas(routed)
    eras_by_name = {era.name: era for era in ERAS}
    rows = routed.select("file_path", "era", skip_reason).collect()
    file_eras = {path: eras_by_name[era] for path, era, reason in rows if not reason}
    return file_eras, {path: reason for path, _, reason in rows if reason}


def _find_externally_staged_sources(
    stage: Stage, store: TripStore, source_files: list[str]
) -> list[str]:
    """Return source files matching a completed, externally staged folder not in the raw ledger."""
    folders = stage.finished_by_others()
    if folders:
        folders -= {
            row[0] for row in store.sources.read().select("folder").distinct().collect()
        }
    return [name for name in source_files if stem_of(name) in folders]


def run_etl(
    raw_folder: Location,
    stage_folder: Location,
    store: TripStore,
    zone_lookup: DataFrame,
    shapes: DataFrame | None,
    bounds: PickupBounds = DEFAULT_BOUNDS,
    service_zone: str = CORE_SERVICE_ZONE,
    *,
    on_loaded: OnLoadedCallback | None = None,
    allow_skipped: bool = False,
    wave_bytes: int = LOAD_BATCH_BYTES,
) -> EtlRun:
    """Load any previously staged files, then stage and load the pending raw files.

    Trips with only coordinates require ``shapes`` and are kept if both pickup and drop-off are in
    ``service_zone``. An unloadable raw file fails the run before anything is staged, unless
    ``allow_skipped`` is set. Folders staged by this run are deleted; previously staged files are
    passed to ``on_loaded`` after loading.
    """
    raw = RawFolder(store.spark, raw_folder)
    stage = Stage(store.spark, stage_folder)
    if not raw.root.exists():
        raise FileNotFoundError(f"there is no raw folder {raw.root}")
    zone_ids = ZoneIds(zone_lookup)
    leftover_loads = load_stage(stage, store, zone_ids, on_loaded)

    all_parts = raw.parts()
    pending_parts = materialize(store.unloaded(all_parts))
    files = {
        file.source_file: file for file in raw.files(pending_parts) + raw.empty_files()
    }
    prestaged = _find_externally_staged_sources(stage, store, list(files))
    file_eras, skipped = _classify_files(
        raw, [files[name] for name in sorted(files.keys() - set(prestaged))]
    )
    stem_counts = Counter(map(stem_of, prestaged))
    collision_reason = "one finished stage folder stands for several files of this name"
    skipped |= {
        name: collision_reason for name in prestaged if stem_counts[stem_of(name)] > 1
    }
    skipped |= dict.fromkeys(store.changed(all_parts), "changed since it was loaded")
    if skipped and not allow_skipped:
        raise SkippedFilesError(skipped)
    for name, reason in skipped.items():
        _log.warning("skipping %s: %s", name, reason)
    if shapes is None and any(era.has_coordinates for era in file_eras.values()):
        raise ValueError("the files before 2011 need zone shapes")
    if loaded_sources := [name for name in prestaged if name not in skipped]:
        loaded_parts = pending_parts.filter(F.col("source_file").isin(loaded_sources))
        with store.warehouse.change() as txn:
            store.sources.append(
                txn, loaded_parts.withColumn("folder", file_stem(F.col("source_file")))
            )

    zone_index = (
        None
        if shapes is None
        else build_service_zone_index(shapes, zone_lookup, service_zone)
    )
    new_loads = []
    for batch in batch_by_size(
        {name: files[name].size_bytes for name in file_eras}, wave_bytes
    ):
        trips = union_by_name(
            select_trips(raw.read(era_files, era.schema), era, zone_index, bounds)
            for era in ERAS
            if (era_files := [files[name] for name in batch if file_eras[name] == era])
        )
        stage.write(to_staged_format(trips), batch, pending_parts)
        _log.info("staged %d raw files", len(batch))
        new_loads += load_stage(stage, store, zone_ids)
    return EtlRun(store, sorted(file_eras), skipped, leftover_loads, new_loads)
