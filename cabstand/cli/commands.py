"""CLI command handlers. Returned DataFrames are shown or written based on the output options.

The first line of a docstring is the command's help text.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.cli.reports import SNAPSHOT_JOBS, STORE_REPORTS
from cabstand.errors import ConstraintError
from cabstand.functions.times import is_on_dates, utc_now
from cabstand.plans.export import reconcile as reconciliation
from cabstand.plans.export.outbox import Outbox, yesterday
from cabstand.plans.ingest import catalog
from cabstand.plans.ingest.etl import run_etl
from cabstand.plans.ingest.loading import (
    OnLoadedCallback,
    read_ledger_entries,
    load_stage,
)
from cabstand.plans.ingest.provisioning import provision_database
from cabstand.plans.ingest.staging import PickupBounds
from cabstand.plans.rollups.exact import compute_exact_threshold
from cabstand.plans.rollups.sketches import estimate_threshold, filter_above_threshold
from cabstand.plans.store import compaction, compression, upkeep
from cabstand.plans.store.access import dump_in_pickup_order, preview_store
from cabstand.plans.store.nightly import run_nightly_job
from cabstand.plans.store.publishing import publish_catalog
from cabstand.plans.store.trip_store import TripStore
from cabstand.plans.zones.directory import filter_by_service_zone
from cabstand.sources.database import Database
from cabstand.sources.raw_files import RawFolder
from cabstand.sources.stage import Stage
from cabstand.sources.zone_files import read_lookup_csv, read_shape_file
from cabstand.streaming.ingest import ingest_zoned_files, load_staged_files

_log = logging.getLogger(__name__)


def _open(spark: SparkSession, store_path: str) -> TripStore:
    """Open an existing store, failing fast so a mistyped path is not treated as an empty store."""
    store = TripStore(spark, store_path)
    if not store.location.data_files():
        raise FileNotFoundError(f"there is no store at {store.root}; run 'setup' first")
    return store


def _list_raw_files(spark: SparkSession, raw_path: str) -> DataFrame:
    folder = RawFolder(spark, raw_path)
    return folder.listing(folder.files())


def setup(
    spark: SparkSession, store_path: str, lookup_path: str, trips_path: str | None
) -> DataFrame:
    """Create any missing store tables and load the zone lookup."""
    store = TripStore(spark, store_path)
    trips = (
        spark.read.schema(schemas.STORED_TRIP).parquet(trips_path)
        if trips_path
        else None
    )
    store.setup(read_lookup_csv(spark, lookup_path), trips)
    return store.describe()


def plan_downloads(
    spark: SparkSession, raw_path: str, first_month: date, last_month: date
) -> DataFrame:
    """List the monthly raw files that are missing or unreadable."""
    plan = catalog.plan_downloads(
        _list_raw_files(spark, raw_path), first_month, last_month
    )
    return plan.filter(F.col("status") != "present").orderBy("file_month")


def audit_schemas(spark: SparkSession, raw_path: str) -> DataFrame:
    """List missing fields and type mismatches in the raw files."""
    return catalog.audit_schemas(_list_raw_files(spark, raw_path))


def etl(
    spark: SparkSession,
    store_path: str,
    raw_path: str,
    stage_path: str,
    shapes_path: str,
    first_pickup: datetime,
    last_pickup: datetime,
    service_zone: str,
    on_loaded: OnLoadedCallback | None,
    allow_skipped: bool,
) -> DataFrame:
    """Incrementally load raw files, then refresh the rollups."""
    store = _open(spark, store_path)
    if filter_by_service_zone(store.location.read(), service_zone).isEmpty():
        raise ConstraintError(f"no location has the service zone {service_zone!r}")
    result = run_etl(
        raw_path,
        stage_path,
        store,
        store.location.read(),
        read_shape_file(spark, shapes_path),
        PickupBounds(first_pickup, last_pickup),
        service_zone,
        on_loaded=on_loaded,
        allow_skipped=allow_skipped,
    )
    store.refresh_rollups()
    return result.loaded_files()


def load(
    spark: SparkSession,
    store_path: str,
    stage_path: str,
    on_loaded: OnLoadedCallback | None,
) -> DataFrame:
    """Incrementally load staged CSV files, then refresh the rollups."""
    store = _open(spark, store_path)
    insertions = load_stage(
        Stage(spark, stage_path), store, store.zone_ids(), on_loaded
    )
    store.refresh_rollups()
    return read_ledger_entries(store, insertions)


def load_database(
    spark: SparkSession,
    module: str,
    connection: str,
    lookup_path: str,
    stage_path: str,
    seconds_per_file: float,
    on_loaded: OnLoadedCallback | None,
) -> DataFrame:
    """Create and populate the location and trip tables in a relational database."""
    database = Database.of(module, connection, seconds_per_file)
    result = provision_database(spark, database, lookup_path, stage_path, on_loaded)
    if failed_files := result.receipts.filter(F.isnotnull("problem")).take(100):
        lines = [f"{row.stage_file}: {row.problem}" for row in failed_files]
        raise TimeoutError("files were not loaded, among them:\n" + "\n".join(lines))
    return result.zones.orderBy("locationid")


def nightly(
    spark: SparkSession,
    store_path: str,
    stage_path: str,
    outbox_path: str,
    inserted_at: datetime | None,
    on_loaded: OnLoadedCallback | None,
) -> DataFrame:
    """Load staged files, refresh rollups, compress eligible partitions and run the daily export."""
    store = _open(spark, store_path)
    now = inserted_at or utc_now()
    daily_report = run_nightly_job(
        store, stage_path, outbox_path, now, on_loaded=on_loaded
    )
    return daily_report.orderBy(F.desc("day"))


def watch_raw(
    spark: SparkSession,
    store_path: str,
    raw_path: str,
    first_pickup: datetime,
    last_pickup: datetime,
    every: str | None,
) -> None:
    """Stream new raw files with zone IDs into the store and refresh the rollups."""
    store = _open(spark, store_path)
    bounds = PickupBounds(first_pickup, last_pickup)
    zone_ids = store.zone_ids()
    stream = ingest_zoned_files(
        raw_path, store, zone_ids, bounds, every=every, refresh=True
    )
    stream.awaitTermination()


def watch_stage(
    spark: SparkSession, store_path: str, stage_path: str, every: str | None
) -> None:
    """Stream new staged CSV files into the store and refresh the rollups."""
    store = _open(spark, store_path)
    stage = Stage(spark, stage_path)
    zone_ids = store.zone_ids()
    load_staged_files(
        stage, store, zone_ids, every=every, refresh=True
    ).awaitTermination()


def refresh(spark: SparkSession, store_path: str, rebuild: bool) -> None:
    """Recompute the rollups for days with new trips since the last refresh."""
    store = _open(spark, store_path)
    if rebuild:
        with store.warehouse.change() as txn:
            store.trip.reindex(txn)
        with store.warehouse.change() as txn:
            for rollup in store.rollups:
                rollup.table.replace(txn, rollup.summarize(store.trips()))
                store.trip.caught_up(txn, rollup.name)
    else:
        store.refresh_rollups()


def preview(spark: SparkSession, store_path: str) -> None:
    """Show five rows each of the locations, trips, long trips and daily summary."""
    for name, df in preview_store(_open(spark, store_path)).items():
        print(name)
        df.show(truncate=False)


def schema(spark: SparkSession, store_path: str, name: str) -> None:
    """Print a table's schema and five sample rows."""
    df = _open(spark, store_path).public_tables()[name]
    df.printSchema()
    df.show(5)


def long_trips(
    spark: SparkSession,
    store_path: str,
    percent: int,
    exact: bool,
    days: list[date] | None,
) -> DataFrame:
    """Find all trips whose distance exceeds the given percentile."""
    store = _open(spark, store_path)
    trips = store.trips()
    sketches = store.sketches.read()
    if days:
        period = datetime.combine(min(days), time.min), datetime.combine(
            max(days), time.max
        )
        trips = store.trip.read_period(*period)
        sketches = store.sketches.table.read_period(*period)
    threshold = (
        compute_exact_threshold(trips, percent)
        if exact
        else estimate_threshold(sketches, percent)
    )
    return filter_above_threshold(trips.select(*schemas.TRIP_COLUMNS), threshold)


def report(spark: SparkSession, store_path: str, name: str) -> DataFrame:
    """Compute a named report from the store."""
    return STORE_REPORTS[name](_open(spark, store_path))


def sql(spark: SparkSession, store_path: str, query: str) -> DataFrame:
    """Run Spark SQL over location, trip, pickup_location_daily_summary and trip_distance_daily."""
    _open(spark, store_path).register_views()
    return spark.sql(query)


def register(spark: SparkSession, store_path: str, database: str) -> None:
    """Register the store's tables and rollups in the Spark catalog."""
    publish_catalog(_open(spark, store_path), database)


def export(
    spark: SparkSession, store_path: str, outbox_path: str, dates: list[date] | None
) -> DataFrame:
    """Export the trips inserted yesterday, or backfill other dates."""
    outbox = Outbox(spark, outbox_path)
    dates = dates or [yesterday()]
    outbox.export_days(_open(spark, store_path).trip.read_inserted(dates), dates)
    return (
        outbox.extract_sizes()
        .filter(is_on_dates("export_date", dates))
        .orderBy("export_date")
    )


def reconcile(spark: SparkSession, store_path: str, records_path: str) -> DataFrame:
    """Count the trips that are missing, modified or duplicated downstream, per pickup day."""
    downstream_trips = spark.read.schema(schemas.TRIP).parquet(records_path)
    return reconciliation.reconcile(
        _open(spark, store_path).trips(), downstream_trips
    ).orderBy("day")


def dump(spark: SparkSession, store_path: str, target_path: str) -> None:
    """Write all trips, sorted by pickup time, to size-limited files."""
    dump_in_pickup_order(_open(spark, store_path).trips(), target_path)


def compact(spark: SparkSession, store_path: str) -> None:
    """Compact the small files produced by incremental loads."""
    store = _open(spark, store_path)
    for table in (store.trip, store.ledger, store.rejected_lines, store.rejected_trips):
        _log.info("merged %d files of %s", compaction.compact(table), table.name)


def compress(
    spark: SparkSession, store_path: str, unsettled_too: bool, merge: bool
) -> DataFrame:
    """Compress trip partitions that ended at least a day ago and list reclaimable storage."""
    store = _open(spark, store_path)
    as_of = None if unsettled_too else utc_now()
    partitions = compression.compress_partitions(store.trip, as_of, merge)
    _log.info("compressed %d partitions", len(partitions))
    return store.reclaimable()


def replace_month(
    spark: SparkSession, store_path: str, month: date, trips_path: str
) -> None:
    """Overwrite a month of trips with a republished version and update the rollups."""
    trips = spark.read.schema(schemas.STORED_TRIP).parquet(trips_path)
    upkeep.replace_month(_open(spark, store_path), month, trips)


def dedupe(spark: SparkSession, store_path: str) -> None:
    """Deduplicate trips, keeping the earliest insert of each, and update the rollups."""
    store = _open(spark, store_path)
    _log.info(
        "removed copies on %d days",
        len(upkeep.deduplicate_table(store.trip, store.rollups)),
    )


def delete(spark: SparkSession, store_path: str, where: str) -> DataFrame:
    """Delete the trips matching a SQL predicate and update the rollups."""
    store = _open(spark, store_path)
    return upkeep.delete_trips(store.trip, F.expr(where), store.rollups)


def drop_trips(spark: SparkSession, store_path: str) -> None:
    """Detach the trips and their rollups from the store, keeping the location table."""
    if archive_path := _open(spark, store_path).drop_trips():
        _log.info(
            "the trips are kept at %s; use a new stage folder to load again",
            archive_path,
        )


def snapshot(spark: SparkSession, name: str, data_path: str) -> DataFrame:
    """Run a job on a directory of snapshot tables without modifying them."""
    return SNAPSHOT_JOBS[name](spark, data_path)
