"""Parse and validate staged lines, and load each file exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.errors import ConstraintError
from cabstand.functions.numbers import parse_bigint, parse_double, parse_int
from cabstand.functions.times import parse_time, utc_now, wall_clock
from cabstand.functions.trips import fare, pickup_day
from cabstand.operators.lookup import Lookup
from cabstand.operators.stacking import union_by_name
from cabstand.plans.store.trip_store import TripStore
from cabstand.plans.zones.directory import ZoneIds
from cabstand.schemas import TRIP_COLUMNS, TRIP_TYPES
from cabstand.session import materialize_with_metrics, spill
from cabstand.sources.paths import StorePath, parallel_map
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.stage import Stage
from cabstand.sources.tables import collect_distinct_dates
from cabstand.sources.warehouse import Transaction

_log = logging.getLogger(__name__)

LINE_OUTCOMES = ("malformed", "no_passenger_count", "no_time", "unknown_zone", "loaded")

# These outcomes indicate an upstream error and are quarantined. Incomplete trips are expected.
_QUARANTINED_OUTCOMES = ("malformed", "unknown_zone")

# Limits the work lost to an interruption. Folders are never split, so a large one can exceed it.
BYTES_PER_LOAD = 256 * 1024**3

OnLoadedCallback = Callable[[list[StorePath]], object]

_FILES_PER_CALLBACK = 10_000

_PARSERS = {
    "double": parse_double,
    "int": parse_int,
    "bigint": parse_bigint,
    "timestamp_ntz": parse_time,
}


def _parse_field(name: str, allow_non_finite: Column | None) -> Column:
    text = F.trim(F.get("fields", TRIP_COLUMNS.index(name)))
    value = _PARSERS[TRIP_TYPES[name]](text)
    if allow_non_finite is None or TRIP_TYPES[name] != "double":
        return value
    is_allowed_non_finite = text.isin("NaN", "Infinity", "-Infinity") & allow_non_finite
    return F.when(is_allowed_non_finite, text.try_cast("double")).otherwise(value)


def classify_lines(
    lines: DataFrame, zone_ids: ZoneIds, allow_non_finite: Column | None = None
) -> DataFrame:
    """Parse ``line_text`` into the trip columns and assign each line the first matching outcome.

    Fields are split on every comma and trimmed; unparseable ones become null. ``allow_non_finite``
    flags lines written from typed values, where NaN or infinity is the source distance or fare.
    """
    fields = {name: _parse_field(name, allow_non_finite) for name in TRIP_COLUMNS}
    parsed = lines.withColumn("fields", F.split("line_text", ",")).withColumns(
        {"is_malformed": F.size("fields") != len(fields), **fields}
    )
    outcome = (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.isnull("passenger_count"), "no_passenger_count")
        .when(F.isnull("pickup_datetime") | F.isnull("dropoff_datetime"), "no_time")
        .when(F.col("has_unlisted_zone"), "unknown_zone")
        .otherwise("loaded")
    )
    return zone_ids.flag_unlisted(parsed).select(
        *lines.drop("line_text").columns,
        *TRIP_COLUMNS,
        outcome.alias("outcome"),
        F.when(outcome.isin(*_QUARANTINED_OUTCOMES), F.col("line_text")).alias(
            "line_text"
        ),
    )


def _filter_loadable(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "loaded")


def summarize_files(classified: DataFrame, *group_columns: str) -> DataFrame:
    """Return per-file line counts by outcome, plus the loaded lines' pickup range and total fare."""
    is_loaded = F.col("outcome") == "loaded"
    loaded_pickup = F.when(is_loaded, F.col("pickup_datetime"))
    return classified.groupBy("stage_file", *group_columns).agg(
        F.count("*").alias("num_lines"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in LINE_OUTCOMES
        ],
        F.min(loaded_pickup).alias("first_pickup"),
        F.max(loaded_pickup).alias("last_pickup"),
        F.sum(F.when(is_loaded, fare())).alias("total_fare"),
    )


def load_lines(
    stage: Stage,
    store: TripStore,
    txn: Transaction,
    lines: DataFrame,
    zone_ids: ZoneIds,
    inserted_at: datetime,
) -> None:
    """Append the trips, rejected lines and ledger entries of complete files within ``txn``."""
    audit_columns = {"inserted_at": wall_clock(inserted_at)}
    parsed = classify_lines(
        lines, store.zone_ids(zone_ids), stage.wrote(F.col("stage_file"))
    )
    # Spill so lines are parsed only once. The draft folder is cleaned up on commit.
    classified = spill(parsed, txn.new_draft())
    rejected = classified.filter(F.col("outcome").isin(*_QUARANTINED_OUTCOMES))
    rows_by_table = {
        store.trip: _filter_loadable(classified).withColumns(audit_columns),
        store.rejected_lines: rejected.withColumnRenamed("outcome", "reason"),
        store.ledger: summarize_files(classified, "size_bytes").withColumns(
            audit_columns
        ),
    }
    parallel_map(lambda table: table.append(txn, rows_by_table[table]), rows_by_table)


def batch_by_size(sizes: Mapping[str, int], max_bytes: int) -> Iterator[list[str]]:
    """Yield sorted names in batches of up to ``max_bytes``. Oversized items get their own batch."""
    batch, batch_bytes = [], 0
    for name in sorted(sizes):
        if batch and batch_bytes + sizes[name] > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(name)
        batch_bytes += sizes[name]
    if batch:
        yield batch


def notify_loaded(
    stage: Stage, files: DataFrame, on_loaded: OnLoadedCallback | None
) -> None:
    """Call ``on_loaded``, if given, with batches of loaded file paths that are safe to delete."""
    if on_loaded:
        for paths in batched(stage.paths(files), _FILES_PER_CALLBACK):
            on_loaded(list(paths))


def with_load_state(files: DataFrame, store: TripStore) -> DataFrame:
    """Add ``is_loaded`` to staged files. Raise if a file's size has changed since it was loaded."""
    ledger_entry = F.struct(F.col("size_bytes").alias("size_bytes")).alias("entry")
    changed_file = F.when(
        F.col("entry.size_bytes") != F.col("size_bytes"), F.col("stage_file")
    )
    joined, metrics = materialize_with_metrics(
        files.join(
            store.ledger.read().select("stage_file", ledger_entry), "stage_file", "left"
        ),
        changed=F.min(changed_file),
    )
    if metrics["changed"]:
        raise ConstraintError(
            f"{metrics['changed']} is not the file that was loaded under that name"
        )
    return joined.select(*files.columns, F.isnotnull("entry").alias("is_loaded"))


def filter_unloaded_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Keep only lines from unloaded files. ``files`` must come from :func:`with_load_state`."""
    unloaded_files = Lookup(files.filter(~F.col("is_loaded")).select("stage_file"))
    return unloaded_files.attach(lines, {"stage_file": F.col("stage_file")}, "inner")


def load_stage(
    stage: Stage,
    store: TripStore,
    zone_ids: ZoneIds,
    on_loaded: OnLoadedCallback | None = None,
    bytes_per_load: int = BYTES_PER_LOAD,
    inserted_at: datetime | None = None,
) -> list[datetime]:
    """Load the staged files not yet in the store's ledger and return the insertion timestamps.

    A file's trips, ledger entry and raw file lineage are committed in one transaction, so it is
    loaded atomically and exactly once. Folders just written by ``stage`` are then deleted. All
    other loaded files, including those loaded by an earlier interrupted run, are passed to
    ``on_loaded`` so that their owner can delete them.
    """
    is_csv = F.col("stage_file").endswith(".csv")
    is_loaded = F.col("is_loaded")
    if not stage.root.exists():
        return []
    files = with_load_state(stage.files(), store)
    folder_stats = (
        files.groupBy("folder")
        .agg(
            F.sum(F.when(is_csv & ~is_loaded, F.col("size_bytes"))).alias("new_bytes"),
            F.bool_or(is_loaded).alias("is_begun"),
            F.bool_or(~stage.wrote(F.col("stage_file"))).alias("is_shared"),
        )
        .collect()
    )
    pending_bytes = {row.folder: row.new_bytes for row in folder_stats if row.new_bytes}
    started_folders = {row.folder for row in folder_stats if row.is_begun}
    shared_folders = {row.folder for row in folder_stats if row.is_shared}

    def record_lineage(txn: Transaction, folders: Collection[str]) -> None:
        if folders and stage.origins.folder.exists():
            origins = stage.origins.read().filter(F.col("folder").isin(*folders))
            if not (new_origins := origins.subtract(store.sources.read())).isEmpty():
                store.sources.append(txn, new_origins)

    def clean_up_folders(folders: Collection[str]) -> None:
        if remaining := set(folders) - stage.discard(set(folders) - shared_folders):
            notify_loaded(
                stage, files.filter(is_csv & F.col("folder").isin(remaining)), on_loaded
            )

    completed_folders = (stage.folders() | started_folders) - pending_bytes.keys()
    with store.warehouse.change() as txn:
        record_lineage(txn, completed_folders)
    clean_up_folders(completed_folders)
    load_times = []
    for batch in batch_by_size(pending_bytes, bytes_per_load):
        lines = stage.read_lines(batch)
        if started_folders.intersection(batch):
            lines = filter_unloaded_lines(
                lines, files.filter(F.col("folder").isin(batch))
            )
        load_times.append(inserted_at or utc_now())
        with store.warehouse.change() as txn:
            load_lines(stage, store, txn, lines, zone_ids, load_times[-1])
            record_lineage(txn, batch)
        _log.info("loaded %d stage folders", len(batch))
        clean_up_folders(batch)
    return load_times


def read_ledger_entries(store: TripStore, load_times: list[datetime]) -> DataFrame:
    """Return the ledger entries whose ``inserted_at`` is in ``load_times``."""
    return store.ledger.read().filter(
        F.col("inserted_at").isin(*map(wall_clock, load_times))
    )


def merge_lines(store: TripStore, lines: DataFrame, zone_ids: ZoneIds) -> DataFrame:
    """Insert and return the distinct staged trips not in the store, with their ``num_lines``.

    Use this for files that may have been loaded without a ledger entry. Duplicates share a pickup
    day, so only stored trips from the staged pickup days are compared.
    """
    classified = classify_lines(lines, store.zone_ids(zone_ids))
    staged = _filter_loadable(spill(classified.select("outcome", *TRIP_COLUMNS)))
    stored = store.trip.read_days(collect_distinct_dates(staged, pickup_day()))
    new_trips = spill(
        union_by_name([staged, stored.withColumn("is_stored", F.lit(True))])
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count("*").alias("num_lines"), F.max("is_stored").alias("is_stored"))
        .filter(F.isnull("is_stored"))
        .drop("is_stored")
    )
    with store.warehouse.change() as txn:
        store.trip.append(
            txn, new_trips.withColumn("inserted_at", wall_clock(utc_now()))
        )
    return new_trips


def staged_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staged file's lines by load outcome, without loading them."""
    zone_ids = ZoneIds(read_snapshot(spark, data_dir, "zone_lookup"))
    classified = classify_lines(
        read_snapshot(spark, data_dir, "staged_lines"), zone_ids
    )
    return summarize_files(classified).select("stage_file", "num_lines", *LINE_OUTCOMES)


def merge_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge leftover staged lines into a copy of the trip table and return the inserted trips."""
    store = TripStore.in_scratch(spark, read_snapshot(spark, data_dir, "trips"))
    zone_ids = ZoneIds(read_snapshot(spark, data_dir, "zone_lookup"))
    return merge_lines(store, read_snapshot(spark, data_dir, "staged_lines"), zone_ids)
