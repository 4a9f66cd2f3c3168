"""Load locations and staged trips into an external relational database."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.operators.lookup import Lookup
from cabstand.operators.stacking import union_by_name
from cabstand.plans.ingest.loading import (
    OnLoadedCallback,
    classify_lines,
    notify_loaded,
)
from cabstand.plans.store.trip_store import split_locations
from cabstand.plans.zones.directory import ZoneIds
from cabstand.schemas import TRIP_COLUMNS
from cabstand.session import (
    get_parallelism,
    materialize,
    materialize_with_metrics,
    create_metadata_df,
    spill,
)
from cabstand.sources.database import Database
from cabstand.sources.paths import Location
from cabstand.sources.stage import Stage
from cabstand.sources.zone_files import read_lookup_csv

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProvisioningResult:
    """Per-file load results (``receipts``) and per-zone totals from the database (``zones``)."""

    receipts: DataFrame
    zones: DataFrame


def prepare_database(database: Database, zone_lookup: DataFrame) -> ZoneIds:
    """Create missing tables, insert valid locations, and return the ids trips may reference."""
    locations, _ = split_locations(zone_lookup)
    database.create_tables()
    database.add_locations(locations)
    location_ids = database.select("SELECT locationid FROM location")
    return ZoneIds(
        create_metadata_df(zone_lookup.sparkSession, location_ids, "locationid bigint")
    )


def load_into_database(
    lines: DataFrame, zone_ids: ZoneIds, database: Database, attempts: int = 2
) -> DataFrame:
    """Load staged files in parallel, one transaction each, and return a result row per file.

    A file is not loaded if it times out on all ``attempts`` or differs from a loaded file with the
    same name. Its result has ``problem`` set instead of ``rows_loaded``.
    """
    is_loadable = (F.col("outcome") == "loaded").alias("loadable")
    pending = spill(
        classify_lines(lines, zone_ids).select("stage_file", is_loadable, *TRIP_COLUMNS)
    )
    has_failed = F.isnotnull("problem")
    all_results = []
    for attempts_left in reversed(range(attempts)):
        results, metrics = materialize_with_metrics(
            database.load(pending), late=F.count_if(has_failed)
        )
        all_results.append(results.filter(~has_failed) if attempts_left else results)
        if not metrics["late"]:
            break
        _log.warning(
            "%d staged files failed; %d tries left", metrics["late"], attempts_left
        )
        failed_files = Lookup(results.filter(has_failed).select("stage_file"))
        pending = failed_files.attach(
            pending, {"stage_file": F.col("stage_file")}, "inner"
        )
    return union_by_name(all_results)


def read_zone_totals(spark: SparkSession, database: Database) -> DataFrame:
    """Return pickup and drop-off counts, total fare and latest pickup per zone, including null."""
    is_pickup = F.col("end") == 0
    endpoint_zones = F.posexplode(F.array("pulocationid", "dolocationid")).alias(
        "end", "zone"
    )
    totals = (
        database.read_trips(spark, get_parallelism(spark))
        .select("fare_amount", "pickup_datetime", endpoint_zones)
        .groupBy("zone")
        .agg(
            F.count_if(is_pickup).alias("num_pickups"),
            F.count_if(~is_pickup).alias("num_dropoffs"),
            F.sum(F.when(is_pickup, F.col("fare_amount"))).alias("total_fare"),
            F.max(F.when(is_pickup, F.col("pickup_datetime"))).alias("last_pickup"),
        )
    )
    locations = [
        *database.select("SELECT locationid, zone_name FROM location"),
        (None, None),
    ]
    return materialize(
        create_metadata_df(spark, locations, "locationid bigint, zone_name string")
        .join(totals, F.col("locationid").eqNullSafe(F.col("zone")), "left")
        .withColumns(
            {name: null_to_zero(name) for name in ("num_pickups", "num_dropoffs")}
        )
        .drop("zone")
    )


def provision_database(
    spark: SparkSession,
    database: Database,
    lookup_file: str,
    stage_folder: Location,
    on_loaded: OnLoadedCallback | None = None,
    attempts: int = 2,
) -> ProvisioningResult:
    """Set up the database and load the staged files into it. This operation is idempotent.

    Committed files are passed to ``on_loaded`` so that their owner can delete them.
    """
    stage = Stage(spark, stage_folder)
    zone_ids = prepare_database(database, read_lookup_csv(spark, lookup_file))
    load_results = load_into_database(stage.read_lines(), zone_ids, database, attempts)
    notify_loaded(stage, load_results.filter(F.isnull("problem")), on_loaded)
    return ProvisioningResult(load_results, read_zone_totals(spark, database))
