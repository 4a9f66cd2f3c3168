"""Trip store tables and the validation rules applied to incoming rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.errors import ConstraintError
from cabstand.functions.times import day_of, utc_now
from cabstand.operators.stacking import union_by_name
from cabstand.plans.rollups.sketches import DistanceSketches
from cabstand.plans.rollups.summary import PUBLIC_COLUMNS, DailySummary
from cabstand.plans.zones.directory import ZoneIds
from cabstand.session import create_scratch_folder, create_metadata_df
from cabstand.sources.paths import Location, StorePath
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.tables import Table
from cabstand.sources.trip_table import TripTable
from cabstand.sources.warehouse import Transaction, Warehouse

_INITIAL_LOAD = "initial-load"
_LEDGER_SCHEMA = (
    "stage_file string, num_lines bigint, malformed bigint, no_passenger_count bigint, "
    "no_time bigint, unknown_zone bigint, loaded bigint, first_pickup timestamp_ntz, "
    "last_pickup timestamp_ntz, total_fare double, inserted_at timestamp_ntz, size_bytes bigint"
)
_REJECTED_LINE_SCHEMA = "stage_file string, line_text string, reason string"
_REJECTED_TRIP_SCHEMA = f"{schemas.STORED_TRIP}, reason string"


def split_locations(zone_lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lookup into valid rows and rows that exceed the text length limit.

    Raises ``ConstraintError`` if a ``locationid`` is null or duplicated.
    """
    id_counts = zone_lookup.groupBy("locationid").count()
    if invalid_keys := id_counts.filter(
        F.isnull("locationid") | (F.col("count") > 1)
    ).take(10):
        raise ConstraintError(
            f"locationid is null or repeated: {[row[0] for row in invalid_keys]}"
        )
    max_length = F.greatest(
        F.lit(0), *map(F.length, ("borough", "zone_name", "service_zone"))
    )
    is_within_limit = max_length <= schemas.MAX_LOCATION_TEXT
    return zone_lookup.filter(is_within_limit), zone_lookup.filter(~is_within_limit)


class TripStore:
    """A directory with location tables under ``zones/`` and all other tables under ``trips/``."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self.root = StorePath.at(spark, location)

        zone_warehouse = Warehouse(spark, self.root / "zones")
        self.location = Table(zone_warehouse, "location", schemas.LOCATION)
        self.rejected_locations = Table(
            zone_warehouse, "rejected_locations", schemas.LOCATION
        )

        self.warehouse = trip_warehouse = Warehouse(spark, self.root / "trips")
        self.trip = TripTable(
            trip_warehouse, followers=(DailySummary.name, DistanceSketches.name)
        )
        self.rejected_trips = Table(
            trip_warehouse, "rejected_trips", _REJECTED_TRIP_SCHEMA
        )
        self.rejected_lines = Table(
            trip_warehouse, "rejected_lines", _REJECTED_LINE_SCHEMA
        )
        self.ledger = Table(trip_warehouse, "loaded_files", _LEDGER_SCHEMA)
        self.sources = Table(trip_warehouse, "loaded_sources", schemas.LOADED_SOURCE)
        self.summary = DailySummary(trip_warehouse)
        self.sketches = DistanceSketches(trip_warehouse)
        self.rollups = (self.summary, self.sketches)
        self._main_tables = (
            self.location,
            self.trip,
            self.summary.table,
            self.sketches.table,
        )

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, trips: DataFrame | None = None
    ) -> TripStore:
        """Create a store in a scratch folder, optionally seeded with unvalidated ``trips``."""
        store = cls(spark, create_scratch_folder(spark, "store"))
        if trips is not None:
            with store.warehouse.change() as txn:
                store.trip.append(txn, trips)
        return store

    def setup(self, zone_lookup: DataFrame, trips: DataFrame | None = None) -> None:
        """Create missing tables and populate the store. ``trips`` are loaded only once."""
        for table in self._main_tables:
            table.create()
        self.load_locations(zone_lookup)
        if trips is not None and not self.warehouse.has_published(_INITIAL_LOAD):
            with self.warehouse.change(_INITIAL_LOAD) as txn:
                self.insert(txn, trips)
        self.refresh_rollups()

    def is_set_up(self) -> bool:
        """Return whether the location table exists. If it does, trips must reference its ids."""
        self.location.warehouse.recover()
        return self.location.folder.exists()

    def zone_ids(self, default: ZoneIds | None = None) -> ZoneIds:
        """Return the valid zone ids for new trips. ``default`` applies only before setup."""
        return (
            default
            if default and not self.is_set_up()
            else ZoneIds(self.location.read())
        )

    def unloaded(self, part_files: DataFrame) -> DataFrame:
        """Return the raw ``part_files`` that have not been recorded as loaded.

        Files are matched by full path or, in case the raw folder has moved, by relative path,
        size and modification time.
        """
        self.warehouse.recover()
        if not self.sources.folder.exists():
            return part_files
        loaded = self.sources.read()
        new_files = part_files.join(loaded, "file_path", "left_anti").join(
            loaded, ["relative_path", "size_bytes", "modified_ms"], "left_anti"
        )
        started_sources = part_files.join(new_files, "file_path", "left_anti").select(
            "source_file", F.lit(True).alias("is_begun")
        )
        return (
            new_files.join(started_sources.distinct(), "source_file", "left")
            .withColumn("is_whole", F.col("is_whole") & F.isnull("is_begun"))
            .select(part_files.columns)
        )

    def changed(self, part_files: DataFrame) -> list[str]:
        """Return the sources with a raw part file whose size has changed since it was loaded."""
        if not self.sources.folder.exists():
            return []
        loaded = self.sources.read().select(
            "file_path", F.col("size_bytes").alias("loaded_bytes")
        )
        resized = part_files.join(loaded, "file_path").filter(
            F.col("size_bytes") != F.col("loaded_bytes")
        )
        return [row[0] for row in resized.select("source_file").distinct().collect()]

    def trips(self) -> DataFrame:
        """Return all stored trips with their insertion timestamps."""
        return self.trip.read().drop(self.trip.partition_by)

    def load_locations(self, zone_lookup: DataFrame) -> None:
        """Overwrite the location table, quarantining rows that exceed the text length limit.

        Raises ``ConstraintError`` if a key is null or duplicated, or if a location referenced by
        stored trips would be removed.
        """
        locations, rejected = split_locations(zone_lookup)
        removed = self.location.read().join(locations, "locationid", "left_anti")
        if self.location.data_files() and not removed.isEmpty():
            zone_id = F.explode(F.array(*schemas.ROUTE_COLUMNS)).alias("locationid")
            if (
                referenced := self.trip.read()
                .select(zone_id)
                .distinct()
                .join(removed, "locationid")
                .take(10)
            ):
                raise ConstraintError(
                    f"stored trips refer to {sorted(row[0] for row in referenced)}"
                )
        with self.location.warehouse.change() as txn:
            self.location.replace(txn, locations)
            self.rejected_locations.replace(txn, rejected)

    def location_statuses(self) -> DataFrame:
        """Return all rows of the last location load, with ``status`` 'loaded' or 'too_long'."""
        loaded = self.location.read().withColumn("status", F.lit("loaded"))
        return loaded.union(
            self.rejected_locations.read().withColumn("status", F.lit("too_long"))
        )

    def check(
        self, trips: DataFrame, zone_ids: ZoneIds | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``trips`` into valid rows and rejected rows with a rejection ``reason``.

        If the store is not set up, zones are validated only when ``zone_ids`` is provided.
        """
        reason = F.when(
            F.isnull("pickup_datetime") | F.isnull("dropoff_datetime"), "no_time"
        )
        if zone_ids or self.is_set_up():
            trips = self.zone_ids(zone_ids).flag_unlisted(trips)
            reason = reason.when(F.col("has_unlisted_zone"), "unknown_zone")
        checked = trips.withColumn("reason", reason).select(
            self.rejected_trips.schema.names
        )
        return checked.filter(F.isnull("reason")), checked.filter(F.isnotnull("reason"))

    def insert(
        self, txn: Transaction, trips: DataFrame, zone_ids: ZoneIds | None = None
    ) -> None:
        """Append ``trips``, quarantining rows with a missing timestamp or an unknown zone id."""
        accepted, rejected = self.check(trips, zone_ids)
        self.trip.append(txn, accepted)
        self.rejected_trips.append(txn, rejected)

    def refresh_rollups(self) -> None:
        """Recompute both rollups for the days with new rows since their last refresh."""
        for rollup in self.rollups:
            rollup.refresh(self.trip)

    def drop_trips(self) -> StorePath | None:
        """Archive the trip table with its rollups and ledgers, and return the archive path.

        No files are deleted, so renaming that folder to ``trips`` restores the tables. Location
        tables are unaffected.
        """
        if not self.warehouse.root.exists():
            return None
        archive_path = self.root / f"trips-dropped-{utc_now():%Y%m%dT%H%M%S%f}"
        self.warehouse.root.move_to(archive_path)
        return archive_path

    def public_columns(self) -> dict[Table, list[str]]:
        """Map each of the four public tables to its columns as SQL expressions."""
        stored_columns = {
            table: [name for name in table.schema.names if name != table.partition_by]
            for table in self._main_tables
        }
        return stored_columns | {self.summary.table: list(PUBLIC_COLUMNS)}

    def public_tables(self) -> dict[str, DataFrame]:
        """Return the current contents of the public tables, keyed by table name."""
        columns = self.public_columns()
        return {
            table.name: table.read().selectExpr(columns[table]) for table in columns
        }

    def register_views(self) -> None:
        """Register the public tables as temp views. ``trip`` keeps its partition column."""
        for name, df in (
            self.public_tables() | {self.trip.name: self.trip.read()}
        ).items():
            df.createOrReplaceTempView(name)

    def reclaimable(self) -> DataFrame:
        """List the folders that are safe to delete while no job is writing, with their sizes."""
        folders = self.location.warehouse.reclaimable() + self.warehouse.reclaimable()
        rows = [(folder.uri, *folder.usage()) for folder in folders]
        return create_metadata_df(
            self.spark, rows, "folder string, num_files bigint, size_bytes bigint"
        )

    def describe(self) -> DataFrame:
        """Return the row count, rejected row count and pickup date range of each table."""
        table_stats = [
            _describe(self.location, F.lit(None).cast("date"), self.rejected_locations),
            _describe(self.trip, day_of("pickup_datetime"), self.rejected_trips),
            *[_describe(rollup.table, F.col("day")) for rollup in self.rollups],
        ]
        return union_by_name(table_stats)


def _describe(table: Table, day: Column, rejected: Table | None = None) -> DataFrame:
    num_rejected = rejected.read().agg(F.count("*")).scalar() if rejected else F.lit(0)
    totals = table.read().agg(
        F.count("*").alias("num_rows"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    return totals.select(
        F.lit(table.name).alias("table_name"),
        "num_rows",
        num_rejected.cast("bigint").alias("rejected_rows"),
        "first_day",
        "last_day",
    )


def setup_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a store from the zone lookup and trip snapshots, and return per-table statistics."""
    store = TripStore.in_scratch(spark)
    zone_lookup = read_snapshot(spark, data_dir, "zone_lookup")
    store.setup(zone_lookup, read_snapshot(spark, data_dir, "trips"))
    return store.describe()
