"""Deduplicated trip extracts for the downstream system.

Trips have no id, so rows are duplicates if all seven trip columns match (null-safe).
Exports are selected by insertion date so that late-arriving trips are not missed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.functions.times import day_of, is_on_dates, parse_date, utc_now
from cabstand.functions.trips import pickup_day, trip_key
from cabstand.operators.stacking import union_by_name
from cabstand.schemas import TRIP_COLUMNS
from cabstand.session import materialize_with_metrics, create_scratch_folder
from cabstand.sources.paths import Location
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.tables import Table, collect_distinct_dates, filter_by_days
from cabstand.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)

_EXTRACT_SCHEMA = f"trip_key string, {schemas.TRIP}, export_date date"
_MANIFEST_SCHEMA = "export_date date, day date, num_trips bigint"


def yesterday() -> date:
    """Return yesterday's UTC date, the insertion date covered by a nightly export."""
    return utc_now().date() - timedelta(days=1)


def requested_date() -> Column:
    """Return the insertion date a scheduler request targets, or null if it cannot be parsed.

    Nightly runs have no ``date_param`` and default to the day before ``fired_at``.
    """
    day_before = F.date_sub(day_of("fired_at"), 1)
    return F.when(F.isnull("date_param"), day_before).otherwise(
        parse_date(F.trim("date_param"))
    )


class Outbox:
    """A folder of extracts partitioned by export date, with a manifest of their contents.

    ``delivered`` holds trips that the downstream system received through other channels.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        delivered: DataFrame | None = None,
    ) -> None:
        self.warehouse = warehouse = Warehouse(spark, location)
        self.extracts = Table(warehouse, "extracts", _EXTRACT_SCHEMA, "export_date")
        self.manifest = Table(warehouse, "manifest", _MANIFEST_SCHEMA)
        self.rejected_requests = Table(
            warehouse, "rejected_requests", schemas.EXPORT_REQUEST
        )
        self._delivered = delivered

    def read(self) -> DataFrame:
        """Return all trips in the extracts, with their ``export_date``."""
        return self.extracts.read().select("export_date", *TRIP_COLUMNS)

    def extract_sizes(self) -> DataFrame:
        """Return ``num_trips`` per ``export_date``."""
        by_date = self.manifest.read().groupBy("export_date")
        return by_date.agg(F.sum("num_trips").alias("num_trips"))

    def export_day(self, trips: DataFrame, day: date | None = None) -> None:
        """Export the trips inserted on ``day``, which defaults to yesterday."""
        self.export_days(trips, [day or yesterday()])

    def export_days(self, trips: DataFrame, days: Iterable[date]) -> None:
        """Export several insertion dates in one pass, equivalent to exporting each in date order."""
        with self.warehouse.change() as txn:
            self.send(txn, trips.filter(is_on_dates("inserted_at", list(days))))

    def serve(self, trips: DataFrame, requests: DataFrame) -> None:
        """Export the dates in scheduler ``requests`` and quarantine requests with invalid dates."""
        invalid_requests = requests.filter(requested_date().isNull())
        new_rejections, metrics = materialize_with_metrics(
            invalid_requests.subtract(self.rejected_requests.read()),
            requests=F.count("*"),
        )
        if metrics["requests"]:
            with self.warehouse.change() as txn:
                self.rejected_requests.append(txn, new_rejections)
            _log.warning(
                "%d export requests have an unreadable date; see %s",
                metrics["requests"],
                self.rejected_requests.folder,
            )
        self.export_days(trips, collect_distinct_dates(requests, requested_date()))

    def send(self, txn: Transaction, trips: DataFrame) -> None:
        """Append each distinct undelivered trip to the extract for its earliest insertion date."""
        time_columns = ("pickup_datetime", "inserted_at")
        pickup_days, export_dates = trips.agg(
            *[F.collect_set(day_of(name)) for name in time_columns]
        ).first()
        if not pickup_days:
            return
        delivered = self._known_trips(pickup_days).select(
            *TRIP_COLUMNS, F.lit(True).alias("is_known")
        )
        candidates = trips.select(
            *TRIP_COLUMNS, day_of("inserted_at").alias("export_date")
        )
        # One groupBy both deduplicates and anti-joins, and partial aggregation reduces the shuffle.
        new_trips = (
            union_by_name([candidates, delivered])
            .groupBy(*TRIP_COLUMNS)
            .agg(
                F.min("export_date").alias("export_date"),
                F.max("is_known").alias("is_known"),
            )
            .filter(F.isnull("is_known"))
            .withColumn("trip_key", trip_key())
        )
        if len(export_dates) > 1:
            new_trips = self.extracts.arrange(new_trips)
        draft = self.extracts.append_as_distributed(txn, new_trips)
        exported_by_date = self.extracts.read_draft(draft).groupBy(
            "export_date", pickup_day()
        )
        self.manifest.append(txn, exported_by_date.agg(F.count("*").alias("num_trips")))

    def _known_trips(self, days: list[date]) -> DataFrame:
        """Return delivered trips for the given pickup days, using the manifest to prune extracts."""
        manifest_entries = self.manifest.read().filter(is_on_dates("day", days))
        sources = [
            self.extracts.read(
                collect_distinct_dates(manifest_entries, F.col("export_date"))
            )
        ]
        if self._delivered is not None:
            sources.append(self._delivered)
        return union_by_name(
            filter_by_days(df, "pickup_datetime", days) for df in sources
        )


def _process_export_requests(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    delivered = read_snapshot(spark, data_dir, "exported_trips")
    outbox = Outbox(spark, create_scratch_folder(spark, "outbox"), delivered)
    requests = read_snapshot(spark, data_dir, "export_runs").filter(condition)
    outbox.serve(read_snapshot(spark, data_dir, "trips"), requests)
    return outbox.read()


def daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduler's nightly exports and return the exported trips."""
    return _process_export_requests(spark, data_dir, F.isnull("date_param"))


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requested backfills and return the trips that were missing downstream."""
    return _process_export_requests(spark, data_dir, F.isnotnull("date_param"))
