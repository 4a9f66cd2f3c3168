"""Assign trips to the time-range chunks defined in a catalog, and compress those chunks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.functions.numbers import null_to_zero
from cabstand.functions.times import day_of, wall_clock
from cabstand.operators.lookup import Lookup
from cabstand.plans.store.compaction import get_partition_file_stats
from cabstand.plans.store.compression import COMPRESSION_DELAY, compressed
from cabstand.session import create_scratch_folder
from cabstand.sources.paths import Location
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.tables import Table, collect_distinct_dates, filter_by_days
from cabstand.sources.warehouse import Warehouse


def _filter_trip_chunks(catalog: DataFrame) -> DataFrame:
    """Filter out other tables' chunks and add each trip chunk's qualified name."""
    qualified_name = F.concat_ws(".", "chunk_schema", "chunk_name")
    return catalog.filter(F.col("parent_table") == "trip").withColumn(
        "chunk", qualified_name
    )


def _is_compression_due(as_of: datetime) -> Column:
    return ~F.col("is_compressed") & (
        F.col("range_end") <= wall_clock(as_of - COMPRESSION_DELAY)
    )


def _explode_by_day(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per ``day`` it spans, so a range join becomes an equi-join."""
    days = F.sequence(day_of("range_start"), day_of("range_end"))
    return chunks.filter(F.col("range_start") < F.col("range_end")).select(
        F.explode(days).alias("day"), "chunk_id", "range_start", "range_end"
    )


def _join_trips_to_chunks(chunks: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner join trips to ``chunks`` on pickup time, adding the chunk ID and time range."""
    pickup_time = F.col("pickup_datetime")
    in_range = (F.col("range_start") <= pickup_time) & (
        pickup_time < F.col("range_end")
    )
    join_keys = {"day": day_of("pickup_datetime")}
    return Lookup(_explode_by_day(chunks)).attach(
        trips, join_keys, "inner", where=in_range
    )


def build_chunk_inventory(
    trips: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each trip chunk's total and late-arriving row counts and whether compression is due."""
    chunks = _filter_trip_chunks(catalog)
    is_late = F.col("inserted_at") > F.col("range_end") + COMPRESSION_DELAY
    chunk_stats = (
        _join_trips_to_chunks(chunks, trips)
        .groupBy("chunk_id")
        .agg(
            F.count("*").alias("num_trips"),
            F.count_if(is_late).alias("late_trips"),
            F.max("inserted_at").alias("last_insert"),
        )
    )
    return chunks.join(chunk_stats, "chunk_id", "left").select(
        "chunk_id",
        "chunk",
        "range_start",
        "is_compressed",
        null_to_zero("num_trips").alias("num_trips"),
        null_to_zero("late_trips").alias("late_trips"),
        "last_insert",
        _is_compression_due(as_of).alias("policy_due"),
    )


class ChunkArchive:
    """A chunk catalog and a trip table with one partition per chunk compressed by this archive."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.warehouse = warehouse = Warehouse(spark, location)
        self.catalog = Table(warehouse, "catalog", schemas.CHUNK)
        self.trip = Table(
            warehouse, "trip", f"{schemas.STORED_TRIP}, chunk_id bigint", "chunk_id"
        )

    def register(self, catalog: DataFrame) -> None:
        """Append new chunks from ``catalog``, leaving already registered chunks unchanged."""
        with self.warehouse.change() as txn:
            self.catalog.append(
                txn, catalog.join(self.catalog.read(), "chunk_id", "left_anti")
            )

    def compress(
        self, trips: DataFrame, due_as_of: datetime | None = None
    ) -> DataFrame:
        """Compress the ``trips`` in uncompressed chunks and return statistics for those chunks.

        If ``due_as_of`` is set, only chunks due by then are compressed. The data files and the
        catalog's ``is_compressed`` flags are committed together.
        """
        catalog = self.catalog.read()
        should_compress = (
            _is_compression_due(due_as_of) if due_as_of else ~F.col("is_compressed")
        )
        chunks = _filter_trip_chunks(catalog).filter(should_compress)
        chunk_ids = [row.chunk_id for row in chunks.select("chunk_id").collect()]
        if chunk_ids:
            days = collect_distinct_dates(_explode_by_day(chunks), F.col("day"))
            chunk_trips = _join_trips_to_chunks(
                chunks, filter_by_days(trips, "pickup_datetime", days)
            )
            is_compressed = F.col("is_compressed") | F.col("chunk_id").isin(chunk_ids)
            with self.warehouse.change() as txn:
                compressed(self.trip).append(txn, chunk_trips)
                self.catalog.replace(
                    txn, catalog.withColumn("is_compressed", is_compressed)
                )
        return self._describe(chunk_ids)

    def _describe(self, chunk_ids: list[int]) -> DataFrame:
        chunk_stats = (
            self.trip.read(chunk_ids)
            .groupBy("chunk_id")
            .agg(
                F.count("*").alias("num_trips"),
                F.count_distinct(F.struct(*schemas.ROUTE_COLUMNS)).alias(
                    "num_segments"
                ),
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
            )
        )
        return (
            _filter_trip_chunks(self.catalog.read())
            .filter(F.col("chunk_id").isin(chunk_ids))
            .select("chunk_id", "chunk")
            .join(chunk_stats, "chunk_id", "left")
            .join(
                get_partition_file_stats(self.trip).drop("num_files"),
                "chunk_id",
                "left",
            )
            .fillna(0, ["num_trips", "num_segments", "stored_bytes"])
        )


def chunk_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 3, 31)
) -> DataFrame:
    """Report per-chunk statistics and which chunks are due under the one-day compression policy."""
    trips = read_snapshot(spark, data_dir, "trips")
    return build_chunk_inventory(
        trips, read_snapshot(spark, data_dir, "trip_chunks"), as_of
    )


def compress_trip_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the trip table's uncompressed chunks and return statistics for each."""
    archive = ChunkArchive(spark, create_scratch_folder(spark, "chunks"))
    archive.register(read_snapshot(spark, data_dir, "trip_chunks"))
    return archive.compress(read_snapshot(spark, data_dir, "trips"))
