"""Trip read queries: time ranges, latest trips per route, sorted dumps and previews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.operators.ordering import with_row_number
from cabstand.operators.stacking import union_by_name
from cabstand.plans.rollups.sketches import (
    DistanceSketches,
    estimate_threshold,
    filter_above_threshold,
)
from cabstand.plans.rollups.summary import DailySummary, compute_daily_statistics
from cabstand.plans.store.trip_store import TripStore
from cabstand.schemas import MEASURE_COLUMNS, ROUTE_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from cabstand.session import get_parallelism, create_scratch_folder
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.stage import MAX_ROWS_PER_FILE

# Spark zero-pads the task number in a file name to five digits and the file counter to three.
# File names sort in write order only if neither exceeds its width.
_MAX_DUMP_TASKS = 100_000
_FILES_PER_DUMP_TASK = 40

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def newest_per_route(trips: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` trips for each route, ranked in a ``recency`` column.

    Spark applies the limit in each task before the shuffle, so hot routes do not cause skew.
    """
    sort_cols = (*TIME_COLUMNS, *MEASURE_COLUMNS)
    route_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy(
        *map(F.desc_nulls_last, sort_cols)
    )
    recency = F.row_number().over(route_window).alias("recency")
    ranked_trips = trips.select(*ROUTE_COLUMNS, recency, *sort_cols)
    return ranked_trips.filter(F.col("recency") <= count)


def dump_in_pickup_order(
    trips: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write row-numbered trips to a new directory so that file name order matches pickup order."""
    min_tasks = trips.count() // (max_rows_per_file * _FILES_PER_DUMP_TASK)
    num_tasks = max(min_tasks, get_parallelism(trips.sparkSession))
    if num_tasks > _MAX_DUMP_TASKS:
        raise ValueError(
            "so many files would not sort by name; raise max_rows_per_file"
        )
    numbered_trips = with_row_number(
        trips.select(*TRIP_COLUMNS), schemas.PICKUP_ORDER, "trip_no", num_tasks
    )
    numbered_trips.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)


def build_preview_sections(
    locations: DataFrame,
    trips: DataFrame,
    sketches: DataFrame,
    summary: DataFrame,
    size: int = 5,
) -> dict[str, DataFrame]:
    """Return up to ``size`` arbitrary rows for each preview section.

    The sections are locations, trips, the top 10% of trips by distance and the daily summary.
    """
    daily_stats = compute_daily_statistics(summary)
    rounded_cols = {
        name: F.round(name, 2)
        for name, dtype in daily_stats.dtypes
        if dtype == "double"
    }
    sections = {
        "location": locations,
        "trip": trips,
        "long_trip": filter_above_threshold(trips, estimate_threshold(sketches)).drop(
            "threshold"
        ),
        "summary": daily_stats.withColumns(rounded_cols),
    }
    return {name: df.limit(size) for name, df in sections.items()}


def preview_store(store: TripStore) -> dict[str, DataFrame]:
    """Run :func:`build_preview_sections` on the store's tables without refreshing them."""
    return build_preview_sections(
        store.location.read(),
        store.trips(),
        store.sketches.read(),
        store.summary.read(),
    )


def to_json_rows(sections: dict[str, DataFrame]) -> DataFrame:
    """Union small sections with different schemas into one DataFrame of numbered JSON rows."""
    row_json = F.to_json(F.struct("*"), _JSON_OPTIONS).alias("row_json")
    section_dfs = [
        df.select(F.lit(name).alias("section"), row_json)
        for name, df in sections.items()
    ]
    row_no = F.row_number().over(Window.partitionBy("section").orderBy("row_json"))
    return union_by_name(section_dfs).select(
        "section", row_no.alias("row_no"), "row_json"
    )


def preview_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five rows each of locations, trips, long trips and the daily summary (read-only)."""
    trips = read_snapshot(spark, data_dir, "trips")
    locations = read_snapshot(spark, data_dir, "zone_lookup")
    sketches = DistanceSketches.summarize(trips)
    summary = DailySummary.summarize(trips)
    return to_json_rows(build_preview_sections(locations, trips, sketches, summary))


def read_pickup_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2022, 12, 23, 18),
    end: datetime = datetime(2023, 1, 9),
) -> DataFrame:
    """Store trips partitioned by pickup time and read a time range using partition pruning."""
    store = TripStore.in_scratch(spark, read_snapshot(spark, data_dir, "trips"))
    return store.trip.read_period(start, end).select(*TRIP_COLUMNS)


def latest_trips_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest trips for each pickup and drop-off zone pair."""
    return newest_per_route(read_snapshot(spark, data_dir, "trips"))


def trips_in_pickup_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips to size-limited files, globally sorted by pickup time, and read them back."""
    output_dir = create_scratch_folder(spark, "ordered-dump") / "trips"
    dump_in_pickup_order(read_snapshot(spark, data_dir, "trips"), output_dir.uri)
    return spark.read.schema(f"trip_no bigint, {schemas.TRIP}").parquet(
        output_dir.literal
    )
