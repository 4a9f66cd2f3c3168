"""Zone-to-zone flow reports. Trips are aggregated by route before any graph algorithm runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.trips import duration_seconds, fare
from cabstand.operators.graphs import page_rank, shortest_paths
from cabstand.operators.percentiles import exact_percentiles, value_counts
from cabstand.schemas import ROUTE_COLUMNS
from cabstand.session import materialize
from cabstand.sources.snapshots import read_snapshot


def _drop_null_routes(trips: DataFrame) -> DataFrame:
    return trips.filter(F.isnotnull("pulocationid") & F.isnotnull("dolocationid"))


def compute_median_durations(trips: DataFrame) -> DataFrame:
    """Compute the exact median and count (``num_timed``) of positive durations per route."""
    counts = value_counts(_drop_null_routes(trips), ROUTE_COLUMNS, duration_seconds())
    medians = exact_percentiles(counts.filter(F.col("value") > 0), ROUTE_COLUMNS, [50])
    return medians.select(
        *ROUTE_COLUMNS,
        F.col("p50").alias("median_seconds"),
        F.col("num_values").alias("num_timed"),
    )


def build_flow_matrix(trips: DataFrame) -> DataFrame:
    """Compute trips in each direction, origin share, average fare and median duration per route."""
    num_trips = F.col("num_trips")
    zone_pair_window = Window.partitionBy(
        F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS)
    )
    return_trips = F.when(
        F.col("pulocationid") == F.col("dolocationid"), num_trips
    ).otherwise(F.sum(num_trips).over(zone_pair_window) - num_trips)
    origin_share = num_trips / F.sum(num_trips).over(Window.partitionBy("pulocationid"))
    return (
        _drop_null_routes(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("num_trips"), F.avg(fare()).alias("avg_fare_amount"))
        .join(compute_median_durations(trips), list(ROUTE_COLUMNS), "left")
        .select(
            *ROUTE_COLUMNS,
            num_trips,
            return_trips.alias("return_trips"),
            origin_share.alias("origin_share"),
            "avg_fare_amount",
            "median_seconds",
        )
    )


def rank_zones(trips: DataFrame) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its trip-weighted PageRank."""
    edges = (
        _drop_null_routes(trips)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    column_mapping = {
        "node": "locationid",
        "weight_out": "trips_out",
        "weight_in": "trips_in",
    }
    return page_rank(edges).withColumnsRenamed(column_mapping)


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find the fastest paths between zones over routes with at least ``min_trips`` timed trips."""
    inter_zone_trips = trips.filter(F.col("pulocationid") != F.col("dolocationid"))
    edges = materialize(
        compute_median_durations(inter_zone_trips)
        .filter(F.col("num_timed") >= min_trips)
        .select(*ROUTE_COLUMNS, F.col("median_seconds").alias("direct_seconds"))
    )
    paths = shortest_paths(edges.toDF("source", "target", "cost"))
    return paths.toDF(*ROUTE_COLUMNS, "best_seconds", "num_legs").join(
        edges, list(ROUTE_COLUMNS), "left"
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of the stored trips."""
    return build_flow_matrix(read_snapshot(spark, data_dir, "trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone PageRank: the long-run cab distribution if trips start at the last dropoff."""
    return rank_zones(read_snapshot(spark, data_dir, "trips"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between zones, including pairs with too few direct trips."""
    return travel_times(read_snapshot(spark, data_dir, "trips"))
