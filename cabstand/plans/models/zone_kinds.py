"""Cluster pickup zones by their hourly demand profiles."""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.session import materialize
from cabstand.sources.snapshots import read_snapshot

# With zero tolerance, k-means converges when no centroid moves, normally well before this limit.
_MAX_ITERATIONS = 10_000


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute a ``profile`` of 24 hourly trip shares and the peak hour for each pickup zone.

    Zones with fewer than ``min_trips`` trips are excluded.
    """
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(
            F.try_element_at("by_hour", hour) / F.col("num_trips"), F.lit(0.0)
        ),
    )
    peak_hour = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    return (
        trips.filter(F.isnotnull("pulocationid"))
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("num_trips"), counts_by_hour.alias("by_hour"))
        .filter(F.col("num_trips") >= min_trips)
        .select("pulocationid", "num_trips", profile.alias("profile"))
        .withColumn("peak_hour", peak_hour)
    )


def _with_centroids(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's cluster centroid as ``centre``."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("centre", F.col("profile"))
    # A poor initialization can leave a cluster empty, so retry with new seeds until none is empty.
    for seed in count():
        kmeans = KMeans(
            featuresCol="profile",
            k=num_clusters,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        )
        model = kmeans.fit(profiles)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not settle in {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            centroids = F.lit(
                [centroid.tolist() for centroid in model.clusterCenters()]
            )
            return model.transform(profiles).withColumn(
                "centre", centroids[F.col("prediction")]
            )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def cluster_zones(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on :func:`build_hourly_profiles` output. A cluster's ID is its lowest zone ID."""
    clustered_df = _with_centroids(
        materialize(profiles.orderBy("pulocationid")), num_clusters
    )
    cluster_ids = clustered_df.groupBy("centre").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return clustered_df.join(cluster_ids, "centre").select(
        "pulocationid",
        "num_trips",
        "peak_hour",
        "cluster_id",
        _euclidean_distance("profile", "centre").alias("centre_distance"),
    )


def zone_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand, such as morning or night peaks."""
    return cluster_zones(build_hourly_profiles(read_snapshot(spark, data_dir, "trips")))
