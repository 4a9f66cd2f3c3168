"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

import pyarrow
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.sources.paths import StorePath

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Writers rely on adaptive execution to split skewed partitions and coalesce small ones.
    "spark.sql.adaptive.enabled": "true",
    # Avoid falling back to sort-based aggregation when building one sketch per day or zone.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # With many small files, the default 4 MB open cost packs the few large ones into one task.
    "spark.sql.files.openCostInBytes": "64k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming and iterative jobs reuse generated code instead of recompiling at each step.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_LOCAL_SETTINGS = {
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    # Opening files dominates the cost of small writes, so spread them over several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Job results do not depend on this tuning."""
    settings = {**SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("cabstand").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        for key, value in _LOCAL_SETTINGS.items():
            spark.conf.set(key, settings.get(key, value))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cabstand-")
            StorePath.at(spark, checkpoint_dir).remove_at_exit()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> StorePath:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = StorePath.at(spark, get_shared_folder(spark)) / f"{prefix}-{uuid4().hex}"
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def spill(df: DataFrame, folder: StorePath | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Prefer this to :func:`materialize` for large results: Parquet is smaller and supports pruning.
    """
    folder = folder or create_scratch_folder(df.sparkSession, "spill") / "rows"
    df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.literal)


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job metadata, such as a file list, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
