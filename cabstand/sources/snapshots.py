"""Read snapshots of pipeline inputs and state, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.operators.stacking import union_by_name
from cabstand.sources.eras import ERAS, Era

SNAPSHOT_SCHEMAS = {
    "trips": schemas.STORED_TRIP,
    "stored_daily_summary": schemas.SUMMARY_ENTRY,
    "trip_chunks": schemas.CHUNK,
    "staged_lines": schemas.STAGED_LINE,
    "store_listing": schemas.FILE_LISTING,
    "zone_lookup": schemas.LOCATION,
    "zone_shapes": schemas.ZONE_SHAPE,
    "export_runs": schemas.EXPORT_REQUEST,
    "exported_trips": schemas.EXPORTED_TRIP,
    **{f"raw_trips_{era.name}": f"source_file string, {era.schema}" for era in ERAS},
}


def read_snapshot(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_raw(spark: SparkSession, data_dir: str, era: Era) -> DataFrame:
    """Read an era's raw trips in their source schema, with a ``source_file`` column."""
    return read_snapshot(spark, data_dir, f"raw_trips_{era.name}")


def read_normalized(
    spark: SparkSession, data_dir: str, eras: Iterable[Era] = ERAS
) -> DataFrame:
    """Normalize and union the raw trips of ``eras`` without filtering, adding an ``era`` column."""
    return union_by_name(
        era.normalize(read_raw(spark, data_dir, era)).withColumn("era", F.lit(era.name))
        for era in eras
    )
