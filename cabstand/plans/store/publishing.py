"""Register the store's tables in the Spark catalog for SQL access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from cabstand.functions.numbers import nan_to_null
from cabstand.operators.stacking import union_by_name
from cabstand.plans.store.trip_store import TripStore
from cabstand.session import materialize
from cabstand.sources.snapshots import read_snapshot


def publish_catalog(store: TripStore, database: str) -> None:
    """Publish the store's four tables as views that any session sharing the catalog can query.

    The views select the public columns from the table directories, so they reflect later loads
    and refreshes automatically. ``trip_by_partition`` also exposes the partition column for
    partition pruning; call this function again to register its new partitions.
    """
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, columns in store.public_columns().items():
        table.publish_view(f"`{database}`.`{table.name}`", columns)
    store.trip.register(f"`{database}`.`trip_by_partition`")


def _column_profile(position: int, field: StructField) -> Column:
    is_numeric = isinstance(field.dataType, NumericType)
    numeric_value = nan_to_null(
        (F.col(field.name) if is_numeric else F.lit(None)).cast("double")
    )
    return F.struct(
        F.lit(field.name.lower()).alias("column_name"),
        F.lit(position).alias("column_no"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("num_rows"),
        F.count_if(F.isnull(numeric_value if is_numeric else field.name)).alias(
            "num_missing"
        ),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.avg(numeric_value).alias("mean_value"),
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's type and missing value count, plus min, max and mean if numeric."""
    profiles = [
        _column_profile(position, field) for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )


def publish_store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and publish a store, then profile its location, trip and summary views."""
    store = TripStore.in_scratch(spark)
    database = f"cabstand_{uuid4().hex}"
    store.setup(
        *(read_snapshot(spark, data_dir, name) for name in ("zone_lookup", "trips"))
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION {(store.root / 'catalog').quoted}")
    try:
        publish_catalog(store, database)
        view_names = (store.location.name, store.trip.name, store.summary.name)
        return materialize(
            union_by_name(
                profile_columns(n, spark.table(f"{database}.{n}")) for n in view_names
            )
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
