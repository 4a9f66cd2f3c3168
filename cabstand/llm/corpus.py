"""Helpers for reading corpus tables and joining per-document results back to source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.lookup import BROADCAST_LIMIT_KEY, materialize_and_estimate_size
from cabstand.session import materialize_with_metrics

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
_MAX_HOT_KEYS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a key from the id and a content hash to distinguish rows with null or duplicate ids.

    The key is a struct, so joins on it match even when the id is null.
    """
    content_hash = F.xxhash64(text_or_empty(), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    )


def prepare_join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and hint a broadcast if small enough; return ``(df, is_broadcast)``."""
    df, size_bytes = materialize_and_estimate_size(df)
    limit = df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    return (F.broadcast(df), True) if size_bytes <= int(limit) else (df, False)


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, how: str, key: Column | None = None
) -> DataFrame:
    """Join ``docs_df`` with ``findings_df`` on ``row_key``.

    The columns of ``docs_df`` are nested in a ``doc`` struct to avoid name collisions.
    """
    key = row_key() if key is None else key
    keyed_df = docs_df.select(F.struct("*").alias("doc"), key.alias("row_key"))
    return keyed_df.join(prepare_join_side(findings_df)[0], "row_key", how)


def without(
    docs_df: DataFrame, findings_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Anti-join ``docs_df`` against ``findings_df`` on ``row_key``."""
    keys_df = findings_df.select("row_key").distinct()
    return join_findings(docs_df, keys_df, "left_anti", key).select("doc.*")


def join_skewed_groups(
    df: DataFrame, groups_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Left-join each group's ``value_col`` onto ``df``, handling skewed keys.

    ``groups_df`` has one row per ``key``, with the group size in ``members``. Hot keys are bounded
    in number and use a broadcast join. Their rows are then salted to spread them evenly in the
    shuffle join for the remaining keys.
    """
    groups_df, metrics = materialize_with_metrics(groups_df, members=F.sum("members"))
    is_hot = F.col("members") > (metrics.get("members") or 0) / _MAX_HOT_KEYS
    hot_df = groups_df.filter(is_hot).select(key, F.col(value_col).alias("hot_value"))
    cold_df = groups_df.filter(~is_hot).select(key, F.lit(-1).alias("salt"), value_col)
    salt = F.when(F.col("hot_value").isNull(), -1).otherwise(F.spark_partition_id())
    return (
        df.join(F.broadcast(hot_df), key, "left")
        .withColumn("salt", salt)
        .join(cold_df, [key, "salt"], "left")
        .select(*df.columns, F.coalesce("hot_value", value_col).alias(value_col))
    )


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum of ``value_col`` per ``key``."""
    min_df = df.groupBy(key).agg(
        F.min(value_col).alias(output_col), F.count("*").alias("members")
    )
    return join_skewed_groups(df, min_df, key, output_col)
