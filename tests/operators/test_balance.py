"""Data skew tests for joins, row numbering and writes, with a third of the rows on one hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabstand.operators.lookup import BROADCAST_LIMIT_KEY, Lookup
from cabstand.operators.ordering import with_row_number
from cabstand.session import create_metadata_df
from cabstand.sources.tables import Table
from tests.comparing import assert_same_rows, get_physical_plan

_NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a single skewed column, ``key``, which is 0 in every third row."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200)
    return spark.range(_NUM_ROWS, numPartitions=64).select(key.alias("key"))


def _compute_max_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / _NUM_ROWS
    )


def test_lookup_over_broadcast_limit_uses_equivalent_salted_join(
    spark, configure, skewed
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = create_metadata_df(
        spark, [(0, "hot"), (1, "cold"), (None, "none")], "id bigint, name string"
    )
    broadcast_df = Lookup(lookup_df).attach(skewed, {"id": F.col("key")})
    configure(BROADCAST_LIMIT_KEY, 10)

    salted_df = Lookup(lookup_df).attach(skewed, {"id": F.col("key")})

    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert _compute_max_partition_fraction(salted_df) < 0.25
    assert_same_rows(
        *[df.groupBy("key", "name").count() for df in (salted_df, broadcast_df)]
    )


def test_lookup_size_includes_nested_strings(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 10_000)

    def make_lookup(text_length):
        text_struct = F.struct(F.repeat(F.lit("x"), text_length).alias("text"))
        return Lookup(
            spark.range(10).withColumn("texts", F.array(text_struct, text_struct))
        )

    assert make_lookup(100).is_broadcast
    assert not make_lookup(1000).is_broadcast


def test_row_numbering_spreads_duplicates_across_partitions(skewed):
    numbered_df = with_row_number(skewed, ["key"], "number", ranges=8)

    row_numbers, keys = zip(*numbered_df.collect())

    assert list(row_numbers) == list(range(1, _NUM_ROWS + 1))
    assert list(keys) == sorted(keys)
    assert _compute_max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("order", [[], ["value"]], ids=["unsorted", "sorted"])
def test_write_splits_only_skewed_partition_across_tasks(
    spark, configure, warehouse, order
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    configure("spark.sql.shuffle.partitions", 16)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(
        F.nullif(F.col("id") % 40, F.lit(7))
    )
    df = spark.range(_NUM_ROWS, numPartitions=16).select(
        F.xxhash64("id").alias("value"), key
    )
    table = Table(warehouse, "numbers", "value bigint, key bigint", "key").written_as(
        "none", order
    )

    with warehouse.change() as transaction:
        table.append(transaction, df.toDF("value", "key"))

    file_row_counts = table.read().groupBy("_metadata.file_path").count().collect()
    assert max(count for _, count in file_row_counts) / _NUM_ROWS < 0.25
    assert len(file_row_counts) < 40 + 20
    assert_same_rows(table.read(), df)
