"""Join a large, skewed table to a much smaller lookup table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cabstand.functions.numbers import null_to_zero
from cabstand.session import materialize_with_metrics, create_metadata_df

BROADCAST_LIMIT_KEY = "spark.cabstand.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
_SALT_BUCKETS = 64
_WORD_BYTES = 8


def _fixed_width_bytes(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        sizes = [_fixed_width_bytes(field.dataType) for field in data_type]
        return None if None in sizes else sum(sizes, _WORD_BYTES)
    return (
        None
        if isinstance(data_type, ArrayType | StringType | BinaryType)
        else _WORD_BYTES
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if size := _fixed_width_bytes(data_type):
        return F.lit(size).cast("bigint")
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and (
        item_size := _fixed_width_bytes(data_type.elementType)
    ):
        payload_bytes = F.array_size(value).cast("bigint") * item_size
    elif isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda item: _estimate_size_bytes(item, data_type.elementType)
        )
        payload_bytes = F.aggregate(
            sizes, F.lit(0).cast("bigint"), lambda total, size: total + size
        )
    else:
        payload_bytes = F.octet_length(value).cast("bigint")
    return null_to_zero(payload_bytes) + _WORD_BYTES


def materialize_and_estimate_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its estimated in-memory size in bytes."""
    size = null_to_zero(F.sum(_estimate_size_bytes(F.struct(*df.columns), df.schema)))
    df, metrics = materialize_with_metrics(df, size=size)
    return df, metrics["size"]


class Lookup:
    """The small side of a join, materialized and sized once, then reused across joins.

    Within the broadcast limit, the large side is not shuffled. Above it, the join is salted, so
    even a hot key with a third of all rows is distributed across many tasks.
    """

    def __init__(self, df: DataFrame, size_bytes: int | None = None) -> None:
        if size_bytes is None:
            df, size_bytes = materialize_and_estimate_size(df)
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT)
        )
        self._rows = df
        self.is_broadcast = size_bytes <= int(limit)

    @classmethod
    def of_values(
        cls, spark: SparkSession, rows: Sequence[tuple], schema: str
    ) -> Lookup:
        """Build a lookup from job metadata, such as file names, sizing it without a Spark job."""
        size_bytes = sum(
            len(str(value).encode()) + _WORD_BYTES for row in rows for value in row
        )
        return cls(create_metadata_df(spark, rows, schema), size_bytes)

    def attach(
        self,
        fact_df: DataFrame,
        join_keys: Mapping[str, Column],
        how: Literal["left", "inner"] = "left",
        names: Mapping[str, str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``fact_df``, renamed according to ``names``.

        ``join_keys`` maps each lookup key column to the matching expression on ``fact_df``, and
        ``where`` is an additional join condition.
        """
        lookup_df = self._rows
        if self.is_broadcast:
            lookup_df = F.broadcast(lookup_df)
        else:
            lookup_df = lookup_df.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
            )
            # Salt by partition id; a value-based salt would send duplicate rows to the same task.
            fact_df = fact_df.withColumn(
                "_salt", F.spark_partition_id() % _SALT_BUCKETS
            )
            join_keys = {**join_keys, "salt": F.col("_salt")}
        key_aliases = {name: f"_lookup_{name}" for name in join_keys}
        lookup_df = lookup_df.withColumnsRenamed({**key_aliases, **(names or {})})
        conditions = [
            value == F.col(key_aliases[name]) for name, value in join_keys.items()
        ]
        if where is not None:
            conditions.append(where)
        return fact_df.join(lookup_df, conditions, how).drop(
            "_salt", *key_aliases.values()
        )


def with_ordinal_index(
    df: DataFrame, input_col: str, values: Sequence[str], output_col: str
) -> DataFrame:
    """Add the index of ``input_col`` in ``values``, as a path-safe key that is fast to sort."""
    schema = f"{output_col} int, text string"
    index_lookup = Lookup.of_values(df.sparkSession, list(enumerate(values)), schema)
    return index_lookup.attach(df, {"text": F.col(input_col)})
