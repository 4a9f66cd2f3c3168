"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A shard holds the documents whose hash starts with its prefix. A bucket over the byte limit is
split on the next hash bit without affecting other buckets. As a corpus grows, a document is
therefore reassigned only if its own shard exceeds the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.corpus import prepare_join_side, text_or_empty, with_group_minimum
from cabstand.operators.lookup import Lookup
from cabstand.operators.ordering import with_row_number
from cabstand.session import materialize_with_metrics, spill
from cabstand.sources.paths import StorePath

SHARD_BYTES = 64 * 1024 * 1024

_HASH_BITS = 60
# Number of successive splits resolved in one pass over the row sizes.
_BITS_PER_LEVEL = 10
_SHARD_COLUMNS = ("n_bytes", "depth", "shard")


def _hash_and_size() -> list[Column]:
    row_hash = F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty())
    return [
        F.shiftrightunsigned(row_hash, 64 - _HASH_BITS).alias("hash"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    ]


def _hash_prefix(hash_column: str, depth: int | Column) -> Column:
    return F.call_function("shiftright", F.col(hash_column), F.lit(_HASH_BITS) - depth)


@dataclass(frozen=True)
class DirectoryLevel:
    """The leaf buckets resolved in one pass, and their maximum ``depth``.

    ``overflows`` is true if duplicate rows, which share a hash and cannot be split, push a bucket
    over the limit. ``shards`` is the estimated shard count, including overflow pages.
    """

    buckets: DataFrame
    depth: int
    overflows: bool
    shards: int

    def slots(self, bucket_column: str) -> DataFrame:
        """Return the lookup table from each ``self.depth``-bit prefix to its bucket."""
        slot_count = F.expr(f"shiftleft(1L, {self.depth} - depth)")
        first_slot = F.col("prefix") * slot_count
        return self.buckets.select(
            F.explode(F.sequence(first_slot, first_slot + slot_count - 1)).alias(
                "slot"
            ),
            F.struct("depth", "rows_per_page").alias(bucket_column),
        )


def _split_level(row_sizes: DataFrame, start_depth: int, max_bytes: int) -> DataFrame:
    """Split the buckets at ``start_depth``, flagging those that need a further ``split``."""
    end_depth = start_depth + _BITS_PER_LEVEL
    depth, size = F.col("depth"), F.col("n_bytes")
    sibling_window = Window.partitionBy(depth, F.shiftright("prefix", 1))
    parent_needs_split = (F.sum(size).over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    needs_split = (size > max_bytes) & (F.col("lowest") < F.col("highest"))
    has_overflow = ~needs_split & (size > max_bytes) & (size > F.col("largest"))
    rows_per_page = F.greatest(F.floor(max_bytes / F.col("largest")), F.lit(1))
    return (
        row_sizes.groupBy(_hash_prefix("hash", end_depth))
        .agg(
            F.sum(size).alias("n_bytes"),
            F.max(size).alias("largest"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        .withColumn(
            "depth",
            F.explode(
                F.sequence(
                    F.lit(start_depth + 1 if start_depth else 0), F.lit(end_depth)
                )
            ),
        )
        .groupBy(depth, _hash_prefix("lowest", depth).alias("prefix"))
        .agg(
            F.sum(size).alias("n_bytes"),
            F.max("largest").alias("largest"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .withColumn("exists", (depth == 0) | parent_needs_split)
        .filter(F.col("exists") & (~needs_split | (depth == end_depth)))
        .select(
            depth,
            "prefix",
            needs_split.alias("split"),
            F.when(has_overflow, rows_per_page).alias("rows_per_page"),
            F.when(has_overflow, F.ceil(size / max_bytes)).otherwise(1).alias("pages"),
        )
    )


def build_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> list[DirectoryLevel]:
    """Split buckets until each fits; deeper levels read only the rows of oversized buckets."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_sizes = spill(docs.select(_hash_and_size()))
    needs_split, levels = F.col("split"), []
    for start_depth in range(0, _HASH_BITS, _BITS_PER_LEVEL):
        buckets, metrics = materialize_with_metrics(
            _split_level(row_sizes, start_depth, max_bytes),
            oversized=F.count_if(needs_split),
            depth=F.max(F.when(~needs_split, F.col("depth"))),
            overfull=F.count("rows_per_page"),
            shards=F.sum(F.when(~needs_split, F.col("pages"))),
        )
        depth, overflow_count, shard_count = (
            metrics.get(name) or 0 for name in ("depth", "overfull", "shards")
        )
        levels.append(
            DirectoryLevel(
                buckets.filter(~needs_split), depth, overflow_count > 0, shard_count
            )
        )
        if not metrics.get("oversized"):
            break
        oversized, _ = prepare_join_side(buckets.filter(needs_split).select("prefix"))
        matches_prefix = _hash_prefix("hash", start_depth + _BITS_PER_LEVEL) == F.col(
            "prefix"
        )
        row_sizes = spill(row_sizes.join(oversized, matches_prefix, "left_semi"))
    return levels


def _with_overflow_pages(df: DataFrame) -> DataFrame:
    """Assign rows of overflowing buckets to pages without moving a bucket to a single partition."""
    has_overflow = F.col("rows_per_page").isNotNull()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = with_row_number(
        df.filter(has_overflow), ["hash"], "number", num_partitions
    )
    page = F.floor((F.col("number") - F.col("first")) / F.col("rows_per_page"))
    paged = with_group_minimum(numbered, "hash", "number", "first").withColumn(
        "page", page
    )
    return df.filter(~has_overflow).union(paged.select(df.columns))


def _with_shards(docs: DataFrame, levels: list[DirectoryLevel]) -> DataFrame:
    df = docs.drop(*_SHARD_COLUMNS).select(
        F.struct("*").alias("doc"), *_hash_and_size()
    )
    level_columns = [f"level_{index}" for index in range(len(levels))]
    for name, level in zip(level_columns, levels, strict=True):
        df = Lookup(level.slots(name)).attach(
            df, {"slot": _hash_prefix("hash", level.depth)}
        )
    df = df.withColumn("bucket", F.coalesce(*level_columns)).select(
        "doc", "hash", "n_bytes", "bucket.*", F.lit(0).cast("bigint").alias("page")
    )
    if any(level.overflows for level in levels):
        df = _with_overflow_pages(df)
    prefix = F.left(F.lpad(F.bin("hash"), _HASH_BITS, "0"), F.col("depth"))
    shard = F.concat(F.lit("h"), prefix, F.lit("-"), F.col("page").cast("string"))
    return df.select("doc.*", "n_bytes", "depth", shard.alias("shard"))


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each row's UTF-8 size ``n_bytes``, its ``shard`` and the ``depth`` of its prefix.

    A shard is named by its prefix and page, such as ``h0110-0``, and holds up to ``max_bytes`` of
    text, inclusive. Only a single oversized text can exceed the limit: it is stored unsplit in its
    own shard. Id and text are hashed together, so duplicate texts with different ids are evenly
    distributed. Duplicate rows are retained and use overflow pages if they do not fit in one.

    A null text counts as zero bytes, and a null id is hashed normally. The three added columns
    overwrite any of the same name; other columns pass through. Empty input gives empty output.
    """
    return _with_shards(docs, build_directory(docs, max_bytes))


def _shard_partition_id(shard: Column, partition_bits: int) -> Column:
    """Return the first ``partition_bits`` bits of a shard's prefix, offset by its page number."""
    prefix = F.rpad(F.regexp_extract(shard, "h([01]*)-", 1), partition_bits, "0")
    page = F.substring_index(shard, "-", -1).cast("bigint")
    return ((F.conv(prefix, 2, 10).cast("bigint") + page) % (1 << partition_bits)).cast(
        "int"
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write each shard as one Parquet file in ``path/shard=<name>`` and return the written data.

    ``path`` must not exist yet. There is roughly one task per shard, so the work per task does
    not grow with the corpus.
    """
    target = StorePath.at(docs.sparkSession, path)
    levels = build_directory(docs, max_bytes)
    partition_bits = max(sum(level.shards for level in levels) - 1, 1).bit_length()
    df = _with_shards(docs, levels)
    partitioned = df.repartitionById(
        1 << partition_bits, _shard_partition_id(F.col("shard"), partition_bits)
    )
    partitioned.write.parquet(target.uri, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(df.schema).parquet(target.literal)
