"""Pack tokenized documents into fixed-length training sequences.

Only a histogram of chunk lengths is collected to the driver. The cutting-stock solver turns it
into packing patterns, and each chunk is assigned to one by its rank among chunks of the same size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.cutting_stock import Pattern, plan_bins
from cabstand.llm.tokens import ID_TYPE
from cabstand.operators.ordering import with_row_number
from cabstand.session import create_metadata_df, spill

# Lengths are rounded up to at most this many sizes, which bounds the linear program.
_MAX_SIZES = 512
_SAMPLING_BUCKETS = 1 << 20


def _piece(start: Column, length: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start"), length.cast("bigint").alias("length")
    )


def _compute_split_fractions(
    patterns: Sequence[Pattern],
    histogram: Mapping[int, int],
    bin_capacity: int,
    max_padding: float,
) -> dict[int, float]:
    """Return the fraction of chunks to split per size; empty if padding is within the limit."""
    num_sequences = sum(pattern.repeats for pattern in patterns)
    total_load = sum(size * count for size, count in histogram.items())
    if total_load >= (1 - max_padding) * bin_capacity * (num_sequences - 1):
        return {}
    split_counts = Counter()
    for pattern in patterns:
        if pattern.load < (1 - max_padding) * bin_capacity:
            split_counts[max(pattern.contents)] += pattern.repeats
    return {
        size: count / histogram[size]
        for size, count in split_counts.items()
        if size > 1
    }


def _split_pieces(
    chunks: DataFrame,
    size: Column,
    split_fractions: Mapping[int, float],
    granularity: int,
    attempt: int,
) -> DataFrame:
    """Split the given fractions of chunks at a power of two, since those sizes always pack well."""
    start, length = F.col("start"), F.col("length")
    sizes = range(max(split_fractions) + 1)
    split_fraction = F.get(
        F.lit([split_fractions.get(chunk_size, 0.0) for chunk_size in sizes]), size
    )
    head_length = F.get(
        F.lit(
            [
                granularity * (1 << (chunk_size - 1).bit_length()) // 2
                for chunk_size in sizes
            ]
        ),
        size,
    )
    sampling_bucket = F.pmod(
        F.xxhash64("doc_id", start, length, F.lit(attempt)), F.lit(_SAMPLING_BUCKETS)
    )
    parts = F.when(
        sampling_bucket < split_fraction * _SAMPLING_BUCKETS,
        F.array(
            _piece(start, head_length),
            _piece(start + head_length, length - head_length),
        ),
    ).otherwise(F.array(_piece(start, length)))
    return chunks.select("doc_id", "doc_tokens", "ids", F.inline(parts))


def _plan_placements(
    patterns: Sequence[Pattern], histogram: Mapping[int, int]
) -> list[tuple]:
    """Return the rank range, repeat count and first sequence id for each size in each pattern."""
    sizes = sorted(histogram)
    next_rank = dict(
        zip(sizes, accumulate(map(histogram.get, sizes), initial=1), strict=False)
    )
    placements, first_sequence = [], 0
    for contents, repeats in patterns:
        for size, count in contents.items():
            first_rank = next_rank[size]
            next_rank[size] += count * repeats
            placements.append(
                (size, first_rank, next_rank[size] - 1, repeats, first_sequence)
            )
        first_sequence += repeats
    return placements


def pack_documents(
    tokenized_docs: DataFrame,
    capacity: int = 2048,
    max_padding: float = 0.005,
    max_split_rounds: int = 4,
    keep_ids: bool = True,
) -> DataFrame:
    """Split the output of ``tokenize`` into chunks and assign each a sequence and an offset.

    Each chunk has ``doc_id``, ``start``, ``length``, the checksum ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``, plus ``ids`` if ``keep_ids`` is set. Otherwise the result is
    an index into the tokenized corpus, and no tokens are shuffled.

    Documents are first split at multiples of ``capacity`` only. If the padding fraction exceeds
    ``max_padding``, chunks that pack poorly are split in two and the plan is recomputed, up to
    ``max_split_rounds`` times. Every token always belongs to exactly one chunk.

    Each row is a separate document, even with a null or duplicate id. A null or empty text yields
    one single-token chunk, and a long text spans as many sequences as needed. Length ties are
    broken by document id. Other columns are not read. Empty input returns an empty DataFrame.
    """
    spark = tokenized_docs.sparkSession
    granularity = -(-capacity // _MAX_SIZES)
    if capacity < 1 or capacity % granularity:
        raise ValueError(
            f"capacity must be a positive multiple of {max(granularity, 1)}"
        )
    bin_capacity = capacity // granularity
    start = F.col("start")
    length = F.col("length")
    rank = F.col("rank")
    size = F.ceil(length / granularity).cast("int")
    chunk_starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
    chunks = (
        spill(tokenized_docs.select("doc_id", "doc_tokens", "ids"))
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("length", F.least(F.col("doc_tokens") - start, F.lit(capacity)))
    )
    for attempt in range(max_split_rounds + 1):
        histogram = dict(chunks.groupBy(size).count().collect())
        patterns = plan_bins(histogram, bin_capacity)
        split_fractions = _compute_split_fractions(
            patterns, histogram, bin_capacity, max_padding
        )
        if not split_fractions or attempt == max_split_rounds:
            break
        chunks = _split_pieces(chunks, size, split_fractions, granularity, attempt)

    bytes_per_token = ID_TYPE.itemsize
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_cols = ["ids"] if keep_ids else []
    chunk_token_ids = F.substring(
        "ids",
        (start * bytes_per_token + 1).cast("int"),
        (length * bytes_per_token).cast("int"),
    )
    ranked_chunks = with_row_number(
        chunks.withColumn("ids", chunk_token_ids)
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(size.alias("size"), *metadata_cols, *payload_cols),
        ["size", *metadata_cols],
        "rank",
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    placements = create_metadata_df(
        spark,
        _plan_placements(patterns, histogram),
        "size int, first_rank bigint, last_rank bigint, repeats bigint, first_sequence bigint",
    )
    sequence_id = F.col("first_sequence") + (rank - F.col("first_rank")) % F.col(
        "repeats"
    )
    longest_first_window = Window.partitionBy("sequence_id").orderBy(rank.desc())
    offset = F.sum(length).over(longest_first_window) - length
    return (
        ranked_chunks.join(F.broadcast(placements), "size")
        .filter(rank.between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", sequence_id)
        .select(*metadata_cols, "sequence_id", offset.alias("offset"), *payload_cols)
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return the packed ``ids``, ``n_tokens`` and chunk ``offsets`` for each ``sequence_id``.

    Sequences are padded to ``capacity``, unless their length is a power of two.
    """
    num_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity).cast("int")
    )
    pad_bytes = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, padded_length * ID_TYPE.itemsize, pad_bytes).alias(
                "ids"
            ),
            num_tokens,
            F.col("parts.offset").alias("offsets"),
        )
    )
