"""Detect benchmark contamination in training documents using winnowing.

Both sides are winnowed and joined on fingerprint. Each fingerprint includes a few context words,
which are used to extend and verify the match. This finds every shared window and rejects hash
collisions, while the full texts are read once and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import merge_spans
from cabstand.llm.corpus import row_key, without
from cabstand.llm.texts import map_texts
from cabstand.llm.winnowing import hash_words, split_words, winnow
from cabstand.operators.lookup import Lookup
from cabstand.session import materialize_with_metrics, spill

# ``before`` holds the words preceding the k-gram in reverse order; ``onward`` starts at the k-gram.
_SEEDS_SCHEMA = (
    "seeds array<struct<fingerprint: bigint, before: array<string>, onward: array<string>,"
    " positions: array<int>>>"
)
# Cap the Bloom filter at 2^21 cells of 64 bits (16 MB).
_MAX_CELL_BITS = 21
_FLAG_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18


def _build_bloom_filter(seeds_df: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a size-capped Bloom filter over the ``fingerprint`` column of ``seeds_df``."""
    cells = np.zeros(1 << min(n_seeds.bit_length() + 1, _MAX_CELL_BITS), np.int64)
    mask = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in _FLAG_SHIFTS
    )
    cell_index = F.shiftright("fingerprint", _CELL_SHIFT).bitwiseAND(len(cells) - 1)
    cell_masks = seeds_df.groupBy(cell_index).agg(F.bit_or(F.expr(mask))).toArrow()
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _may_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cells = bloom[fingerprints >> _CELL_SHIFT & len(bloom) - 1]
    bit_positions = fingerprints >> np.array(_FLAG_SHIFTS)[:, None] & 63
    return (cells >> bit_positions & 1).all(axis=0)


def _extract_seeds(
    words: list[bytes],
    window_sizes: Iterable[int],
    gram_words: int,
    bloom: np.ndarray | None = None,
) -> list[tuple]:
    """Return fingerprints with their context and positions, deduplicating repeated passages."""
    hashes = hash_words(words)
    positions_by_seed = defaultdict(list)
    for window_size in window_sizes:
        gram_size = min(gram_words, window_size)
        positions, fingerprints = winnow(hashes, window_size, gram_size)
        fingerprints = fingerprints.view(np.int64)
        mask = slice(None) if bloom is None else _may_contain(bloom, fingerprints)
        for pos, fingerprint in zip(positions[mask], fingerprints[mask], strict=True):
            prefix = tuple(reversed(words[max(pos - window_size + gram_size, 0) : pos]))
            positions_by_seed[
                fingerprint, prefix, tuple(words[pos : pos + window_size])
            ].append(pos)
    return [(*seed, positions) for seed, positions in positions_by_seed.items()]


def _extract_benchmark_seeds(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_item(text: bytes) -> tuple:
        words = split_words(text)
        window_size = min(len(words), window_words)
        return window_size, _extract_seeds(
            words, [window_size] if words else [], gram_words
        )

    return (
        map_texts(
            benchmark.select("item_id", "text"),
            fingerprint_item,
            f"span int, {_SEEDS_SCHEMA}",
        )
        .select("item_id", "span", F.inline("seeds"))
        .drop("positions")
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .distinct()
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _find_overlaps(fingerprinted_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    doc_seeds_df = fingerprinted_df.select("row_key", F.inline("seeds"))
    pos = F.col("at")
    left_len = F.col("back")
    right_len = F.col("forth")
    span = F.struct((pos - left_len).alias("start"), (pos + right_len).alias("end"))
    return (
        Lookup(item_seeds_df)
        .attach(doc_seeds_df, {"fingerprint": F.col("fingerprint")}, "inner")
        .withColumn("back", _common_prefix_length("before", "item_before"))
        .withColumn("forth", _common_prefix_length("onward", "item_onward"))
        .filter(left_len + right_len >= F.col("span"))
        .withColumn("at", F.explode("positions"))
        .groupBy("row_key")
        .agg(
            merge_spans(F.sort_array(F.collect_set(span))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def find_benchmark_overlap(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 6,
    contaminated_percent: int = 5,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    Returns ``row_key``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``spans`` are the word ranges covered by matching windows, and ``n_hit`` counts those words.
    A document is contaminated if at least ``contaminated_percent`` of its words match.

    Documents with null or empty text are clean, and items with null or empty text match nothing.
    Texts are never truncated. Items with a null id still match but are omitted from ``item_ids``;
    duplicate items count once. Documents with null or duplicate ids are each evaluated on their
    own text. Other columns are ignored. An empty benchmark leaves all documents clean, and an
    empty corpus returns an empty DataFrame.
    """
    item_seeds_df, metrics = materialize_with_metrics(
        _extract_benchmark_seeds(benchmark, window_words, gram_words),
        count=F.count("*"),
        spans=F.collect_set("span"),
    )
    window_sizes = sorted(metrics.get("spans", []))
    bloom = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds_df, metrics.get("count", 0))
    )

    def fingerprint_doc(text: bytes) -> tuple:
        words = split_words(text)
        return len(words), _extract_seeds(words, window_sizes, gram_words, bloom.value)

    keyed_df = docs_df.select(row_key().alias("row_key"), "text")
    fingerprinted_df = spill(
        map_texts(keyed_df, fingerprint_doc, f"n_words bigint, {_SEEDS_SCHEMA}")
    )
    n_hit = F.col("n_hit")
    covered_words = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        fingerprinted_df.drop("seeds")
        .join(spill(_find_overlaps(fingerprinted_df, item_seeds_df)), "row_key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", covered_words)
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= contaminated_percent * F.col("n_words")),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_benchmark_overlap`, preserving all input columns."""
    return without(
        docs_df,
        find_benchmark_overlap(docs_df, benchmark, **options).filter("contaminated"),
    )
