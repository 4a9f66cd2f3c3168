"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Texts are read once and never shuffled. Fingerprints are deduplicated before any join.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm import golay
from cabstand.llm.corpus import (
    join_findings,
    join_skewed_groups,
    row_key,
    with_group_minimum,
    without,
)
from cabstand.llm.texts import map_texts
from cabstand.operators.graphs import connected_components
from cabstand.session import materialize, materialize_with_metrics, spill

_BITS = 64
_SEED = 42
_SEGMENTS = golay.TOLERATED_ERRORS + 1
_SEGMENT_BITS = _BITS // _SEGMENTS


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _extract_bits(value: Column, offset: int, num_bits: int) -> Column:
    rotated = F.shiftrightunsigned(value, offset).bitwiseOR(
        F.shiftleft(value, -offset % _BITS)
    )
    return rotated.bitwiseAND((1 << num_bits) - 1)


def generate_golay_keys(fingerprints: DataFrame) -> DataFrame:
    """Generate about 16 blocking keys per ``fingerprint``.

    Fingerprints within Hamming distance 2 share a ``key``, since two bit errors leave at least one
    of three segments intact. A key combines a segment with a codeword near the next 23 bits, which
    may contain both errors. This widens the key from 21 to 33 bits, so buckets stay small up to
    tens of billions of fingerprints.
    """
    fingerprint = F.col("fingerprint")
    segment_structs = [
        F.struct(
            (
                _extract_bits(fingerprint, offset, _SEGMENT_BITS) * _SEGMENTS + index
            ).alias("exact"),
            _extract_bits(fingerprint, offset + _SEGMENT_BITS, golay.WORD_BITS).alias(
                "fuzzy"
            ),
        )
        for index, offset in enumerate(
            range(0, _SEGMENTS * _SEGMENT_BITS, _SEGMENT_BITS)
        )
    ]
    segments = fingerprints.select(fingerprint, F.inline(F.array(*segment_structs)))
    key = F.shiftleft("exact", golay.INDEX_BITS) + F.col("codeword")
    return golay.with_nearby_codewords(segments, "fuzzy", "codeword").select(
        key.alias("key"), fingerprint
    )


def _find_midpoint_edges(fingerprints: DataFrame) -> DataFrame:
    """Connect fingerprints within Hamming distance 2 via star graphs, at constant cost per node.

    Any such pair is within one bit of a common midpoint, and at most 65 fingerprints can share a
    midpoint. Each gets an edge to the fingerprint nearest that midpoint.
    """
    fingerprint = F.col("fingerprint")
    one = F.lit(1).cast("bigint")
    flip_masks = F.array(one - one, *(F.shiftleft(one, bit) for bit in range(_BITS)))
    midpoint_window = Window.partitionBy("midpoint").orderBy(
        F.col("flip") != 0, fingerprint
    )
    return (
        fingerprints.select(fingerprint, F.explode(flip_masks).alias("flip"))
        .withColumn("midpoint", fingerprint.bitwiseXOR(F.col("flip")))
        .select(fingerprint, F.first(fingerprint).over(midpoint_window))
        .toDF("source", "target")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Return verified edges that give the same connected components as an all-pairs comparison.

    Distinct fingerprints are joined on their Golay keys and filtered by Hamming distance. Skewed
    buckets with over ``max_bucket_size`` members, caused by many near duplicates, are split by
    midpoint instead of being self-joined. This affects only performance, not the resulting groups.
    """
    if not 0 <= max_distance <= golay.TOLERATED_ERRORS:
        raise ValueError(f"max_distance must be from 0 to {golay.TOLERATED_ERRORS}")
    keys = generate_golay_keys(fingerprints)
    size = F.col("count")
    source = F.col("source")
    target = F.col("target")
    collisions = materialize(
        keys.join(keys.groupBy("key").count().filter(size > 1), "key")
    )
    small_buckets = collisions.filter(size <= max_bucket_size).select(
        "key", "fingerprint"
    )
    pairs = small_buckets.toDF("key", "source").join(
        small_buckets.toDF("key", "target"), "key"
    )
    star_edges = _find_midpoint_edges(
        collisions.filter(size > max_bucket_size).select("fingerprint").distinct()
    )
    candidates = pairs.filter(source < target).select(source, target).union(star_edges)
    return candidates.filter(
        F.bit_count(source.bitwiseXOR(target)).between(1, max_distance)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``row_key``, ``fingerprint``, ``component_id`` and the ``leads`` flag for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A group
    is a connected component identified by its smallest ``doc_id``; ``leads`` marks that document
    as canonical.

    Null and empty texts have fingerprint 0 and are grouped normally. Long texts are not truncated.
    A row with a null id is canonical only if its group has no non-null id. Ties on id are broken
    by text hash, and duplicate rows get the same result. Only ``doc_id`` and ``text`` are read.
    Empty input gives empty output.
    """
    fingerprints = spill(
        map_texts(
            docs.select(row_key().alias("row_key"), "text"),
            lambda text: (simhash(text, shingle_words),),
            "fingerprint bigint",
        )
    )
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("members")
        )
    )
    edges = materialize(find_fingerprint_edges(distinct_fingerprints, max_distance))
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    components = connected_components(nodes, edges).toDF("fingerprint", "component")
    canonical_keys = with_group_minimum(
        materialize(components.join(distinct_fingerprints, "fingerprint")),
        "component",
        "first",
        "leader",
    ).select("fingerprint", "leader")
    groups = (
        distinct_fingerprints.join(canonical_keys, "fingerprint", "left")
        .filter((F.col("members") > 1) | F.col("leader").isNotNull())
        .select("fingerprint", "members", F.coalesce("leader", "first").alias("leader"))
    )
    canonical_key = F.coalesce("leader", sort_key)
    return join_skewed_groups(fingerprints, groups, "fingerprint", "leader").select(
        "row_key",
        "fingerprint",
        canonical_key["row_key"]["doc_id"].alias("component_id"),
        (sort_key == canonical_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, preserving all columns.

    If several rows share the canonical id and text, their other columns break the tie.
    """
    duplicates, metrics = materialize_with_metrics(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("row_key", "leads")
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1)),
        repeated_leaders=F.count_if("leads"),
    )
    unique_docs = without(docs, duplicates)
    if not metrics.get("repeated_leaders"):
        return unique_docs
    tied_docs = join_findings(
        docs, duplicates.filter("leads").select("row_key"), "left_semi"
    )
    deduplicated = tied_docs.groupBy("row_key").agg(
        F.min_by("doc", F.to_json("doc")).alias("doc")
    )
    return unique_docs.union(deduplicated.select("doc.*"))
