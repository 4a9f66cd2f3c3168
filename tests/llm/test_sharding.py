"""Tests of sharding, using recursive splitting of oversized buckets as the reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabstand.llm.sharding import assign_shards, write_shards
from cabstand.operators.lookup import BROADCAST_LIMIT_KEY
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.building import EDGE_CASE_ROWS, documents, make_document_rows

_ROWS = make_document_rows(
    ["é" * size for size in random.Random(0).choices(range(400), k=600)]
)


def _split_into_shards(rows, max_bytes, prefix=""):
    if len(rows) == 1 or sum(size for _, _, size in rows) <= max_bytes:
        return [(doc_id, f"h{prefix}-0") for doc_id, _, _ in rows]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in _split_into_shards(bucket, max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize(("limit", "broadcast_limit"), [(20_000, 0), (700, 1 << 26)])
def test_only_oversized_buckets_are_split(spark, configure, limit, broadcast_limit):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)
    docs_df = documents(spark, _ROWS)
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")

    shards_df = assign_shards(docs_df, limit)

    expected = _split_into_shards(
        docs_df.select("doc_id", hash_bits, F.octet_length("text")).collect(), limit
    )
    assert len({len(shard) for _, shard in expected}) > 1
    assert_same_rows(shards_df.select("doc_id", "shard"), expected)
    assert "Python" not in get_physical_plan(shards_df)


def test_corpus_exactly_at_size_limit_fits_in_one_shard(spark):
    docs_df = documents(spark, make_document_rows(["ab", "cd"]))

    assert [
        assign_shards(docs_df, n).select("shard").distinct().count() for n in (4, 3)
    ] == [1, 2]


def test_writes_edge_cases_and_duplicates_within_size_limit(spark, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + make_document_rows(["copy" * 50] * 40)
        + [(7, "same" * 100, "en", "a", 400)] * 23
    )

    shards_df = write_shards(documents(spark, rows), str(tmp_path / "shards"), 2_000)

    assert_same_rows(shards_df.select(shards_df.columns[:5]), rows)
    assert shards_df.filter("hash = 'extra' AND page = 'extra'").count() == len(rows)
    doc_sizes_by_shard = defaultdict(list)
    for shard, text in shards_df.select("shard", "text").collect():
        doc_sizes_by_shard[shard].append(len((text or "").encode()))
    assert all(
        sum(sizes) <= 2_000 or len(sizes) == 1 for sizes in doc_sizes_by_shard.values()
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(doc_sizes_by_shard)


def test_shard_count_per_write_task_is_bounded(spark, tmp_path):
    write_shards(documents(spark, _ROWS), str(tmp_path / "shards"), 6_000)

    shards_by_task = Counter(
        file.name.split("-")[1] for file in tmp_path.rglob("*.parquet")
    )
    assert shards_by_task.total() >= 40
    assert max(shards_by_task.values()) <= 4


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
