"""Tests that winnowing finds the same contaminated words as brute-force n-gram matching."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cabstand.llm.decontamination import drop_contaminated, find_benchmark_overlap
from cabstand.llm.winnowing import winnow
from cabstand.operators.lookup import BROADCAST_LIMIT_KEY
from cabstand.session import create_metadata_df
from tests.comparing import assert_same_rows
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)


def _create_benchmark_df(spark, rows):
    return create_metadata_df(spark, rows, "item_id bigint, text string")


def _tokenize(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def _brute_force_contamination(text, items):
    words = _tokenize(text)
    ngram_index = {}
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = _tokenize(item_text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                hit_positions.update(range(start, start + ngram_size))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("vocabulary", [1, 2, 1000])
def test_each_window_fingerprint_is_also_selected_in_full_sequence(vocabulary):
    hashes = np.random.default_rng(0).integers(vocabulary, size=300).astype(np.uint64)

    fingerprints = dict(zip(*winnow(hashes, 13, 6)))

    for start in range(len(hashes) - 12):
        [position], [fingerprint] = winnow(hashes[start : start + 13], 13, 6)
        assert fingerprints[start + position] == fingerprint


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_benchmark_overlap_matches_brute_force(spark, configure, broadcast_limit):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)
    rng = random.Random(0)
    item_words = generate_text("item", 30).split()

    def generate_coin_flips(count):
        return " ".join(rng.choices(["heads", "TAILS!"], k=count))

    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (2, "Lone"),
    ]
    items += [
        (3, "just seven words make up this one"),
        (4, None),
        (5, "?!"),
        (None, "no id"),
    ]
    items += [(6, "la " * 20), *((20 + i, generate_coin_flips(40)) for i in range(10))]
    texts = [
        f"{generate_text(start, 5)} {' '.join(item_words[start : start + 13])}"
        for start in range(19)
    ]
    texts += [
        f"{generate_text(1, 19)} lone",
        f"{generate_text(1, 20)} lone",
        "no-id",
        "la " * 5_000,
    ]
    texts += ["Just seven words, make up this one!", "just seven words make up this"]
    texts += [
        f"{LONG_TEXT} {' '.join(item_words)}",
        *(generate_coin_flips(60) for _ in range(40)),
    ]
    rows = make_document_rows(texts) + make_document_rows(texts[:2]) + EDGE_CASE_ROWS

    overlap_df = find_benchmark_overlap(
        documents(spark, rows), _create_benchmark_df(spark, items)
    )

    assert_same_rows(
        overlap_df.select(
            "row_key.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        [
            (doc_id, *_brute_force_contamination(text, items))
            for doc_id, text, *_ in rows
        ],
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    benchmark_df = _create_benchmark_df(
        spark, [(1, generate_text(906)), (2, generate_text("unnamed"))]
    )

    clean_df = drop_contaminated(documents(spark, EDGE_CASE_ROWS), benchmark_df)

    assert_same_rows(
        clean_df.select(clean_df.columns[:5]),
        [*EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[9]],
    )


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)

    assert drop_contaminated(docs_df, _create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_benchmark_overlap(
        documents(spark, []), _create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
