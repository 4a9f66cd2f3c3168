"""Tests that sequence packing includes every token exactly once, with little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabstand.llm import cutting_stock
from cabstand.llm.packing import assemble_sequences, pack_documents
from cabstand.llm.tokens import ID_TYPE, default_vocabulary_path, tokenize
from cabstand.session import materialize, create_metadata_df
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)


def _create_tokens_df(spark, lengths):
    rows = [
        (i, n, np.arange(i, i + n, dtype=ID_TYPE).tobytes())
        for i, n in enumerate(lengths)
    ]
    return create_metadata_df(
        spark, rows, "doc_id bigint, doc_tokens bigint, ids binary"
    )


def _enumerate_packing_patterns(sizes, capacity):
    counts = np.array(list(product(*(range(capacity // size + 1) for size in sizes))))
    return counts[counts @ sizes <= capacity]


def _validate_and_get_padding_ratio(chunks, capacity):
    """Assert that sequences are contiguous and within capacity, and return the padding ratio."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert (len(chunk.ids), zlib.crc32(chunk.ids)) == (
            4 * chunk.length,
            chunk.ids_crc32,
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return 1 - sequence_lengths.total() / capacity / len(sequence_lengths)


def test_knapsack_finds_optimal_pattern_for_each_size():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([-0.1, 0.24, 0.36, 0.5])
    patterns = _enumerate_packing_patterns(sizes, 23)

    columns = cutting_stock.price_columns(sizes, prices, 23)

    assert (columns @ sizes <= 23).all() and columns.diagonal().all()
    optimal_values = [
        (patterns[patterns[:, item] > 0] @ prices).max() for item in range(4)
    ]
    assert columns @ prices == pytest.approx(optimal_values)


def test_lp_relaxation_reaches_known_optimum():
    # Example from Chvátal, "Linear Programming" (1983), with an optimum of 452.25 rolls.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])

    basis, repeats = cutting_stock.solve_relaxation(sizes, demand, 100)

    assert repeats @ basis == pytest.approx(demand)
    assert repeats.sum() == pytest.approx(452.25, abs=0.5)


def test_column_generation_eliminates_waste_from_greedy_solution():
    sizes = np.array([4, 5, 6, 8, 11])
    demand = np.array([400, 200, 400, 100, 200])

    initial_bins, final_bins = (
        cutting_stock.solve_relaxation(sizes, demand, 20, n)[1].sum() for n in (0, 100)
    )

    assert initial_bins > 408 and final_bins == pytest.approx(sizes @ demand / 20)


@pytest.mark.parametrize("seed", range(12))
def test_rounded_patterns_have_exactly_one_slot_per_item(seed):
    rng = random.Random(seed)
    sizes = rng.sample(range(1, 129), rng.randint(1, 100))
    histogram = {size: rng.randint(1, 10 ** rng.randint(0, seed)) for size in sizes}

    patterns = cutting_stock.plan_bins(histogram, 128)

    slot_counts = Counter()
    for pattern in patterns:
        assert 0 < pattern.load <= 128
        slot_counts.update(
            {size: count * pattern.repeats for size, count in pattern.contents.items()}
        )
    assert slot_counts == histogram


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    vocabulary_path = default_vocabulary_path().with_name(name)
    texts = [
        "It's  3.14,\tO'Neil 's",
        "a<|endoftext|>b",
        "e \u0301e\u0301 ΟΔΟΣ \u00a0 \x1c\x85x",
    ]
    rng = random.Random(0)
    fragments = [
        *map(chr, range(32, 256)),
        *"sS'  \u0301İ",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts += ["".join(rng.choices(fragments + [" "] * 40, k=60)) for _ in range(1_500)]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    tokenizer = Tokenizer.from_file(str(vocabulary_path))

    tokens_df = tokenize(documents(spark, rows), vocabulary_path)

    expected_ids = [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1]
        for row in rows
    ]
    encodings = [(len(ids), np.array(ids, ID_TYPE).tobytes()) for ids in expected_ids]
    assert_same_rows(
        tokens_df, [(row[0], *encoding) for row, encoding in zip(rows, encodings)]
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [*random.Random(0).choices(range(1, 3000), k=600), 2047, 2048, 2049, 4096],
        [1100] * 400,
    ],
    ids=["mixed", "all just over half"],
)
def test_packing_round_trips_documents_with_low_padding(spark, lengths):
    tokens_df = _create_tokens_df(spark, lengths)

    packed_df = materialize(pack_documents(tokens_df))

    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(bytes)
    for chunk in sorted(chunks):
        assert len(restored[chunk.doc_id]) == 4 * chunk.start
        restored[chunk.doc_id] += sequences[chunk.sequence_id][4 * chunk.offset :][
            : len(chunk.ids)
        ]
    assert restored == {row.doc_id: row.ids for row in tokens_df.collect()}
    assert _validate_and_get_padding_ratio(chunks, 2048) < 0.01


def test_documents_that_pack_exactly_are_not_split(spark):
    chunks = pack_documents(
        _create_tokens_df(spark, [1500, 548, 1000, 1048] * 5)
    ).collect()

    assert (len(chunks), _validate_and_get_padding_ratio(chunks, 2048)) == (20, 0)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    packed_df = pack_documents(_create_tokens_df(spark, [8, 9]), capacity=16)

    sequences = (
        assemble_sequences(packed_df, capacity=16, pad_id=77)
        .orderBy("n_tokens")
        .collect()
    )

    ids = [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences]
    assert ids == [list(range(8)), [*range(1, 10), *[77] * 7]]


def test_packs_all_edge_case_rows(spark):
    tokens_df = materialize(
        tokenize(
            documents(
                spark, EDGE_CASE_ROWS + make_document_rows([generate_text(1)] * 30)
            )
        )
    )

    chunks = pack_documents(tokens_df).collect()

    assert _validate_and_get_padding_ratio(chunks, 2048) < 0.02
    assert sum(chunk.length for chunk in chunks) == sum(
        row.doc_tokens for row in tokens_df.collect()
    )
    first_chunks = [
        (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if chunk.start == 0
    ]
    assert_same_rows(first_chunks, tokens_df.drop("ids"))


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(tokenize(documents(spark, []))).isEmpty()
