"""Tests of SimHash near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from cabstand.llm import simhash
from cabstand.session import create_metadata_df
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

_MASK = (1 << 64) - 1


def _to_signed_int64(value):
    return value - (value >> 63 << 64)


def _compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return _to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def _find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def _find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & _MASK).bit_count() <= max_distance
    ]


def _create_fingerprints_df(spark, fingerprints):
    return create_metadata_df(spark, zip(fingerprints), "fingerprint bigint")


def test_fingerprints_within_hamming_distance_two_share_golay_key(spark):
    error_masks = {1 << a | 1 << b for a in range(64) for b in range(64)}
    centres = [0, _MASK, *(random.Random(seed).getrandbits(64) for seed in range(4))]
    fingerprints = [
        _to_signed_int64(centre ^ mask)
        for centre in centres
        for mask in (0, *error_masks)
    ]

    keys_pdf = (
        simhash.generate_golay_keys(_create_fingerprints_df(spark, fingerprints))
        .toArrow()
        .to_pandas()
    )

    keys_by_fingerprint = keys_pdf.groupby("fingerprint").key.agg(set).to_dict()
    assert max(map(len, keys_by_fingerprint.values())) == 18
    for centre in centres:
        assert all(
            keys_by_fingerprint[_to_signed_int64(centre)]
            & keys_by_fingerprint[_to_signed_int64(centre ^ mask)]
            for mask in error_masks
        )
    assert (
        not keys_by_fingerprint[_to_signed_int64(centres[2])]
        & keys_by_fingerprint[_to_signed_int64(centres[3])]
    )


@pytest.mark.parametrize(("distance", "crowded"), [(2, 64), (2, 2), (1, 2), (0, 64)])
def test_edges_yield_same_components_as_brute_force(spark, distance, crowded):
    rng = random.Random(1)
    fingerprints = set()
    for _ in range(8):
        centre = rng.getrandbits(64)
        candidate_bits = [63, *rng.sample(range(63), 13)]
        for _ in range(60):
            flipped_bits = rng.sample(candidate_bits, rng.randint(0, 5))
            fingerprints.add(
                _to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )

    edges = simhash.find_fingerprint_edges(
        _create_fingerprints_df(spark, fingerprints), distance, crowded
    ).collect()

    assert _find_connected_components(
        fingerprints, edges
    ) == _find_connected_components(
        fingerprints, _find_near_duplicate_pairs(fingerprints, distance)
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_fingerprint_edges(_create_fingerprints_df(spark, []), 3)


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    base_text = generate_text(1, 300)
    near_duplicates = [
        f"{base_text} {generate_text(seed, seed % 7)}" for seed in range(120)
    ]
    rows = (
        make_document_rows(
            [
                *near_duplicates,
                base_text.upper(),
                "one",
                "One two",
                "one\ttwo",
                "a b c d",
            ]
        )
        + EDGE_CASE_ROWS
    )
    doc_fingerprints = [(doc_id, _compute_simhash(text)) for doc_id, text, *_ in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = _find_connected_components(
        distinct_fingerprints, _find_near_duplicate_pairs(distinct_fingerprints, 2)
    )

    groups_df = simhash.find_near_duplicate_groups(documents(spark, rows))

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    assert 1 < max(map(len, components.values())) < len(distinct_fingerprints)
    assert_same_rows(
        groups_df.select("row_key.doc_id", "fingerprint", "component_id"),
        [
            (doc_id, fingerprint, get_min_doc_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        ],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    null_id_duplicate = (None, generate_text(906), "en", "a", 1)
    same_id_duplicate = (906, generate_text(906).upper(), "en", "a", 1)
    docs_df = documents(spark, [*EDGE_CASE_ROWS, null_id_duplicate, same_id_duplicate])

    deduplicated_df = simhash.drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(901,), (904,), (905,), (906,), (906,), (None,)],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
