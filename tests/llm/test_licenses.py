"""Tests for exact and fuzzy matching of license notices and their spans."""

from __future__ import annotations

import random

import pytest

from cabstand.llm.license_templates import NOTICES, Template
from cabstand.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

_MIT_WORDS = NOTICES[1].words
_MIT_WORD_COUNT = len(_MIT_WORDS)

# Synthetic texts and their expected (start, end, label, score) matches.
_CASES = {
    "verbatim": (
        f"{generate_text(1, 7)} {NOTICES[1].text} {generate_text(2)}",
        [(7, 7 + _MIT_WORD_COUNT, "mit", 1.0)],
    ),
    "words inserted and dropped": (
        " ".join(
            [*_MIT_WORDS[:15], "x", "y", "z", *_MIT_WORDS[15:35], *_MIT_WORDS[37:]]
        ),
        [(0, _MIT_WORD_COUNT + 1, "mit", 1 - 5 / (_MIT_WORD_COUNT + 1))],
    ),
    "as many words inserted as allowed": (
        " ".join(["before", *_MIT_WORDS[:25], *["x"] * 12, *_MIT_WORDS[25:], "after"]),
        [(1, _MIT_WORD_COUNT + 13, "mit", 1 - 12 / (_MIT_WORD_COUNT + 12))],
    ),
    "one word too many inserted": (
        " ".join([*_MIT_WORDS[:25], *["x"] * 13, *_MIT_WORDS[25:]]),
        [],
    ),
    "shortened and followed by a word": (
        "under the Apache License 2.0 today",
        [(0, 6, "apache-2.0", 1 - 1 / 7)],
    ),
    "short notice split in the middle": (
        "under the new MIT License",
        [(0, 5, "mit", 0.8)],
    ),
    "second word replaced": (
        " ".join([_MIT_WORDS[0], "was", *_MIT_WORDS[2:]]),
        [(0, _MIT_WORD_COUNT, "mit", 1 - 1 / _MIT_WORD_COUNT)],
    ),
    "twice in a row": (
        " ".join(_MIT_WORDS * 2),
        [
            (0, _MIT_WORD_COUNT, "mit", 1.0),
            (_MIT_WORD_COUNT, 2 * _MIT_WORD_COUNT, "mit", 1.0),
        ],
    ),
    "halves swapped": (" ".join(_MIT_WORDS[25:] + _MIT_WORDS[:25]), []),
    "only a part": (" ".join(_MIT_WORDS[15:40]), []),
    "another version": (
        "under the GNU General Public License, version 1",
        [(3, 6, "gpl", 1.0)],
    ),
    "another name": ("under the Imaginary License, Version 2.0", []),
    "phrase within a notice": (
        "CC BY-NC 4.0",
        [(0, 2, "cc-by", 1.0), (0, 5, "cc-by-nc-4.0", 1.0)],
    ),
    "back to back": (
        "cc by " * 3_000,
        [(i, i + 2, "cc-by", 1.0) for i in range(0, 6000, 2)],
    ),
    "non-ASCII joins words": ("écc by all\u00a0rights reserved", []),
    "at the far end": (
        f"{LONG_TEXT}\nALL_rights, reserved",
        [(60_000, 60_003, "reserved", 1.0)],
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = make_document_rows([text for text, _ in _CASES.values()]) + EDGE_CASE_ROWS
    return scan_licenses(documents(spark, [*rows, rows[0]])).collect()


@pytest.mark.parametrize(("doc_id", "case"), list(enumerate(_CASES)))
def test_finds_expected_matches(scanned, doc_id, case):
    matches_per_row = [row.matches for row in scanned if row.row_key.doc_id == doc_id]

    assert len(matches_per_row) == (2 if doc_id == 0 else 1)
    for matches in matches_per_row:
        assert_same_rows(matches, _CASES[case][1])


def _find_expected_matches(words):
    candidates, matches = [], []
    for start in range(len(words)):
        row = list(range(_MIT_WORD_COUNT + 1))
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [length]
            for i, template_word in enumerate(_MIT_WORDS):
                row.append(
                    min(
                        row[-1] + 1,
                        prev_row[i + 1] + 1,
                        prev_row[i] + (word != template_word),
                    )
                )
            if "without restriction" in " ".join(words[start : start + length]):
                candidates.append(
                    (row[-1] / max(length, _MIT_WORD_COUNT), start, start + length)
                )
    for distance, start, end in sorted(
        candidates, key=lambda candidate: (*candidate[:2], -candidate[2])
    ):
        if distance <= 0.2 and all(
            end <= match[0] or match[1] <= start for match in matches
        ):
            matches.append((start, end, "mit", 1 - distance))
    return matches


def test_scan_matches_brute_force_edit_distance_search(spark):
    rng = random.Random(0)

    def generate_edited_notice():
        words = list(_MIT_WORDS)
        for _ in range(rng.randint(0, 8)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = ["x"] * rng.choice(
                [0, 1, 1, 2, 9]
            )
        return words + ["y"] * rng.randint(0, 3)

    texts = [generate_edited_notice() + generate_edited_notice() for _ in range(40)]

    scanned_df = scan_licenses(
        documents(spark, make_document_rows(map(" ".join, texts))), [NOTICES[1]]
    )

    assert_same_rows(
        [
            (row.row_key.doc_id, *match)
            for row in scanned_df.collect()
            for match in row.matches
        ],
        [
            (doc_id, *match)
            for doc_id, words in enumerate(texts)
            for match in _find_expected_matches(words)
        ],
    )


def test_edge_case_rows_are_preserved(scanned):
    actual = [
        (key.doc_id, *rest)
        for key, *rest in scanned
        if key.doc_id not in range(len(_CASES))
    ]

    word_counts = [0, 0, 0, 4, 60_000, 80, 80, 80, 80, 0]
    assert_same_rows(
        actual, [(row[0], count, []) for row, count in zip(EDGE_CASE_ROWS, word_counts)]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("text", ["...", "word " * 2_001])
def test_rejects_templates_with_invalid_word_count(spark, text):
    with pytest.raises(ValueError, match="templates must have"):
        scan_licenses(documents(spark, []), [Template("own", text)])
