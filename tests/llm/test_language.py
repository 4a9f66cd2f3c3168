"""Tests for language identification with error-correcting output codes, on synthetic languages."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from cabstand.llm import language
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

_LETTERS = "abcdefghijklmnopqrstuvwxyzäéñж"
_ALPHABETS = {f"l{n}": random.Random(n).sample(_LETTERS, 9) for n in range(8)}


def _predict(spark, model, rows):
    return language.identify_languages(documents(spark, rows), model).collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text(seed, 30, alphabet), lang, None, None)
        for lang, alphabet in _ALPHABETS.items()
        for seed in range(1 if lang == "l7" else 200)
    ]
    invalid_rows = [
        (1, None, "x", None, None),
        (2, "123", "y", None, None),
        (3, "a", None, None, None),
    ]
    return language.train_language_model(
        documents(spark, rows + invalid_rows + rows[:1] * 500), 160
    )


@pytest.mark.parametrize(("languages", "errors"), [(4, 1), (6, 7), (20, 7), (200, 10)])
def test_decode_corrects_bit_errors(languages, errors):
    code_matrix = language.build_code_matrix(languages)
    model = language.LanguageModel(
        list(range(languages)), code_matrix, None, np.ones_like(code_matrix)
    )

    assert min((a != b).sum() for a, b in combinations(code_matrix, 2)) > 2 * errors
    for lang_index, codeword in enumerate(code_matrix):
        corrupted = np.concatenate([-codeword[:errors], codeword[errors:]])
        assert model.decode(3 * corrupted)[0] == lang_index


def test_decode_downweights_unreliable_bits_and_breaks_ties_by_language_order():
    code_matrix = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([2.0, -2.0])

    def decode(bit_weights):
        return language.LanguageModel(
            ["a", "b"], code_matrix, None, np.array([bit_weights] * 2)
        ).decode(margins)

    assert decode([0.5, 0.5]) == ("a", 0.5, 0.0)
    assert decode([0.3, 0.7])[0] == "b"


def test_identifies_held_out_texts_regardless_of_other_columns(spark, model):
    expected_langs = [lang for lang in list(_ALPHABETS)[:7] for _ in range(20)]
    texts = [
        generate_text(f"new {n}", 12, _ALPHABETS[lang]).upper()
        for n, lang in enumerate(expected_langs)
    ]

    predictions = sorted(_predict(spark, model, make_document_rows(texts)))

    assert model.languages == list(_ALPHABETS)
    assert [row.lang_pred for row in predictions] == expected_langs
    assert sum(row.ambiguous for row in predictions) <= 3


def test_uses_full_text_and_flags_mixed_languages_as_ambiguous(spark, model):
    l0_words, l1_words = (
        generate_text(1, 2_000, _ALPHABETS[lang]).split() for lang in ("l0", "l1")
    )
    texts = [
        " ".join(l0_words[:split] + l1_words[split:]) for split in range(100, 2_000, 50)
    ]

    predictions = sorted(_predict(spark, model, make_document_rows(texts)))

    assert [
        (row.lang_pred, row.ambiguous) for row in predictions[:: len(predictions) - 1]
    ] == [
        ("l1", False),
        ("l0", False),
    ]
    assert any(row.ambiguous for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = _predict(
        spark, model, make_document_rows(["12 ½ ?! 😀", "語"]) + EDGE_CASE_ROWS
    )

    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert_same_rows(
        undetermined, [(doc_id, 0.0) for doc_id in (0, 901, 902, 903, None)]
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert _predict(spark, model, []) == []


@pytest.mark.parametrize(
    ("texts", "expected"), [([], ("und", 0.0)), (["some words"], ("en", 1.0))]
)
def test_training_handles_zero_or_one_language(spark, texts, expected):
    model = language.train_language_model(documents(spark, make_document_rows(texts)))

    assert model.predict(b"more words")[:2] == expected
