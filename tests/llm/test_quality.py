"""Tests of quality filtering, with thresholds calibrated on a holdout to bound false rejections."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from cabstand.llm import quality
from cabstand.llm.binomial import clopper_pearson_upper_bound
from cabstand.session import create_metadata_df, spill
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)


def _create_labels_df(spark, rows):
    return create_metadata_df(spark, rows, "doc_id bigint, quality int")


def _generate_corrupted_text(seed):
    """Generate deliberately corrupted text: symbol-heavy for odd seeds, uppercase for even ones."""
    return (
        generate_text(seed).replace(" ", "### ")
        if seed % 2
        else generate_text(seed).upper()
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (3, 100), (40, 500), (9, 10)]
)
def test_binomial_cdf_at_upper_bound_equals_alpha(events, trials):
    rate = clopper_pearson_upper_bound(events, trials, 0.05)

    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.05)


def test_upper_bound_for_empty_and_large_samples():
    assert clopper_pearson_upper_bound(0, 0, 0.05) == 1.0
    assert clopper_pearson_upper_bound(10**6, 10**8, 0.05) == pytest.approx(
        0.0100164, abs=1e-7
    )


def test_selected_level_meets_false_rejection_limit_with_required_confidence():
    rng = random.Random(0)
    level_probabilities = [0.8] + [0.004] * 50
    holdouts = (
        Counter(rng.choices(range(51), level_probabilities, k=300)) for _ in range(400)
    )

    false_rejection_rates = [
        sum(
            level_probabilities[
                quality.find_strictest_safe_level(holdout, 0.05, 0.1)[0] + 1 :
            ]
        )
        for holdout in holdouts
    ]

    assert sum(rate > 0.05 for rate in false_rejection_rates) <= 0.1 * len(
        false_rejection_rates
    )
    assert sum(false_rejection_rates) / len(false_rejection_rates) > 0.02


def test_text_metrics_and_base_check_boundaries(spark):
    repeated_phrase = "a b c d e " * 2
    multiline_text = "é#<x>\n\n \nb c\nb c\n \nb c"
    texts = [
        multiline_text,
        generate_text(1, 10),
        repeated_phrase + generate_text(2, 40),
        repeated_phrase + generate_text(2, 39),
    ]

    metrics_df = quality.compute_text_metrics(
        documents(spark, make_document_rows([*texts, "x " * 6]))
    )

    count_columns = ("n_words", "n_dup_lines", "n_repeat_words")
    assert_same_rows(
        metrics_df.select("row_key.doc_id", *count_columns, "base_failed"),
        [
            (0, 7, 2, 0, True),
            (1, 10, 0, 0, False),
            (2, 50, 0, 10, False),
            (3, 49, 0, 10, True),
        ]
        + [(4, 6, 0, 6, True)],
    )
    assert metrics_df.filter("row_key.doc_id = 0").select(
        "word_chars", "n_symbols"
    ).first() == (11, 3)


def test_calibrates_thresholds_on_each_stratum_holdout(spark):
    good_texts_by_lang = {
        "plain": [generate_text(seed) for seed in range(300)],
        None: [generate_text(seed) for seed in range(300, 600)],
        "rare": [generate_text(seed) for seed in range(600, 620)],
        "loud": [generate_text(seed) for seed in range(700, 970)]
        + [_generate_corrupted_text(2 * n) for n in range(30)],
    }
    rows, labels = [], []
    for lang, good_texts in good_texts_by_lang.items():
        corrupted_texts = [
            _generate_corrupted_text(10_000 + len(rows) + seed) for seed in range(200)
        ]
        unlabelled_texts = [
            generate_text(f"{lang} good"),
            _generate_corrupted_text(2 * len(rows) + 100_000),
        ]
        for texts, label in (
            (good_texts, 1),
            (corrupted_texts, 0),
            (unlabelled_texts, None),
        ):
            for text in texts:
                labels.append((len(rows), label))
                rows.append((len(rows), text, lang, "a", 1))
    metrics_df = spill(quality.compute_text_metrics(documents(spark, rows)))

    thresholds = quality.calibrate(
        metrics_df, _create_labels_df(spark, labels + labels[:50] + [(None, 1)])
    )

    kept_by_doc_id = dict(
        thresholds.judge(metrics_df).select("row_key.doc_id", "kept").collect()
    )
    predictions = [kept_by_doc_id[doc_id] for doc_id, label in labels if label is None]
    assert predictions == [True, False, True, False, True, True, True, True]
    assert all(kept_by_doc_id[doc_id] for doc_id, label in labels if label)
    strata = {row.stratum.name: row for row in thresholds.strata.collect()}
    assert (strata["plain"].level, strata["rare"].level) == (0, 50)
    bonferroni_bound = clopper_pearson_upper_bound(
        0, strata["plain"].holdout_size, 0.05 / 4
    )
    assert strata["plain"].false_rejection_bound == pytest.approx(bonferroni_bound)


def test_pools_strata_with_too_few_labels(spark):
    langs = ["en"] * 300 + ["de", "fr", "es"] * 60
    good_rows = [
        (seed, generate_text(seed), lang, "a", 1) for seed, lang in enumerate(langs)
    ]
    corrupted_langs = ["en", "de", "fr", "es"] * 20 + ["unlabelled"]
    corrupted_rows = [
        (seed, _generate_corrupted_text(seed), lang, "a", 1)
        for seed, lang in enumerate(corrupted_langs, 1_000)
    ]
    labels = [(row[0], 1) for row in good_rows] + [
        (row[0], 0) for row in corrupted_rows[:-1]
    ]
    metrics_df = spill(
        quality.compute_text_metrics(documents(spark, good_rows + corrupted_rows))
    )

    thresholds = quality.calibrate(metrics_df, _create_labels_df(spark, labels))

    accepted_df = thresholds.judge(metrics_df).filter("kept").select("row_key.doc_id")
    assert_same_rows(accepted_df, [row[:1] for row in good_rows])
    (pooled_stratum,) = (
        thresholds.strata.filter("stratum.name != 'en'")
        .drop("stratum")
        .distinct()
        .collect()
    )
    assert 60 < pooled_stratum.holdout_size < 180
    assert pooled_stratum.false_rejection_bound == pytest.approx(
        clopper_pearson_upper_bound(0, pooled_stratum.holdout_size, 0.05 / 2)
    )


def test_rejects_texts_with_doubled_words_when_labelled_low_quality(spark):
    # Deliberately corrupt the texts by doubling every word, which creates no repeated n-gram.
    doubled_word_texts = [
        " ".join(f"{word} {word}" for word in generate_text(seed).split())
        for seed in range(40)
    ]
    docs_df = documents(
        spark,
        make_document_rows(
            doubled_word_texts + [generate_text(seed) for seed in range(40, 340)]
        ),
    )
    labels_df = _create_labels_df(
        spark, [(doc_id, int(doc_id >= 40)) for doc_id in range(10, 330)]
    )

    rejected_df = quality.assess_quality(docs_df, labels_df).filter("NOT kept")

    expected = [(doc_id, False) for doc_id in range(40)]
    assert_same_rows(rejected_df.select("row_key.doc_id", "base_failed"), expected)


def test_applies_only_base_check_to_edge_cases_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)

    accepted_df = quality.drop_low_quality(docs_df, _create_labels_df(spark, []))

    assert accepted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        accepted_df.select("doc_id"), [(905,), (906,), (906,), (906,), (None,)]
    )


def test_empty_input_returns_no_assessments(spark):
    assert quality.assess_quality(
        documents(spark, []), _create_labels_df(spark, [(1, 1)])
    ).isEmpty()
