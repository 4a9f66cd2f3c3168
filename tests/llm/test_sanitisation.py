"""Tests of PII and disclosing-term redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from cabstand.llm import sanitisation
from cabstand.operators.lookup import BROADCAST_LIMIT_KEY
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.building import LONG_TEXT, EDGE_CASE_ROWS, documents, make_document_rows

_CARD_NUMBER = "4111 1111 1111 1111"
_IDENTIFIERS_ONLY = sanitisation.SanitisationPolicy(max_disclosure=2.0)


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


_REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_expected_spans(text):
    spans = [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in _REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def letters():
    """Rows where Quillon and Xq co-occur with one email, plus a repeated common-word signature."""
    common_words = "please write to our quiet office today or call the desk".split()
    rng = random.Random(0)

    def generate_filler(num_words):
        return " ".join(rng.choices(common_words, k=num_words))

    texts = [
        f"{generate_filler(5)} Quillon Xq q@example.com {generate_filler(5)}"
        for _ in range(30)
    ]
    texts += ["ask QUILLON, not quillons", *["call the desk d@example.com"] * 100]
    return make_document_rows(texts + [generate_filler(4) for _ in range(169)])


def test_detected_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(_0😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "1.2.3.4",
        "+1 (555) 010",
        _CARD_NUMBER,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    texts += ["a@b.c_d@e.f", "00000000000000000001.2.3.4.5", f"{_CARD_NUMBER} 1"]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS

    pii_df = sanitisation.find_personal_data(documents(spark, rows), _IDENTIFIERS_ONLY)

    spans = [
        (row.doc.doc_id, [span[:3] for span in row.spans]) for row in pii_df.collect()
    ]
    assert_same_rows(
        spans, [(doc_id, _find_expected_spans(text)) for doc_id, text, *_ in rows]
    )
    assert {pii_type for _, doc_spans in spans for *_, pii_type in doc_spans} == set(
        _REFERENCE_PII_RULES
    )
    assert "Python" not in get_physical_plan(pii_df)


def test_redacts_texts_of_any_length_and_preserves_clean_rows(spark):
    redacted_by_original = {
        f"😀 a@b.co,\ufeff {_CARD_NUMBER}!": "😀 [EMAIL],\ufeff [CARD]!",
        "+1 555 010.2.3.4 and 1.2.3.4@b.co\ufeff": "[PHONE] and [EMAIL]\ufeff",
        f"{LONG_TEXT} 10.0.0.1": f"{LONG_TEXT} [IP]",
        "é a@b.co " * 20_000: "é [EMAIL] " * 20_000,
    }
    clean_rows = [
        (800 + n, fragment * 200_000, "en", "a", 5)
        for n, fragment in enumerate(["1", "1 ", "a@", "a"])
    ]
    docs_df = documents(
        spark, make_document_rows(redacted_by_original) + clean_rows + EDGE_CASE_ROWS
    )

    result_df = sanitisation.sanitise(
        docs_df, _IDENTIFIERS_ONLY, length_column="n_chars"
    )

    expected = (
        make_document_rows(redacted_by_original.values()) + clean_rows + EDGE_CASE_ROWS
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)


def test_disclosure_is_mutual_information_over_information_content(spark, letters):
    disclosure_df = sanitisation.measure_disclosure(documents(spark, letters))

    disclosure_by_term = dict(disclosure_df.select("term", "disclosure").collect())
    information_content = math.log(300 / 30)
    assert disclosure_by_term["xq"] == pytest.approx(
        1 + math.log(30 / 30.25) / information_content
    )
    assert disclosure_by_term["quillon"] == pytest.approx(
        1 + math.log(30 / 31.25) / information_content
    )
    assert max(disclosure_by_term["desk"], disclosure_by_term["qu*"]) < 0.6


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_disclosing_terms_are_generalised_or_removed(
    spark, configure, letters, broadcast_limit
):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)

    result_df = sanitisation.sanitise(documents(spark, letters))

    def build_expected_text(text):
        masked_text = re.sub(r"\S+@\S+", "[EMAIL]", text).replace("Xq", "[REMOVED]")
        return re.sub(r"(?i)\bquillon\b", "qu*", masked_text)

    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(row[0], build_expected_text(row[1])) for row in letters],
    )


@pytest.mark.parametrize(("copies", "alone"), [(12, 0), (333, 0), (333, 1)])
def test_masks_name_in_frequently_repeated_signature(spark, copies, alone):
    texts = ["regards Quillon q@example.com"] * copies + ["regards Quillon"] * alone
    texts += [f"quiet regards {i}" for i in range(1_000 - len(texts))]

    result_df = sanitisation.sanitise(documents(spark, make_document_rows(texts)))

    expected_texts = [
        text.replace("Quillon", "qu*").replace("q@example.com", "[EMAIL]")
        for text in texts
    ]
    assert_same_rows(
        result_df.select("doc_id", "text"), list(enumerate(expected_texts))
    )


@pytest.mark.parametrize("near", [0, 5])
def test_masks_name_regardless_of_position_in_document(spark, near):
    filler = "our quiet office " * 20
    texts = [f"{filler}Quillon q@example.com"] * near
    texts += [f"Quillon {filler}q@example.com"] * (10 - near)
    texts += [f"Quarles, 7 office {_CARD_NUMBER}"] + [
        f"{filler}{i}" for i in range(200)
    ]

    result_df = sanitisation.sanitise(documents(spark, make_document_rows(texts)))

    masked_texts = [
        text.replace("q@example.com", "[EMAIL]").replace(_CARD_NUMBER, "[CARD]")
        for text in texts
    ]
    expected_texts = [re.sub("Quillon|Quarles", "qu*", text) for text in masked_texts]
    assert_same_rows(
        result_df.select("doc_id", "text"), list(enumerate(expected_texts))
    )


@pytest.mark.parametrize("at_least", [0.0, 0.95])
def test_disclosure_scores_match_brute_force(spark, monkeypatch, at_least):
    monkeypatch.setattr(sanitisation, "_MOST_COMMON_TERMS", 300)
    rng, texts = random.Random(0), []
    for _ in range(300):
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(20)]
        words += [
            f"p{int(rng.paretovariate(0.5))}@b.co" for _ in range(rng.randint(0, 3))
        ]
        texts += [" ".join(words)] * rng.choice([1, 1, 1, 2, 9])
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    max_scores = {}
    for text in texts:
        terms = {
            form for word in re.findall(r"\w+", text) for form in (word, f"{word[:2]}*")
        }
        entities = set(re.findall(r"\S+@\S+", text))
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update(product(terms, entities))
    for (term, entity), pair_count in pair_counts.items():
        information_content = math.log(len(texts) / entity_counts[entity])
        score = (
            1 + math.log(pair_count / (term_counts[term] + 0.25)) / information_content
        )
        max_scores[term] = max(max_scores.get(term, 0.0), score)

    disclosure_df = sanitisation.measure_disclosure(
        documents(spark, make_document_rows(texts)), at_least=at_least
    )

    expected = {term: score for term, score in max_scores.items() if score >= at_least}
    actual = dict(disclosure_df.select("term", "disclosure").dropna().collect())
    assert actual and actual == pytest.approx(expected)


def test_single_cooccurrence_in_tiny_corpus_does_not_mask_terms(spark):
    docs_df = documents(
        spark, make_document_rows(["Write to a@b.co today", "Nothing here"])
    )

    texts = (
        sanitisation.sanitise(docs_df)
        .agg(F.sort_array(F.collect_list("text")))
        .first()[0]
    )

    assert texts == ["Nothing here", "Write to [EMAIL] today"]


def test_empty_input_returns_no_rows(spark):
    assert sanitisation.find_personal_data(documents(spark, [])).isEmpty()
