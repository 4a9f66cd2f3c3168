"""Tests for main text extraction and boilerplate removal. All pages are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm.crf import LinearChainCRF, NegativeLogLikelihood, fit_crf
from cabstand.llm.dom import parse_blocks
from cabstand.llm.extraction import extract_main_text, train_extractor
from cabstand.session import create_metadata_df
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.building import LONG_TEXT, generate_text, with_conflicting_columns

_LABELLED_PAGE_SCHEMA = "html string, main_blocks array<string>"


def _generate_page(seed):
    rng = random.Random(seed)

    def random_text(max_words):
        return generate_text(rng.random(), rng.randint(1, max_words))

    main_blocks = [
        random_text(8),
        *(random_text(50) + "." for _ in range(rng.randint(1, 6))),
    ]
    content = [
        f"<h1>{main_blocks[0]}</h1>",
        *(f"<p>{block}</p>" for block in main_blocks[1:]),
    ]
    content.insert(
        rng.randint(1, len(content)), f'<div class="ad">{random_text(20)}</div>'
    )
    open_tag, close_tag = rng.choice(
        [("<article>", "</article>"), ('<div id="x">', "</div>")]
    )
    boilerplate = [
        f"<aside><p>{random_text(40)}.</p></aside>",
        f'<div class="readerComments"><p>{random_text(60)}.</p></div>',
        f"<form>{random_text(9)}</form>",
        f"<footer>{random_text(20)}</footer>",
    ]
    menu = f'<nav><a href="/">{random_text(2)}</a></nav>'
    return (
        "".join(
            [menu, open_tag, *content, close_tag, *rng.sample(boilerplate, seed % 4)]
        ),
        main_blocks,
    )


def _create_pages_df(spark, rows):
    pages_df = create_metadata_df(
        spark, rows, "page_id bigint, url string, html string"
    )
    return with_conflicting_columns(pages_df)


def _chains_to_arrow_table(chains):
    rows = [
        {"place": position, "features": features, "bond": edge_type, "label": label}
        for chain in chains
        for position, (features, edge_type, label) in enumerate(chain)
    ]
    return pa.Table.from_pylist(rows)


def _random_chain(rng):
    return [
        (rng.sample("abcd", 2), rng.random() < 0.5, rng.random() < 0.5)
        for _ in range(rng.randint(1, 6))
    ]


def _score_labels(model, chain, labels):
    emission_score = sum(
        model.weights[name]
        for (names, *_), label in zip(chain, labels)
        if label
        for name in names
    )
    edges = zip(chain[1:], pairwise(labels))
    return emission_score + sum(
        model.transitions[edge_type][a][b] for (_, edge_type, _), (a, b) in edges
    )


def _enumerate_label_sequences(chain):
    return product([False, True], repeat=len(chain))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(_generate_page, range(120)),
        _generate_page(0),
        (None, []),
        ("<p>a</p>", None),
        ("", [None]),
    ]
    labelled_df = with_conflicting_columns(
        create_metadata_df(spark, rows, _LABELLED_PAGE_SCHEMA)
    )
    return train_extractor(labelled_df, max_pages=100)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#xE9;&nbsp;&bogus; AT&T",
            ["<i> &amp; é &bogus; AT&T"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</div></div></span>e", ["a", "b", "c", "d", "e"]),
        ("<div><button>press</div>a < b<![odd[ x ]]>", ["a < b"]),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "references", "unseen", "nesting", "broken", "huge reference"],
)
def test_parses_leaf_blocks(html, texts):
    assert [block.text for block in parse_blocks(html)[0]] == texts


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            '<p>a<span id="ad">b<span>c</span>d</span>e',
            [("a", "p"), ("bcd", "span"), ("e", "p")],
        ),
        ('<div><ins class="sponsored">a</div>b', [("a", "ins"), ("b", "body")]),
        (
            "a<site-footer>b</site-footer>c",
            [("a", "body"), ("b", "site-footer"), ("c", "body")],
        ),
        (
            '<p>a<span class="comment">b</span><x-emoji>c</x-emoji><img id="ad">d',
            [("abcd", "p")],
        ),
        ('<p>a<button><span class="ad">b</span></button>c', [("ac", "p")]),
    ],
    ids=["nested", "unclosed", "custom", "ordinary", "unseen"],
)
def test_inline_elements_form_blocks_only_with_boilerplate_names(html, blocks):
    assert [
        (block.text, block.element.tag) for block in parse_blocks(html)[0]
    ] == blocks


@pytest.mark.parametrize(
    ("html", "shares"),
    [
        ('<ul><li><a href="/">a<li>b</ul>c', [1, 0, 0]),
        ('<a href="/"><h2>a</h2><p>b</p></a><p>c', [1, 1, 0]),
    ],
    ids=["unclosed", "around blocks"],
)
def test_link_does_not_extend_past_parent_element(html, shares):
    assert [block.link_share for block in parse_blocks(html)[0]] == shares


def test_viterbi_and_forward_backward_match_brute_force():
    rng = random.Random(0)
    chains = [_random_chain(rng) for _ in range(30)]
    loss_fn = NegativeLogLikelihood(_chains_to_arrow_table(chains))
    params = np.random.default_rng(0).normal(size=12)
    weights = dict(zip(loss_fn.names, params.tolist()))
    model = LinearChainCRF(weights, params[4:].reshape(2, 2, 2).tolist())

    loss, gradient = loss_fn(params)

    expected_loss = 0.25 * params @ params
    for chain in chains:
        features, edge_types, labels = zip(*chain)
        scores = [
            _score_labels(model, chain, candidate)
            for candidate in _enumerate_label_sequences(chain)
        ]
        assert _score_labels(
            model, chain, model.decode(features, edge_types)
        ) == pytest.approx(max(scores))
        expected_loss += np.logaddexp.reduce(scores) - _score_labels(
            model, chain, labels
        )
    assert loss == pytest.approx(expected_loss)
    numerical_gradient = [
        (loss_fn(params + step)[0] - loss) / 1e-6 for step in np.eye(12) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_transitions_determine_labels_when_features_are_uninformative():
    chains = [
        [([str(label)], False, label), *[(["same"], True, label)] * 3]
        for label in (False, True)
    ]

    model = fit_crf(_chains_to_arrow_table(chains * 20))

    for label in (False, True):
        assert (
            model.decode([[str(label)], ["same"], ["same"]], [False, True, True])
            == [label] * 3
        )


def test_held_out_pages_are_extracted_exactly_without_a_shuffle(spark, model):
    pages = {seed: _generate_page(seed) for seed in range(1_000, 1_100)}
    rows = [(seed, "u", html) for seed, (html, _) in pages.items()]

    extracted_df = extract_main_text(_create_pages_df(spark, rows), model)

    assert (
        sum(
            row.text == " ".join(pages[row.page_id][1])
            for row in extracted_df.collect()
        )
        >= 98
    )
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_extraction_is_robust_to_unclosed_links_and_inline_ads(spark, model):
    pages = {seed: _generate_page(seed) for seed in range(2_000, 2_100)}
    ad_html = '</h1><ins class="advert">Buy two, pay for three.</ins>'
    rows = [
        (seed, "u", html.replace("</a>", "").replace("</h1>", ad_html))
        for seed, (html, _) in pages.items()
    ]

    extracted_df = extract_main_text(_create_pages_df(spark, rows), model)

    assert (
        sum(
            row.text == " ".join(pages[row.page_id][1])
            for row in extracted_df.collect()
        )
        >= 98
    )


def test_handles_edge_case_pages(spark, model):
    nested_html = "<div>" * 20_000 + f"<article><h1>Title 😀</h1><p>{LONG_TEXT}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", '<nav><a href="/">Home</a></nav>'),
    ]

    extracted_df = extract_main_text(
        _create_pages_df(spark, [*rows, (4, "u", nested_html), (4, "u", nested_html)]),
        model,
    )

    article_row = (4, "u", f"Title 😀 {LONG_TEXT}", len(LONG_TEXT) + 8)
    assert_same_rows(
        extracted_df, [*((*row[:2], "", 0) for row in rows), article_row, article_row]
    )
    assert extract_main_text(_create_pages_df(spark, []), model).isEmpty()


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no text"):
        train_extractor(create_metadata_df(spark, [], _LABELLED_PAGE_SCHEMA))
