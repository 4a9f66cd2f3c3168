"""End-to-end tests of the five pipeline stages. All texts and the email address are synthetic."""

from __future__ import annotations

import zlib

import pytest

import corpus_pipeline
from cabstand.llm.corpus import DOCUMENT_COLUMNS
from cabstand.llm.packing import assemble_sequences
from cabstand.llm.tokens import tokenize
from cabstand.session import create_metadata_df, spill
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

_CLEAN_ROWS = make_document_rows([generate_text(seed) for seed in range(200)])
_LOW_QUALITY_ROWS = [
    (300 + n, generate_text(300 + n).replace(" ", "$$$ "), "en", "a", 1)
    for n in range(30)
]
_DUPLICATE_ROWS = [
    (400, generate_text(0), "en", "a", 1),
    (401, generate_text(1).replace(" ", "\n"), "en", "a", 1),
]
_CONTAMINATED_ROW = (
    500,
    f"{generate_text(500)} {generate_text('item', 13)}",
    "en",
    "a",
    1,
)
_PII_ROW = (
    600,
    f"{generate_text(600)} {generate_text(2, 8)} someone@example.com",
    "en",
    "a",
    1,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = (
        [(row[0], 1) for row in _CLEAN_ROWS]
        + [(row[0], 0) for row in _LOW_QUALITY_ROWS[:20]]
        + [(906, None)]
    )
    tables = {
        "documents": documents(
            spark,
            [
                *_CLEAN_ROWS,
                *_LOW_QUALITY_ROWS,
                *_DUPLICATE_ROWS,
                _CONTAMINATED_ROW,
                _PII_ROW,
                *EDGE_CASE_ROWS,
            ],
        ),
        "labels": create_metadata_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_metadata_df(
            spark, [(1, generate_text("item", 20))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, corpus, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus, str(tmp_path))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    distinct_rows = [*_CLEAN_ROWS, EDGE_CASE_ROWS[4], *EDGE_CASE_ROWS[6:9]]
    # Words unique to the PII document disclose its email address, so they are masked too.
    other_doc_words = {word for row in distinct_rows for word in row[1].split()}
    words = [
        word if word in other_doc_words else f"{word[:2]}*"
        for word in _PII_ROW[1].split()[:-1]
    ]
    masked_text = " ".join([*words, "[EMAIL]"])
    expected = [
        [
            *distinct_rows,
            EDGE_CASE_ROWS[5],
            *_DUPLICATE_ROWS,
            _CONTAMINATED_ROW,
            _PII_ROW,
        ],
        [*distinct_rows, _CONTAMINATED_ROW, _PII_ROW],
        [*distinct_rows, _PII_ROW],
        [*distinct_rows, (600, masked_text, "en", "a", len(masked_text))],
    ]
    for stage_df, expected_rows in zip(stage_dfs[:-1], expected, strict=True):
        assert tuple(stage_df.columns) == DOCUMENT_COLUMNS
        assert_same_rows(stage_df, expected_rows)
    token_ids_by_doc = {
        (row.doc_id, row.doc_tokens): row.ids
        for row in tokenize(stage_dfs[3]).collect()
    }
    for piece in (pieces := pieces.collect()):
        piece_token_ids = token_ids_by_doc[piece.doc_id, piece.doc_tokens][
            4 * piece.start :
        ][: 4 * piece.length]
        assert zlib.crc32(piece_token_ids) == piece.ids_crc32
    assert sum(piece.length for piece in pieces) == sum(
        num_tokens for _, num_tokens in token_ids_by_doc
    )


def test_sequences_can_be_assembled_from_stored_pieces(spark, corpus):
    docs_df = documents(spark, _CLEAN_ROWS)

    pieces_df = spill(corpus_pipeline.pack(spark, docs_df, corpus))

    sequences = dict(
        assemble_sequences(pieces_df).select("sequence_id", "ids").collect()
    )
    rebuilt_token_ids = {row[0]: b"" for row in _CLEAN_ROWS}
    for piece in pieces_df.orderBy("start").collect():
        rebuilt_token_ids[piece.doc_id] += sequences[piece.sequence_id][
            4 * piece.offset :
        ][: len(piece.ids)]
    assert rebuilt_token_ids == dict(
        tokenize(docs_df).select("doc_id", "ids").collect()
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES), [5, 6, 10, 10, 10], strict=True)),
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]

    result_df = stage(spark, documents(spark, EDGE_CASE_ROWS), corpus)

    assert (
        result_df.filter("start = 0") if name == "packing" else result_df
    ).count() == rows_left
    assert spill(stage(spark, spill(documents(spark, [])), corpus)).isEmpty()
