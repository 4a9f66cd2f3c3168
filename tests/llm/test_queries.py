"""Tests of the sample corpus reports against reference SQL and ground-truth labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries, sql
from cabstand.llm.__main__ import main
from cabstand.llm.corpus import read_table
from tests.comparing import assert_same_rows
from tests.llm.building import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, sql.TEXT_COUNTS),
        (queries.license_labels, sql.LICENSE_KEY_PHRASES),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["quality", "licenses", "contamination"],
)
def test_report_matches_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


def test_conversations_round_trip(spark, sample_dir):
    digests_df = queries.conversation_digests(
        read_table(spark, sample_dir, "conversations")
    )

    assert_matches_sql(digests_df, sample_dir, sql.CONVERSATION_DIGESTS)


def test_identical_texts_share_fingerprint_and_component(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")

    rows = queries.near_duplicates(spark, sample_dir).join(docs_df, "doc_id").collect()

    assignments = {(row.text, row.fingerprint, row.component_id) for row in rows}
    assert len(assignments) == len({row.text for row in rows})
    assert all(
        len(row.fingerprint) == 16 and row.component_id <= row.doc_id for row in rows
    )


def test_language_prediction_is_accurate_on_holdout(spark, sample_dir):
    holdout_df = queries.predicted_languages(spark, sample_dir).filter("held_out")

    joined_df = holdout_df.join(read_table(spark, sample_dir, "documents"), "doc_id")

    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_shards_contain_each_document_exactly_once(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")

    shards_df = queries.document_shards(spark, sample_dir)

    assert_same_rows(
        shards_df.select("doc_id", "text_crc32"),
        docs_df.select("doc_id", F.crc32("text")),
    )


def test_pii_spans_match_identifier_counts_and_include_disclosing_terms(
    spark, sample_dir
):
    rows = queries.personal_data_spans(spark, sample_dir).collect()

    for pii_type in ("email", "ip", "card", "phone"):
        assert [row.spans.count(pii_type) for row in rows] == [
            row[f"n_{pii_type}"] for row in rows
        ]
    rows_with_terms = [row for row in rows if "term" in row.spans]
    assert rows_with_terms and all(sum(row[1:5]) for row in rows_with_terms)


def test_cli_writes_tightly_packed_pieces(spark, sample_dir, tmp_path):
    main(["packed-pieces", sample_dir, str(tmp_path / "pieces")])

    pieces_df = spark.read.parquet(str(tmp_path / "pieces"))
    assert (
        pieces_df.agg(F.sum("length") / F.count_distinct("sequence_id")).first()[0]
        > 0.99 * 2048
    )
