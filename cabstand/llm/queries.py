"""Corpus reports: each applies one operator to a full table and summarises the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.evaluation import with_pushdown_barrier
from cabstand.llm import chat
from cabstand.llm.corpus import read_table
from cabstand.llm.decontamination import find_benchmark_overlap
from cabstand.llm.identifiers import IDENTIFIER_KINDS
from cabstand.llm.language import identify_languages, train_language_model
from cabstand.llm.license_templates import KEY_PHRASES
from cabstand.llm.licenses import scan_licenses
from cabstand.llm.packing import pack_documents
from cabstand.llm.quality import assess_quality
from cabstand.llm.sanitisation import TERM_KIND, find_personal_data
from cabstand.llm.sharding import write_shards
from cabstand.llm.simhash import find_near_duplicate_groups
from cabstand.llm.tokens import tokenize
from cabstand.session import create_scratch_folder


def _listed(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "row_key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return assess_quality(docs, labels).select(
        "row_key.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "false_rejection_bound"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's key-phrase (base) matches, all matched labels and best score."""
    matches = F.col("matches")
    base_matches = F.filter(
        matches,
        lambda match: match["label"].isin([phrase.label for phrase in KEY_PHRASES]),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "row_key.doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        _listed(base_matches["label"]).alias("base_labels"),
        _listed(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark n-grams, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.col("item_ids")
    return find_benchmark_overlap(docs, benchmark).select(
        "row_key.doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        F.sha2(_listed(item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token sequences."""
    return pack_documents(
        tokenize(read_table(spark, data_dir, "documents")), keep_ids=False
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the round-tripped turns and the text included in the loss."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    parsed = F.struct(
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.unescape(F.array_join(loss_segments["text"], "")).alias("learned"),
    )
    transcript = F.array_join(F.transform("read.turns", serialize_turn), "")
    return (
        chat.assemble_examples(chat.format_turns(turns))
        .withColumn("read", with_pushdown_barrier(parsed))
        .select(
            "conv_id",
            _array_size(F.col("read.turns")).alias("n_turns"),
            F.sha2(transcript, 256).alias("turns_sha256"),
            F.length("read.learned").cast("bigint").alias("loss_chars"),
            F.sha2("read.learned", 256).alias("loss_sha256"),
            F.length("text").cast("bigint").alias("formatted_chars"),
            "in_order",
            "complete",
        )
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from model training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    ).select("doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of up to 64 MiB and return a manifest of the written rows."""
    output_dir = create_scratch_folder(spark, "shards") / "documents"
    stored = write_shards(read_table(spark, data_dir, "documents"), output_dir.uri)
    return stored.select(
        "doc_id", "shard", "depth", "n_bytes", F.crc32("text").alias("text_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifier (base) spans by kind; list all as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs).select(
        "doc.doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        F.sha2(serialize_spans(identifier_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
