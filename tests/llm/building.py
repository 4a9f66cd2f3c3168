"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from cabstand.session import create_metadata_df
from tests.comparing import assert_same_rows

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "row_key doc count fingerprint component_id stratum kept n_words spans substitutes clean words "
    "position start length ids size rank hash shard depth page score number block state lot a.b"
).split()


def generate_text(seed, num_words=80, alphabet="aeioubdklmnrst"):
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 60_000)

# Covers nulls in every column, empty and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (901, None, "en", "a", 0),
    (902, "", None, None, None),
    (903, " \t\n\x0b\x0c\r", "en", "a", 6),
    (904, "ÄÖ İ\u00a0ß 😀 \x00 x\u2028y", "de", "a", 1),
    (905, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (906, generate_text(906), "en", "a", 1),
    (906, generate_text(906), "en", "a", 1),
    (906, generate_text("other"), None, "b", 1),
    (None, generate_text("unnamed"), "en", "a", 1),
    (None, None, None, None, None),
]


def make_document_rows(texts):
    """Build one document row per text, with sequential IDs starting at 0."""
    return [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df):
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    """Create a documents DataFrame that includes the conflicting extra columns."""
    return with_conflicting_columns(
        create_metadata_df(spark, rows, DOCUMENTS).coalesce(2)
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the DuckDB result of ``sql`` on the columns the query selects."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(df.select(expected.columns), expected.fetchall())
