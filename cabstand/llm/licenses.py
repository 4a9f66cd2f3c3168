"""License notice detection using diagonal voting.

Each word n-gram is hashed and joined to its occurrences in the templates. A hit votes for its
diagonal: the text position minus the template position. A verbatim notice puts all its votes on
one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
Nearby diagonals are merged into bands, and the spans in each band that best align with the
template are returned as matches.

Texts are read once. Only votes and the context words that a match may cover are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.evaluation import with_pushdown_barrier
from cabstand.llm.alignment import max_allowed_edits, find_best_matches
from cabstand.llm.corpus import row_key, text_or_empty
from cabstand.llm.license_templates import KEY_PHRASES, NOTICES, WORD_PATTERN, Template
from cabstand.session import create_metadata_df, spill

# These limits bound the broadcast size. Match longer licenses paragraph by paragraph.
MAX_WORDS_PER_TEMPLATE = 2_000
MAX_WORDS_IN_ALL_TEMPLATES = 1_000_000


def _choose_ngram_size(length: int, max_ngram_size: int, min_score: float) -> int:
    """Return the largest n up to ``max_ngram_size`` such that every match has an intact n-gram."""
    intact_run_lengths = (
        math.ceil(
            (max(length, round(edits / (1 - min_score), 6)) - edits) / (edits + 1)
        )
        for edits in range(1, max_allowed_edits(length, min_score) + 1)
    )
    return min(length, max_ngram_size, *intact_run_lengths)


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[Template],
    max_ngram_size: int,
    min_score: float,
) -> DataFrame:
    lengths = [len(template.words) for template in templates]
    if not lengths or min(lengths) < 1 or max(lengths) > MAX_WORDS_PER_TEMPLATE:
        raise ValueError(
            f"templates must have from 1 to {MAX_WORDS_PER_TEMPLATE} words each"
        )
    if sum(lengths) > MAX_WORDS_IN_ALL_TEMPLATES:
        raise ValueError(
            f"templates may have {MAX_WORDS_IN_ALL_TEMPLATES} words together"
        )
    rows = [
        (template_id, template.label, template.words, template.required, length)
        + (
            _choose_ngram_size(length, max_ngram_size, min_score),
            max_allowed_edits(length, min_score),
        )
        for template_id, (template, length) in enumerate(
            zip(templates, lengths, strict=True)
        )
    ]
    return create_metadata_df(
        spark,
        rows,
        "template int, label string, wording array<string>, required array<string>, "
        "length int, gram_size int, edits int",
    )


def _hash_ngram(
    words_col: str, position_col: str, ngram_sizes: Sequence[int]
) -> Column:
    """Hash ``gram_size`` words starting at ``position_col``; return null if out of bounds."""
    start = F.col(position_col)
    ngram_size = F.col("gram_size")
    hashes = (
        F.when(
            ngram_size == n,
            F.xxhash64(*(F.get(words_col, start + offset) for offset in range(n))),
        )
        for n in ngram_sizes
    )
    return F.when(
        (start >= 0) & (start + ngram_size <= F.size(words_col)), F.coalesce(*hashes)
    )


def _generate_template_votes(
    docs: DataFrame, templates_df: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per vote, plus one sentinel row with a null template per document."""
    template_ngrams = templates_df.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("length") - F.col("gram_size"))).alias(
            "place"
        ),
    ).select(
        _hash_ngram("wording", "place", ngram_sizes).alias("gram"),
        F.get("wording", F.col("place") - 1).alias("previous"),
        F.get("wording", F.col("place") + F.col("gram_size")).alias("next"),
        *("template", "place", "length", "edits"),
    )
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    position = F.col("position")
    ngram_size = F.col("gram_size")
    diagonal = position - F.col("place")
    max_edits = F.col("edits")

    def get_context_size(neighbour_col: str, index: Column) -> Column:
        # If the adjacent word also matches, its own vote covers it. Otherwise include context,
        # since each edit can hide a whole n-gram.
        return F.when(F.get("words", index) == F.col(neighbour_col), 0).otherwise(
            max_edits * ngram_size
        )

    ngram_end = position + ngram_size
    start = F.greatest(
        position - get_context_size("previous", position - 1),
        diagonal - max_edits,
        F.lit(0),
    )
    end = F.least(
        ngram_end + get_context_size("next", ngram_end),
        diagonal + F.col("length") + max_edits,
    )
    return (
        docs.select(
            with_pushdown_barrier(
                F.struct(row_key().alias("row_key"), words.alias("words"))
            )
        )
        .select("col.*")
        .select("*", F.explode(F.lit(list(ngram_sizes))).alias("gram_size"))
        .select(
            "*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("position")
        )
        .withColumn("gram", _hash_ngram("words", "position", ngram_sizes))
        .join(F.broadcast(template_ngrams), "gram", "left")
        .filter(
            F.col("template").isNotNull()
            | ((position < 0) & (ngram_size == ngram_sizes[0]))
        )
        .select(
            "row_key",
            F.size("words").cast("bigint").alias("n_words"),
            "template",
            "edits",
            diagonal.alias("diagonal"),
            F.struct(
                position,
                start.alias("start"),
                F.slice("words", start + 1, end - start).alias("words"),
            ).alias("vote"),
        )
    )


def _bands(votes: DataFrame) -> DataFrame:
    """Group ``votes`` into bands, splitting where a diagonal gap exceeds the allowed edits."""
    diagonal_window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    diagonal_gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        votes.groupBy("row_key", "template", "edits", "diagonal")
        .agg(F.collect_set("vote").alias("votes"))
        .withColumn("jumps", diagonal_gap > F.col("edits"))
        .withColumn("band", F.count_if("jumps").over(diagonal_window))
        .groupBy("row_key", "template", "band")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _verify_candidates(
    bands: DataFrame, templates_df: DataFrame, min_score: float
) -> DataFrame:
    @F.udf("array<struct<start: int, end: int, score: double>>", useArrow=False)
    def find_matching_spans(votes, template_words, required_phrases):
        words_by_position = {
            position: word
            for vote in votes
            for position, word in enumerate(vote.words, vote.start)
        }
        offset = min(words_by_position)
        words = [
            words_by_position.get(position, "")
            for position in range(offset, max(words_by_position) + 1)
        ]
        matches = find_best_matches(words, template_words, required_phrases, min_score)
        return [(offset + start, offset + end, score) for start, end, score in matches]

    length = F.col("length")
    ngram_size = F.col("gram_size")
    # A single edit invalidates at most n of the n-grams.
    has_enough_votes = F.size("votes") >= length - ngram_size + 1 - ngram_size * F.col(
        "edits"
    )
    return (
        bands.join(F.broadcast(templates_df), "template")
        .filter(has_enough_votes)
        .select(
            "row_key",
            "label",
            F.inline(find_matching_spans("votes", "wording", "required")),
        )
        .select("row_key", F.struct("start", "end", "label", "score").alias("match"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*KEY_PHRASES, *NOTICES),
    max_ngram_size: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``row_key``, ``n_words`` and license ``matches`` sorted by position for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z is lowercased. A match
    has ``start`` and exclusive ``end`` word offsets, the template's ``label`` and a ``score``:
    one minus the normalized word-level edit distance.

    Null and empty texts have no words and no matches; long texts are scanned in full. Matches of
    different templates may overlap, and all are returned. Rows with a null or duplicate id are
    scanned normally, and duplicate rows are preserved. Only ``doc_id`` and ``text`` are read.
    Empty input returns an empty DataFrame.
    """
    templates_df = _build_template_table(
        docs.sparkSession, templates, max_ngram_size, min_score
    )
    ngram_sizes = sorted(
        {
            _choose_ngram_size(len(template.words), max_ngram_size, min_score)
            for template in templates
        }
    )
    votes = spill(_generate_template_votes(docs, templates_df, ngram_sizes))
    is_vote = F.col("template").isNotNull()
    matches = (
        _verify_candidates(_bands(votes.filter(is_vote)), templates_df, min_score)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
    )
    return (
        votes.filter(~is_vote)
        .join(spill(matches), "row_key", "left")
        .select("row_key", "n_words", F.coalesce("matches", F.array()).alias("matches"))
    )
