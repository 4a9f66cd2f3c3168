"""Personal data, and the words that give it away, removed with built-in functions only.

Masking an e-mail address is of little use if a rare name that always comes with it stays.
Following Sánchez and Batet, "C-sanitized" (2016), the corpus itself tells which terms do that:
a term t discloses the share PMI(c; t) / IC(c) of the information in a protected entity c, where
IC(c) = -log p(c) and PMI(c; t) = log p(c | t) - log p(c).
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.evaluation import with_pushdown_barrier
from cabstand.llm.arrays import let, merge_spans
from cabstand.llm.corpus import (
    join_findings,
    join_skewed_groups,
    prepare_join_side,
    row_key,
    text_or_empty,
)
from cabstand.llm.identifiers import (
    IDENTIFIER_KINDS,
    IdentifierKind,
    find_identifiers,
    find_matches,
)
from cabstand.session import spill

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_MOST_COMMON_TERMS = 500_000
_COMMON_TERM_BYTES = 24
_ROUNDING_MARGIN = 1 + 1e-9
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and how much of it a term may disclose.

    The protected entities are the values of the ``kinds`` of identifiers. A term occurs with an
    entity if both are anywhere in the same document. Each term is taken to occur in ``smoothing``
    further texts, so that chance meetings in a tiny corpus prove nothing. A term that discloses
    ``max_disclosure`` or more is cut to its first ``stem_length`` characters, or removed if even
    these disclose as much.
    """

    kinds: Mapping[str, IdentifierKind] = field(default_factory=IDENTIFIER_KINDS.copy)
    max_disclosure: float = 0.95
    smoothing: float = 0.25
    stem_length: int = 2


def _extract_raw_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_TERM_CHARACTER}+"), 0)


def _stem(term: Column, policy: SanitisationPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_length), F.lit("*"))


def _terms_and_stems(spellings: Column, policy: SanitisationPolicy) -> Column:
    return let(
        F.transform(F.array_distinct(spellings), lambda spelling: F.lower(spelling)),
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda term: _stem(term, policy))
        ),
    )


def _texts_with_entities(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Each distinct text that has ``entities``, with all its ``terms`` and its ``copies``."""
    matches = F.concat(
        *(find_identifiers(text_or_empty(), kind) for kind in policy.kinds.values())
    )
    entities = F.array_distinct(
        F.transform(matches, lambda match: F.md5(F.lower(match["value"])))
    )
    terms = _terms_and_stems(_extract_raw_terms(F.col("text")), policy)
    return (
        docs.select(text_or_empty().alias("text"))
        .withColumn("entities", with_pushdown_barrier(entities))
        .filter(F.size("entities") > 0)
        .groupBy("text", "entities")
        .agg(F.count("*").alias("copies"))
        .select(
            F.xxhash64("text").alias("content"),
            "copies",
            "entities",
            F.array_join(terms, " ").alias("terms"),
        )
    )


def _group_entities_by_text(texts: DataFrame) -> DataFrame:
    """The ``entities`` of each text, each as its number of ``documents`` and a hash of its texts.

    Entities that occur in exactly the same texts are disclosed alike, and so become one.
    """
    mentions = texts.select("content", "copies", F.explode("entities").alias("entity"))
    spread = F.struct(
        F.sum("copies").alias("documents"), F.bit_xor("content").alias("texts")
    )
    entities = mentions.groupBy("entity").agg(
        spread.alias("spread"), F.count("*").alias("members")
    )
    return (
        join_skewed_groups(mentions, entities, "entity", "spread")
        .groupBy("content")
        .agg(F.collect_set("spread").alias("entities"))
    )


def _compute_document_frequencies(
    docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """In how many ``documents`` each term and each stem occurs."""
    terms = docs.select(
        F.explode(_terms_and_stems(_extract_raw_terms(text_or_empty()), policy)).alias(
            "term"
        )
    )
    return terms.groupBy("term").agg(F.count("*").alias("documents"))


def _find_common_terms(terms: DataFrame) -> DataFrame:
    """The terms with at least a fixed share of all occurrences, which bounds their number."""
    occurrences = terms.agg(F.sum("documents")).first()[0] or 0
    is_common = F.col("documents") > occurrences / _MOST_COMMON_TERMS
    return terms.filter(is_common & (F.octet_length("term") <= _COMMON_TERM_BYTES))


def _with_frequencies(occurrences: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add the ``documents`` of each term. Only the occurrences of rare terms are shuffled."""
    common = F.broadcast(_find_common_terms(frequencies))
    rare = occurrences.join(common, "term", "left_anti")
    return occurrences.join(common, "term").unionByName(rare.join(frequencies, "term"))


def measure_disclosure(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    at_least: float = 0.0,
) -> DataFrame:
    """For each ``term`` or stem: its ``documents`` and its highest ``disclosure`` of an entity.

    All counts are of whole rows, so each copy of a text counts in every one of them. The
    disclosure is null if the term meets no entity or discloses less than ``at_least``. Raising
    that saves work and changes no other value.
    """
    total = F.lit(docs.count())
    texts = spill(_texts_with_entities(docs, policy))
    frequencies = spill(_compute_document_frequencies(docs, policy))
    occurrences = (
        texts.drop("entities")
        .join(prepare_join_side(_group_entities_by_text(texts))[0], "content")
        .select("copies", "entities", F.explode(F.split("terms", " ")).alias("term"))
    )
    with_term = F.col("documents")
    with_entity = F.col("entity.documents")
    # A term of a single text meets all its entities equally often, and discloses the rarest most.
    rivals = F.when(with_term == F.col("copies"), F.array(F.array_min("entities")))
    # A more frequent term falls short even if it is in every document of the entity.
    most_documents = (
        with_entity * F.pow(total / with_entity, 1 - at_least) * _ROUNDING_MARGIN
    )
    information = F.log(total / with_entity)
    mutual = F.log(F.col("with_both") / (with_term + policy.smoothing)) + information
    share = F.greatest(F.try_divide(mutual, information), F.lit(0.0))
    highest = (
        _with_frequencies(occurrences, frequencies)
        .withColumn("entity", F.explode(F.coalesce(rivals, "entities")))
        .filter(with_term <= most_documents)
        .groupBy("term", "documents", "entity")
        .agg(F.sum("copies").alias("with_both"))
        .filter(share >= at_least)
        .groupBy("term")
        .agg(F.max(share).alias("disclosure"))
    )
    return frequencies.join(highest, "term", "left")


def find_revealing_terms(
    measured: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Each ``term`` of :func:`measure_disclosure` that discloses too much, and its substitute."""
    term = F.col("term")
    risky = measured.filter(F.col("disclosure") >= policy.max_disclosure)
    is_stem = term.endswith("*")
    stems = risky.filter(is_stem).select(
        term.alias("stem"), F.lit(True).alias("stem_reveals")
    )
    hides = F.col("stem_reveals").isNull() & (F.length(term) > policy.stem_length)
    return (
        risky.filter(~is_stem)
        .withColumn("stem", _stem(term, policy))
        .join(stems, "stem", "left")
        .select(
            term,
            F.when(hides, F.col("stem"))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("substitute"),
        )
    )


def _get_replacements_by_row(
    docs: DataFrame, measured: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For the rows that have revealing terms, a map from their spellings to ``substitutes``."""
    own = F.struct(
        row_key().alias("key"),
        F.array_distinct(_extract_raw_terms(text_or_empty())).alias("all"),
    )
    spellings = docs.select(with_pushdown_barrier(own).alias("own")).select(
        F.col("own.key").alias("row_key"), F.explode("own.all").alias("spelling")
    )
    terms = spellings.withColumn("term", F.lower("spelling"))
    revealing, is_broadcast = prepare_join_side(find_revealing_terms(measured, policy))
    if not is_broadcast:
        # Harmless common words make up most of any text; without them, little is shuffled.
        harmless = F.isnull("disclosure") | (
            F.col("disclosure") < policy.max_disclosure
        )
        common = _find_common_terms(measured.filter(harmless)).select("term")
        terms = terms.join(F.broadcast(common), "term", "left_anti")
    entries = F.collect_set(F.struct("spelling", "substitute"))
    return (
        terms.join(revealing, "term")
        .groupBy("row_key")
        .agg(F.map_from_entries(entries).alias("substitutes"))
    )


def _find_sensitive_spans(
    text: Column, substitutes: Column, policy: SanitisationPolicy
) -> Column:
    def as_spans(matches: Column, rank: int, kind: str) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(kind).alias("kind"),
                (
                    substitutes[match["value"]]
                    if kind == TERM_KIND
                    else F.lit(f"[{kind.upper()}]")
                ).alias("substitute"),
            ),
        )

    any_spelling = F.concat(
        F.lit(f"(?<!{_TERM_CHARACTER})(?:"),
        F.array_join(F.map_keys(substitutes), "|"),
        F.lit(f")(?!{_TERM_CHARACTER})"),
    )
    found = {name: find_identifiers(text, kind) for name, kind in policy.kinds.items()}
    found[TERM_KIND] = find_matches(text, any_spelling)
    spans = (
        as_spans(matches, rank, kind)
        for rank, (kind, matches) in enumerate(found.items())
    )
    return F.transform(
        F.sort_array(F.concat(*spans)), lambda span: span.dropFields("rank")
    )


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """For each row, its columns in the struct ``doc`` and its ``spans``, by start and then kind.

    A span has ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``substitute``.
    Revealing terms have the kind ``term`` and are marked in every text, also where the entity
    itself is absent. Spans of different kinds may overlap.

    Null and empty texts have no spans; long ones are searched in full. Rows with a null or
    repeated id are treated like any other, and each copy of a row counts as a document. Columns
    other than ``doc_id`` and ``text`` only pass through. An empty table gives an empty one.
    """
    measured = spill(measure_disclosure(docs, policy, at_least=policy.max_disclosure))
    substitutes = _get_replacements_by_row(docs, measured, policy)
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    spans = _find_sensitive_spans(text, F.col("substitutes"), policy)
    return join_findings(docs, substitutes, "left").select(
        "doc", with_pushdown_barrier(spans).alias("spans")
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with substitutes for its spans; overlapping ones go as one, under the first's."""

    def rebuild(wide: Column, merged: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substring(wide, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def with_following_text(span: Column, index: Column) -> Column:
            until = F.coalesce(F.get(merged, index + 1)["start"], F.length(text))
            return F.concat(span["substitute"], between(span["end"], until))

        rest = F.array_join(F.transform(merged, with_following_text), "")
        return F.concat(between(F.lit(0), merged[0]["start"]), rest)

    # With four bytes for each code point, a cut need not count from the start of the text.
    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(merge_spans(spans), lambda merged: rebuild(wide, merged)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns of ``docs``, with the spans of :func:`find_personal_data` replaced.

    ``length_column`` gets the new length of a changed text. A row without spans, such as one with
    a null text, stays exactly as it is.
    """
    text = replace_spans(F.col("doc.text").cast("string"), F.col("spans"))
    doc = F.col("doc").withField("text", F.col("clean"))
    if length_column:
        length = F.when(F.size("spans") > 0, F.length("clean"))
        doc = doc.withField(
            length_column, length.otherwise(F.col("doc")[length_column])
        )
    return (
        find_personal_data(docs, policy)
        .withColumn("clean", with_pushdown_barrier(text))
        .select(doc.alias("doc"))
        .select("doc.*")
    )
