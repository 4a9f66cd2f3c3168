"""Document quality filters with a statistical guarantee on the false rejection rate.

This follows Angelopoulos et al., "Learn then Test" (2021). A tuning split of the labelled
documents selects a candidate cutoff for each rule. The holdout split then determines, per stratum,
how far these cutoffs must be relaxed for an exact binomial bound to meet the target rate.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.binomial import clopper_pearson_upper_bound
from cabstand.llm.corpus import row_key, without
from cabstand.llm.texts import map_texts
from cabstand.operators.lookup import Lookup
from cabstand.session import materialize, spill

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_REPEAT_WINDOW = 5
_SCORE_STEPS = 1000
_LEVELS = 50
_FOLDS = 3
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_COUNTS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)


@dataclass(frozen=True)
class RiskConfig:
    """Limits each stratum's false rejection rate to ``false_rejection`` at ``confidence``.

    Within that limit, cutoffs are tuned to minimise misclassification cost, where rejecting one
    good document costs as much as keeping ``rejection_cost`` bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: float = 4.0


def default_rules() -> dict[str, Column]:
    """Return rules that score :func:`compute_text_metrics` output from 0 to 1; higher is worse."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "punctuation": F.try_divide("n_punctuation", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "digits": F.try_divide("n_digits", "word_chars"),
        "duplicate_lines": F.try_divide("n_dup_lines", "n_lines"),
        "doubled_words": F.try_divide("n_doubled_words", "n_words"),
        "long_words": 1 - F.try_divide("n_words", "word_chars"),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(_REPEAT_WINDOW)), strict=False)
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(
        np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW


def _compute_text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        sum(map(operator.eq, words, words[1:])),
        *(
            len(text) - len(text.translate(None, chars))
            for chars in _COUNTED_CHARACTERS.values()
        ),
    )


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``row_key``, ``stratum``, the text metrics and ``base_failed`` for each row.

    The base check needs no labels. A text fails if it has fewer than 10 words, or if more than
    20% of its words belong to repeated 5-grams.
    """
    metrics = map_texts(
        docs.select(
            row_key(stratum).alias("row_key"),
            F.struct(F.col(stratum).cast("string").alias("name")).alias("stratum"),
            "text",
        ),
        _compute_text_stats,
        ", ".join(f"{name} bigint" for name in (*_COUNTS, *_COUNTED_CHARACTERS)),
    )
    word_count = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    return metrics.withColumn("base_failed", (word_count < MIN_WORDS) | is_repetitive)


def _quantize_scores(rules: Mapping[str, Column]) -> Column:
    """Return an array of rule scores, clamped to [0, 1] and rounded up to integer thousandths."""
    scores = (
        F.least(F.greatest(score, F.lit(0)), F.lit(1)) for score in rules.values()
    )
    return F.array(*(F.ceil(score * _SCORE_STEPS).cast("int") for score in scores))


def _propose_cutoffs(
    tuning_set: DataFrame, rule_count: int, rejection_cost: float
) -> list[int]:
    """Return each rule's median gain-maximising cutoff, or the maximum score if none helps."""
    histogram = (
        tuning_set.select("good", F.posexplode("steps").alias("rule", "step"))
        .groupBy("rule", "step")
        .agg(F.count_if(~F.col("good")) - rejection_cost * F.count_if("good"))
    )
    gains = np.zeros((rule_count, _SCORE_STEPS + 1))
    for rule, step, gain in histogram.collect():
        gains[rule, step] = gain
    cutoffs = []
    for cutoff_gains in gains.sum(axis=1, keepdims=True) - gains.cumsum(axis=1):
        best = np.flatnonzero(cutoff_gains == cutoff_gains.max())
        cutoffs.append(
            int(best[len(best) // 2]) if cutoff_gains.max() >= 1 else _SCORE_STEPS
        )
    return cutoffs


def _severity(scores: Column, cutoffs: list[int]) -> Column:
    """Return the lowest relaxation level at which a document passes all cutoffs."""
    required_levels = (
        F.ceil(_LEVELS * (scores[rule] - cutoff) / max(_SCORE_STEPS - cutoff, 1))
        for rule, cutoff in enumerate(cutoffs)
    )
    return F.greatest(F.lit(0), *required_levels).cast("int")


def find_strictest_safe_level(
    good_by_severity: dict[int, int], max_rate: float, alpha: float
) -> tuple:
    """Test levels from lenient to strict and stop at the first failure.

    Levels are nested, so this fixed-sequence test needs no multiple-testing correction of its own.
    """
    total = sum(good_by_severity.values())
    level, bound, rejected = _LEVELS, 0.0, 0
    while level > 0:
        rejected += good_by_severity.get(level, 0)
        if (
            next_bound := clopper_pearson_upper_bound(rejected, total, alpha)
        ) > max_rate:
            break
        level, bound = level - 1, next_bound
    return level, total, bound


@dataclass(frozen=True)
class Thresholds:
    """Quality rules, their candidate cutoffs in thousandths, and the calibration results.

    ``strata`` holds each stratum's cutoff relaxation ``level`` (0: not relaxed, 50: nothing is
    rejected), ``holdout_size`` and certified ``false_rejection_bound``. Strata with too few
    labels, or none, fall back to the corresponding three values in ``pool``.
    """

    rules: Mapping[str, Column]
    cutoffs: list[int]
    strata: DataFrame
    pool: tuple[int, int, float]

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add the ``kept`` flag and the stratum's ``false_rejection_bound`` to text metrics."""
        severity = _severity(_quantize_scores(self.rules), self.cutoffs)
        pooled_level, _, pooled_bound = map(F.lit, self.pool)
        passes_rules = severity <= F.coalesce("level", pooled_level)
        return (
            Lookup(self.strata)
            .attach(metrics, {"stratum": F.col("stratum")})
            .select(
                *metrics.columns,
                (~F.col("base_failed") & passes_rules).alias("kept"),
                F.coalesce("false_rejection_bound", pooled_bound).alias(
                    "false_rejection_bound"
                ),
            )
        )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    risk: RiskConfig = RiskConfig(),
    rules: Mapping[str, Column] | None = None,
) -> Thresholds:
    """Calibrate cutoffs on all ``labels`` (``doc_id``; ``quality`` 1 for good, 0 for bad).

    The guarantee covers all rules jointly, among documents that pass the base check, and holds
    for all strata simultaneously via Bonferroni correction. Texts are deduplicated because copies
    are not independent samples. Null labels are ignored; conflicting labels resolve to good.

    Strata whose holdout is too small to certify the target rate are pooled. The pooled bound
    applies to their combined documents, not to each stratum individually.
    """
    rules = rules or default_rules()
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") > 0).alias("good")
    ).dropna()
    labelled = materialize(
        metrics.filter(~F.col("base_failed"))
        .select("row_key.*", "stratum", _quantize_scores(rules).alias("steps"))
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("content", "stratum", "steps")
        .agg(F.max("good").alias("good"))
    )
    is_holdout = F.pmod("content", F.lit(_FOLDS)) > 0
    cutoffs = _propose_cutoffs(
        labelled.filter(~is_holdout), len(rules), risk.rejection_cost
    )
    holdouts = materialize(
        labelled.filter(is_holdout & F.col("good"))
        .groupBy("stratum", _severity(F.col("steps"), cutoffs).alias("severity"))
        .count()
        .groupBy("stratum")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("severity", "count"))).alias(
                "good"
            ),
            F.sum("count").alias("size"),
        )
    )
    # Pooling depends only on sample sizes, so it leaks no information about the test outcomes.
    alpha = 1 - risk.confidence
    has_enough_labels = F.pow(F.lit(1 - risk.false_rejection), "size") <= alpha / max(
        holdouts.count(), 1
    )
    small_holdouts = holdouts.filter(~has_enough_labels).select(F.explode("good"))
    pooled_counts = dict(small_holdouts.groupBy("key").sum("value").collect())
    adjusted_alpha = alpha / max(
        holdouts.filter(has_enough_labels).count() + bool(pooled_counts), 1
    )
    pool = find_strictest_safe_level(
        pooled_counts, risk.false_rejection, adjusted_alpha
    )
    certify_udf = F.udf(
        lambda counts: (
            find_strictest_safe_level(counts, risk.false_rejection, adjusted_alpha)
            if counts
            else pool
        ),
        "level int, holdout_size bigint, false_rejection_bound double",
    )
    test_result = certify_udf(F.when(has_enough_labels, F.col("good")))
    strata = holdouts.select("stratum", test_result.alias("test")).select(
        "stratum", "test.*"
    )
    return Thresholds(rules, cutoffs, strata, pool)


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the text metrics and the ``base_failed`` and ``kept`` flags for each row of ``docs``.

    Null and empty texts have no words and fail the base check; long texts are not truncated. Null
    is treated as its own stratum. Strata with too few labels to certify (under about 100 good
    holdout documents) are pooled; if the pool is also too small, only the base check applies. A
    score equal to its cutoff passes.

    Rows with a null id are assessed but have no label, and duplicate rows get the same result.
    Only ``doc_id``, ``text`` and the stratum column are read. Empty input gives empty output.
    """
    metrics = spill(compute_text_metrics(docs, stratum))
    return calibrate(metrics, labels, risk).judge(metrics)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    rejected = assess_quality(docs, labels, stratum, risk).filter(~F.col("kept"))
    return without(docs, rejected, row_key(stratum))
