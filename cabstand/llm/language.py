"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and one logistic classifier over byte n-grams predicts each
bit (Dietterich and Bakiri, 1995). Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks
the nearest codeword, weighting each bit by its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.corpus import text_or_empty
from cabstand.llm.texts import map_texts
from cabstand.session import materialize, create_metadata_df

UNDETERMINED = "und"
# With 2^17 buckets and at most 90 bits, this keeps the broadcast model under 48 MB.
MAX_LANGUAGES = 500

_BUCKET_BITS = 17
_MAX_NGRAM_SIZE = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 200
_SAMPLING_BUCKETS = 1 << 40
_TEXTS_PER_LEARNER = 1_000
_STEPS_PER_LEARNER = 8_000
_SNIPPET_WORDS = (2, 5, 15)
_LEARNING_RATE = 1.0
_DAMPING = 0.01


def _split_words(text: bytes) -> list[bytes]:
    lowercased = text.decode(errors="replace").lower()
    return (
        lowercased.encode().translate(_LETTERS_ONLY).split()
        if any(map(str.isalpha, lowercased))
        else []
    )


def _extract_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and square roots of their relative frequencies (a unit vector)."""
    byte_values = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    ngrams = [byte_values]
    for offset in range(1, _MAX_NGRAM_SIZE):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[offset:])
    hashed = np.concatenate(ngrams) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
    buckets, counts = np.unique(hashed, return_counts=True)
    return buckets, np.sqrt(counts / len(hashed), dtype=np.float32)


def _compute_margins(weights: np.ndarray, words: list[bytes]) -> np.ndarray:
    buckets, values = _extract_features(words)
    return values @ weights.take(buckets, axis=0)


def build_code_matrix(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per row: exhaustive for few languages, else the best random code."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2 ** (num_languages - 1), 2))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    The ``code`` matrix and the decoding weights in ``trust`` have one row per language, and the
    classifier ``weights`` have one row per hash bucket. All three have one column per bit.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the language with the lowest weighted loss, its score and the gap to the next."""
        losses = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Two codewords differ in about half their bits, so twice the loss acts as log odds.
        odds = np.exp(2 * (losses.min() - losses))
        second_score, best_score = np.sort(np.append(odds / odds.sum(), 0))[-2:]
        return (
            self.languages[losses.argmin()],
            float(best_score),
            float(best_score - second_score),
        )

    def predict(self, text: bytes) -> tuple[str, float, float]:
        """Classify UTF-8 text via :meth:`decode`; text without letters is ``und`` with score 0."""
        words = _split_words(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        return self.decode(_compute_margins(self.weights, words))


def _sample_texts(labelled_df: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample distinct texts by hash, with a per-language row number in ``number``."""
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sampling_bucket = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS))
    text_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct(sampling_bucket))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    rates = [
        (lang, (1.2 * texts_per_language + 20) / max(count, 1))
        for lang, count in text_counts
    ]
    rates_df = create_metadata_df(
        valid_df.sparkSession, rates, "lang string, rate double"
    )
    return (
        valid_df.join(F.broadcast(rates_df), "lang")
        .filter(sampling_bucket < F.col("rate") * _SAMPLING_BUCKETS)
        .select("lang", "text")
        .distinct()
        .withColumn(
            "number",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(sampling_bucket, "text")
            ),
        )
        .filter(F.col("number") <= texts_per_language)
    )


def _generate_examples(
    texts_by_language: dict[int, list[bytes]],
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield full texts and short random snippets, round-robin across languages."""
    rng = np.random.default_rng(0)
    min_rounds = (
        _STEPS_PER_LEARNER // (len(_SNIPPET_WORDS) + 1) // len(texts_by_language)
    )
    for round_index in range(max(min_rounds, *map(len, texts_by_language.values()))):
        words_by_language = {
            language: _split_words(texts[round_index % len(texts)])
            for language, texts in texts_by_language.items()
        }
        yield from words_by_language.items()
        for length in _SNIPPET_WORDS:
            for language, words in words_by_language.items():
                start = rng.integers(max(len(words) - length, 0) + 1)
                yield language, words[start : start + length]


def _fit_bit_classifiers(shard: pa.Table, code_matrix: np.ndarray) -> pa.Table:
    """Fit all bit classifiers with AdaGrad on one learner's shard and return their weights."""
    texts_by_language = {}
    for row in shard.sort_by(
        [("language", "ascending"), ("number", "ascending")]
    ).to_pylist():
        texts_by_language.setdefault(row["language"], []).append(row["text"])
    weights = np.zeros((1 << _BUCKET_BITS, code_matrix.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, _DAMPING)
    for language, words in _generate_examples(texts_by_language):
        buckets, values = _extract_features(words)
        bucket_weights = weights.take(buckets, axis=0)
        errors = (np.tanh(values @ bucket_weights / 2) - code_matrix[language]) / 2
        gradient = values[:, None] * errors.astype(np.float32)
        squared_grad_sums[buckets] = updated_sums = (
            squared_grad_sums.take(buckets, axis=0) + gradient**2
        )
        weights[buckets] = bucket_weights - _LEARNING_RATE * gradient / np.sqrt(
            updated_sums
        )
    return pa.table({"weights": [weights.tobytes()]})


def train_language_model(
    labelled_df: DataFrame, texts_per_language: int = 1_500
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling at most ``texts_per_language`` texts per language.

    The sample is sharded across parallel learners, whose weights are averaged. Rows with a null
    language or no letters are dropped, and the rest are deduplicated. If no rows remain, the
    returned model has no languages.
    """
    sample = materialize(_sample_texts(labelled_df, texts_per_language))
    text_counts = dict(sample.groupBy("lang").count().collect())
    languages = sorted(text_counts)
    if not languages:
        return LanguageModel([], *np.empty((3, 0, 0)))
    code_matrix = build_code_matrix(len(languages))
    num_learners = min(
        math.ceil(sum(text_counts.values()) / _TEXTS_PER_LEARNER),
        max(text_counts.values()),
    )
    language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample = sample.select(
        language_index.alias("language"), "number", F.col("text").cast("binary")
    )
    # If a language has fewer texts than learners, replicate them so every learner gets one.
    stride = F.lit([min(text_counts[lang], num_learners) for lang in languages])[
        F.col("language")
    ]
    learner_ids = F.sequence(F.col("number") % stride, F.lit(num_learners - 1), stride)
    learner_weights = materialize(
        sample.withColumn("learner", F.explode(learner_ids))
        .repartitionByRange(num_learners, "learner")
        .groupBy("learner")
        .applyInArrow(
            lambda shard: _fit_bit_classifiers(shard, code_matrix), "weights binary"
        )
    )
    weight_sum = sum(
        np.frombuffer(row.weights, np.float32)
        for row in learner_weights.toLocalIterator(True)
    )
    weights = weight_sum.reshape(-1, code_matrix.shape[1]) / num_learners

    def predict_bits(text: bytes) -> tuple:
        return (np.sign(_compute_margins(weights, _split_words(text))).tolist(),)

    prediction_stats = (
        map_texts(sample.drop("number"), predict_bits, "bits array<double>")
        .select("language", F.posexplode("bits").alias("bit", "sign"))
        .groupBy("language", "bit")
        .agg(F.sum("sign"), F.count("*"))
    )
    accuracy = np.zeros_like(code_matrix)
    for row, bit, sign_sum, count in prediction_stats.collect():
        accuracy[row, bit] = ((count + sign_sum * code_matrix[row, bit]) / 2 + 1) / (
            count + 2
        )
    return LanguageModel(
        languages, code_matrix, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``.
    Predictions depend only on the full text, so null ids, duplicate rows and other columns have
    no effect. Null text and text without letters are ``und`` with score 0 and marked ambiguous.
    Ties go to the first language by name. Empty input returns an empty DataFrame.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        model.predict,
        "lang_pred string, score double, lead double",
    ).select(
        "doc_id",
        "lang_pred",
        "score",
        (F.col("lead") < min_score_gap).alias("ambiguous"),
    )
