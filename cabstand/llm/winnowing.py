"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Only the minimum of each window of consecutive k-gram hashes is kept. The selection depends only
on the window, so texts that share a window's words select the same k-gram from it.
"""

from __future__ import annotations

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def winnow(
    word_hashes: np.ndarray, span_words: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the k-grams selected from ``word_hashes``.

    Every span of ``span_words`` words contains at least one selected k-gram. Fingerprints are
    not comparable across different values of ``span_words``.
    """
    num_spans = len(word_hashes) - span_words + 1
    if num_spans < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram_hashes = np.full(len(word_hashes) - gram_words + 1, span_words, np.uint64)
    for offset in range(gram_words):
        gram_hashes += word_hashes[offset : offset + len(gram_hashes)]
        gram_hashes *= _HASH_MULTIPLIER
    windows = np.lib.stride_tricks.sliding_window_view(
        gram_hashes, span_words - gram_words + 1
    )
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[windows.argmin(axis=1) + np.arange(num_spans)] = True
    return np.flatnonzero(is_selected), gram_hashes[is_selected]
