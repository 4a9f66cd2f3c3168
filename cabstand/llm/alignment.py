"""Fuzzy matching of text spans against a pattern using word-level edit distance."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence


def max_allowed_edits(pattern_len: int, min_score: float) -> int:
    """Return the largest edit distance at which a match can still reach ``min_score``."""
    return math.floor(round(pattern_len * (1 - min_score) / min_score, 6))


def _prefix_edit_distances(
    words: Sequence[str], pattern: Sequence[str], anchored: bool
) -> Iterator[int]:
    """Yield the edit distance from ``pattern`` to each prefix of ``words``.

    Uses Myers' bit-vector algorithm (1999). Unless ``anchored``, leading words of a prefix may be
    skipped at no cost.
    """
    match_masks: dict[str, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    distance = len(pattern)
    high_bit = len(pattern) - 1
    vert_pos = full_mask = (1 << len(pattern)) - 1
    vert_neg = 0
    for word in words:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def find_best_matches(
    words: Sequence[str],
    pattern: Sequence[str],
    required_phrases: Sequence[str],
    min_score: float,
) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, score) for matches with all ``required_phrases``, best first.

    Among overlapping spans, keep the highest score; break ties by earliest start, then longest span.
    """
    pattern_len = len(pattern)
    max_edits = max_allowed_edits(len(pattern), min_score)
    max_span_len = pattern_len + max_edits
    matches = []

    def has_no_overlap(start: int, end: int) -> bool:
        return all(
            end <= match_start or match_end <= start
            for match_start, match_end, _ in matches
        )

    # Prioritize start offsets by their best possible score, so few need their end offsets evaluated.
    min_distances = list(
        _prefix_edit_distances(words[::-1], pattern[::-1], anchored=False)
    )[::-1]
    heap = [
        (dist / max_span_len, offset, -math.inf)
        for offset, dist in enumerate(min_distances)
        if dist <= max_edits
    ]
    heapq.heapify(heap)
    while heap:
        cost, start, negated_end = heapq.heappop(heap)
        if (end := -negated_end) < math.inf:
            if has_no_overlap(start, end):
                span_text = f" {' '.join(words[start:end])} "
                if all(phrase in span_text for phrase in required_phrases):
                    matches.append((start, end, 1 - cost))
        elif has_no_overlap(start, start + max(pattern_len - max_edits, 1)):
            distances = _prefix_edit_distances(
                words[start : start + max_span_len], pattern, anchored=True
            )
            for span_len, distance in enumerate(distances, 1):
                cost = distance / max(span_len, pattern_len)
                if round(1 - cost, 9) >= min_score:
                    heapq.heappush(heap, (cost, start, -start - span_len))
    return matches
