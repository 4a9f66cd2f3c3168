"""Exact confidence bounds for a binomial proportion."""

from __future__ import annotations

import math

_BISECTION_STEPS = 50
_TAIL_TOLERANCE = 1e-17


def _lower_tail(events: int, trials: int, rate: float) -> float:
    """Return P(X <= events) for a ``rate`` above the observed rate, where terms decay quickly."""
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    term = cdf = math.exp(
        log_comb + events * math.log(rate) + (trials - events) * math.log1p(-rate)
    )
    for count in range(events, 0, -1):
        term *= count / (trials - count + 1) * (1 - rate) / rate
        cdf += term
        if term <= cdf * _TAIL_TOLERANCE:
            break
    return cdf


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if mid < 1 and _lower_tail(events, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high
