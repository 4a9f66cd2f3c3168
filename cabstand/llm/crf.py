"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_L2_PENALTY = 0.5
_MAX_ITERATIONS = 80
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF whose feature ``weights`` score the label True.

    ``transitions[bond][previous][next]`` scores adjacent labels. The ``bond`` flag indicates
    whether an item is linked to the previous one and selects the transition matrix.
    """

    weights: Mapping[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], bonds: Sequence[bool]
    ) -> list[bool]:
        """Return the most likely label sequence by Viterbi decoding; ties resolve to False."""
        neg = pos = 0.0
        backpointers = []
        for names, bond in zip(features, bonds, strict=True):
            from_neg, from_pos = (
                self.transitions[bond] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                [pos + from_pos[label] > neg + from_neg[label] for label in (0, 1)]
            )
            neg, pos = [
                max(pos + from_pos[label], neg + from_neg[label]) for label in (0, 1)
            ]
            pos += sum(self.weights.get(name, 0.0) for name in names)
        labels = [pos > neg]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[-2::-1]


class NegativeLogLikelihood:
    """The L2-regularized negative log-likelihood, vectorized over all labelled sequences.

    ``items`` holds the concatenated sequences, with the columns ``place`` (zero-based position in
    the sequence), ``features``, ``bond`` and ``label``.
    """

    def __init__(self, items: pa.Table) -> None:
        features = items["features"].combine_chunks()
        encoded = features.flatten().dictionary_encode()
        self.names = encoded.dictionary.to_pylist()
        self._feature = encoded.indices.to_numpy()
        self._owner = features.value_parent_indices().to_numpy()
        positions, self._bond, self._label = (
            items[name].to_numpy().astype(int) for name in ("place", "bond", "label")
        )
        self._later = np.flatnonzero(positions)
        self._last = np.append(np.flatnonzero(positions == 0)[1:], len(positions)) - 1
        self._by_place = np.split(
            np.argsort(positions), np.cumsum(np.bincount(positions))
        )[1:-1]

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and its gradient with the forward-backward algorithm."""
        weights = params[:-8]
        transitions = params[-8:].reshape(2, 2, 2)
        y, next_idx = self._label, self._later
        emissions = np.zeros((len(y), 2))
        emissions[:, 1] = np.bincount(self._owner, weights[self._feature], len(y))
        scores = transitions[self._bond] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._by_place:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1, :, None] + scores[idx], axis=1
            )
        for idx in reversed(self._by_place):
            backward[idx - 1] = np.logaddexp.reduce(
                backward[idx, None, :] + scores[idx], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        pair_scores = (
            forward[next_idx - 1, :, None]
            + scores[next_idx]
            + backward[next_idx, None, :]
        )
        pair_probs = np.exp(pair_scores - log_z[next_idx, None, None])
        expected = np.ravel(
            [pair_probs[self._bond[next_idx] == bond].sum(axis=0) for bond in (0, 1)]
        )
        observed = np.bincount(
            4 * self._bond[next_idx] + 2 * y[next_idx - 1] + y[next_idx], minlength=8
        )
        loss = (
            log_z[self._last].sum()
            - emissions[:, 1] @ y
            - observed @ transitions.ravel()
        )
        weight_gradient = np.bincount(
            self._feature, (marginals - y)[self._owner], len(weights)
        )
        gradient = np.append(weight_gradient, expected - observed)
        return loss + _L2_PENALTY * params @ params / 2, gradient + _L2_PENALTY * params


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimize a strictly convex ``objective`` using L-BFGS with backtracking line search."""
    x = np.zeros(n_params)
    loss, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        step *= scale
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            ) * delta_x
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        delta_grad = trial[1] - gradient
        if step @ delta_grad < 1e-9:
            break
        history.append((step, delta_grad))
        x, (loss, gradient), scale = (
            x + step,
            trial,
            step @ delta_grad / (delta_grad @ delta_grad),
        )
    return x


def fit_crf(items: pa.Table) -> LinearChainCRF:
    """Fit a CRF by minimizing :class:`NegativeLogLikelihood`."""
    objective = NegativeLogLikelihood(items)
    params = _minimize_lbfgs(objective, len(objective.names) + 8)
    weights = dict(zip(objective.names, params[:-8].tolist(), strict=True))
    return LinearChainCRF(weights, params[-8:].reshape(2, 2, 2).tolist())
