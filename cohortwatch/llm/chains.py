"""A linear-chain conditional random field over NumPy arrays, for use inside tasks.

All texts of a batch form one chain, with a boundary token before and after each that can only take tag 0. Both
recurrences are prefix products of small matrices, which are computed by halving, so the number of array
operations grows with the logarithm of the chain's length and a long text costs no more per token than a short one.

`weights` has a column per tag. Its first rows score the transitions from each tag, and the others the features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np

FORBIDDEN_SCORE = -(10**12)
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class TokenSequence:
    """Tokens, with a row of `features` per template that names rows of the weights, and the `boundaries` among them."""

    features: np.ndarray
    boundaries: np.ndarray

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """The score of each tag at each token."""
        scores = sum(weights.take(template, axis=0) for template in self.features)
        scores = scores.T.astype(np.result_type(weights, np.int64), order="C")
        scores[1:, self.boundaries] = FORBIDDEN_SCORE
        return scores

    def viterbi(self, weights: np.ndarray) -> np.ndarray:
        """The best-scoring tags; of equal paths, that with the lower tag where they last differ.

        Integer weights add up exactly, so a text's tags then don't depend on the texts beside it.
        """
        return viterbi_decode_chunked([self], weights)

    def loss(self, weights: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray]:
        """The negative log likelihood of the `tags`, and its gradient, by the forward-backward algorithm."""
        n_tags = weights.shape[1]
        emissions = self.emissions(weights)
        transitions = weights[:n_tags]
        ahead = _forward_pass(emissions, transitions, np.logaddexp)
        behind = _forward_pass(emissions[:, ::-1], transitions.T, np.logaddexp)[:, ::-1]
        log_total = ahead[0, -1]
        surplus = np.exp(
            ahead[:, None, :-1]
            + transitions[:, :, None]
            + behind[None, :, 1:]
            - log_total
        )
        surplus[tags[:-1], tags[1:], np.arange(len(tags) - 1)] -= 1

        used = self.features[:, 1:].ravel()
        templates = len(self.features)
        by_tag = [
            np.bincount(used, np.tile(of_tag, templates), len(weights))
            for of_tag in surplus.sum(axis=0)
        ]
        gradient = np.column_stack(by_tag)
        gradient[:n_tags] = surplus.sum(axis=2)
        score = (
            emissions[tags, np.arange(len(tags))].sum()
            + transitions[tags[:-1], tags[1:]].sum()
        )
        return log_total - score, gradient

    def fit(
        self, tags: np.ndarray, n_tags: int, ridge: float, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the weights that this chain uses, and their values of greatest penalised likelihood."""
        rows, renumbered = np.unique(
            np.append(np.arange(n_tags), self.features), return_inverse=True
        )
        compact = TokenSequence(
            renumbered[n_tags:].reshape(self.features.shape), self.boundaries
        )

        def penalised(flat: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = compact.loss(flat.reshape(-1, n_tags), tags)
            return loss + ridge / 2 * flat @ flat, gradient.ravel() + ridge * flat

        return rows, _minimise_lbfgs(
            penalised, np.zeros(len(rows) * n_tags), steps
        ).reshape(-1, n_tags)


def viterbi_decode_chunked(
    pieces: Iterable[TokenSequence], weights: np.ndarray
) -> np.ndarray:
    """The best tags of the chain that some pieces form. Only a byte per token and tag is kept of a finished piece."""
    n_tags = weights.shape[1]
    transitions = weights[:n_tags]
    reached = np.empty((n_tags, 0), np.int64)
    pointers = []
    for piece in pieces:
        best = _forward_pass(
            np.hstack([reached, piece.emissions(weights)]), transitions, np.maximum
        )
        pointers.append(
            (best[:, None, :-1] + transitions[:, :, None])
            .argmax(axis=0)
            .astype(np.int8)
        )
        reached = best[:, -1:]
    backwards = [np.zeros((1, 1), np.int8)]
    for steps in reversed(pointers):
        traced = _scan(
            backwards[-1][:, -1:],
            steps[:, ::-1],
            lambda tag, earlier: np.take_along_axis(earlier, tag, 0),
        )
        backwards.append(traced[:, 1:])
    return np.hstack(backwards)[0, ::-1]


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, either: np.ufunc
) -> np.ndarray:
    """For each tag and token, the scores of all paths that end there, combined by `either`."""

    def then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return reduce(
            either, (first[:, tag, None] + second[tag] for tag in range(len(second)))
        )

    return _scan(
        emissions[None, :, :1], transitions[:, :, None] + emissions[:, 1:], then
    )[0]


def _scan(
    start: np.ndarray,
    steps: np.ndarray,
    then: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """`start`, and its product with each prefix of the steps along the last axis. `then` must be associative."""
    n = steps.shape[-1]
    if n == 0:
        return start
    products = np.empty((*start.shape[:-1], n + 1), start.dtype)
    products[..., ::2] = _scan(
        start, then(steps[..., : n - 1 : 2], steps[..., 1::2]), then
    )
    products[..., 1::2] = then(products[..., :n:2], steps[..., ::2])
    return products


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    at: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Where so many steps of L-BFGS lead on a strictly convex function."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(at)
    scale = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(steps):
        direction, shares = -gradient, []
        for moved, turned in reversed(history):
            shares.append(moved @ direction / (moved @ turned))
            direction -= shares[-1] * turned
        direction *= scale
        for (moved, turned), share in zip(history, reversed(shares)):
            direction += (share - turned @ direction / (moved @ turned)) * moved
        while (promised := gradient @ direction) < -1e-6:
            new_value, new_gradient = objective(at + direction)
            if new_value <= value + 1e-4 * promised:
                break
            direction /= 2
        else:
            return at
        turned = new_gradient - gradient
        history.append((direction, turned))
        at = at + direction
        value = new_value
        gradient = new_gradient
        scale = direction @ turned / (turned @ turned)
    return at
