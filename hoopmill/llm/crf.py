"""A linear-chain conditional random field (CRF) for BIO tagging.

A token's features are indices into a weight matrix. Scores are relative to the outside tag, so the
matrix only has columns for begin and inside. Sequences are padded with an outside tag at each end.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from hoopmill.llm.arrays import find_true_runs

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
IMPOSSIBLE_SCORE = -1e4

_LEARNING_RATE, _MOMENTUM = 0.3, 0.8


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with one ``weights`` row per feature and ``transitions`` indexed by [tag, next tag]."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the emission score per token and tag, given one feature array per template."""
        scores = sum(self.weights.take(template, axis=0) for template in features)
        return np.pad(scores, ((0, 0), (1, 0)))

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the most likely tags for one sequence of any length, using Viterbi decoding.

        The sequence is split at tokens that are provably outside, and the resulting independent
        segments are decoded as one batch.
        """
        starts, ends = find_true_runs(self._may_be_tagged(emissions))
        best_scores = np.tile([0, IMPOSSIBLE_SCORE, IMPOSSIBLE_SCORE], (len(starts), 1))
        history = []
        for active, tokens in _iter_time_steps(starts, ends):
            path_scores = best_scores[active][:, :, None] + self.transitions
            best_scores[active] = path_scores.max(axis=1) + emissions[tokens]
            history.append((active, tokens, path_scores.argmax(axis=1)))
        tags = np.zeros(len(emissions), np.int8)
        current_tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for active, tokens, backpointers in reversed(history):
            tags[tokens] = current_tags[active]
            current_tags[active] = backpointers[
                np.arange(len(active)), current_tags[active]
            ]
        return tags

    def _may_be_tagged(self, emissions: np.ndarray) -> np.ndarray:
        """Flag tokens in any span whose score upper bound beats tagging the span as outside."""
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        enter = gains[OUTSIDE, 1:].max()
        stay = gains[1:, 1:].max()
        leave = gains[1:, OUTSIDE].max()
        token_bounds = np.maximum(emissions[:, BEGIN], emissions[:, INSIDE]) + stay
        sums = np.append(0, np.cumsum(token_bounds, dtype=np.float64))
        span_bounds = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(
            sums[:-1]
        )
        return span_bounds + enter + leave - stay > 0


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_steps: int = 60,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood, using AdaGrad with momentum.

    ``features`` has a row per template and a column per token. Sequence i starts at ``offsets[i]``.
    """
    observed, feature_ids = np.unique(features, return_inverse=True)
    parameters = np.zeros(2 * len(observed) + 9)
    model = LinearChainCRF(
        parameters[:-9].reshape(-1, 2), parameters[-9:].reshape(3, 3)
    )
    grad_sq_sum = np.ones(len(parameters))
    velocity = np.zeros(len(parameters))
    one_hot_tags = np.eye(3)[tags]
    padded_tags = np.insert(tags, offsets, OUTSIDE).astype(np.int64)
    true_counts = np.bincount(3 * padded_tags[:-1] + padded_tags[1:], minlength=9)
    for _ in range(n_steps):
        marginals, expected_counts = compute_posteriors(
            model, model.emissions(feature_ids), offsets
        )
        errors = np.tile((marginals - one_hot_tags).T[1:], len(feature_ids))
        weight_grad = np.stack(
            [np.bincount(feature_ids.ravel(), row, len(observed)) for row in errors], 1
        )
        gradient = (
            np.append(weight_grad, expected_counts.ravel() - true_counts)
            + l2_penalty * parameters
        )
        # Clip so that large early gradients of frequent features don't stall their AdaGrad updates.
        gradient = np.clip(gradient, -50, 50)
        grad_sq_sum += gradient**2
        velocity = _MOMENTUM * velocity + gradient / np.sqrt(grad_sq_sum)
        parameters -= _LEARNING_RATE * velocity
        model.transitions[OUTSIDE, INSIDE] = IMPOSSIBLE_SCORE
    weights = np.zeros((n_features, 2), np.float32)
    weights[observed] = model.weights
    return LinearChainCRF(weights, model.transitions.copy())


def compute_posteriors(
    model: LinearChainCRF, emissions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts using forward-backward."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(model.transitions)
    forward = np.tile([1.0, 0, 0], (len(offsets) - 1, 1))
    history = []
    for active, tokens in _iter_time_steps(offsets[:-1], offsets[1:]):
        history.append((active, tokens, forward[active]))
        forward[active] = _normalize_rows(
            forward[active] @ exp_transitions * exp_emissions[tokens]
        )

    marginals = np.empty_like(exp_emissions)
    expected_counts = np.zeros((3, 3))
    backward = np.tile(exp_transitions[:, OUTSIDE], (len(forward), 1))
    expected_counts[:, OUTSIDE] = _normalize_rows(forward * backward).sum(axis=0)
    for active, tokens, prev_forward in reversed(history):
        likelihood = exp_emissions[tokens] * backward[active]
        prior = prev_forward @ exp_transitions
        likelihood /= (prior * likelihood).sum(axis=1, keepdims=True)
        marginals[tokens] = prior * likelihood
        expected_counts += prev_forward.T @ likelihood * exp_transitions
        backward[active] = _normalize_rows(likelihood @ exp_transitions.T)
    return marginals, expected_counts


def _iter_time_steps(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the unfinished sequences and of their tokens at each time step."""
    active, step = np.arange(len(starts)), 0
    while len(active := active[starts[active] + step < ends[active]]):
        yield active, starts[active] + step
        step += 1


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
