"""A linear-chain conditional random field (CRF) for BIO sequence tagging.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Each token is
represented by feature indices, and a sequence is scored as if padded with an OUTSIDE token at
both ends.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)


class LinearChainCrf(NamedTuple):
    """CRF parameters, indexed as ``weights[feature, tag]`` and ``transitions[previous tag, tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and tag, given one feature index array per template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(
        self, features: np.ndarray, sequence_starts: np.ndarray, detached=False
    ) -> np.ndarray:
        """Return the most likely tags for concatenated sequences beginning at ``sequence_starts``.

        Tokens flagged as ``detached`` from the previous token cannot be tagged INSIDE.
        """
        emissions = self.emissions(features).T
        emissions[INSIDE, detached] = -np.inf
        scores = self.transitions[:, :, None] + emissions
        boundary_scores = self.transitions[:, [OUTSIDE]] + self.transitions[OUTSIDE]
        scores[:, :, sequence_starts] = (
            boundary_scores[:, :, None] + emissions[:, sequence_starts]
        )
        # Subtract the OUTSIDE -> OUTSIDE score so sums stay small and precise for any text length.
        scores -= scores[OUTSIDE, OUTSIDE].copy()
        return viterbi(scores, self.transitions[:, OUTSIDE])


def viterbi(scores: np.ndarray, end_scores: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path through ``scores[previous tag, tag, token]``.

    ``end_scores`` scores the final tag. The max-sum recurrence is associative, so this merges
    adjacent steps, recurses on the half-length problem and backtracks to recover the intermediate
    tags. That takes linear work in a few vectorised operations.
    """
    n_tokens = scores.shape[2]
    if n_tokens == 0:
        return np.empty(0, np.int64)
    if n_tokens % 2:
        last_scores = scores[:, :, -1] + end_scores
        path = viterbi(scores[:, :, :-1], last_scores.max(axis=1))
        return np.append(path, last_scores[path[-1] if len(path) else OUTSIDE].argmax())
    even = scores[:, :, 0::2].copy()
    odd = scores[:, :, 1::2].copy()
    odd_tags = viterbi(
        reduce(np.maximum, (even[:, [tag]] + odd[tag] for tag in TAGS)), end_scores
    )
    pair_idx = np.arange(len(odd_tags))
    prev_tags = np.append(OUTSIDE, odd_tags[:-1])
    even_tags = (even[prev_tags, :, pair_idx] + odd[:, odd_tags, pair_idx].T).argmax(
        axis=1
    )
    return np.stack([even_tags, odd_tags], axis=1).ravel()


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    epochs: int = 8,
    penalty: float = 0.1,
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-penalised likelihood of ``tags[sequence, token]`` with AdaGrad.

    ``features[template, sequence, token]`` must hold shuffled sequences of equal length.
    If there are no sequences, the model tags every token as OUTSIDE.
    """
    model = LinearChainCrf(
        np.zeros((n_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    sum_sq_grads = [np.ones_like(parameters) for parameters in model]
    batches = [slice(start, start + 128) for start in range(0, len(tags), 128)]
    # Updates are sparse, so each feature's L2 penalty is split across the batches that contain it.
    batch_features = [
        np.unique(features[:, batch], return_inverse=True) for batch in batches
    ]
    n_updates = [np.zeros((n_features, 1)), np.full((len(TAGS), 1), len(batches))]
    for active_ids, _ in batch_features:
        n_updates[0][active_ids] += 1
    for batch, (active_ids, local_ids) in (
        list(zip(batches, batch_features, strict=True)) * epochs
    ):
        grads = compute_gradient(
            LinearChainCrf(model.weights[active_ids], model.transitions),
            local_ids,
            tags[batch],
        )
        for param_idx, rows in enumerate([active_ids, slice(None)]):
            grad = (
                grads[param_idx]
                - penalty / n_updates[param_idx][rows] * model[param_idx][rows]
            )
            sum_sq_grads[param_idx][rows] += grad**2
            model[param_idx][rows] += (
                0.5 * grad / np.sqrt(sum_sq_grads[param_idx][rows])
            )
    return LinearChainCrf(*(parameters.astype(np.float32) for parameters in model))


def compute_gradient(
    model: LinearChainCrf, features: np.ndarray, tags: np.ndarray
) -> LinearChainCrf:
    """Return the log-likelihood gradient: observed minus expected feature counts.

    Expected counts are computed with the scaled forward-backward algorithm.
    """
    scores = model.emissions(features)
    exp_emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_trans = np.exp(model.transitions)
    n_sequences, n_tokens = tags.shape
    forward = np.zeros((n_sequences, n_tokens + 1, len(TAGS)))
    backward = np.empty_like(exp_emit)
    forward[:, 0, OUTSIDE], backward[:, -1] = 1, exp_trans[:, OUTSIDE]
    for t in range(n_tokens):
        forward[:, t + 1] = _normalise(forward[:, t] @ exp_trans * exp_emit[:, t], 1)
    for t in range(n_tokens - 1, 0, -1):
        backward[:, t - 1] = _normalise(
            (exp_emit[:, t] * backward[:, t]) @ exp_trans.T, 1
        )
    expected = _normalise(
        forward[:, :-1, :, None] * exp_trans * (exp_emit * backward)[:, :, None], (2, 3)
    )

    prev_tags = np.pad(tags[:, :-1], [(0, 0), (1, 0)], constant_values=OUTSIDE)
    one_hot = np.eye(len(TAGS))
    residuals = one_hot[prev_tags][..., None] * one_hot[tags][:, :, None] - expected
    emission_grad = residuals.sum(axis=2)
    transition_grad = residuals.sum(axis=(0, 1))
    transition_grad[:, OUTSIDE] += emission_grad[:, -1].sum(axis=0)
    tiled_grad = np.broadcast_to(
        emission_grad, (len(features), *emission_grad.shape)
    ).reshape(-1, len(TAGS))
    weight_grads = [
        np.bincount(features.ravel(), column, len(model.weights))
        for column in tiled_grad.T
    ]
    return LinearChainCrf(np.stack(weight_grads, axis=1), transition_grad)


def _normalise(values: np.ndarray, axis) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
