"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.functions.batches import sizes_to_offsets

_ITERATIONS = 100
_LEARNING_RATE = 0.3
_REGULARIZATION = 0.1


@dataclass(frozen=True)
class LinearChainCRF:
    """A trained binary CRF.

    An item's score for label 1 is the sum of its feature ``weights``. ``transitions[a][b]`` is the score for a
    transition from label ``a`` to label ``b``.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, items: Iterable[Iterable[str]]) -> list[bool]:
        """Return the most likely label sequence given each item's features, using the Viterbi algorithm."""
        scores = [
            sum(self.weights.get(feature, 0.0) for feature in features)
            for features in items
        ]
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def fit_crf(features: pa.ListArray, labels: pa.ListArray) -> LinearChainCRF:
    """Fit a CRF to sequences of ``features`` and ``labels``, maximizing the L2-regularized log-likelihood with Adam."""
    lengths = pc.list_value_length(labels).to_numpy()
    items = features.flatten()
    targets = labels.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = items.flatten().dictionary_encode()
    item_ids = pc.list_parent_indices(items).to_numpy()
    feature_ids = encoded.indices.to_numpy()
    feature_names = encoded.dictionary.to_pylist()
    starts = sizes_to_offsets(lengths)[:-1]
    step_indices = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    successors = np.concatenate([starts[:0], *step_indices])
    observed_counts = np.bincount(
        2 * targets[successors - 1] + targets[successors], minlength=4
    )

    params = np.zeros(4 + len(feature_names))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for iteration in range(1, _ITERATIONS + 1):
        scores = np.bincount(item_ids, params[4:][feature_ids], len(targets)).astype(
            float
        )
        marginals, expected_counts = compute_marginals(
            scores, params[:4].reshape(2, 2), step_indices
        )
        gradient = np.append(
            observed_counts - expected_counts.ravel(),
            np.bincount(
                feature_ids, (targets - marginals)[item_ids], len(feature_names)
            ),
        )
        gradient -= _REGULARIZATION * params
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params += (
            _LEARNING_RATE
            * (1 - iteration / _ITERATIONS)
            * first_moment
            / np.sqrt(second_moment + 1e-8)
        )
    return LinearChainCRF(
        dict(zip(feature_names, params[4:].tolist())), params[:4].reshape(2, 2).tolist()
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, step_indices: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's marginal probability of label 1 and the expected transition counts with forward-backward.

    Vectorized across sequences: ``step_indices`` holds the item indices at each time step, starting from the second.
    With binary labels, each message is a single log-odds value.
    """

    def compute_message(log_odds: np.ndarray, trans: np.ndarray) -> np.ndarray:
        return np.logaddexp(trans[0, 1], log_odds + trans[1, 1]) - np.logaddexp(
            trans[0, 0], log_odds + trans[1, 0]
        )

    forward, backward = scores.copy(), scores.copy()
    for idx in step_indices:
        forward[idx] += compute_message(forward[idx - 1], transitions)
    for idx in reversed(step_indices):
        backward[idx - 1] += compute_message(backward[idx], transitions.T)
    idx = np.concatenate([np.empty(0, np.int64), *step_indices])
    labels = np.arange(2)
    joint = (
        forward[idx - 1, None, None] * labels[:, None]
        + transitions
        + backward[idx, None, None] * labels
    )
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    expected_counts = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return 0.5 + 0.5 * np.tanh((forward + backward - scores) / 2), expected_counts
