"""Skip-gram gradient steps with negative sampling on one shard of a corpus.

Consecutive words share their negative samples, which turns the updates into matrix products
(Ji et al., "Parallelizing Word2Vec in Shared and Distributed Memory", 2016).

As in noise-contrastive estimation, each context's score has a fixed bias: the frequency-based log odds that it is
a positive rather than a negative sample. Without it, all vectors would have to encode those odds and would
end up pointing in the same direction.
"""

from __future__ import annotations

import numpy as np

from topicloom.functions.batches import sizes_to_offsets

_BLOCK_SIZE = 64
_SHARED_NEGATIVES = 32
_NOISE_POWER = 0.75
_MAX_STEP = 0.5
# To limit memory use, large temporary arrays cover this many tokens at a time, never a whole shard.
_TOKEN_BATCH_SIZE = 1 << 16


def run_sgd_pass(
    tokens: np.ndarray,
    text_ids: np.ndarray,
    word_vectors: np.ndarray,
    context_vectors: np.ndarray,
    *,
    window: int,
    negatives: int,
    rates: tuple[float, float],
    paces: np.ndarray,
    context_pace: float,
    random: np.random.Generator,
) -> None:
    """Run one SGD pass over ``tokens``, updating their rows of ``word_vectors`` and ``context_vectors`` in place.

    ``text_ids`` holds each token's text index, in ascending order; windows never cross text boundaries.
    The learning rate decays linearly from ``rates[0]`` to ``rates[1]``. It is scaled per word by ``paces``
    for word vectors, and by ``context_pace`` for context vectors.
    """
    if not len(tokens):
        return
    left_sizes, right_sizes = _sample_window_sizes(text_ids, window, random)
    unigram_probs = count_occurrences(tokens, tokens.max() + 1) / len(tokens)
    noise_probs = unigram_probs**_NOISE_POWER / (unigram_probs**_NOISE_POWER).sum()
    window_ids, negative_ids = _get_contexts_and_negatives(
        tokens, window, noise_probs, random
    )
    odds = np.divide(
        unigram_probs,
        negatives * noise_probs,
        out=np.ones_like(unigram_probs),
        where=unigram_probs > 0,
    )
    biases = np.log(odds, dtype=np.float32)
    labels = np.repeat(
        np.float32([1, -1]), [_BLOCK_SIZE + 2 * window, _SHARED_NEGATIVES]
    )
    weights = _pair_weights(window, negatives)
    positions = np.arange(_BLOCK_SIZE)

    for block, learning_rate in zip(
        random.permutation(len(window_ids)),
        np.linspace(*rates, len(window_ids)).tolist(),
    ):
        context_ids = np.concatenate(
            [window_ids[block], negative_ids[block]], dtype=np.intp
        )
        center_ids = context_ids[window : window + _BLOCK_SIZE]
        center_rows = word_vectors[center_ids]
        context_rows = context_vectors[context_ids]
        # tanh(x / 2) is the sigmoid function rescaled to the range (-1, 1).
        error = labels - np.tanh(
            0.5 * (center_rows @ context_rows.T + biases[context_ids])
        )
        error *= weights[positions, left_sizes[block], right_sizes[block]]
        error *= 0.5 * learning_rate
        word_vectors[center_ids] = center_rows + paces[center_ids, None] * _steps(
            center_ids, error, context_rows
        )
        context_vectors[context_ids] = context_rows + context_pace * _steps(
            context_ids, error.T, center_rows
        )


def count_occurrences(values: np.ndarray, size: int) -> np.ndarray:
    """Count occurrences of each integer below ``size``, avoiding the upcast copy that ``bincount`` makes."""
    counts = np.zeros(size, np.int64)
    for start in range(0, len(values), _TOKEN_BATCH_SIZE):
        np.add.at(counts, values[start : start + _TOKEN_BATCH_SIZE], 1)
    return counts


def _sample_window_sizes(
    text_ids: np.ndarray, window: int, random: np.random.Generator
) -> np.ndarray:
    """Sample a window per token, clipped to its text. Return the left and right sizes by block and position."""
    bounds = sizes_to_offsets(count_occurrences(text_ids, text_ids[-1] + 1))
    window_sizes = np.zeros(
        (2, len(text_ids) + -len(text_ids) % _BLOCK_SIZE), np.min_scalar_type(window)
    )
    for start in range(0, len(text_ids), _TOKEN_BATCH_SIZE):
        batch = text_ids[start : start + _TOKEN_BATCH_SIZE]
        positions = np.arange(start, start + len(batch))
        sizes = random.integers(1, window + 1, len(batch))
        window_sizes[:, positions] = np.minimum(
            sizes, [positions - bounds[batch], bounds[batch + 1] - 1 - positions]
        )
    return window_sizes.reshape(2, -1, _BLOCK_SIZE)


def _get_contexts_and_negatives(
    tokens: np.ndarray,
    window: int,
    noise_probs: np.ndarray,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's tokens, with ``window`` tokens of context on either side, and its negative samples."""
    padded = np.pad(tokens, (window, -len(tokens) % _BLOCK_SIZE + window), "edge")
    window_ids = np.lib.stride_tricks.sliding_window_view(
        padded, _BLOCK_SIZE + 2 * window
    )[::_BLOCK_SIZE]
    noise_cdf = np.cumsum(noise_probs)
    blocks_per_batch = _TOKEN_BATCH_SIZE // _BLOCK_SIZE
    negative_ids = np.empty((len(window_ids), _SHARED_NEGATIVES), np.int32)
    for start in range(0, len(window_ids), blocks_per_batch):
        batch = negative_ids[start : start + blocks_per_batch]
        batch[:] = np.searchsorted(
            noise_cdf, random.random(batch.shape) * noise_cdf[-1]
        )
    return window_ids, negative_ids


def _pair_weights(window: int, negatives: int) -> np.ndarray:
    """Return context and negative sample weights, indexed by position in the block and left and right window size."""
    first_negative = _BLOCK_SIZE + window
    center, left, right, context = np.ogrid[
        :_BLOCK_SIZE,
        : window + 1,
        : window + 1,
        -window : first_negative + _SHARED_NEGATIVES,
    ]
    in_window = (
        (center - left <= context) & (context <= center + right) & (context != center)
    )
    return np.where(
        context < first_negative,
        in_window,
        (left + right) * negatives / _SHARED_NEGATIVES,
    ).astype(np.float32)


def _steps(
    word_ids: np.ndarray, error: np.ndarray, paired_vectors: np.ndarray
) -> np.ndarray:
    """Return each word's gradient step, summed over its occurrences and clipped so repeated words cannot diverge."""
    steps = (word_ids[:, None] == word_ids).astype(np.float32) @ error @ paired_vectors
    norms = np.sqrt(np.einsum("ij,ij->i", steps, steps))
    steps *= (_MAX_STEP / np.maximum(norms, _MAX_STEP))[:, None]
    return steps
