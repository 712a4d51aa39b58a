"""A maximum-entropy language model with hashed features and a class-factored softmax.

Based on Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for Training Large
Scale Neural Network Language Models" (2011). Each word is a *leaf* of a class tree, and each node on its path applies
a context-dependent softmax. The first two levels predict an *outcome*: either a frequent word or a word shape. Words
that share a shape are split into frequency classes over as many levels as needed, so the cost per token is logarithmic
in the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.functions.batches import sizes_to_offsets
from topicloom.llm.kernels.arrays import GOLDEN_GAMMA, Grouping, mix64
from topicloom.llm.kernels.words import LOWER_CASE, WordBatch

NUM_CLASSES = 32
NUM_OUTCOMES = NUM_CLASSES * NUM_CLASSES
NUM_SHAPES = 256
FIRST_SHAPE = NUM_OUTCOMES - NUM_SHAPES

# Feature templates, as (kind, lag) pairs over the preceding tokens: three n-grams and one skip-gram.
FEATURES = (
    (("outcome", 1),),
    (("word", 1),),
    (("word", 1), ("word", 2)),
    (("word", 2),),
)
# Each feature has separate hash buckets for the first tree level, the second, and all deeper levels.
_NUM_STAGES = 3
NUM_SECTIONS = _NUM_STAGES * len(FEATURES)

# End-of-text token, appended to every text.
_END_TOKEN = 0
_LAST_BYTE_CLASSES = np.array(
    [
        1 * (chr(byte) in ".!?") + 2 * (chr(byte) in ",;:") + 3 * (byte > 127)
        for byte in range(256)
    ]
)
_TOKENS_PER_STEP = 2048
_ONES = np.ones(NUM_CLASSES, np.float32)
_ROW_DTYPE = np.dtype((np.void, _ONES.nbytes))
_TOKEN_POSITIONS = np.arange(_TOKENS_PER_STEP, dtype=np.int16)
_ROW_OFFSETS = np.arange(_TOKENS_PER_STEP) * NUM_CLASSES
_PAIR_COLUMNS = np.tile(np.arange(NUM_CLASSES // 2), _TOKENS_PER_STEP)
_OUTCOME_HASHES = mix64(np.arange(1, NUM_OUTCOMES + 1, dtype=np.uint64))
# Class boundaries within a shape's words. Frequent words get short paths; the last class holds all remaining words.
_SHAPE_EDGES = np.append(
    sizes_to_offsets(NUM_CLASSES ** (np.arange(NUM_CLASSES - 1) // 8)),
    np.iinfo(np.int64).max,
)


class Tokens(NamedTuple):
    """Hashes, shapes and per-text counts of lowercased tokens, including an end token after each text."""

    hashes: np.ndarray
    shapes: np.ndarray
    counts: np.ndarray


def tokenize(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenize ``texts``. A word's shape combines a hash of its first two bytes with the class of its last byte."""
    words = WordBatch(texts, LOWER_CASE)
    prefixes = (
        words.data[words.starts].astype(np.uint64) << 8 | words.data[words.starts + 1]
    )
    shapes = (mix64(prefixes) % (NUM_SHAPES // 4)).view(
        np.int64
    ) * 4 + _LAST_BYTE_CLASSES[words.data[words.ends - 1]]
    ends = words.offsets[1:]
    return Tokens(
        np.insert(words.hashes(), ends, _END_TOKEN),
        np.insert(shapes, ends, 0),
        words.counts + 1,
    )


class TreeLevel(NamedTuple):
    """The ``tokens`` that reach a tree level and their ``nodes``; ``names`` and ``biases`` have one row per node."""

    tokens: np.ndarray
    nodes: np.ndarray
    choices: np.ndarray
    names: np.ndarray
    biases: np.ndarray


class WordTree:
    """The class tree of a vocabulary, built from the number of ``words`` per (outcome, smoothed mass) pair.

    Leaves are ordered by outcome, then by descending mass. Words of equal mass are run-length encoded, so the
    tree grows at most with the square root of the corpus size.
    """

    def __init__(self, outcomes: np.ndarray, masses: np.ndarray, words: np.ndarray):
        order = np.lexsort((-masses, outcomes))
        self._starts = sizes_to_offsets(words[order]).astype(np.float64)
        self._totals = np.append(0, np.cumsum((masses * words)[order]))
        self.bounds = self._starts[
            np.searchsorted(outcomes[order], np.arange(NUM_OUTCOMES + 1))
        ].astype(np.int64)

    def masses(self, leaves: np.ndarray) -> np.ndarray:
        """Return the smoothed count of each leaf."""
        return self._masses_between(np.column_stack([leaves, leaves + 1]))[:, 0]

    def last_of(self, shapes: np.ndarray) -> np.ndarray:
        """Return the lowest-mass leaf of each shape."""
        return self.bounds[FIRST_SHAPE + shapes + 1] - 1

    def outcomes(self, leaves: np.ndarray) -> np.ndarray:
        """Return the outcome of each leaf."""
        return np.searchsorted(self.bounds, leaves, "right") - 1

    def levels(self, leaves: np.ndarray, outcomes: np.ndarray) -> Iterator[TreeLevel]:
        """Yield each tree level on the paths from the root to ``leaves``."""
        tokens, (classes, subclasses) = np.arange(len(leaves)), np.divmod(
            outcomes, NUM_CLASSES
        )
        edges = np.arange(NUM_CLASSES + 1)
        yield self._level(
            tokens, np.zeros_like(classes), classes, self.bounds[None, ::NUM_CLASSES]
        )
        yield self._level(
            tokens,
            classes,
            subclasses,
            self.bounds[NUM_CLASSES * edges[:-1, None] + edges],
        )
        start = self.bounds[outcomes]
        size = np.diff(self.bounds)[outcomes]
        is_shape_level = True
        while len(active := np.flatnonzero(size > 1)):
            tokens = tokens[active]
            start = start[active]
            size = size[active]
            groups = Grouping(start)
            nodes = groups.to_rows(np.arange(len(groups.starts)))
            first = groups.order[groups.starts]
            if is_shape_level:
                offsets = _SHAPE_EDGES
                choices = (
                    np.searchsorted(_SHAPE_EDGES, leaves[tokens] - start, "right") - 1
                )
            else:
                width = np.where(
                    size > NUM_CLASSES,
                    np.maximum(-(-size // NUM_CLASSES), NUM_CLASSES),
                    1,
                )
                offsets = width[first, None] * edges
                choices = (leaves[tokens] - start) // width
            child_bounds = start[first, None] + np.minimum(offsets, size[first, None])
            yield self._level(tokens, nodes, choices, child_bounds)
            start = child_bounds[nodes, choices]
            is_shape_level = False
            size = child_bounds[nodes, choices + 1] - start

    def _masses_between(self, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.interp(edges, self._starts, self._totals))

    def _level(
        self,
        tokens: np.ndarray,
        nodes: np.ndarray,
        choices: np.ndarray,
        child_bounds: np.ndarray,
    ) -> TreeLevel:
        node_hashes = mix64(
            child_bounds[:, 0].astype(np.uint64) * GOLDEN_GAMMA
            + child_bounds[:, -1].astype(np.uint64)
        )
        return TreeLevel(
            tokens,
            nodes,
            choices,
            node_hashes,
            self._masses_between(child_bounds).astype(np.float32),
        )


class Network:
    """Model weights, with methods for training and scoring.

    Each class is biased by its mass in ``tree``, so zero weights give the unigram model. ``table`` has one row per
    hash bucket: a weight for each child of a node, followed by the row's sum of squared gradients, which sets its
    step size as in AdaGrad. Texts are passed as token leaf indices (``leaves``) and per-text token ``counts``.
    """

    def __init__(self, tree: WordTree, table: np.ndarray):
        # Scoring reads the table in place; only training copies it.
        self._tree = tree
        self._table = np.ascontiguousarray(table, np.float32)
        self.weights, self.squares = self._table[:, :-1], self._table[:, -1]
        # Reuse scratch buffers across batches: large temporary arrays cost more to allocate than to fill.
        self._gathered = _allocate_aligned(
            len(FEATURES) * _TOKENS_PER_STEP, NUM_CLASSES + 1
        ).reshape(-1)
        self._totals = _allocate_aligned(_TOKENS_PER_STEP, NUM_CLASSES + 1).reshape(-1)
        self._steps = self._totals[: _TOKENS_PER_STEP * NUM_CLASSES].reshape(
            -1, NUM_CLASSES
        )
        self._biased = _allocate_aligned(_TOKENS_PER_STEP, NUM_CLASSES)
        self._first_places = np.empty(1 << 16, _TOKEN_POSITIONS.dtype)

    def learn(
        self, leaves: np.ndarray, counts: np.ndarray, learning_rate: float
    ) -> None:
        """Run one pass of gradient descent, using mini-batches strided across all the given texts."""
        if self._table.shape[1] != NUM_CLASSES:
            self._table = _allocate_aligned(len(self.weights) + 1, NUM_CLASSES)
            self._table[:-1] = self.weights
            self.weights, self.squares = self._table[:-1], self.squares.copy()
        for level, rows in self._levels(leaves, counts):
            num_steps = len(level.tokens) // _TOKENS_PER_STEP + 1
            for step in range(num_steps):
                batch = slice(step, None, num_steps)
                active_rows = rows[:, batch].copy()
                weights = self._weights_of(active_rows)
                grads = self._odds(level, weights, batch)
                grads /= (grads @ _ONES)[:, None]
                grads.reshape(-1)[
                    _ROW_OFFSETS[: len(grads)] + level.choices[batch]
                ] -= 1
                self._descend(active_rows, weights, grads, learning_rate)

    def log10_chances(self, leaves: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens."""
        log_probs = np.zeros(len(leaves))
        for level, rows in self._levels(leaves, counts):
            for start in range(0, len(level.tokens), _TOKENS_PER_STEP):
                batch = slice(start, start + _TOKENS_PER_STEP)
                scores = self._odds(level, self._weights_of(rows[:, batch]), batch)
                target_scores = scores.take(
                    _ROW_OFFSETS[: len(scores)] + level.choices[batch]
                )
                log_probs[level.tokens[batch]] += np.log10(
                    target_scores / (scores @ _ONES)
                )
        return log_probs

    def _levels(
        self, leaves: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[TreeLevel, np.ndarray]]:
        """Yield each tree level and its table row indices by feature and token, valid until the next level."""
        outcomes = self._tree.outcomes(leaves)
        num_buckets = len(self.weights) // NUM_SECTIONS
        token_hashes = {
            "word": mix64(leaves.astype(np.uint64) + 1),
            "outcome": _OUTCOME_HASHES.take(outcomes),
        }
        positions = np.arange(len(leaves)) - np.repeat(
            sizes_to_offsets(counts)[:-1], counts
        )
        contexts, rows = np.zeros((2, len(FEATURES), len(leaves)), np.uint64)
        for context, feature in zip(contexts, FEATURES):
            for kind, lag in feature:
                np.add(
                    context[lag:],
                    token_hashes[kind][:-lag],
                    out=context[lag:],
                    where=positions[lag:] >= lag,
                )
                context *= GOLDEN_GAMMA
        for depth, level in enumerate(self._tree.levels(leaves, outcomes)):
            node_hashes = level.names.take(level.nodes)
            active_rows = rows[:, : len(level.tokens)]
            for feature, hashes in enumerate(active_rows):
                contexts[feature].take(level.tokens, out=hashes, mode="clip")
                hashes += node_hashes
                hashes >>= 32
                hashes *= num_buckets
                hashes >>= 32
                hashes += (
                    _NUM_STAGES * feature + min(depth, _NUM_STAGES - 1)
                ) * num_buckets
            yield level, active_rows.view(np.int64)

    def _weights_of(self, active_rows: np.ndarray) -> np.ndarray:
        """Gather the weights by feature and token into a buffer that the next call overwrites."""
        out = self._gathered[: active_rows.size * self._table.shape[1]].reshape(
            *active_rows.shape, self._table.shape[1]
        )
        return self._table.take(active_rows, axis=0, out=out, mode="clip")

    def _odds(self, level: TreeLevel, weights: np.ndarray, batch: slice) -> np.ndarray:
        """Compute unnormalized probabilities by token and class in a buffer that the next call overwrites."""
        total = np.add(
            weights[0],
            weights[1],
            out=self._totals[: weights[0].size].reshape(weights[0].shape),
        )
        for feature_weights in weights[2:]:
            total += feature_weights
        np.exp(total.clip(-20, 20, out=total), out=total)
        scores = level.biases.take(
            level.nodes[batch], axis=0, out=self._biased[: len(total)], mode="clip"
        )
        scores *= total[:, :NUM_CLASSES]
        return scores

    def _descend(
        self,
        active_rows: np.ndarray,
        weights: np.ndarray,
        grads: np.ndarray,
        learning_rate: float,
    ) -> None:
        scratch = np.square(grads, out=self._steps[: len(grads)])
        old_sum_sq = self.squares.take(active_rows)
        np.add.at(
            self.squares,
            active_rows.reshape(-1),
            np.tile(scratch @ _ONES, len(active_rows)),
        )
        new_sum_sq = self.squares.take(active_rows)
        # The second term bounds the update to a row that is shared by most tokens in the batch.
        step_sizes = -learning_rate / (
            np.sqrt(new_sum_sq + 4) + (new_sum_sq - old_sum_sq) / 4
        )
        for rows, row_weights, step_size in zip(active_rows, weights, step_sizes):
            row_weights += np.einsum("ij,i->ij", grads, step_size, out=scratch)
            duplicates = self._repeats(rows)
            pair_indices = np.repeat(
                rows.take(duplicates) * (NUM_CLASSES // 2), NUM_CLASSES // 2
            )
            pair_indices += _PAIR_COLUMNS[: len(pair_indices)]
            # Write each row's first update directly. Redirect duplicates to the dummy row, then scatter-add them.
            rows[duplicates] = len(self.weights)
            self._table.view(_ROW_DTYPE).put(
                rows, row_weights.view(_ROW_DTYPE), mode="clip"
            )
            # Adding two weights at a time, as one complex number, halves the scattered writes.
            pairs = scratch.take(
                duplicates, axis=0, out=row_weights[: len(duplicates)], mode="clip"
            ).view(np.complex64)
            np.add.at(
                self._table.view(np.complex64).reshape(-1),
                pair_indices,
                pairs.reshape(-1),
            )

    def _repeats(self, rows: np.ndarray) -> np.ndarray:
        """Return the positions of previously seen ``rows``, plus a few false positives from low-bit collisions."""
        slots = rows & len(self._first_places) - 1
        positions = _TOKEN_POSITIONS[: len(rows)]
        self._first_places.put(slots[::-1], positions[::-1])
        return np.flatnonzero(self._first_places.take(slots) != positions)


def _allocate_aligned(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate an uninitialized, cache-aligned matrix so that each weight row spans as few cache lines as possible."""
    buf = np.empty(n_rows * n_cols + NUM_CLASSES, np.float32)
    return buf[-buf.ctypes.data % _ROW_DTYPE.itemsize // buf.itemsize :][
        : n_rows * n_cols
    ].reshape(n_rows, n_cols)
