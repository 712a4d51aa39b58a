"""Word shingle hashing, similarity sketches and exact Jaccard matching."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from topicloom.functions.batches import sizes_to_offsets
from topicloom.llm.kernels.arrays import (
    Grouping,
    changes,
    mix64,
    sizes_to_item_indices,
    ranges,
    generate_salts,
)
from topicloom.llm.kernels.words import LOWER_CASE, WordBatch, window_hashes

_EMPTY = np.iinfo(np.uint64).max
# A sketch value packs a hash into these low bits and the round number into the high bits.
_DRAW_BITS = 48
# Batch several rounds together when so few shingles remain that NumPy's overhead would dominate.
_PLACEMENTS_PER_STEP = 1 << 15


def shingle_hashes(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and the shingle count per text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    word_hashes = words.hashes()
    offsets = sizes_to_offsets(counts)
    hashes = np.empty(offsets[-1], np.uint64)
    for shingle_width in np.unique(widths[widths > 0]).tolist():
        text_ids = np.flatnonzero(widths == shingle_width)
        starts = ranges(words.offsets[text_ids], counts[text_ids])
        hashes[ranges(offsets[text_ids], counts[text_ids])] = window_hashes(
            word_hashes, starts, shingle_width
        )
    return hashes, counts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each lowercased text, and their count per text."""
    hashes, counts = shingle_hashes(WordBatch(texts, LOWER_CASE), width)
    for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_ids = sizes_to_item_indices(counts)
    is_first = changes(hashes, text_ids)
    return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def similarity_sketches(
    shingles: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Compute a ``size``-bin sketch per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each of the first ``size`` rounds hashes every shingle to a bin. Each of the next ``size`` rounds assigns all
    shingles to one fixed bin, so no bin stays empty. A bin keeps the minimum hash from the first round that fills it,
    and a set is finished once all its bins are filled, after about ``size * log(size)`` assignments or one round.
    The fraction of matching bins has concentration bounds like those of independent MinHashes (Dahlgaard, Knudsen and
    Thorup, "Fast Similarity Sketching", 2017).
    """
    sketches = np.full((len(counts), size), _EMPTY)
    set_ids = sizes_to_item_indices(counts).astype(np.int64)
    round_salts = generate_salts(2 * size)
    next_round = 0
    while len(shingles):
        rounds = np.arange(
            next_round,
            min(next_round + 1 + _PLACEMENTS_PER_STEP // len(shingles), 2 * size),
        )[:, None]
        hashes = mix64(shingles ^ round_salts[rounds])
        bins = np.where(
            rounds < size,
            ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64),
            rounds - size,
        )
        values = rounds.astype(np.uint64) << _DRAW_BITS | hashes >> 64 - _DRAW_BITS
        np.minimum.at(
            sketches.reshape(-1), (set_ids * size + bins).ravel(), values.ravel()
        )
        is_active = (sketches.max(axis=1) == _EMPTY)[set_ids]
        shingles = shingles[is_active]
        set_ids = set_ids[is_active]
        next_round = next_round + len(rounds)
    return sketches


class JaccardMatcher:
    """Finds texts in a batch whose shingle sets have an exact Jaccard similarity of at least ``threshold``."""

    def __init__(self, texts: pa.Array, width: int, threshold: Fraction):
        shingles, self._sizes = shingle_sets(texts, width)
        groups = Grouping(shingles)
        # A shingle that occurs in only one text cannot contribute to any intersection.
        is_shared = groups.to_rows(groups.sizes > 1)
        self._numbers = groups.to_rows(np.arange(len(groups.sizes)))[is_shared]
        self._counts = np.bincount(
            sizes_to_item_indices(self._sizes)[is_shared], minlength=len(texts)
        )
        self._offsets = sizes_to_offsets(self._counts)
        self._marks = np.zeros(len(groups.sizes), bool)
        self._threshold = threshold

    def __call__(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to the text at index ``probe`` meets the threshold."""
        candidates = candidates[
            self._suffices(
                np.minimum(self._counts[candidates], self._counts[probe]),
                probe,
                candidates,
            )
        ]
        if not len(candidates):
            return candidates
        probe_shingles = self._numbers[self._offsets[probe] : self._offsets[probe + 1]]
        counts = self._counts[candidates]
        self._marks[probe_shingles] = True
        is_common = self._marks[
            self._numbers[ranges(self._offsets[candidates], counts)]
        ]
        self._marks[probe_shingles] = False
        return candidates[
            self._suffices(
                np.add.reduceat(is_common, sizes_to_offsets(counts)[:-1]),
                probe,
                candidates,
            )
        ]

    def _suffices(
        self, intersection_sizes: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidates] - intersection_sizes
        return (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
