"""Exact edit-distance similarity checks between lines."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from topicloom.llm.kernels.words import decode_texts

# Batch size for vectorized comparisons, and the maximum text length to batch after stripping common affixes.
PAIRS_AT_ONCE = 256
SHORT_LENGTH = 2500

_FEWEST_AT_ONCE = 8
_CELLS_AT_ONCE = 1 << 19
_CHECK_EVERY = 16
_LANDMARK = 12
_STRETCH = 48


class EditMatcher:
    """Matches texts for which ``1 - edit distance / max length`` is at least ``threshold``, measured in code points."""

    def __init__(self, texts: pa.Array, threshold: Fraction):
        self._texts = decode_texts(texts)
        self._lengths = np.array([len(text) for text in self._texts])
        self._slack = 1 - threshold

    def __call__(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in ``candidates`` whose texts are similar to the text at index ``query``."""
        query_length = self._lengths[query]
        lengths = self._lengths[candidates]
        max_edits = (
            np.maximum(lengths, query_length)
            * self._slack.numerator
            // self._slack.denominator
        )
        length_mask = np.abs(lengths - query_length) <= max_edits
        pairs = [
            (self._texts[query], self._texts[candidate])
            for candidate in candidates[length_mask].tolist()
        ]
        return candidates[length_mask][
            pairs_within_edits(pairs, max_edits[length_mask])
        ]

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the texts indexed by ``left`` and ``right`` element-wise and return a mask of the similar pairs."""
        max_lengths = np.maximum(self._lengths[left], self._lengths[right])
        pairs = [
            (self._texts[i], self._texts[j])
            for i, j in zip(left.tolist(), right.tolist())
        ]
        return pairs_within_edits(
            pairs, max_lengths * self._slack.numerator // self._slack.denominator
        )


def pairs_within_edits(
    pairs: list[tuple[str, str]], max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for a batch of pairs with per-pair limits. Fastest when text lengths are similar."""
    if len(pairs) < _FEWEST_AT_ONCE:
        return np.array(
            [
                within_edits(*pair, limit)
                for pair, limit in zip(pairs, max_edits.tolist())
            ],
            bool,
        )
    stripped = [sorted(strip_common_affixes(*pair), key=len) for pair in pairs]
    min_lengths, max_lengths = np.array(
        [(len(short), len(long)) for short, long in stripped]
    ).T
    is_match = max_lengths <= max_edits
    unresolved = np.flatnonzero(~is_match & (max_lengths - min_lengths <= max_edits))
    for i in unresolved[max_lengths[unresolved] > SHORT_LENGTH].tolist():
        is_match[i] = within_edits(*stripped[i], max_edits.item(i))
    batchable = unresolved[max_lengths[unresolved] <= SHORT_LENGTH]
    batchable = batchable[np.argsort(max_lengths[batchable])]
    for start in range(0, len(batchable), PAIRS_AT_ONCE):
        batch = batchable[start : start + PAIRS_AT_ONCE]
        is_match[batch] = (
            _banded_distances(
                *zip(*(stripped[i] for i in batch.tolist())), max_edits[batch]
            )
            <= max_edits[batch]
        )
    return is_match


def within_edits(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``."""
    first, second = strip_common_affixes(first, second)
    if max(len(first), len(second)) <= max_edits or _try_anchor_alignment(
        first, second, max_edits
    ):
        return True
    return _distance(first, second, max_edits) <= max_edits


def strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both texts, which preserves their edit distance."""
    prefix_length = _common_prefix_length(first, second)
    suffix_length = _common_prefix_length(
        first[prefix_length:][::-1], second[prefix_length:][::-1]
    )
    return (
        first[prefix_length : len(first) - suffix_length],
        second[prefix_length : len(second) - suffix_length],
    )


def _common_prefix_length(first: str, second: str) -> int:
    low = 0
    high = min(len(first), len(second)) if first[:1] == second[:1] else 0
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first[low:middle] == second[low:middle]
            else (low, middle - 1)
        )
    return low


def _try_anchor_alignment(first: str, second: str, max_edits: int) -> bool:
    """Try to bound the edit distance by aligning the segments between shared anchor substrings.

    True proves that the distance is at most ``max_edits``; False is inconclusive. The search window grows with the
    distance from the previous anchor, which limits the misalignment that a spurious match can cause.
    """
    boundaries = [(0, 0)]
    for pos in range(_STRETCH, len(first) - _LANDMARK, _STRETCH):
        prev_first, prev_second = boundaries[-1]
        expected_pos = prev_second + pos - prev_first
        anchor = first[pos : pos + _LANDMARK]
        if second.startswith(anchor, expected_pos):
            boundaries.append((pos, expected_pos))
        elif (
            match_pos := second.find(
                anchor, prev_second, expected_pos + pos - prev_first
            )
        ) >= 0:
            boundaries.append((pos, match_pos))
    if len(boundaries) == 1:
        return False
    boundaries.append((len(first), len(second)))
    segments = (
        (first[start[0] : stop[0]], second[start[1] : stop[1]])
        for start, stop in pairwise(boundaries)
    )
    mismatches = [
        strip_common_affixes(left, right) for left, right in segments if left != right
    ]
    # Replacing every mismatched segment gives an upper bound; tighten it with exact distances only as far as needed.
    upper_bound = sum(max(map(len, pair)) for pair in mismatches)
    for pair in mismatches:
        if upper_bound <= max_edits:
            break
        upper_bound += _distance(*pair, max_edits) - max(map(len, pair))
    return upper_bound <= max_edits


def _distance(first: str, second: str, max_edits: int) -> int:
    """Compute the edit distance with Myers' bit-vector algorithm (1999). Results above ``max_edits`` may be inexact.

    ``v_pos`` and ``v_neg`` mark the positive and negative vertical deltas in a column of the distance matrix. Values
    never decrease along a diagonal, so the loop can exit early once the result's diagonal exceeds ``max_edits``.
    """
    short, long = sorted((first, second), key=len)
    char_masks: dict[str, int] = {}
    for i, char in enumerate(long):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(long)) - 1
    v_pos, v_neg = full_mask, 0
    for column, char in enumerate(short, 1):
        match_mask = char_masks.get(char, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        if column % _CHECK_EVERY == 0:
            prefix_mask = full_mask >> len(short) - column
            if (
                column
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
                > max_edits
            ):
                return max_edits + 1
    return len(short) + v_pos.bit_count() - v_neg.bit_count()


def _banded_distances(
    shorter: Sequence[str], longer: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Compute ``_distance`` for a batch of pairs, within the diagonal band allowed by ``max_edits`` (Hyyrö, 2003).

    Each pair occupies a *lane* of bits in one big integer, so each operation updates all pairs. A distance is the
    length difference plus the ``increments`` along the final diagonal. Padding adds a common suffix to both texts,
    which does not change the distance.
    """
    length_diffs = np.array(
        [len(long) - len(short) for short, long in zip(shorter, longer)]
    )
    result_bits = (max_edits - length_diffs) // 2
    n_columns = max(map(len, longer))
    max_limit = int(max_edits.max())
    lane_width = (
        max(max_limit + 1, max_limit // 2 + n_columns.bit_length()) // 8 + 1
    ) * 8

    def to_code_points(texts: Sequence[str], width: int) -> np.ndarray:
        joined = "".join([text.ljust(width) for text in texts])
        return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(
            len(texts), width
        )

    def pack_lanes(mask: np.ndarray) -> int:
        return int.from_bytes(
            np.packbits(
                np.broadcast_to(mask, (len(max_edits), lane_width)), bitorder="little"
            ),
            "little",
        )

    bits = np.arange(lane_width)
    left_pads = length_diffs + result_bits
    shifted = to_code_points(
        [" " * pad + text for pad, text in zip(left_pads.tolist(), shorter)],
        n_columns + lane_width,
    )
    windows = sliding_window_view(shifted, lane_width, axis=1)[:, :n_columns]
    chars = to_code_points(longer, n_columns)
    band_mask = pack_lanes(bits < lane_width - 1)
    result_mask = pack_lanes(bits == result_bits[:, None])
    v_neg = pack_lanes(bits < left_pads[:, None])
    v_pos, increments, chunk_size = (
        band_mask ^ v_neg,
        0,
        _CELLS_AT_ONCE // (lane_width * len(max_edits)) + 1,
    )
    for start in range(0, n_columns, chunk_size):
        matches = (
            windows[:, start : start + chunk_size]
            == chars[:, start : start + chunk_size, None]
        )
        packed = np.packbits(matches, bitorder="little").reshape(
            len(max_edits), -1, lane_width // 8
        )
        for column in np.ascontiguousarray(packed.swapaxes(0, 1)):
            match_mask = int.from_bytes(column.tobytes(), "little")
            diag_zero = (
                ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
            ) & band_mask
            h_pos = v_neg | (diag_zero | v_pos) ^ band_mask
            diag_shifted = diag_zero >> 1 & band_mask
            v_pos = v_pos & diag_zero | (diag_shifted | h_pos) ^ band_mask
            v_neg = diag_shifted & h_pos
            increments += diag_zero & result_mask ^ result_mask
    counts = [
        (increments >> lane_width * i & (1 << lane_width) - 1) >> bit
        for i, bit in enumerate(result_bits.tolist())
    ]
    return length_diffs + counts
