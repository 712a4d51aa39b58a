"""Word segmentation from overlapping dictionary matches.

A segmentation is represented by its *steps*: for each position, the length of the segment that would start there.
Positions that no match crosses are boundaries in every segmentation. They split a batch into short independent
spans, which are processed together with vectorized operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.functions.batches import to_contiguous_array
from topicloom.functions.matching import Matches


def longest_match_steps(size: int, matches: Matches) -> np.ndarray:
    """Return the length of the longest match at each position, or 1 if there is none."""
    steps = np.ones(size, np.int64)
    np.maximum.at(steps, matches.start, matches.length)
    return steps


def segment_costs(freq: np.ndarray | int, total: int) -> np.ndarray:
    """Return each segment's negative log likelihood in integer thousandths, so that sums and ties are exact."""
    return np.floor(1000 * np.log(total / (freq + 1.0)) + 0.5).astype(np.int64)


def min_cost_steps(
    size: int, matches: Matches, match_costs: np.ndarray, character_cost: int
) -> np.ndarray:
    """Return the steps of the minimum-cost segmentation from each position, preferring longer segments on ties.

    ``match_costs`` has one value per match. Any single character can form a segment at ``character_cost``.
    """
    is_fixed = _fixed_boundaries(longest_match_steps(size, matches))
    span_ends = np.flatnonzero(is_fixed)[np.cumsum(is_fixed[:-1])]
    start = np.concatenate([np.arange(size), matches.start])
    length = np.concatenate([np.ones(size, np.int64), matches.length])
    cost = np.concatenate([np.full(size, character_cost), match_costs])

    # Run dynamic programming backwards from the end of every span, packing cost and length into one integer.
    distance = span_ends[start] - start
    order = np.argsort(
        distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable"
    )
    radix = length.max(initial=1)
    best = np.full(size + 1, np.iinfo(np.int64).max)
    for candidates in np.split(order, np.cumsum(np.bincount(distance))):
        end = start[candidates] + length[candidates]
        suffix_cost = np.where(is_fixed[end], 0, best[end] // radix)
        np.minimum.at(
            best,
            start[candidates],
            (cost[candidates] + suffix_cost) * radix + radix - length[candidates],
        )
    return radix - best[:-1] % radix


def segment_starts(steps: np.ndarray) -> np.ndarray:
    """Return the segment start positions found by following ``steps`` from the beginning."""
    is_boundary = _fixed_boundaries(steps)
    positions = np.flatnonzero(is_boundary[:-1])
    while len(positions):
        positions = positions + steps[positions]
        positions = positions[~is_boundary[positions]]
        is_boundary[positions] = True
    return np.flatnonzero(is_boundary[:-1])


def backward_match_starts(size: int, matches: Matches) -> np.ndarray:
    """Return the segment start positions found by backward maximum matching."""
    reversed_matches = matches._replace(start=size - matches.start - matches.length)
    steps = longest_match_steps(size, reversed_matches)
    starts = segment_starts(steps)
    return (size - starts - steps[starts])[::-1]


def rule_based_steps(
    size: int, matches: Matches, rules: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply phrase segmentation rules.

    ``rules`` holds the segment lengths of a phrase, or null, for each row of the word list.
    When phrases overlap, the leftmost takes precedence, then the longest.

    Return the steps set by the rules (0 elsewhere), a mask of the matches that overlap no applied rule,
    and the row indices of the applied rules in text order.
    """
    rules = to_contiguous_array(rules)
    phrases = matches.where(
        rules.is_valid().to_numpy(zero_copy_only=False)[matches.entry]
    )
    max_lengths = longest_match_steps(size, phrases)
    is_reachable = np.isin(phrases.start, segment_starts(max_lengths))
    phrases = phrases.where(
        is_reachable & (max_lengths[phrases.start] == phrases.length)
    )
    phrases = phrases.where(np.argsort(phrases.start))

    phrase_offsets = np.cumsum(phrases.length) - phrases.length
    covered = np.repeat(phrases.start - phrase_offsets, phrases.length) + np.arange(
        phrases.length.sum()
    )
    lengths = pc.list_flatten(rules.take(phrases.entry)).to_numpy()
    steps = np.zeros(size, np.int64)
    steps[covered[np.cumsum(lengths) - lengths]] = lengths
    is_disjoint = np.searchsorted(covered, matches.start) == np.searchsorted(
        covered, matches.start + matches.length
    )
    return steps, is_disjoint, phrases.entry


def _fixed_boundaries(steps: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that no step crosses, including the end position."""
    next_positions = np.arange(1, len(steps) + 1)
    return np.append(
        True, np.maximum.accumulate(next_positions - 1 + steps) == next_positions
    )
