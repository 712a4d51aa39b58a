"""Candidate generation for edit similarity joins, with no false negatives (based on Li et al., "Pass-Join", 2011).

The longer text of a pair (the *host*) is split into segments and indexed. Each edit changes at most one segment, so
after ``k`` edits all but ``k`` segments appear unchanged in the shorter text (the *probe*), shifted by no more than
those edits allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np

from topicloom.functions.batches import split_by_size, sizes_to_offsets
from topicloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    Grouping,
    ranges,
    rolling_hashes,
    sort_order,
)
from topicloom.llm.kernels.edit_distance import SHORT_LENGTH, strip_common_affixes

# Segment hash collisions only add extra candidates.
_HASH_BITS = 25
_CHARACTERS_AT_ONCE = 1 << 18
_HASHES_AT_ONCE = 1 << 14
_MATCHES_AT_ONCE = 1 << 17
_LETTER_KINDS = 32


class SegmentIndex:
    """An inverted index of segments from the ``texts`` selected by ``hosts``.

    Texts with the same ID in ``groups`` are never paired.
    """

    def __init__(
        self,
        texts: list[str],
        groups: np.ndarray,
        hosts: np.ndarray,
        threshold: Fraction,
    ):
        max_edit_ratio = 1 - threshold
        self._texts = texts
        self._groups = groups
        self._all_hosts = hosts
        self._tallies = np.zeros((len(texts), _LETTER_KINDS), np.int32)
        self._is_tallied = np.zeros(len(texts), bool)
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self.limits = (
            self._lengths * max_edit_ratio.numerator // max_edit_ratio.denominator
        )
        # Size segments so that at least two must match: unrelated texts share two far less often than one.
        self._width = max(
            int((self._lengths[hosts] // (self.limits[hosts] + 2)).min()), 1
        )
        self._reach = int(self.limits[hosts].max())
        self._place_bits = (int(self._lengths.max()) + self._reach).bit_length()
        self._surplus_bits = max(
            _HASH_BITS
            - int(16 * self._lengths[hosts].sum() // self._width).bit_length(),
            0,
        )
        self._present = np.zeros(1 << _HASH_BITS - self._surplus_bits, bool)
        keys = []
        for batch in split_by_size(self._lengths[hosts], _CHARACTERS_AT_ONCE):
            lengths = self._lengths[hosts[batch]]
            counts = lengths // self._width
            positions = ranges(np.zeros_like(counts), counts) * self._width
            hashes = self._hashes(hosts[batch])[
                positions + np.repeat(sizes_to_offsets(lengths)[:-1], counts)
            ]
            self._present[hashes >> self._surplus_bits] = True
            keys.append(hashes << self._place_bits | positions)
        keys = np.concatenate(keys)
        order = sort_order(keys.view(np.uint64))
        self._keys = keys[order]
        self._hosts = np.repeat(
            hosts.astype(np.int32), self._lengths[hosts] // self._width
        )[order]

    def candidates(self, probes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (probe, host) pairs that may be within the host's edit limit, where the host is at least as long."""
        # When a probe has far more characters than there are hosts, scanning all hosts is faster than an index lookup.
        should_search = self._lengths[probes] < 2 * len(self._all_hosts)
        should_search[~should_search] = [
            self._has_letters_of_a_host(probe)
            for probe in probes[~should_search].tolist()
        ]
        probes = probes[should_search]
        probe_groups = self._groups[probes]
        segment_groups = self._groups[self._hosts]
        n_segments, n_probes = (
            np.bincount(ids, minlength=len(self._texts))
            for ids in (segment_groups, probe_groups)
        )
        # Large groups and long, repetitive texts self-match so often that it is faster to exclude their own segments.
        is_skewed = (n_probes > 0) & (
            n_segments * (n_probes + self._reach)
            > max(len(self._keys), _MATCHES_AT_ONCE)
        )
        yield from self._search(
            probes[~is_skewed[probe_groups]], self._keys, self._hosts
        )
        for group in np.flatnonzero(is_skewed):
            outside_group = segment_groups != group
            yield from self._search(
                probes[probe_groups == group],
                self._keys[outside_group],
                self._hosts[outside_group],
            )

    def _has_letters_of_a_host(self, probe: int) -> bool:
        hosts = self._all_hosts
        len_diff = self._lengths[hosts] - self._lengths[probe]
        cross_group = self._groups[hosts] != self._groups[probe]
        hosts = hosts[(len_diff >= 0) & (len_diff <= self.limits[hosts]) & cross_group]
        return self._keep_letters(np.array([probe]), hosts).any()

    def _hashes(self, text_ids: np.ndarray) -> np.ndarray:
        """Concatenate the given texts and hash the segment starting at each position."""
        joined = "".join([self._texts[text_id] for text_id in text_ids.tolist()])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        hashes = np.empty(max(len(code_points) + 1 - self._width, 0), np.uint64)
        step = max(_HASHES_AT_ONCE, self._width)
        for start in range(0, len(hashes), step):
            chunk = rolling_hashes(
                code_points[start : start + step + self._width - 1].astype(np.uint64),
                self._width,
            )
            np.right_shift(
                chunk * GOLDEN_GAMMA, 64 - _HASH_BITS, out=hashes[start : start + step]
            )
        return hashes.view(np.int64)

    def _search(
        self, probes: np.ndarray, keys: np.ndarray, hosts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for batch in split_by_size(self._lengths[probes], _CHARACTERS_AT_ONCE):
            probe_ids, positions, start, count = self._look_up(probes[batch], keys)
            is_skewed = np.bincount(probe_ids, count) > _MATCHES_AT_ONCE
            for probe in np.flatnonzero(is_skewed):
                yield from self._search_swamped(
                    probe, start[probe_ids == probe], count[probe_ids == probe], hosts
                )
            probe_ids, positions, start, count = [
                arr[~is_skewed[probe_ids]]
                for arr in (probe_ids, positions, start, count)
            ]
            pairs = n_matches = np.empty(0, np.int64)
            for chunk in split_by_size(count, _MATCHES_AT_ONCE):
                matches = ranges(start[chunk], count[chunk])
                probe = np.repeat(probe_ids[chunk], count[chunk])
                host = hosts[matches]
                shift = (keys[matches] & (1 << self._place_bits) - 1) - np.repeat(
                    positions[chunk], count[chunk]
                )
                len_diff = self._lengths[host] - self._lengths[probe]
                valid = np.flatnonzero(
                    (len_diff >= 0)
                    & (np.abs(shift) + np.abs(len_diff - shift) <= self.limits[host])
                )
                grouped = Grouping(
                    np.append(pairs, probe[valid] * len(self._texts) + host[valid])
                )
                pairs = grouped.keys[0]
                n_matches = grouped.reduce(
                    np.add, np.append(n_matches, np.ones_like(valid))
                )
                probe, host = np.divmod(pairs, len(self._texts))
                # Carry over the counts of a probe whose matches continue in the next chunk.
                pending = probe == (
                    probe_ids[chunk.stop] if chunk.stop < len(probe_ids) else -1
                )
                is_candidate = ~pending & (
                    n_matches >= self._lengths[host] // self._width - self.limits[host]
                )
                probe = probe[is_candidate]
                host = host[is_candidate]
                pairs = pairs[pending]
                n_matches = n_matches[pending]
                yield from self._plausible(probe, host)

    def _search_swamped(
        self, probe: int, start: np.ndarray, count: np.ndarray, hosts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Find candidates for a repetitive probe, deduplicating segments that it matches at multiple positions."""
        order = np.argsort(start)
        stops = np.maximum.accumulate((start + count)[order])
        starts = np.maximum(start[order], np.append(0, stops[:-1]))
        host_ids, n_matches = np.unique(
            hosts[ranges(starts, stops - starts)], return_counts=True
        )
        lengths = self._lengths[host_ids]
        limits = self.limits[host_ids]
        host_ids = host_ids[
            (lengths >= self._lengths[probe])
            & (n_matches >= lengths // self._width - limits)
        ]
        return self._plausible(np.full(len(host_ids), probe), host_ids)

    def _plausible(
        self, probes: np.ndarray, hosts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        candidates = np.flatnonzero(self._groups[probes] != self._groups[hosts])
        candidates = candidates[
            self._keep_letters(probes[candidates], hosts[candidates])
        ]
        for probe, host in zip(probes[candidates].tolist(), hosts[candidates].tolist()):
            short = self._texts[probe]
            long = self._texts[host]
            # When the differing span is short, exact verification is as cheap as another filter.
            is_cheap_to_verify = (
                len(long) <= SHORT_LENGTH
                or len(strip_common_affixes(short, long)[1]) <= SHORT_LENGTH
            )
            if is_cheap_to_verify or self._keeps_halves(probe, host):
                yield probe, host

    def _keep_letters(self, probes: np.ndarray, hosts: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that pass the character frequency filter.

        Each edit removes at most one of the host's characters. This bound cheaply distinguishes repetitive texts.
        """
        text_ids = np.append(probes, hosts)
        for text_id in set(text_ids[~self._is_tallied[text_ids]].tolist()):
            code_points = np.frombuffer(self._texts[text_id].encode("utf-32-le"), "<u4")
            self._tallies[text_id] = np.bincount(
                code_points & _LETTER_KINDS - 1, minlength=_LETTER_KINDS
            )
        self._is_tallied[text_ids] = True
        return (
            np.maximum(self._tallies[hosts] - self._tallies[probes], 0).sum(axis=1)
            <= self.limits[hosts]
        )

    def _keeps_halves(self, probe: int, host: int) -> bool:
        """Repeat the segment filter with half-width segments, about half of which must match."""
        short = self._texts[probe]
        long = self._texts[host]
        limit = self.limits.item(host)
        width = self._width // 2 + 1
        starts = range(0, len(long) - width + 1, width)
        unmatched = (
            i
            for i in starts
            if short.find(long[i : i + width], max(i - limit, 0), i + limit + width) < 0
        )
        return next(islice(unmatched, limit, None), None) is None

    def _look_up(self, probes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find probe segments that occur in ``keys`` at nearby positions.

        Return each hit's probe ID, position, index of the first matching key and number of matching keys.
        """
        lengths = self._lengths[probes]
        hashes = self._hashes(probes)
        candidates = np.flatnonzero(
            self._present.take(hashes >> self._surplus_bits, mode="wrap")
        )
        offsets = sizes_to_offsets(lengths)
        probe_indices = np.repeat(
            np.arange(len(probes)), np.diff(np.searchsorted(candidates, offsets))
        )
        positions = candidates - offsets[probe_indices]
        probe_keys = hashes[candidates] << self._place_bits | positions
        order = sort_order(probe_keys.view(np.uint64))
        probe_keys = probe_keys[order]
        start = np.empty_like(candidates)
        count = np.zeros_like(candidates)
        first = np.searchsorted(keys, probe_keys - self._reach // 2)
        n_in_bounds = np.searchsorted(first, len(keys))
        in_window = np.flatnonzero(
            keys[first[:n_in_bounds]] <= probe_keys[:n_in_bounds] + self._reach
        )
        order, first = order[in_window], first[in_window]
        start[order], count[order] = (
            first,
            np.searchsorted(keys, probe_keys[in_window] + self._reach, "right") - first,
        )
        hits = np.flatnonzero(
            (count > 0) & (positions + self._width <= lengths[probe_indices])
        )
        return probes[probe_indices[hits]], positions[hits], start[hits], count[hits]
