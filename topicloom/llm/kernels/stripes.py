"""A segment filter for edit similarity joins: every similar pair passes it in at least one stripe of character columns.

Partition the longer, indexed text (the *host*) into ``k + spare`` segments, where ``k`` is its maximum edit distance.
Take the first segment at whose end the cumulative edit count is ``spare`` less than the segment count. If that is
segment ``i`` (0-based), then:

- it occurs unchanged in the other text (the *query*), with ``i + 1 - spare`` edits before it and the rest after it;
- for any ``n``, the ``n`` preceding segments contain at most ``n`` edits (Qin and Xiao, "Pigeonring", 2018);
- in the preceding segment, either the near half is also unchanged, or the far half is and has shifted by at most one.

Unrelated texts rarely meet all three conditions. Characters are truncated to one byte, which can only add false
positives.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from topicloom.functions.batches import split_by_size, sizes_to_offsets
from topicloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    Grouping,
    sliding_uint64_view,
    ranges,
    generate_salts,
)

MAX_WIDTH = 10
# Number of preceding segments to check. Their characters, plus this many on either side, must fit a 64-bit mask.
CHAIN = 5

_MARGIN = 72
_CHARACTERS_AT_ONCE = 1 << 15
_PLACES_AT_ONCE = 1 << 19
_MATCHES_AT_ONCE = 1 << 16
_PIECES_AT_ONCE = 1 << 18
_WAITING_BYTES = 48 << 20
# Keys with more segments than this are hot. A query far over its match budget passes unchecked, as do their hosts.
_CROWD = 512
# If this many matches per position remain, as in repetitive text, the hot key threshold drops to this many segments.
_ECHOES = 4
_STIR = 0xD6E8FEB86659FD93
# Bloom filter masks with up to three bits set each, indexed by the hash of a half segment.
_MARK_BITS = 11
_MARKS = np.bitwise_or.reduce(
    np.uint64(1) << (generate_salts(3 << _MARK_BITS).reshape(3, -1) >> 58)
)


def edit_limit(length: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the maximum edit distance between a text of ``length`` and a similar text of at most that length."""
    return (
        length * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


class Stripe(NamedTuple):
    """Segments ``first`` to ``last``, of ``width`` characters each, in hosts of length ``shortest`` to ``longest``."""

    threshold: Fraction
    shortest: int
    longest: int
    width: int
    spare: int
    first: int
    last: int

    def lengths(self, for_hosts: bool) -> tuple[int, int]:
        """Return the minimum and maximum text length for hosts or queries."""
        return (
            self.shortest
            - (0 if for_hosts else edit_limit(self.shortest, self.threshold)),
            self.longest,
        )

    def places(self, for_hosts: bool) -> range:
        """Return the possible segment start positions in hosts or queries."""
        if for_hosts:
            return range(
                self.first * self.width, self.last * self.width + 1, self.width
            )
        return self.places_in(*self.lengths(False))

    def places_in(self, least: int, greatest: int) -> range:
        """Return the possible segment start positions in queries of length ``least`` to ``greatest``.

        Edits spent on the length difference cannot shift a segment.
        """
        min_edits = self.first + 1 - self.spare
        max_edits = self.last + 1 - self.spare
        limit = edit_limit(self.longest, self.threshold)
        left_budget = limit + self.longest - least
        right_budget = min(limit, greatest - self.lengths(False)[0])
        start = self.first * self.width
        end = self.last * self.width
        return range(
            start - min(min_edits, left_budget - min_edits),
            end + min(max_edits, right_budget - max_edits) + 1,
        )

    def columns(self) -> range:
        """Return the character positions that the filter reads."""
        positions = self.places(False)
        return range(
            max(positions[0] - CHAIN * (self.width + 1), -1), positions[-1] + self.width
        )

    def record(self) -> np.dtype:
        """Return the dtype of the record that is shuffled for each text."""
        return np.dtype(
            [("root", "<i8"), ("length", "<i4"), ("text", "u1", (len(self.columns()),))]
        )

    def split(self, max_segments: int) -> list[Stripe]:
        """Split this stripe into roughly equal stripes of at most ``max_segments`` segments each."""
        total = self.last + 1 - self.first
        count = math.ceil(total / max_segments)
        bounds = (self.first + total * i // count for i in range(count + 1))
        return [
            self._replace(first=start, last=stop - 1)
            for start, stop in pairwise(bounds)
        ]


class ByteEncodedTexts:
    """Texts encoded as one byte per character, from which stripe records are extracted."""

    def __init__(self, texts: list[str], roots: np.ndarray):
        self._roots = roots
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = sizes_to_offsets(self._lengths)[:-1] + 1
        joined = "".join([" ", *texts])
        self._bytes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint8)

    def cut(self, stripe: Stripe, for_hosts: bool) -> np.ndarray:
        """Extract the stripe's host or query records. Bytes past the end of a text are arbitrary."""
        (min_length, max_length), columns = stripe.lengths(for_hosts), stripe.columns()
        rows = np.flatnonzero(
            (self._lengths >= min_length) & (self._lengths <= max_length)
        )
        records = np.empty(len(rows), stripe.record())
        if len(rows):
            if self._starts[rows[-1]] + columns.stop > len(self._bytes):
                self._bytes = np.pad(self._bytes, (0, 2 * columns.stop))
            records["root"], records["length"] = self._roots[rows], self._lengths[rows]
            records["text"] = sliding_window_view(self._bytes, len(columns))[
                self._starts[rows] + columns.start
            ]
        return records


class _JoinSide:
    """A batch of host or query records sorted by length, with a mask of those that have ``passed`` the filter."""

    def __init__(self, stripe: Stripe, records: np.ndarray):
        order = np.argsort(records["length"])
        self.roots = records["root"][order]
        self.lengths = records["length"][order]
        self.passed = np.zeros(len(records), bool)
        self._size = records.itemsize
        self._origin = (
            _MARGIN + records.dtype.fields["text"][1] - stripe.columns().start
        )
        self._bytes = np.zeros(records.nbytes + 2 * _MARGIN, np.uint8)
        source, target = (
            data.reshape(-1, self._size)
            for data in (records.view("u1"), self._bytes[_MARGIN:-_MARGIN])
        )
        source.take(order, axis=0, out=target, mode="wrap")

    def table(self, rows: range, positions: range, lookback: int = 0) -> np.ndarray:
        """Return the eight bytes starting ``lookback`` bytes before each position, indexed by position and row."""
        start = rows.start * self._size + self._origin + positions.start - lookback
        return np.ndarray(
            (len(positions), len(rows)),
            "<u8",
            self._bytes,
            start,
            (positions.step, self._size),
        ).copy()

    def eight(
        self, rows: np.ndarray, positions: np.ndarray, shifts: range
    ) -> list[np.ndarray]:
        """For each of ``shifts``, concatenate the eight-byte windows at that offset from each of ``positions``."""
        starts = rows * self._size + positions + (self._origin + shifts.start)
        return [
            sliding_uint64_view(self._bytes[shift:])[starts].view(np.uint8)
            for shift in range(len(shifts))
        ]

    def before(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the 64-byte window ending ``CHAIN`` bytes past each of ``positions``."""
        return sliding_window_view(self._bytes, 64)[
            rows * self._size + self._origin + positions + CHAIN - 64
        ]


class StripeIndex:
    """Matches a stripe's hosts against each other and against queries, ignoring pairs with the same root.

    Small hash tables are fastest, so queries are buffered and then probed against a few segments at a time.
    """

    def __init__(self, stripe: Stripe, records: np.ndarray):
        self._stripe = stripe
        self._hosts = _JoinSide(stripe, records)
        self._waiting = [self._hosts]
        self._waiting_bytes = 0

    def meet(self, records: np.ndarray) -> np.ndarray:
        """Buffer query records. If the buffer is full, flush it and return the roots of the records that pass."""
        self._waiting.append(_JoinSide(self._stripe, records))
        self._waiting_bytes += records.nbytes
        return (
            self._test_waiting()
            if self._waiting_bytes > _WAITING_BYTES
            else self._hosts.roots[:0]
        )

    def passed(self) -> np.ndarray:
        """Flush the buffer and return the roots of the remaining passing queries and of all passing hosts."""
        return np.append(self._test_waiting(), self._hosts.roots[self._hosts.passed])

    def _test_waiting(self) -> np.ndarray:
        stripe, pending, self._waiting, self._waiting_bytes = (
            self._stripe,
            self._waiting,
            [],
            0,
        )
        if not pending:
            return self._hosts.roots[:0]
        # A sub-stripe is never much narrower than its overlap with the next one.
        min_segments = (
            edit_limit(stripe.longest, stripe.threshold) * 3 // (2 * stripe.width) + 1
        )
        for part in stripe.split(
            max(
                min(_PIECES_AT_ONCE // len(self._hosts.roots), 2 * min_segments - 1),
                min_segments,
            )
        ):
            table = _SegmentTable(part, self._hosts)
            step = _PLACES_AT_ONCE // len(part.places(False)) + 1
            for queries in pending:
                for rows in _split_range(range(len(queries.roots)), step):
                    table.meet(queries, rows)
            del table
        return np.concatenate([queries.roots[queries.passed] for queries in pending])


class _SegmentTable:
    """A hash table of a stripe's host segments.

    Each segment has four keys: one with the near half of the preceding segment, and three with its far half at
    different shifts. A query position therefore needs only two keys. Most are rejected by one word of ``_absent``, an
    inverted blocked Bloom filter that is indexed by segment hash and has the masks of all preceding halves cleared.
    """

    def __init__(self, stripe: Stripe, hosts: _JoinSide):
        self._stripe, self._hosts = stripe, hosts
        self._limits = edit_limit(
            np.arange(stripe.shortest, stripe.longest + 1), stripe.threshold
        ).astype(np.int32)
        self._near = stripe.width // 2
        self._far = (stripe.width - 1) // 2
        positions = stripe.places(True)
        width = stripe.width
        count = len(hosts.roots)
        self._shift = 64 - (count * len(positions)).bit_length()
        self._piece_bits = len(positions).bit_length()
        bloom = np.zeros(1 << 64 - self._shift, np.uint64)
        entries = np.empty((count, 4 * len(positions)), "<u8")
        for rows in _split_range(
            range(count), _CHARACTERS_AT_ONCE // (2 * len(positions)) + 1
        ):
            segment_hashes = _hash_prefixes(
                hosts.table(rows, positions), width, GOLDEN_GAMMA
            )
            if width > 8:
                segment_hashes ^= _hash_prefixes(
                    hosts.table(rows, positions, 8 - width), width, GOLDEN_GAMMA
                )
            halves = [
                ~_hash_prefixes(
                    hosts.table(rows, positions, self._near), self._near, _STIR
                )
            ]
            halves += [
                _hash_prefixes(
                    hosts.table(rows, positions, width - shift), self._far, _STIR
                )
                for shift in range(3)
            ]
            masks = (
                _marks(~halves[0])
                | _marks(halves[1])
                | _marks(halves[2])
                | _marks(halves[3])
            )
            np.bitwise_or.at(
                bloom,
                (segment_hashes >> self._shift).view(np.int64).ravel(),
                masks.ravel(),
            )
            segment_ids = (
                np.arange(rows.start, rows.stop) << self._piece_bits
                | np.arange(len(positions))[:, None]
            )
            for target, half in zip(
                entries[rows.start : rows.stop].reshape(4, *segment_hashes.shape),
                halves,
            ):
                np.bitwise_or(
                    (half ^ segment_hashes) >> 32 << 32,
                    segment_ids.view(np.uint64),
                    out=target,
                )
        self._absent = np.invert(bloom, out=bloom)
        self._entries = entries.ravel()
        self._entries.sort()
        self._slot_shift = max(self._shift - 34, 0)
        self._bounds = np.zeros((1 << 32 - self._slot_shift) + 1, np.int32)
        self._is_shared = np.zeros((count, 1 << self._piece_bits), bool)
        for start in range(0, len(self._entries), _MATCHES_AT_ONCE):
            slots = (
                self._entries[start : start + _MATCHES_AT_ONCE] >> 32 + self._slot_shift
            ).view(np.int64)
            self._bounds[slots[0] + 1 : slots[-1] + 2] += np.bincount(slots - slots[0])
            segment_ids, keys = (
                self._entries[start : start + _MATCHES_AT_ONCE + 1]
                .view("<u4")
                .reshape(-1, 2)
                .T
            )
            duplicates = np.flatnonzero(keys[1:] == keys[:-1])
            self._is_shared.put(
                segment_ids[np.append(duplicates, duplicates + 1)], True
            )
        np.cumsum(self._bounds, dtype=np.int32, out=self._bounds)
        self._leads_crowd = np.zeros(len(self._entries), bool)

    def meet(self, queries: _JoinSide, rows: range) -> None:
        """Probe the table with ``rows`` of ``queries`` and mark both sides of each pair that passes the filter."""
        positions = self._stripe.places(False)
        hits = [
            self._look_up(queries, chunk)
            for chunk in _split_range(rows, _CHARACTERS_AT_ONCE // len(positions) + 1)
        ]
        row, position, key = map(np.concatenate, zip(*hits))
        slots = (key >> self._slot_shift).astype(np.intp)
        start, stop = (
            sliding_uint64_view(self._bounds.view(np.uint8))[::4][slots]
            .view(np.int32)
            .reshape(-1, 2)
            .T
        )
        count = stop - start
        self._narrow(queries, row, key, start, count)
        self._pass_crowds(queries, row, start, count)
        candidates = []
        for batch in _batch_probes(count):
            offsets = sizes_to_offsets(count[batch])
            probe = np.bincount(offsets[1:], minlength=1)[:-1].cumsum()
            entries = self._entries.take(
                np.arange(len(probe)) + (start[batch] - offsets[:-1]).take(probe)
            )
            matched = np.flatnonzero(
                entries.view("<u4")[1::2] == key[batch].take(probe)
            )
            probe = probe.take(matched) + batch.start
            candidates.append(
                self._fitting(
                    queries,
                    row.take(probe),
                    position.take(probe),
                    *self._pieces(entries[matched]),
                )
            )
            if (
                batch.stop == len(count)
                or sum(len(pairs[0]) for pairs in candidates) > _MATCHES_AT_ONCE // 8
            ):
                self._test(queries, *map(np.concatenate, zip(*candidates)))
                candidates = []

    def _pieces(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_ids = entries.astype(np.uint32)
        hosts = segment_ids >> self._piece_bits
        segments = segment_ids & (1 << self._piece_bits) - 1
        return hosts.view(np.int32), segments.view(np.int32) + self._stripe.first

    def _look_up(self, queries: _JoinSide, rows: range) -> tuple[np.ndarray, ...]:
        """Return the row, position and 32-bit key of each probe that passes the Bloom filter."""
        positions = self._stripe.places_in(
            queries.lengths.item(rows[0]), queries.lengths.item(rows[-1])
        )
        width = self._stripe.width
        lookback = width - 1
        lookahead = max(width - 8, 0)
        size = len(positions) * len(rows)
        windows = queries.table(
            rows, range(positions.start - lookback, positions.stop + lookahead)
        ).ravel()
        segment_hashes = _hash_prefixes(
            windows[lookback * len(rows) :], width, GOLDEN_GAMMA
        )
        if lookahead:
            segment_hashes = segment_hashes[:size] ^ segment_hashes[-size:]
        absent = self._absent.take(
            (segment_hashes >> self._shift).view(np.int64), mode="wrap"
        )
        far = _hash_prefixes(windows[: size + self._far * len(rows)], self._far, _STIR)
        near = (
            far
            if self._near == self._far
            else _hash_prefixes(windows[: len(far)], self._near, _STIR)
        )
        far_masks = _marks(far)
        near_masks = far_masks if near is far else _marks(near)
        hit_flags = [
            (absent & masks == 0).reshape(len(positions), -1)
            for masks in (near_masks[-size:], far_masks[:size])
        ]
        if queries is self._hosts:
            # In a self-join every segment matches itself, which matters only if another segment shares one of its keys.
            self_offsets = [
                pos - positions.start
                for pos in self._stripe.places(True)
                if pos < positions.stop
            ]
            for is_hit in hit_flags:
                is_hit[self_offsets] &= self._is_shared[
                    rows.start : rows.stop, : len(self_offsets)
                ].T
        near_hits, far_hits = map(np.flatnonzero, hit_flags)
        hits = np.concatenate([near_hits, far_hits])
        keys = (
            np.concatenate([~near[-size:].take(near_hits), far.take(far_hits)])
            ^ segment_hashes.take(hits)
        ) >> 32
        hits = hits.astype(np.int32)
        offset = hits // len(rows)
        return (
            hits - offset * len(rows) + rows.start,
            offset + positions.start,
            keys.astype(np.uint32),
        )

    def _narrow(
        self,
        queries: _JoinSide,
        row: np.ndarray,
        key: np.ndarray,
        start: np.ndarray,
        count: np.ndarray,
    ) -> None:
        """Narrow large slots to the entries matching ``key``, or to none if a repetitive text only matches itself."""
        large = np.flatnonzero(count > min(_ECHOES, _CROWD))
        groups = Grouping(key[large])
        targets = groups.keys[0].astype(np.uint64) << 32
        first = self._entries.searchsorted(targets)
        stop = self._entries.searchsorted(targets | (1 << 32) - 1, "right")
        first_host, last_host = (
            self._pieces(self._entries.take(idx, mode="clip"))[0]
            for idx in (first, stop - 1)
        )
        is_self_match = groups.to_rows(first_host == last_host) & (
            groups.to_rows(self._hosts.roots[first_host]) == queries.roots[row[large]]
        )
        start[large], count[large] = (
            groups.to_rows(first),
            groups.to_rows(stop - first) * ~is_self_match,
        )

    def _pass_crowds(
        self, queries: _JoinSide, row: np.ndarray, start: np.ndarray, count: np.ndarray
    ) -> None:
        """Mark texts with hot keys as passed without checking them, and set those keys' entry ``count`` to 0."""
        large = np.flatnonzero(count > min(_ECHOES, _CROWD))
        local_row = row[large] - row[large].min(initial=len(queries.roots))
        sizes = count[large]
        budget = _ECHOES * (len(self._stripe.places(False)) + _CROWD)
        is_over_budget = np.bincount(local_row, sizes) > _ECHOES * budget
        is_repetitive = np.bincount(local_row, sizes * (sizes <= _CROWD)) > budget
        hot_probes = large[
            is_repetitive[local_row] | is_over_budget[local_row] & (sizes > _CROWD)
        ]
        unseen = hot_probes[~self._leads_crowd[start[hot_probes]]]
        unique_starts, unique_idx = np.unique(start[unseen], return_index=True)
        self._leads_crowd[unique_starts] = True
        self._hosts.passed[
            self._pieces(
                self._entries[ranges(unique_starts, count[unseen[unique_idx]])]
            )[0]
        ] = True
        queries.passed[row[hot_probes]], count[hot_probes] = True, 0

    def _fitting(
        self,
        queries: _JoinSide,
        query: np.ndarray,
        place: np.ndarray,
        host: np.ndarray,
        segment: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Keep matches of a host ``segment`` at query position ``place`` that fit the edit budget on either side."""
        prefix_edits = segment + (1 - self._stripe.spare)
        shift = segment * self._stripe.width - place
        lengths = self._hosts.lengths.take(host)
        length_diff = lengths - queries.lengths.take(query)
        limits = self._limits.take(lengths - self._stripe.shortest)
        valid = np.flatnonzero(
            (np.abs(shift) <= prefix_edits)
            & (length_diff >= 0)
            & (np.abs(length_diff - shift) + prefix_edits <= limits)
        )
        query = query.take(valid).astype(np.intp)
        host = host.take(valid).astype(np.intp)
        both_passed = queries.passed.take(query) & self._hosts.passed.take(host)
        unresolved = np.flatnonzero(
            ~both_passed & (queries.roots.take(query) != self._hosts.roots.take(host))
        )
        valid = valid.take(unresolved)
        return (
            query.take(unresolved),
            place.take(valid),
            host.take(unresolved),
            segment.take(valid) * self._stripe.width,
        )

    def _test(
        self,
        queries: _JoinSide,
        query: np.ndarray,
        place: np.ndarray,
        host: np.ndarray,
        start: np.ndarray,
    ) -> None:
        """Mark pairs as passed if the query text before ``place`` aligns with the host text before ``start``."""
        width = self._stripe.width
        # Two segments contain at most two edits, so six of their first eight characters match within two positions.
        (host_bytes,) = self._hosts.eight(host, start - 2 * width, range(1))
        is_match = np.logical_or.reduce(
            [
                host_bytes == window
                for window in queries.eight(query, place - 2 * width, range(-2, 3))
            ]
        )
        candidates = np.flatnonzero(
            (np.bitwise_count(is_match.view(np.uint64)) >= 6) | (start < 2 * width)
        )
        query, place, host, start = (
            query[candidates],
            place[candidates],
            host[candidates],
            start[candidates],
        )
        aligned = _find_aligned_suffixes(
            self._hosts.before(host, start), queries.before(query, place), start, width
        )
        queries.passed[query[aligned]] = self._hosts.passed[host[aligned]] = True


def _split_range(rows: range, step: int) -> list[range]:
    return [rows[start : start + step] for start in range(0, len(rows), step)]


def _batch_probes(count: np.ndarray) -> list[slice]:
    """Split probes into batches of bounded size, given the match ``count`` of each probe."""
    return (
        [slice(0, len(count))]
        if count.sum() <= 2 * _MATCHES_AT_ONCE
        else split_by_size(count, _MATCHES_AT_ONCE)
    )


def _hash_prefixes(windows: np.ndarray, size: int, multiplier: int) -> np.ndarray:
    """Hash the first ``size`` bytes of each eight-byte window into the high bits of the result."""
    return windows * np.uint64((multiplier << 64 - 8 * min(size, 8)) % (1 << 64))


def _marks(half_hashes: np.ndarray) -> np.ndarray:
    return _MARKS.take((half_hashes >> 64 - _MARK_BITS).view(np.int64), mode="wrap")


def _find_aligned_suffixes(
    hosts: np.ndarray, queries: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return the rows whose last ``n`` host segments align within ``n`` edits, for every ``n`` up to ``CHAIN``.

    Each host has only ``sizes`` characters to align. ``reach`` is how far back each diagonal of the edit distance
    matrix extends with the edits so far (Landau and Vishkin, 1989), and ``mismatches`` has one bit per mismatch on it.
    """
    rows, passed = np.arange(len(hosts)), []

    def get_mismatch_bits(shift: int) -> np.ndarray:
        bits = (
            np.packbits(hosts.ravel() != np.roll(queries.ravel(), shift))
            .view(">i8")
            .astype(np.int64)
        )
        return bits >> CHAIN | -1 << CHAIN * width

    mismatches = get_mismatch_bits(0)[None]
    reach = np.zeros((1, len(rows)), np.uint8)
    for edits in range(CHAIN + 1):
        remaining = mismatches >> reach
        reach += np.bitwise_count((remaining & -remaining) - 1)
        max_reach = reach.max(axis=0)
        is_aligned = max_reach >= np.minimum(CHAIN * width, sizes[rows])
        passed.append(rows[is_aligned])
        active = np.flatnonzero(~is_aligned & (max_reach >= edits * width))
        if not len(active):
            break
        rows, hosts, queries = (
            values.take(active, axis=0) for values in (rows, hosts, queries)
        )
        mismatches = np.vstack(
            [
                get_mismatch_bits(-edits - 1),
                mismatches.take(active, axis=1),
                get_mismatch_bits(edits + 1),
            ]
        )
        prev_reach = np.zeros((len(reach) + 4, len(rows)), np.uint8)
        prev_reach[2:-2] = reach.take(active, axis=1)
        reach = np.maximum(
            prev_reach[:-2], np.maximum(prev_reach[1:-1], prev_reach[2:]) + 1
        )
    return np.concatenate(passed)
