"""Property-based tests comparing batched matching and segmentation with per-text reference implementations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import ReferenceSegmenter
from tests.made_up import ASTRAL
from topicloom.functions import cuts
from topicloom.functions.batches import to_list_array
from topicloom.functions.matching import (
    CodePointBatch,
    build_trie,
    find_matches,
    text_batches,
)
from topicloom.functions.word_hashes import prefix_hashes, substring_hashes, word_hashes

LETTERS = f"ab山\x00{ASTRAL}"
WORDS = st.text(LETTERS, min_size=1, max_size=4)
DICTIONARIES = st.dictionaries(WORDS, st.sampled_from([0, 1, 3, 10, 1000]), max_size=25)
TEXTS = st.lists(st.text(LETTERS, max_size=25), max_size=5)
thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def search(freq, texts):
    batch = CodePointBatch(pa.array(texts, pa.string()))
    return batch, find_matches(batch, build_trie(pa.array(list(freq), pa.string())))


def pieces(batch, starts):
    return to_list_array(
        np.searchsorted(starts, batch.bounds), batch.split_at(starts)
    ).to_pylist()


def segment_min_cost(freq, texts):
    batch, matches = search(freq, texts)
    total_freq = ReferenceSegmenter(freq).total
    costs = cuts.segment_costs(np.array(list(freq.values())), total_freq)[matches.entry]
    return pieces(
        batch,
        cuts.segment_starts(
            cuts.min_cost_steps(
                len(batch), matches, costs, cuts.segment_costs(0, total_freq)
            )
        ),
    )


@thorough_settings
@given(DICTIONARIES, TEXTS)
def test_finds_all_matches_within_text_boundaries(freq, texts):
    batch, matches = search(freq, texts)
    expected = [
        (offset + start, len(word), entry)
        for offset, text in zip(batch.bounds, texts)
        for entry, word in enumerate(freq)
        for start in range(len(text))
        if text.startswith(word, start)
    ]
    assert sorted(zip(*matches)) == sorted(expected)


@thorough_settings
@given(DICTIONARIES, TEXTS)
def test_hash_join_keys_match_exactly_the_contained_words(freq, texts):
    words = pa.array(list(freq), pa.string())
    batch = CodePointBatch(pa.array(texts, pa.string()))
    prefixes = prefix_hashes(words).flatten().to_numpy()
    probe_hashes = set().union(
        *substring_hashes(batch, lambda hashes: np.isin(hashes, prefixes))
    )
    matched_words = [
        word
        for word, word_hash in zip(freq, word_hashes(words).to_pylist())
        if word_hash in probe_hashes
    ]
    assert matched_words == [
        word for word in freq if any(word in text for text in texts)
    ]


@thorough_settings
@given(DICTIONARIES, TEXTS)
def test_forward_and_backward_maximum_matching_agree_with_reference(freq, texts):
    batch, matches = search(freq, texts)
    forward_starts = cuts.segment_starts(cuts.longest_match_steps(len(batch), matches))
    assert pieces(batch, forward_starts) == list(
        map(ReferenceSegmenter(freq).forward, texts)
    )
    assert pieces(batch, cuts.backward_match_starts(len(batch), matches)) == list(
        map(ReferenceSegmenter(freq).backward, texts)
    )


@thorough_settings
@given(DICTIONARIES, TEXTS)
def test_batched_min_cost_segmentation_matches_reference(freq, texts):
    assert segment_min_cost(freq, texts) == list(
        map(ReferenceSegmenter(freq).precise, texts)
    )


@thorough_settings
@given(DICTIONARIES, st.text(LETTERS, min_size=1, max_size=8))
def test_min_cost_segmentation_matches_exhaustive_search(freq, text):
    candidates = []
    for separators in product(["", " "], repeat=len(text) - 1):
        segments = "".join(
            char + separator for char, separator in zip(text, [*separators, ""])
        ).split(" ")
        if all(len(segment) == 1 or segment in freq for segment in segments):
            candidates.append(
                (
                    sum(map(ReferenceSegmenter(freq).cost, segments)),
                    [-len(segment) for segment in segments],
                    segments,
                )
            )
    assert segment_min_cost(freq, [text]) == [min(candidates)[2]]


def test_cost_ties_prefer_longer_segment_first():
    assert segment_min_cost({"aa": 5, "a": 5}, ["aaaaa"]) == [["aa", "aa", "a"]]


def test_batches_split_only_at_row_boundaries():
    texts = ["", "a" * 50, "b", "c" * 7, "", "d" * 9]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk for chunk, _ in text_batches([batch[:0], batch], 10)]
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
