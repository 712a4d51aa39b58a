from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from topicloom.llm import edit_join, edit_screen
from topicloom.llm.exchange import BLOCK_BYTES_KEY, DEFAULT_BLOCK_BYTES
from topicloom.llm.kernels import stripes
from topicloom.runtime import scratch_tables

LETTERS = "abcdefghijklmnop é山😀"
SIMILARITY_THRESHOLD = Fraction(9, 10)


def make_pair_at_edit_limit(length, threshold, rng):
    # Synthetic, deliberately corrupted text. Edits are placed at random or evenly spaced from either end.
    original = rng.choices(LETTERS, k=length)
    n_edits = stripes.edit_limit(length, threshold)
    step = max(length // max(n_edits, 1) - rng.choice([0, 1, 1, 2, length]), 1)
    start = rng.choice([0, length - step * n_edits])
    spaced_positions = [start + step * i + rng.randrange(step) for i in range(n_edits)]
    sizes = rng.choices(rng.choice([[0], [1], [0, 2], [0, 1, 2]]), k=n_edits)
    sizes = [2 - size for size in sizes] if sum(sizes) > n_edits else sizes
    sizes, edited = (
        rng.choice([sizes, sorted(sizes), sorted(sizes)[::-1]]),
        original.copy(),
    )
    for pos, size in zip(
        rng.choice(
            [spaced_positions, spaced_positions, rng.sample(range(length), n_edits)]
        ),
        sizes,
    ):
        new_char = rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        edited[pos] = ["", new_char, new_char + original[pos]][size]
    return "".join(original), "".join(edited)


def run_prefilter(texts, roots, min_length, max_length, threshold):
    encoded = stripes.ByteEncodedTexts(texts, roots)
    band = (min_length, max_length, 1)
    candidates = set()
    for partition in edit_screen._partition_band(band, [band], threshold, 1):
        index = stripes.StripeIndex(
            partition.stripe, encoded.cut(partition.stripe, True)
        )
        candidates.update(
            index.meet(encoded.cut(partition.stripe, False)), index.passed()
        )
    return candidates


@pytest.mark.parametrize("similarity", ["0.82", "0.9", "0.97", "1"])
@pytest.mark.parametrize("length", [29, 45, 97, 190, 500, 1300])
def test_prefilter_keeps_all_pairs_at_edit_limit(length, similarity):
    rng = random.Random(length)
    threshold = Fraction(similarity)
    max_length = length + length // 10
    texts = [
        text
        for _ in range(400)
        for text in make_pair_at_edit_limit(
            rng.randint(length, max_length), threshold, rng
        )
    ]
    texts += ["".join(rng.choices(LETTERS, k=length)) for _ in range(100)]
    assert run_prefilter(texts, np.arange(900), length, max_length, threshold) == set(
        range(800)
    )
    assert not run_prefilter(texts, np.arange(900) // 2, length, max_length, threshold)


def test_texts_with_hot_key_bypass_prefilter(monkeypatch):
    monkeypatch.setattr(stripes, "_CROWD", 1)
    assert run_prefilter(
        ["a" * 99 + letter for letter in "bcd"],
        np.arange(3),
        100,
        100,
        SIMILARITY_THRESHOLD,
    ) == {0, 1, 2}


@pytest.mark.parametrize("block_bytes", [1000, DEFAULT_BLOCK_BYTES])
def test_only_candidates_are_compared_in_full(
    spark, configure, monkeypatch, block_bytes
):
    configure({BLOCK_BYTES_KEY: str(block_bytes)})
    rng = random.Random(0)
    original_store = edit_join.store
    stored = []
    texts = [
        text
        for length in (10, 40, 200, 200, 900)
        for text in make_pair_at_edit_limit(length, SIMILARITY_THRESHOLD, rng)
    ]
    texts += ["".join(rng.choices(LETTERS, k=200)) for _ in range(500)]

    def recording_store(*args, **kwargs):
        stored.append(original_store(*args, **kwargs))
        return stored[-1]

    monkeypatch.setattr(edit_join, "store", recording_store)
    rows = [(root, text, len(text)) for root, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "root long, text string, length long")
    with scratch_tables(spark) as materialize:
        edges = {
            frozenset(edge)
            for edge in edit_join.find_similar_edges(
                df, SIMILARITY_THRESHOLD, materialize
            ).collect()
        }
        assert stored[0].rows.count() == 10
    assert edges == {frozenset((root, root + 1)) for root in range(0, 10, 2)}


def test_band_that_fits_one_task_is_not_replicated():
    band = (300, 329, 80_000)
    partitions = edit_screen._partition_band(
        band, [band], SIMILARITY_THRESHOLD, DEFAULT_BLOCK_BYTES
    )
    assert sum(partition.size for partition in partitions) < 1.1 * 329 * 80_000


@pytest.mark.parametrize("length", [45, 97, 190, 500])
def test_no_pairs_are_lost_across_stripe_chunks_or_probe_batches(monkeypatch, length):
    for name in (
        "_PIECES_AT_ONCE",
        "_PLACES_AT_ONCE",
        "_MATCHES_AT_ONCE",
        "_CHARACTERS_AT_ONCE",
    ):
        monkeypatch.setattr(stripes, name, 300)
    monkeypatch.setattr(stripes, "_WAITING_BYTES", 50 * length)
    rng = random.Random(length)
    band = (length, length + length // 10, 1)
    texts = [
        text
        for _ in range(300)
        for text in make_pair_at_edit_limit(
            rng.randint(*band[:2]), SIMILARITY_THRESHOLD, rng
        )
    ]
    texts += ["".join(rng.choices(LETTERS, k=length)) for _ in range(100)]
    (partition,) = edit_screen._partition_band(
        band, [band], SIMILARITY_THRESHOLD, DEFAULT_BLOCK_BYTES
    )
    records = stripes.ByteEncodedTexts(texts, np.arange(700)).cut(
        partition.stripe, False
    )
    index = stripes.StripeIndex(partition.stripe, records[records["length"] >= length])
    matches = [
        index.meet(probe_batch)
        for probe_batch in np.array_split(records[records["length"] < length], 7)
    ]
    assert set(np.concatenate([*matches, index.passed()])) == set(range(600))


def test_repetition_within_one_text_is_not_treated_as_hot_key():
    # Synthetic, deliberately repetitive text.
    words = ["abc ", "defg ", "hi ", "jklmn ", "jklmn "]
    texts = [(word * 1000)[:2000] for word in words]
    band = (2000, 2000, len(texts))
    (partition,) = edit_screen._partition_band(
        band, [band], SIMILARITY_THRESHOLD, DEFAULT_BLOCK_BYTES
    )
    index = stripes.StripeIndex(
        partition.stripe,
        stripes.ByteEncodedTexts(texts, np.arange(5)).cut(partition.stripe, True),
    )
    assert set(index.passed()) == {3, 4}


def test_indexed_texts_do_not_match_their_own_segments(monkeypatch):
    rng = random.Random(0)
    original_fitting = stripes._SegmentTable._fitting
    matches = []
    monkeypatch.setattr(
        stripes._SegmentTable,
        "_fitting",
        lambda *args: matches.extend(args[2]) or original_fitting(*args),
    )
    texts = ["".join(rng.choices(LETTERS, k=300)) for _ in range(200)]
    band = (300, 300, 200)
    (partition,) = edit_screen._partition_band(
        band, [band], SIMILARITY_THRESHOLD, DEFAULT_BLOCK_BYTES
    )
    index = stripes.StripeIndex(
        partition.stripe,
        stripes.ByteEncodedTexts(texts, np.arange(200)).cut(partition.stripe, True),
    )
    assert not len(index.passed())
    assert len(matches) < len(texts)
