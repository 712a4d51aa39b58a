from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, made_up
from topicloom.llm.kernels.arrays import generate_salts, sort_order
from topicloom.llm.kernels.crf import LinearChainCRF, compute_marginals
from topicloom.llm.kernels.edit_distance import within_edits
from topicloom.llm.kernels.shingles import similarity_sketches
from topicloom.llm.kernels.simhash import SimHasher
from topicloom.llm.kernels.words import ALPHANUMERIC, WordBatch

# Synthetic texts that include whitespace, control and multi-byte characters.
TEXTS = st.lists(
    st.none() | st.text("aB1 \n\0.é山\x1f", max_size=30), min_size=1, max_size=5
)
no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS)
def test_tokenization_matches_brute_force_and_word_hashes_are_one_to_one(texts):
    batch = pa.array(texts, pa.string())
    expected = [" ".join(brute_force.alphanumeric_words(text)) for text in texts]
    assert WordBatch(batch, ALPHANUMERIC).single_spaced().to_pylist() == expected
    words = [word for text in texts for word in brute_force.words(text)]
    hashes = WordBatch(batch).hashes().tolist()
    assert len(words) == len(hashes) and len(set(words)) == len(set(hashes)) == len(
        set(zip(words, hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * i + "b" + "a" * (length - i)
        for length in range(70)
        for i in range(length + 1)
    ]
    assert len(set(WordBatch(pa.array([" ".join(words)])).hashes().tolist())) == len(
        words
    )


@no_deadline
@given(st.lists(st.integers(0, 5) | st.integers(2**64 - 6, 2**64 - 1)))
def test_sort_order_is_stable(keys):
    keys = np.array(keys, np.uint64)
    assert sort_order(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@no_deadline
@given(st.text("abé", max_size=70), st.text("abé", max_size=70))
def test_edit_limit_is_exact(first, second):
    distance = brute_force.edit_distance(first, second)
    assert within_edits(first, second, distance) and not within_edits(
        first, second, distance - 1
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.integers(0, 250), st.integers(0, 60), st.text("ka ", max_size=60)),
        max_size=4,
    )
)
def test_edit_limit_is_exact_with_anchor_alignment(edits):
    line = edited = made_up.generate_text(1, 20) * 2
    for pos, n_removed, inserted in edits:
        edited = edited[:pos] + inserted + edited[pos + n_removed :]
    distance = brute_force.edit_distance(line, edited)
    assert within_edits(line, edited, distance) and not within_edits(
        line, edited, distance - 1
    )


def test_within_edits_handles_very_long_lines():
    line = made_up.generate_text(1, 100_000)
    assert within_edits(line, made_up.edited(line, 300, 1), len(line) // 10)
    assert not within_edits(line[:9000], line[-9000:], 900)


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    shingles = generate_salts(size)
    shingle_sets = np.concatenate(
        [shingles[: 2 * size // 3], shingles[size // 3 :], shingles[:1]]
    )
    sketches = similarity_sketches(
        shingle_sets, np.array([2 * size // 3, 2 * size // 3, 1]), 512
    )
    assert (sketches < np.iinfo(np.uint64).max).all()
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(1 / 3, abs=0.07)
    assert (sketches[2] == similarity_sketches(shingles[:1], np.array([1]), 512)).all()


def test_simhash_preserves_similarity_and_is_batch_independent():
    line = made_up.generate_text(1, 60)
    simhash = SimHasher(64)
    original, similar, unrelated = np.unpackbits(
        simhash(pa.array([line, f"{line}s", made_up.generate_text(2, 60)])), axis=1
    )
    assert (original != similar).mean() < 0.1 and (original != unrelated).mean() > 0.3
    assert (np.unpackbits(simhash(pa.array([line]))) == original).all()


def test_crf_decoding_and_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    labellings = np.array(list(product([0, 1], repeat=7)))
    weights = np.exp(
        [
            labels @ scores + sum(transitions[pair] for pair in pairwise(labels))
            for labels in labellings
        ]
    )
    model = LinearChainCRF(dict(zip("abcdefg", scores.tolist())), transitions.tolist())
    assert model.decode("abcdefg") == labellings[weights.argmax()].tolist()

    marginals, pair_counts = compute_marginals(
        scores, transitions, [np.array([i]) for i in range(1, 7)]
    )
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert pair_counts[0, 1] == pytest.approx(
        weights @ (np.diff(labellings) == 1).sum(axis=1) / weights.sum()
    )
