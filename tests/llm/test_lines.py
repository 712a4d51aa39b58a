from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import edit_join, lines
from topicloom.llm.exchange import BLOCK_BYTES_KEY
from topicloom.llm.kernels import edit_distance, pieces
from topicloom.llm.kernels.simhash import SimHasher
from topicloom.llm.kernels.words import ALPHANUMERIC, WordBatch, encode_texts

SIMHASH = SimHasher(lines.BLOCKS * lines.BLOCK_BYTES)


def get_simhash_blocks(form):
    return [
        bytes(block) for block in SIMHASH(pa.array([form])).reshape(lines.BLOCKS, -1)
    ]


def run_line_dedup(spark, documents):
    return lines.remove_repeated_lines(
        made_up.create_documents_df(spark, documents)
    ).select("doc_id", "removed_lines", "kept_text")


def test_keeps_one_original_line_per_duplicate_group(spark):
    notice = made_up.generate_text("notice", 70)
    unique_line = made_up.generate_text("own", 70)
    documents = [
        (2, f"{notice}!\n---\n{unique_line}\n\nShare: this"),
        (1, f"{notice}x\n---\nSHARE  this.\nshare this"),
        (3, made_up.edited(notice, 1, 3)),
    ]
    expected = [
        (1, [3], f"{notice}x\n---\nSHARE  this."),
        (2, [0, 4], f"---\n{unique_line}\n"),
        (3, [0], ""),
    ]
    assert_rows(run_line_dedup(spark, documents), expected)


def test_handles_edge_cases_and_hot_line_with_many_variants(spark, as_if_large):
    hot_line = made_up.generate_text("hot", 12)
    variants = [hot_line[:pos] + "q" * (pos % 12) + hot_line[pos:] for pos in range(60)]
    variant_docs = [
        (100 + i, f"{made_up.generate_text(i, 6)}\n{line}\n{hot_line}")
        for i, line in enumerate(variants)
    ]
    documents = [
        row for row in made_up.make_edge_case_documents() if row[0] != 28
    ] + variant_docs
    assert_rows(
        run_line_dedup(spark, documents),
        brute_force.repeated_lines(documents, lines.MIN_SIMILARITY),
    )


def apply_scattered_edits(form, num_edits, rng):
    # Synthetic test data, corrupted on purpose.
    for i in reversed(range(num_edits)):
        pos = (2 * i + 1) * len(form) // (2 * num_edits)
        form = form[:pos] + rng.choice(["", "y", f"y{form[pos]}"]) + form[pos + 1 :]
    return form


@pytest.mark.parametrize("block_bytes", [100, 4 << 20])
def test_dedup_matches_brute_force_at_similarity_threshold(
    spark, configure, block_bytes
):
    configure({BLOCK_BYTES_KEY: str(block_bytes)})
    rng, texts = random.Random(0), []
    for seed, length in enumerate([9, 10, 19, 20, 33, 60, 100, 150, 420] * 2):
        text = made_up.generate_text(seed, length)[: length - 1] + "x"
        texts += [
            text,
            *(
                apply_scattered_edits(text, length // 10 + extra_edits, rng)
                for extra_edits in (0, 1)
            ),
        ]
    documents = list(enumerate(texts))
    expected = list(brute_force.repeated_lines(documents, lines.MIN_SIMILARITY))
    assert 16 <= sum(len(removed) for _, removed, _ in expected) < 36
    assert_rows(run_line_dedup(spark, documents), expected)


@pytest.mark.parametrize("similarity", ["0.3", "0.75", "0.9"])
@pytest.mark.parametrize("length", [10, 21, 50])
def test_segment_index_has_no_false_negatives(monkeypatch, length, similarity):
    monkeypatch.setattr(pieces, "_CHARACTERS_AT_ONCE", 100)
    monkeypatch.setattr(pieces, "_MATCHES_AT_ONCE", 20)
    rng = random.Random(length)
    texts = ["".join(rng.choices("ay山", k=length)), "y" * length]
    while len(texts) < 30:
        texts.append(
            apply_scattered_edits(
                rng.choice(texts), rng.randint(1, length // 10 + 1), rng
            )
        )
    text_ids = np.arange(len(texts))
    groups = np.minimum(text_ids, 20)
    candidates = set(
        pieces.SegmentIndex(texts, groups, text_ids, Fraction(similarity)).candidates(
            text_ids
        )
    )
    cross_group_pairs = [
        (a, b)
        for a, b in permutations(text_ids, 2)
        if groups[a] != groups[b] and len(texts[a]) <= len(texts[b])
    ]
    similar_pairs = {
        (a, b)
        for a, b in cross_group_pairs
        if brute_force.are_similar(texts[a], texts[b], similarity)
    }
    assert similar_pairs and similar_pairs <= candidates <= set(cross_group_pairs)


def with_typo(form):
    return f"{form[: len(form) // 3]}q{form[len(form) // 3 + 1 :]}"


def with_other_word(form):
    words = form.split()
    return " ".join([*words[: len(words) // 2], "quux", *words[len(words) // 2 + 1 :]])


@pytest.mark.parametrize(
    ("length", "edit", "share"),
    [
        (60, with_typo, 0.75),
        (100, with_typo, 0.93),
        (300, with_typo, 0.99),
        (300, with_other_word, 0.93),
    ],
)
def test_most_edited_lines_share_a_simhash_block(sample_documents, length, edit, share):
    normalized_lines = [
        " ".join(brute_force.alphanumeric_words(text))[:length]
        for _, text in sample_documents
        if len(text) > 400
    ]
    pairs = [
        (get_simhash_blocks(line), get_simhash_blocks(edit(line)))
        for line in normalized_lines[:300]
    ]
    assert np.mean([any(map(bytes.__eq__, *pair)) for pair in pairs]) >= share


def test_simhash_blocks_rarely_collide_for_unrelated_lines_with_shared_syllables():
    texts = pa.array(
        [made_up.generate_text(seed, 4 + seed % 150) for seed in range(3000)]
    )
    blocks_by_position = (
        SIMHASH(texts).reshape(len(texts), lines.BLOCKS, -1).swapaxes(0, 1)
    )
    collisions = sum(
        len(texts) - len(np.unique(blocks, axis=0)) for blocks in blocks_by_position
    )
    assert collisions / math.comb(len(texts), 2) < 1e-5


def test_segment_index_prunes_repetitive_lines_with_different_characters(monkeypatch):
    monkeypatch.setattr(pieces.SegmentIndex, "_keeps_halves", lambda *_: True)
    texts = ["ab " * 200 + "cd " * 200, "ab " * 200 + "ef " * 200]
    text_ids = np.arange(2)
    assert not list(
        pieces.SegmentIndex(texts, text_ids, text_ids, Fraction("0.9")).candidates(
            text_ids
        )
    )


def test_near_threshold_lines_skip_per_pair_alignment(monkeypatch):
    # Synthetic test data, corrupted on purpose.
    texts = [
        made_up.edited(made_up.generate_text("base", 30), 1 + seed % 3, seed)
        for seed in range(20)
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(20), 2)
        if brute_force.are_similar(texts[a], texts[b], 0.9)
    ]
    monkeypatch.setattr(
        edit_distance,
        "_distance",
        lambda *_: pytest.fail("a pair was aligned on its own"),
    )
    candidate_group = pa.table(
        {
            "root": [*range(20)] * 2,
            "text": texts * 2,
            "hosts": [True] * 20 + [False] * 20,
        }
    )
    edges = zip(
        *edit_join._link_candidate_group(candidate_group, Fraction("0.9"))
        .to_pydict()
        .values()
    )
    assert 0 < len(similar_pairs) < 100
    assert brute_force.find_connected_components(
        range(20), list(edges)
    ) == brute_force.find_connected_components(range(20), similar_pairs)


@pytest.mark.parametrize("length", [3, 12, 70, 300])
@pytest.mark.parametrize("letters", ["a ", "abcdefg 山😀"])
def test_batched_edit_distance_check_is_exact_at_limits(length, letters):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(letters, k=rng.randint(length // 2 + 1, length)))
        for _ in range(40)
    ]
    pairs = [
        (text, apply_scattered_edits(text, rng.randint(0, length // 3), rng))
        for text in texts
    ]
    pairs += [
        *zip(texts[:5], texts[5:]),
        *((text, text[2:] + text[:2]) for text in texts[:5]),
    ]
    distances = np.array([brute_force.edit_distance(*pair) for pair in pairs])
    for margin in (-2, -1, 0, 1, 9):
        assert (
            edit_distance.pairs_within_edits(pairs, distances + margin) == (margin >= 0)
        ).all()


def test_exact_duplicate_lines_are_hashed_once(spark, monkeypatch):
    hash_count = spark.sparkContext.accumulator(0)

    def make_counting_hasher(size):
        simhash = SimHasher(size)
        return lambda batch: hash_count.add(len(batch)) or simhash(batch)

    monkeypatch.setattr(lines, "SimHasher", make_counting_hasher)
    documents = [
        (1, "Share this\n\nok"),
        *((doc_id, "ok\nshare THIS!\nok") for doc_id in range(2, 9)),
    ]
    assert_rows(
        run_line_dedup(spark, documents),
        brute_force.repeated_lines(documents, lines.MIN_SIMILARITY),
    )
    assert hash_count.value == 2


def test_segment_match_count_is_bounded_for_repeated_phrases(monkeypatch):
    texts = [
        f"{made_up.generate_text(seed, 60)} {'so on ' * 500}" for seed in range(30)
    ]
    text_ids = np.arange(30)
    original_ranges = pieces.ranges
    sizes = []
    index = pieces.SegmentIndex(texts, text_ids, text_ids, Fraction("0.9"))
    monkeypatch.setattr(
        pieces,
        "ranges",
        lambda starts, counts: sizes.append(counts.sum())
        or original_ranges(starts, counts),
    )
    candidates = set(index.candidates(text_ids))
    ordered_pairs = [
        (a, b) for a, b in permutations(range(30), 2) if len(texts[a]) <= len(texts[b])
    ]
    similar_pairs = {
        (a, b)
        for a, b in ordered_pairs
        if edit_distance.within_edits(texts[a], texts[b], len(texts[b]) // 10)
    }
    assert similar_pairs and similar_pairs <= candidates
    assert sum(sizes) < 30 * 30 * 1000


def test_skips_simhash_for_lines_with_no_possible_match(spark, monkeypatch):
    hash_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        lines,
        "SimHasher",
        lambda _: lambda batch: hash_count.add(len(batch)) or SIMHASH(batch),
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(100)]
    documents = list(enumerate([*texts, with_typo(texts[0])]))
    assert_rows(
        run_line_dedup(spark, documents),
        [*((doc_id, [], text) for doc_id, text in enumerate(texts)), (100, [0], "")],
    )
    assert hash_count.value == 2


def test_normalizes_lines_to_single_spaced_words():
    # Synthetic test data, corrupted on purpose.
    rng = random.Random(0)
    fragments = [b" ", b",", b"\t", b"A", b"b", b"7", "山".encode(), b"\xff", b"\xe5"]
    texts = pa.array(
        [b"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2000)],
        pa.large_binary(),
    )
    for batch in (texts, texts[700:900], pa.array([b"", b""])):
        assert encode_texts(lines.normalize_lines(batch)) == encode_texts(
            WordBatch(batch, ALPHANUMERIC).single_spaced()
        )
    for batch in (texts, pa.array(["", "a山😀"])):
        assert lines.decoded_lengths(batch).tolist() == [
            len(text.decode(errors="replace")) for text in encode_texts(batch)
        ]
