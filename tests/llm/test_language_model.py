from __future__ import annotations

import math
import random
import tracemalloc
from zlib import crc32

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import jobs, language_model
from topicloom.llm.kernels.maxent import (
    NUM_CLASSES,
    FIRST_SHAPE,
    NUM_SECTIONS,
    Network,
    WordTree,
)
from topicloom.llm.language_model import train_language_model


def test_edge_case_documents_have_exact_counts_and_finite_scores(spark, as_if_large):
    documents = made_up.make_edge_case_documents()
    model = train_language_model(
        made_up.create_documents_df(spark, documents[::2]), bucket_bits=8, rounds=1
    )
    rows = model.score(made_up.create_documents_df(spark, documents)).collect()
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, model.n_tokens, row.base_score)
        for row in rows
    ]
    assert_rows(actual, brute_force.compute_unigram_scores(documents, documents[::2]))
    assert all(-math.inf < row.score < 0 for row in rows)

    leaves = np.arange(model.tree.bounds[-1])
    first_word_log_probs = Network(model.tree, model.table).log10_chances(
        leaves, np.ones_like(leaves)
    )
    assert (10**first_word_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_words_in_large_shape_class_have_weights_and_probabilities_sum_to_one():
    tree = WordTree(
        np.array([0, FIRST_SHAPE, FIRST_SHAPE]),
        np.array([900.5, 7.5, 1.5]),
        np.array([1, 500, 60_000]),
    )
    leaves = np.arange(60_501)
    table = np.random.default_rng(0).random(
        (NUM_SECTIONS << 8, NUM_CLASSES + 1), np.float32
    )
    untrained, trained = (
        10 ** Network(tree, table * scale).log10_chances(leaves, np.ones_like(leaves))
        for scale in (0, 1)
    )
    assert np.allclose(
        untrained * tree.masses(leaves).sum(), tree.masses(leaves), rtol=1e-4
    )
    assert (
        trained.sum() == pytest.approx(1, abs=1e-4) and len(np.unique(trained)) > 50_000
    )


def test_distinguishes_rare_words_of_same_shape_as_targets_and_context(spark):
    common_text = " ".join(f"common{i}" for i in range(FIRST_SHAPE + 50))

    def make_text(shift):
        return " ".join(f"rare{i} and rarer{(i + shift) % 20}" for i in range(20))

    model = train_language_model(
        made_up.create_documents_df(
            spark, list(enumerate([common_text] * 150 + [make_text(0)] * 100))
        )
    )
    documents = [
        (0, make_text(0)),
        (1, make_text(1)),
        (2, "rare3 and rarer3"),
        (3, "rare4 and rarer3"),
    ]
    scores = dict(
        model.score(made_up.create_documents_df(spark, documents))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > scores[1] + 20 and scores[2] > scores[3] + 1


def test_learns_skip_gram_dependency_from_merged_task_updates(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_UPDATES_PER_MERGE", 2)

    def make_text(seed, shift):
        rng = random.Random(seed)
        pair_ids = rng.choices(range(8), k=50)
        return " ".join(
            f"open{pair_id} any{rng.randrange(300)} close{(pair_id + shift) % 8}"
            for pair_id in pair_ids
        )

    model = train_language_model(
        made_up.create_documents_df(
            spark, [(seed, make_text(seed, 0)) for seed in range(400)]
        )
    )
    scored_df = model.score(
        made_up.create_documents_df(
            spark, [(0, make_text(999, 0)), (1, make_text(999, 1))]
        )
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[0] > scores[1] + 50


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_tables, sample_documents
):
    scored_df = jobs.lm_scoring(spark, sample_tables).checkpoint()
    train_docs = [
        row for row in sample_documents if crc32(str(row[0]).encode()) % 5 != 1
    ]
    assert_rows(
        scored_df.drop("held_out", "score"),
        brute_force.compute_unigram_scores(sample_documents, train_docs),
    )
    held_out_stats = (
        scored_df.where("held_out")
        .selectExpr("count(*)", "sum(score - base_score) / sum(n_tokens)")
        .first()
    )
    assert (
        held_out_stats[0] == len(sample_documents) - len(train_docs)
        and held_out_stats[1] > 0.1
    )


def test_scoring_does_not_copy_weights():
    tree = WordTree(
        np.array([0, FIRST_SHAPE]), np.array([900.5, 7.5]), np.array([1, 500])
    )
    table = np.zeros((NUM_SECTIONS << 14, NUM_CLASSES + 1), np.float32)
    tracemalloc.start()
    try:
        Network(tree, table).log10_chances(np.arange(501), np.array([501]))
        assert tracemalloc.get_traced_memory()[1] < table.nbytes / 4
    finally:
        tracemalloc.stop()


def test_gradient_updates_accumulate_when_batch_tokens_share_rows():
    class ReferenceNetwork(Network):
        def _descend(self, active_rows, weights, errors, learning_rate):
            for rows in active_rows:
                before = self.squares[rows]
                np.add.at(
                    self.squares,
                    rows,
                    np.square(errors) @ np.ones(NUM_CLASSES, np.float32),
                )
                after = self.squares[rows]
                np.add.at(
                    self.weights,
                    rows,
                    errors
                    * (-learning_rate / (np.sqrt(after + 4) + (after - before) / 4))[
                        :, None
                    ],
                )

    tree = WordTree(
        np.array([0, FIRST_SHAPE]), np.array([900.5, 7.5]), np.array([1, 5000])
    )
    leaves = np.random.default_rng(0).zipf(1.2, 6000) % 5001
    table = np.zeros((NUM_SECTIONS << 8, NUM_CLASSES + 1), np.float32)
    optimized = Network(tree, table)
    reference = ReferenceNetwork(tree, table)
    for network in (optimized, reference):
        network.learn(leaves, np.array([1, 2, 5997]), 0.5)
    assert (
        optimized.weights.any()
        and np.array_equal(optimized.weights, reference.weights)
        and not table.any()
    )
