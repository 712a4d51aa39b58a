from __future__ import annotations

import numpy as np

from tests.comparing import assert_rows
from tests.test_neighbors import create_model
from topicloom.operators import neighbors
from topicloom.operators.neighbors import ExactSearch, TileSize
from topicloom.runtime import BROADCAST_BYTES_KEY, get_parallelism, short_lived_results


def test_each_query_is_shuffled_to_one_cell_regardless_of_cells_searched(
    spark, without_broadcasts, monkeypatch
):
    vectors_df, cosines = create_model(
        spark, np.random.default_rng(0).normal(size=(200, 50))
    )
    original_compare = neighbors._compare_in_tiles
    shuffled_counts = []

    def spy_compare(queries_df, *args):
        shuffled_counts.append(queries_df.count())
        return original_compare(queries_df, *args)

    monkeypatch.setattr(neighbors, "_compare_in_tiles", spy_compare)
    expected = [
        (src, dst, rank)
        for src in cosines.words
        for rank, dst in enumerate(cosines.nearest(src, 5), 1)
    ]
    assert_rows(
        ExactSearch(vectors_df, TileSize(60, 20)).nearest_to_all(5).drop("similarity"),
        expected,
    )
    assert sum(shuffled_counts) == 200


def test_supports_per_query_k_when_query_groups_share_a_task(spark, without_broadcasts):
    vectors_df, cosines = create_model(
        spark, np.random.default_rng(1).normal(size=(90, 20))
    )
    k_by_word = {word: [1, 7, 40, 500][i % 4] for i, word in enumerate(cosines.words)}
    expected = [
        (src, dst, rank)
        for src in k_by_word
        for rank, dst in enumerate(cosines.nearest(src, k_by_word[src]), 1)
    ]
    queries_df = spark.createDataFrame(list(k_by_word.items()), "word string, k int")
    with short_lived_results(spark):
        assert_rows(
            ExactSearch(vectors_df, TileSize(40, 30))
            .nearest_words(queries_df, "k")
            .drop("similarity"),
            expected,
        )


def test_queries_within_broadcast_limit_do_not_shuffle_model(
    spark, configure, monkeypatch, capsys
):
    configure(
        {
            BROADCAST_BYTES_KEY: "20000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    vectors_df, cosines = create_model(
        spark, np.random.default_rng(2).normal(size=(300, 20))
    )
    original_best_of = neighbors._best_of
    candidate_counts = []

    def spy_best_of(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        candidates_df.explain()
        return original_best_of(candidates_df, *args)

    monkeypatch.setattr(neighbors, "_best_of", spy_best_of)
    monkeypatch.delattr(neighbors, "Cells")
    query_words = cosines.words[::6]
    queries_df = spark.createDataFrame([(word,) for word in query_words], "word string")
    expected = [
        (src, dst, rank)
        for src in query_words
        for rank, dst in enumerate(cosines.nearest(src, 3), 1)
    ]
    assert_rows(
        ExactSearch(vectors_df, TileSize(20, 30))
        .nearest_words(queries_df, 3)
        .drop("similarity"),
        expected,
    )
    assert "Exchange" not in capsys.readouterr().out
    assert sum(candidate_counts) <= len(expected) * get_parallelism(spark)


def test_querying_vocabulary_subset_does_not_reshuffle_model(
    spark, without_broadcasts, monkeypatch
):
    vectors_df, cosines = create_model(
        spark, np.random.default_rng(3).normal(size=(120, 20))
    )
    monkeypatch.delattr(neighbors, "_compare_in_tiles")
    query_words = [word for word in cosines.words if word.endswith("7")]
    expected = [
        (src, dst, rank)
        for src in query_words
        for rank, dst in enumerate(cosines.nearest(src, 4), 1)
    ]
    neighbors_df = ExactSearch(vectors_df, TileSize(5, 30)).nearest_words(
        vectors_df.where("endswith(word, '7')"), 4
    )
    assert_rows(neighbors_df.drop("similarity"), expected)


def test_index_cells_are_reusable_across_micro_batches(spark, without_broadcasts):
    vectors_df, cosines = create_model(
        spark, np.random.default_rng(4).normal(size=(40, 20))
    )
    search = ExactSearch(vectors_df, TileSize(40, 30))
    for word in ("w1", "w2"):
        with short_lived_results(spark):
            neighbors_df = search.nearest_words(vectors_df.where(f"word = '{word}'"), 3)
            assert_rows(
                neighbors_df.select("rank", "dst"),
                list(enumerate(cosines.nearest(word, 3), 1)),
            )
