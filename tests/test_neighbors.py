from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.brute_force import CosineMatrix
from tests.comparing import assert_rows
from topicloom.operators.neighbors import ExactSearch, TileSize
from topicloom.plans import topic_graph
from topicloom.runtime import BROADCAST_BYTES_KEY
from topicloom.sources.tables import SCHEMAS, read_table

SMALL_TILES = TileSize(queries=9, words=13)


def create_model(spark, matrix):
    rows = [
        (f"w{i}", vector)
        for i, vector in enumerate(np.asarray(matrix, np.float32).tolist())
    ]
    return spark.createDataFrame(rows, SCHEMAS["word_vectors"]), CosineMatrix(rows)


def make_clustered_matrix(n_words, n_clusters, noise):
    rng = np.random.default_rng(n_words)
    return rng.normal(size=(n_clusters, 100))[
        np.arange(n_words) % n_clusters
    ] + noise * rng.normal(size=(n_words, 100))


def compute_recall(rows, cosines, sources, k):
    """Validate the neighbor lists in ``rows`` and return their recall against the exact top-k neighbors."""
    edges_by_src = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        assert row.similarity == pytest.approx(
            cosines.between(row.src, row.dst), abs=1e-12
        )
        edges_by_src[row.src].append(row)
    assert set(edges_by_src) == set(sources)
    hits = total = 0
    for src, edges in edges_by_src.items():
        assert [row["rank"] for row in edges] == list(
            range(1, len({row.dst for row in edges} - {src}) + 1)
        )
        assert (
            edges
            == sorted(edges, key=lambda row: (-round(row.similarity, 6), row.dst))[:k]
        )
        exact = cosines.nearest(src, k)
        hits += sum(
            row.similarity >= cosines.between(src, exact[-1]) - 1e-6 for row in edges
        )
        total += len(exact)
    return hits / total


@pytest.mark.parametrize("count", [3, 1000])
def test_exact_search_handles_ties_and_zero_vectors(
    spark, odd_tables, either_way, count
):
    cosines = CosineMatrix(made_up.read_rows(odd_tables, "word_vectors"))
    expected = [
        (src, dst, rank, cosines.between(src, dst))
        for src in cosines.words
        for rank, dst in enumerate(cosines.nearest(src, count), 1)
    ]
    assert_rows(
        ExactSearch(
            read_table(spark, odd_tables, "word_vectors"), SMALL_TILES
        ).nearest_to_all(count),
        expected,
    )


def test_small_query_set_is_broadcast_when_model_is_large(spark, odd_tables, configure):
    configure(
        {
            BROADCAST_BYTES_KEY: "10000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    cosines = CosineMatrix(made_up.read_rows(odd_tables, "word_vectors"))
    k_by_word = {word: 1 + 4 * i for i, word in enumerate(cosines.words[::3])}
    queries = spark.createDataFrame(
        [*k_by_word.items(), ("unknown", 3), (None, 3)], "word string, k int"
    )
    search = ExactSearch(read_table(spark, odd_tables, "word_vectors"))
    expected = [
        (src, dst, rank)
        for src in k_by_word
        for rank, dst in enumerate(cosines.nearest(src, k_by_word[src]), 1)
    ]
    assert_rows(search.nearest_words(queries, "k").drop("similarity"), expected)
    assert_rows(search.nearest_words(queries.where("false"), "k"), [])


def test_similarities_equal_to_six_decimals_are_tied(spark, either_way):
    rng = np.random.default_rng(1)
    vectors, cosines = create_model(
        spark, rng.normal(size=100) + 2e-3 * rng.normal(size=(400, 100))
    )
    actual = (
        ExactSearch(vectors, TileSize(150, 150)).nearest_to_all(10).drop("similarity")
    )
    expected = [
        (src, dst, rank)
        for src in cosines.words
        for rank, dst in enumerate(cosines.nearest(src, 10), 1)
    ]
    assert_rows(actual, expected)


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_similar_pairs_returns_all_pairs_meeting_threshold(
    spark, odd_tables, either_way, threshold
):
    cosines = CosineMatrix(made_up.read_rows(odd_tables, "word_vectors"))
    pairs = [(*pair, cosines.between(*pair)) for pair in combinations(cosines.words, 2)]
    actual = ExactSearch(
        read_table(spark, odd_tables, "word_vectors"), SMALL_TILES
    ).similar_pairs(threshold)
    assert_rows(actual, [pair for pair in pairs if round(pair[2], 6) >= threshold])


def test_exact_search_prunes_distant_cells_without_losing_recall(spark, configure):
    configure({BROADCAST_BYTES_KEY: "-1"})
    vectors, cosines = create_model(spark, make_clustered_matrix(400, 8, noise=0.2))
    search = ExactSearch(vectors, TileSize(queries=50, words=30))
    cells = search.cells()
    assert (
        vectors.select(F.explode(cells.within_reach(F.lit(0.9)))).count()
        < 400 * len(cells) / 3
    )
    nearest = [
        (word, neighbor)
        for word in cosines.words
        for neighbor in cosines.nearest(word, 3)
    ]
    assert_rows(search.nearest_to_all(3).select("src", "dst"), nearest)
    similar = [
        pair
        for pair in combinations(cosines.words, 2)
        if round(cosines.between(*pair), 6) >= 0.965
    ]
    assert_rows(search.similar_pairs(0.965).drop("similarity"), similar)


def test_similar_pairs_excludes_zero_vectors_at_any_threshold(spark, either_way):
    vectors, _ = create_model(spark, [[1, 0], [0, 0], [0, 1], [0, 0]])
    assert_rows(ExactSearch(vectors).similar_pairs(-1.0), [("w0", "w2", 0.0)])


def test_unrounded_ranking_distinguishes_near_ties(spark, either_way):
    vectors, _ = create_model(spark, [[1, 0], [1, 2e-4], [1, 1e-4]])
    for rounded, expected in ((True, "w1"), (False, "w2")):
        assert (
            ExactSearch(vectors, rounded=rounded)
            .nearest_to_all(1)
            .where("src = 'w0'")
            .first()
            .dst
            == expected
        )


def test_approximate_graph_recall(spark, sample_tables):
    cosines = CosineMatrix(made_up.read_rows(sample_tables, "word_vectors"))
    edges = topic_graph.topic_graph_approx(spark, sample_tables).collect()
    first_layer, second_layer = (
        [row for row in edges if row.layer == layer] for layer in (1, 2)
    )
    assert (
        compute_recall(
            first_layer,
            cosines,
            brute_force.count_seed_mentions(sample_tables, cosines.place),
            10,
        )
        >= 0.9
    )
    assert (
        compute_recall(second_layer, cosines, {row.dst for row in first_layer}, 5)
        >= 0.9
    )
