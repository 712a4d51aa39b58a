from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests import brute_force, made_up
from tests.comparing import assert_rows
from topicloom.operators import graph_algorithms
from topicloom.operators.graph_reports import find_overlapping_topics
from topicloom.plans import graph_analysis


@pytest.fixture(scope="module")
def day(sample_tables):
    """Return the cosine similarity matrix, seeds and edges for the default date."""
    cosine_matrix = brute_force.CosineMatrix(
        made_up.read_rows(sample_tables, "word_vectors")
    )
    seeds = brute_force.count_seed_mentions(sample_tables, cosine_matrix.place)
    return cosine_matrix, seeds, [edge[1:3] for edge in cosine_matrix.graph(seeds)]


@pytest.fixture(scope="module")
def shapes():
    """Build a graph with a long, randomly ordered chain, a hub with duplicate edges, and an isolated seed."""
    chain = [f"c{i}" for i in range(40)]
    random.Random(5).shuffle(chain)
    spokes = ["", made_up.ASTRAL, made_up.HIGH, *(f"s{i}" for i in range(30))]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in spokes * 2),
        ("hub", "s1"),
        ("s1", "s2"),
    ]
    return chain, spokes, edges, {chain[27]: 3, "s4": 1, "s2": 5, "alone": 2}


def create_graph_dfs(spark, edges, seeds):
    return (
        spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame(list(seeds.items()), "topic string, mentions long"),
    )


def test_daily_communities_match_brute_force(spark, sample_tables, day):
    _, seeds, edges = day
    assert_rows(
        graph_analysis.graph_communities(spark, sample_tables),
        brute_force.detect_communities(edges, seeds),
    )


def test_daily_word_rank_matches_brute_force(spark, sample_tables, day):
    _, seeds, edges = day
    assert_rows(
        graph_analysis.graph_word_rank(spark, sample_tables),
        brute_force.page_rank(edges, seeds).items(),
    )


def test_daily_deep_expansion_matches_brute_force(spark, sample_tables, day):
    cosine_matrix, seeds, _ = day
    adjacency = {
        word: cosine_matrix.nearest(word, 10 if word in seeds else 5)
        for word in cosine_matrix.words
    }
    assert_rows(
        graph_analysis.graph_deep_expansion(spark, sample_tables),
        brute_force.compute_bfs_depths(adjacency, seeds),
    )


def test_connected_components_of_chain_hub_and_isolated_seed(spark, shapes, either_way):
    chain, spokes, edges, seeds = shapes
    components = [chain, [*spokes, "hub"], ["alone"]]
    expected = [
        (word, min(component), len(component), len(seeds.keys() & component))
        for component in components
        for word in component
    ]
    assert_rows(
        graph_algorithms.connected_components(*create_graph_dfs(spark, edges, seeds)),
        expected,
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(10_000, 30_000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    components_df = graph_algorithms.connected_components(
        edges_df, spark.createDataFrame([("20000",)], "topic string")
    )
    assert_rows(components_df.drop("word").distinct(), [("10000", 20_001, 1)])


def test_salting_a_hub_does_not_change_communities(spark, shapes, either_way):
    _, _, edges, seeds = shapes
    communities_df = graph_algorithms.label_communities(
        *create_graph_dfs(spark, edges, seeds), iterations=3, neighbors_per_salt=4
    )
    assert_rows(communities_df, brute_force.detect_communities(edges, seeds, 3))


def test_pagerank_redistributes_dangling_node_mass_to_seeds(spark, shapes):
    _, _, edges, seeds = shapes
    scores = dict(
        graph_algorithms.personalized_pagerank(
            *create_graph_dfs(spark, edges, seeds), iterations=7
        ).collect()
    )
    assert scores == pytest.approx(brute_force.page_rank(edges, seeds, 7))
    assert sum(scores.values()) == pytest.approx(1)


def test_salting_restart_step_does_not_change_pagerank(
    spark, shapes, without_broadcasts
):
    _, _, edges, seeds = shapes
    ranks_df = graph_algorithms.personalized_pagerank(
        *create_graph_dfs(spark, edges, seeds), iterations=3, neighbors_per_salt=1
    )
    assert_rows(ranks_df, brute_force.page_rank(edges, seeds, 3).items())


def test_bfs_has_no_depth_limit(spark, shapes):
    _, _, edges, seeds = shapes
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    edges_df, seeds_df = create_graph_dfs(spark, edges, seeds)
    edges_df, expanded_nodes = edges_df.checkpoint(), []

    def get_outgoing_edges(frontier_df, depth):
        expanded_nodes.extend((row.word, depth) for row in frontier_df.collect())
        return edges_df.join(frontier_df.toDF("src"), "src")

    expected = list(brute_force.compute_bfs_depths(adjacency, seeds))
    assert_rows(
        graph_algorithms.distances_from_seeds(get_outgoing_edges, seeds_df), expected
    )
    assert_rows(expanded_nodes, [row[:2] for row in expected])


def test_salting_a_shared_word_emits_each_pair_once(spark):
    adjacency = {f"t{i}": {"hub", f"w{i % 3}", f"t{i + 1}"} for i in range(20)}
    edges_df = spark.createDataFrame(
        [(src, dst) for src in adjacency for dst in adjacency[src]],
        "src string, dst string",
    )
    expected = []
    for a, b in combinations(sorted(adjacency), 2):
        intersection_size = len(adjacency[a] & adjacency[b])
        union_size = len(adjacency[a] | adjacency[b])
        expected.append(
            (
                a,
                b,
                intersection_size,
                intersection_size / union_size,
                a in adjacency[b] or b in adjacency[a],
            )
        )
    assert_rows(find_overlapping_topics(edges_df, pairs_per_group=30), expected)
