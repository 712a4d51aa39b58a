"""Iterative algorithms on a word graph, represented as ``edges`` from ``src`` to ``dst``.

Out-degree is limited to a few nearest neighbors, but in-degree is unbounded. To handle the skew, incoming
messages are aggregated before the shuffle, and outgoing messages from hubs are salted. Messages are
primitive numeric values so that Spark uses hash aggregation instead of sort aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.ranking import number_rows
from topicloom.runtime import (
    MaterializedFrame,
    materialize_lookup_table,
    materialize,
    scratch_tables,
    store,
)

_STEPS_PER_CHECKPOINT = 5
_DEPTHS_PER_TABLE = 16
_NEIGHBORS_PER_SALT = 100_000
# Exceeds the number of nodes in any graph, so a count and a word index can be packed into one sort key.
_STRIDE = 1 << 32


def connected_components(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``component`` and the component's ``words`` and ``topics`` counts.

    A component is identified by its smallest word, and a node's parent is its smallest neighbor.
    Each iteration links every node to its grandparent and moves its other edges to the parents,
    until every component is a star. This converges in few iterations even for long chains
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019).
    """
    members = contract_to_stars(edges).selectExpr(
        "explode(array(high, low)) AS word", "low AS component", "0 AS is_seed"
    )
    nodes = materialize(
        members.union(seeds.selectExpr("topic", "topic", "1"))
        .groupBy("word")
        .agg(F.min("component").alias("component"), F.max("is_seed").alias("is_seed"))
    )
    sizes = nodes.groupBy("component").agg(
        F.count("*").alias("words"), F.sum("is_seed").alias("topics")
    )
    return nodes.join(materialize_lookup_table(sizes), "component").select(
        "word", "component", "words", "topics"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return edges from each word (``high``) to the smallest word in its component (``low``)."""
    with scratch_tables(edges.sparkSession) as checkpoint:
        current_edges = checkpoint(_to_undirected(edges))
        while (parents := _find_parents(current_edges)).totals["unsettled"]:
            parent_lookup = parents.for_join().select("word", "parent")
            contracted_edges = (
                current_edges.join(parent_lookup.toDF("high", "high_parent"), "high")
                .join(parent_lookup.toDF("low", "low_parent"), "low")
                .selectExpr(
                    "if(low = high_parent, high, high_parent) AS src",
                    "low_parent AS dst",
                )
            )
            current_edges = checkpoint(_to_undirected(contracted_edges))
        return materialize(current_edges)


def label_communities(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int = 10,
    neighbors_per_salt: int = _NEIGHBORS_PER_SALT,
) -> DataFrame:
    """Run label propagation and return each ``word`` with its ``community`` and community size (``words``).

    Updates are synchronous: in each iteration, every node takes the most frequent label among itself
    and its neighbors in either direction. Ties go to the smallest label.
    """
    pairs = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (word, voter)"
    )
    pairs = materialize(pairs.union(seeds.select("topic", "topic")).distinct())
    salt_counts = pairs.groupBy("word").agg(
        F.expr(f"ceil(count(*) / {neighbors_per_salt}) AS splits")
    )
    nodes = number_rows(salt_counts, ["word"], "label")
    salted_edges = materialize_lookup_table(
        pairs.join(
            nodes.for_join().selectExpr("word AS voter", "splits AS voter_splits"),
            "voter",
        )
        .join(nodes.for_join().select("word", "splits"), "word")
        .selectExpr(
            "word", "splits", "voter", "pmod(xxhash64(word), voter_splits) AS salt"
        )
    )

    def propagate_labels(labels: DataFrame) -> DataFrame:
        return (
            labels.selectExpr(
                "word AS voter", "explode(sequence(0, splits - 1)) AS salt", "label"
            )
            .join(salted_edges, ["voter", "salt"])
            .groupBy("word", "splits", "label")
            .count()
            .groupBy("word", "splits")
            .agg(F.expr(f"max_by(label, count * {_STRIDE} - label) AS label"))
        )

    labels = materialize(
        _iterate_with_checkpoints(propagate_labels, nodes.rows, iterations)
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("words"))
    communities = materialize_lookup_table(
        sizes.join(nodes.rows.selectExpr("label", "word AS community"), "label")
    )
    return labels.join(communities, "label").select("word", "community", "words")


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    neighbors_per_salt: int = _NEIGHBORS_PER_SALT,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``word``, restarting at the seeds in proportion to their ``mentions``.

    Each node returns ``1 - damping`` of its score to the seeds; dangling nodes return all of it. Summing
    this mass would require a Spark job per iteration. Instead, a virtual *restart* node (null word) receives
    from each source the share of its outgoing score that will be returned, and redistributes it in the next step.
    """
    topics = store(seeds, count="count(*)", mentions="sum(mentions)")
    num_salts = 1 + topics.totals["count"] // neighbors_per_salt
    adjacency = materialize(
        edges.groupBy("src").agg(F.collect_set("dst").alias("targets"))
    )
    word_edges = adjacency.selectExpr(
        "src", "explode(targets) AS dst", f"{damping}D / size(targets) AS weight"
    ).union(
        topics.rows.select(
            F.lit(None), "topic", F.col("mentions") / F.lit(topics.totals["mentions"])
        )
    )
    non_dangling_nodes = materialize_lookup_table(
        adjacency.selectExpr("src AS dst", f"{damping}D AS passed_on")
    )
    restart_edges = (
        word_edges.join(non_dangling_nodes, "dst", "left")
        .groupBy("src")
        .agg(F.expr("sum(weight * (1 - coalesce(passed_on, 0))) AS weight"))
    )
    transitions = word_edges.unionByName(restart_edges, allowMissingColumns=True)
    transitions = store(
        transitions.selectExpr(
            "*", f"if(src IS NULL, pmod(hash(dst), {num_salts}), 0) AS src_salt"
        )
    )

    def propagate_scores(scores: DataFrame) -> DataFrame:
        return (
            scores.selectExpr(
                "*",
                f"explode(sequence(0, if(word IS NULL, {num_salts - 1}, 0))) AS salt",
            )
            .join(transitions.for_join(), F.expr("word <=> src AND salt = src_salt"))
            .groupBy(F.col("dst").alias("word"))
            .agg(F.expr("sum(score * weight) AS score"))
        )

    # All mass starts at the restart node, so one extra iteration is needed to distribute it to the seeds.
    initial = transitions.rows.where("src IS NULL AND dst IS NULL").selectExpr(
        "src AS word", "1D AS score"
    )
    nodes = (
        transitions.rows.selectExpr("explode(array(src, dst)) AS word")
        .dropna()
        .distinct()
    )
    return nodes.join(
        _iterate_with_checkpoints(propagate_scores, initial, iterations + 1),
        "word",
        "left",
    ).fillna(0.0, "score")


def distances_from_seeds(
    get_out_edges: Callable[[DataFrame, int], DataFrame], seeds: DataFrame
) -> DataFrame:
    """Return each ``word`` reachable from the seeds, its ``depth`` and the smallest ``topic`` at that depth.

    Uses breadth-first search. ``get_out_edges`` takes the frontier (column ``word``) and its depth and returns
    the outgoing edges. Each reachable word is passed to it once; unreachable words are never passed.
    """
    with scratch_tables(seeds.sparkSession) as checkpoint:
        frontier = store(
            seeds.selectExpr("topic AS word", "0 AS depth", "topic"),
            checkpoint,
            words="count(*)",
        )
        visited, depth = frontier.rows, 0
        while frontier.totals["words"]:
            edges = get_out_edges(frontier.rows.select("word"), depth)
            depth += 1
            neighbors = (
                edges.join(
                    frontier.for_join().selectExpr("word AS src", "topic"), "src"
                )
                .groupBy(F.col("dst").alias("word"), F.lit(depth).alias("depth"))
                .agg(F.min("topic").alias("topic"))
            )
            frontier = store(
                neighbors.join(visited.select("word"), "word", "left_anti"),
                checkpoint,
                words="count(*)",
            )
            visited = visited.union(frontier.rows)
            if depth % _DEPTHS_PER_TABLE == 0:
                visited = checkpoint(visited)
        return materialize(visited)


def _iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, truncating the lineage periodically to keep query plans small."""
    for iteration in range(iterations):
        state = step(
            materialize(state)
            if iteration and iteration % _STEPS_PER_CHECKPOINT == 0
            else state
        )
    return state


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges as ``high`` and ``low``, dropping self-loops."""
    return (
        edges.where("src != dst")
        .selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct()
    )


def _find_parents(edges: DataFrame) -> MaterializedFrame:
    """Find the ``parent`` of each ``word``, which may be itself. In a star, every non-root node has degree 1."""
    endpoints = edges.selectExpr("explode(array(high, low)) AS word", "low")
    parents = endpoints.groupBy("word").agg(
        F.min("low").alias("parent"), F.count("*").alias("degree")
    )
    return store(parents, unsettled="count_if(parent != word AND degree > 1)")
