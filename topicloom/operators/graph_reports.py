"""Reports on a two-layer graph. ``seeds`` contains the graph's topics and their ``mentions``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.runtime import materialize_lookup_table, materialize, get_parallelism

_PAIRS_PER_GROUP = 1_000_000


def compute_in_degrees(first_layer: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each first-layer ``word`` with its ``in_degree``, its source seeds' total ``mentions`` and ``is_seed``."""
    degrees = (
        first_layer.join(seeds.withColumnRenamed("topic", "src"), "src")
        .groupBy(F.col("dst").alias("word"))
        .agg(F.count("*").alias("in_degree"), F.sum("mentions").alias("mentions"))
    )
    return degrees.join(
        seeds.selectExpr("topic AS word", "true AS is_seed"), "word", "left"
    ).fillna(False, "is_seed")


def build_node_table(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``word`` in the graph with its ``level``, ``mentions``, ``out_degree`` and ``in_degree``."""
    distinct_edges = edges.groupBy("src", "dst").agg(F.min("layer").alias("layer"))
    endpoints = distinct_edges.selectExpr(
        "stack(2, src, layer - 1, 0L, 1, 0, dst, layer, 0L, 0, 1) AS (word, level, mentions, out_degree, in_degree)"
    )
    sums = (F.sum(name).alias(name) for name in ("mentions", "out_degree", "in_degree"))
    return (
        seeds.selectExpr(
            "topic AS word",
            "0 AS level",
            "mentions",
            "0 AS out_degree",
            "0 AS in_degree",
        )
        .union(endpoints)
        .groupBy("word")
        .agg(F.min("level").alias("level"), *sums)
    )


def find_related_words(edges: DataFrame) -> DataFrame:
    """Return minimum ``hops``, number of ``paths`` and maximum ``strength`` per ``topic`` and reachable ``word``.

    A path's strength is the product of its edge similarities.
    """
    one_hop = edges.where("layer = 1").selectExpr(
        "src AS topic", "dst AS word", "similarity AS strength"
    )
    second_layer = materialize_lookup_table(
        edges.where("layer = 2").selectExpr("src AS word", "dst", "similarity")
    )
    two_hop = one_hop.join(second_layer, "word").selectExpr(
        "topic", "dst", "strength * similarity", "2"
    )
    return (
        one_hop.withColumn("hops", F.lit(1))
        .union(two_hop)
        .where("word != topic")
        .groupBy("topic", "word")
        .agg(
            F.expr("min(hops) AS hops"),
            F.expr("int(count(*)) AS paths"),
            F.expr("max(strength) AS strength"),
        )
    )


def find_overlapping_topics(
    first_layer: DataFrame, pairs_per_group: int = _PAIRS_PER_GROUP
) -> DataFrame:
    """Find pairs ``topic_a`` < ``topic_b`` that share neighbors, with ``shared_words``, ``jaccard`` and ``linked``.

    The self-join uses the shared word as its key, so non-overlapping pairs are never generated. Each pair
    is emitted only for its smallest shared word, which avoids a deduplication shuffle. Skewed words
    are salted in proportion to their number of pairs.
    """
    adjacency = first_layer.groupBy(F.col("src").alias("topic")).agg(
        F.collect_list("dst").alias("words")
    )
    topic_words = materialize(adjacency.withColumn("word", F.explode("words")))
    salt_counts = topic_words.groupBy("word").agg(
        F.expr(f"ceil(count(*) * count(*) / {pairs_per_group}) AS splits")
    )
    topic_words = topic_words.join(materialize_lookup_table(salt_counts), "word")
    left = topic_words.selectExpr(
        "word",
        "pmod(xxhash64(topic), splits) AS salt",
        "topic AS topic_a",
        "words AS words_a",
    )
    right = topic_words.selectExpr(
        "word",
        "explode(sequence(0, splits - 1)) AS salt",
        "topic AS topic_b",
        "words AS words_b",
    )
    return (
        left.repartition(get_parallelism(first_layer.sparkSession), "word", "salt")
        .join(right.hint("merge"), ["word", "salt"])
        .withColumn("shared", F.array_intersect("words_a", "words_b"))
        .where("topic_a < topic_b AND word = array_min(shared)")
        .selectExpr(
            "topic_a",
            "topic_b",
            "size(shared) AS shared_words",
            "size(shared) / (size(words_a) + size(words_b) - size(shared)) AS jaccard",
            "array_contains(words_a, topic_b) OR array_contains(words_b, topic_a) AS linked",
        )
    )


def diff_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return edges present in only one of the two graphs, with ``change`` set to 'added' or 'removed'."""
    edge_keys = ["layer", "src", "dst"]
    return (
        old.selectExpr(*edge_keys, "-1 AS sign")
        .union(new.selectExpr(*edge_keys, "1"))
        .groupBy(*edge_keys)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
        .selectExpr(*edge_keys, "if(sign > 0, 'added', 'removed') AS change")
    )
