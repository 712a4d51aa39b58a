"""Aggregations over topic mentions.

Every report first aggregates mentions into counts, which Spark partially computes before the shuffle.
Joins and windows then process one row per topic and day, regardless of how often a topic is mentioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import Day, to_day_column, within_days
from topicloom.functions.text import topic_detail, topic_head
from topicloom.operators.ranking import top_per_group
from topicloom.runtime import materialize, store

_SKETCH_GROUPS = 256


def parse_mentions(raw_mentions: DataFrame) -> DataFrame:
    """Add ``day``, ``topic`` and a validation ``status`` to raw topic rows."""
    status_sql = "CASE WHEN create_time IS NULL THEN 'no_time' WHEN name IS NULL THEN 'no_name' ELSE 'stored' END"
    return raw_mentions.select(
        "*",
        to_day_column(),
        topic_head("name").alias("topic"),
        F.expr(status_sql).alias("status"),
    )


def get_valid_mentions(raw_mentions: DataFrame) -> DataFrame:
    """Parse and return the topic rows that have both a timestamp and a name."""
    return parse_mentions(
        raw_mentions.where("create_time IS NOT NULL AND name IS NOT NULL")
    )


def get_invalid_mentions(raw_mentions: DataFrame) -> DataFrame:
    """Parse and return the topic rows with a null timestamp or name."""
    return parse_mentions(raw_mentions.where("create_time IS NULL OR name IS NULL"))


def count_topics_for_day(mentions: DataFrame, day: Day = None) -> DataFrame:
    """Count ``mentions`` per ``topic`` on the given ``day``."""
    return (
        mentions.where(within_days(day))
        .groupBy("topic")
        .agg(F.count("*").alias("mentions"))
    )


def count_topics_per_day(mentions: DataFrame) -> DataFrame:
    """Count ``mentions`` per ``day`` and ``topic``."""
    return mentions.groupBy("day", "topic").agg(F.count("*").alias("mentions"))


def known_topics(topics: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the rows whose ``topic`` has a vector."""
    return topics.join(
        vectors.selectExpr("word AS topic"), "topic", "left_semi"
    ).select(topics.columns)


def unknown_topics(topics: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the rows whose ``topic`` has no vector."""
    return topics.join(
        vectors.selectExpr("word AS topic"), "topic", "left_anti"
    ).select(topics.columns)


def flag_known(topics: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add an ``in_model`` flag indicating whether ``topic`` has a vector."""
    flagged = topics.join(
        vectors.selectExpr("word AS topic", "true AS in_model"), "topic", "left"
    )
    return flagged.select(*topics.columns, F.expr("in_model IS NOT NULL AS in_model"))


def rolling_counts(mentions: DataFrame, lookback_days: int) -> DataFrame:
    """Return daily topic counts with ``window_mentions``, summed over each day and the preceding ``lookback_days``."""
    window_sql = (
        f"PARTITION BY topic ORDER BY unix_date(day) RANGE {lookback_days} PRECEDING"
    )
    return count_topics_per_day(mentions).selectExpr(
        "*", f"sum(mentions) OVER ({window_sql}) AS window_mentions"
    )


def top_topics_per_day(mentions: DataFrame, top_k: int) -> DataFrame:
    """Return each day's ``top_k`` most mentioned topics, with their ``share`` of daily mentions and ``top_detail``."""
    detail_counts = mentions.groupBy(
        "day", "topic", topic_detail("name").alias("detail")
    ).count()
    topic_counts = materialize(
        detail_counts.groupBy("day", "topic").agg(
            F.expr("sum(count) AS mentions"),
            F.expr(
                "min_by(detail, struct(-count, detail)) FILTER (WHERE detail != '') AS top_detail"
            ),
        )
    )
    daily_totals = topic_counts.groupBy("day").agg(F.sum("mentions").alias("total"))
    top_topics = top_per_group(
        topic_counts, ["day"], [F.desc("mentions"), F.col("topic")], top_k
    )
    return top_topics.join(daily_totals, "day").selectExpr(
        "day", "rank", "topic", "mentions", "mentions / total AS share", "top_detail"
    )


def missing_topics(
    mentions: DataFrame, vectors: DataFrame, day: Day = None
) -> DataFrame:
    """Return the topics on ``day`` that have no vector, with that day's ``mentions`` and all-time ``first_day``."""
    history = mentions.groupBy("topic").agg(
        F.count_if(within_days(day)).alias("mentions"), F.min("day").alias("first_day")
    )
    return unknown_topics(history.where("mentions > 0"), vectors)


def model_coverage(mentions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Count topics and mentions per ``day``, with the number and share covered by the model vocabulary."""
    return (
        flag_known(count_topics_per_day(mentions), vectors)
        .groupBy("day")
        .agg(
            F.expr("count(*) AS topics"),
            F.expr("count_if(in_model) AS known_topics"),
            F.expr("sum(mentions) AS mentions"),
            F.expr("sum(if(in_model, mentions, 0)) AS known_mentions"),
        )
        .selectExpr(
            "*",
            "known_topics / topics AS topic_share",
            "known_mentions / mentions AS mention_share",
        )
    )


def compute_topic_lift(mentions: DataFrame, day: Day, lookback_days: int) -> DataFrame:
    """Compute ``lift`` for each topic on ``day``: its mention share divided by its share in the lookback window."""
    is_target_day = within_days(day)
    counts = store(
        mentions.where(within_days(day, lookback_days))
        .groupBy("topic")
        .agg(
            F.count_if(is_target_day).alias("mentions"),
            F.count_if(~is_target_day).alias("past_mentions"),
        ),
        mentions="sum(mentions)",
        past_mentions="sum(past_mentions)",
    )
    share, past_share = (
        F.try_divide(name, F.lit(counts.totals[name]))
        for name in ("mentions", "past_mentions")
    )
    return counts.rows.where("mentions > 0").withColumn(
        "lift", F.try_divide(share, past_share)
    )


def find_heavy_hitters(mentions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Use a sketch to find every topic with at least ``min_share`` of all mentions, and none below half that share.

    Each task keeps a fixed-size frequent-items sketch, whose count error is less than ``min_share / 4``
    times the total mentions. Sketches are merged in two stages, so no single task receives all of them.
    """
    max_items_tracked = math.ceil(16 / min_share)
    sketches = (
        mentions.selectExpr("topic", f"spark_partition_id() % {_SKETCH_GROUPS} AS part")
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(topic, {max_items_tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by an always-true key: a global aggregate would also merge on empty partitions, which Spark cannot do.
    return (
        sketches.groupBy(F.col("part") >= 0)
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total",
        )
        .where(f"count >= {0.75 * min_share}D * total")
        .selectExpr("item AS topic", "count AS mentions")
    )
