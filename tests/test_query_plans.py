"""Tests for physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from topicloom.operators.keywords import KeywordExtractor
from topicloom.operators.segmenter import Segmenter
from topicloom.operators.topics import count_topics_for_day
from topicloom.plans import ingest, keywords, topics
from topicloom.runtime import BROADCAST_BYTES_KEY
from topicloom.sources.inputs import Inputs


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_day_and_id_filters_are_pushed_down(spark, odd_tables, plan_of):
    daily_counts = count_topics_for_day(
        Inputs(spark, odd_tables).mentions(), "2018-07-15"
    )
    for df in (daily_counts, ingest.article_date_window(spark, odd_tables)):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(create_time.*LessThan\(create_time",
            plan_of(df),
        )
    assert "LessThanOrEqual(id,9)" in plan_of(
        ingest.article_id_range(spark, odd_tables, lowest=5, highest=9)
    )


def test_mention_counts_use_column_pruning_and_partial_aggregation(
    spark, odd_tables, plan_of
):
    plan = plan_of(topics.topic_daily_counts(spark, odd_tables))
    assert "ReadSchema: struct<create_time:timestamp_ntz,name:string>" in plan
    assert plan.rindex("partial_count") > plan.rindex("Exchange")


def test_segmentation_does_not_shuffle(spark, odd_tables, plan_of):
    inputs = Inputs(spark, odd_tables)
    texts = inputs.table("news_articles").selectExpr("content AS text")
    plan = plan_of(Segmenter(inputs.dictionary(), precise=True).words(texts))
    assert "Exchange" not in plan and "ReadSchema: struct<content:string>" in plan


def test_keywords_are_limited_before_the_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(keywords.article_keywords(spark, odd_tables))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_hot_keyword_triggers_skew_join_without_forced_optimization(
    spark, configure, plan_of
):
    configure(
        {
            BROADCAST_BYTES_KEY: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    term_counts = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "map(if(id % 50 = 0, string(id), 'hot'), 1) AS counts"
    )
    frequencies = (
        term_counts.selectExpr("map_keys(counts)[0] AS word")
        .groupBy("word")
        .count()
        .toDF("word", "documents")
    )
    top_keywords = KeywordExtractor(frequencies).keywords(
        term_counts, "id", 1, among=frequencies
    )
    assert len(top_keywords.collect()) == 20_000 and "skew=true" in plan_of(
        top_keywords
    )
