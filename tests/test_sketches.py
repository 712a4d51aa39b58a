from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import brute_force, made_up
from topicloom.operators.topics import find_heavy_hitters
from topicloom.plans import topics, vocabulary


def assert_heavy_hitters(estimates, counts):
    total = counts.total()
    assert {
        topic for topic, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for topic, estimate in estimates.items():
        assert counts[topic] >= 0.001 * total
        assert abs(estimate - counts[topic]) <= 0.001 * total


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_frequent_topics(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = made_up.read_rows(tables_dir, "news_topics")
    counts = Counter(
        name.split("#")[0]
        for _, create_time, name in rows
        if create_time and name is not None
    )
    assert_heavy_hitters(
        dict(topics.frequent_topics_approx(spark, tables_dir).collect()), counts
    )


def test_frequent_topics_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    mentions = spark.range(0, 200_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 500 = 1 THEN 'just frequent' WHEN id % 1100 = 2 THEN 'just rare'
                WHEN id % 3 = 0 THEN '' ELSE string(id) END AS topic"""
    )
    counts = Counter(mentions.toArrow()["topic"].to_pylist())
    assert_heavy_hitters(dict(find_heavy_hitters(mentions).collect()), counts)


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_vocabulary_sizes(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    segment_fn = brute_force.ReferenceSegmenter(
        brute_force.read_word_frequencies(tables_dir)
    ).forward
    words_by_day = defaultdict(list)
    for _, _, content, create_time in made_up.read_rows(tables_dir, "news_articles"):
        if create_time and brute_force.is_trainable(content or ""):
            words_by_day[create_time.date()] += segment_fn(content)
    rows = vocabulary.vocabulary_size_approx(spark, tables_dir).collect()
    assert sorted(row.day for row in rows) == sorted(words_by_day)
    for row in rows:
        window_words = {
            word
            for day, words in words_by_day.items()
            if 0 <= (row.day - day).days <= 10
            for word in words
        }
        assert row.words == len(words_by_day[row.day])
        assert row.day_vocabulary == pytest.approx(
            len(set(words_by_day[row.day])), rel=0.05, abs=2
        )
        assert row.window_vocabulary == pytest.approx(
            len(window_words), rel=0.05, abs=2
        )
