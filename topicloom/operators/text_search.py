"""Multi-pattern substring search across texts, ignoring word boundaries."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import (
    to_contiguous_array,
    encode_pair_keys,
    lookup_indices,
)
from topicloom.functions.matching import find_first_matches
from topicloom.functions.text import WHITE_SPACE, strip_white_space
from topicloom.operators.keywords import MIN_TERM_LENGTH
from topicloom.operators.lexicon import Columns, MatchBatch, Lexicon
from topicloom.operators.ranking import top_per_group
from topicloom.operators.segmenter import Segmenter
from topicloom.runtime import materialize, store

_MENTION_SCHEMA = "word string, id long, create_time timestamp_ntz, in_title boolean"


def match_topics(topics: DataFrame, articles: DataFrame) -> DataFrame:
    """Return match counts (``articles``, ``in_titles``) and the ``latest_id`` for each distinct non-empty ``topic``.

    An article matches if its title or content contains the topic after whitespace is stripped.
    """
    patterns = store(topics.selectExpr("topic AS word").where("word != ''"))
    # Title and content are scanned as one tab-delimited text, so matches containing a tab must be excluded.
    texts = articles.select(
        "id",
        "create_time",
        F.coalesce(strip_white_space("title"), F.lit("")).alias("title"),
        F.replace("content", F.lit("\t")).alias("content"),
    ).selectExpr(
        "id",
        "create_time",
        "length(title) AS title_length",
        "concat_ws('\t', title, content) AS text",
    )

    match_stats = (
        Lexicon(patterns)
        .scan(
            texts,
            _extract_mentions,
            _MENTION_SCHEMA,
            skipped=WHITE_SPACE.replace("\t", ""),
        )
        .where(~F.col("word").contains("\t"))
        .groupBy("word")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("count_if(in_title) AS in_titles"),
            F.expr("max(struct(create_time, id)).id AS latest_id"),
        )
    )
    topic_stats = patterns.rows.join(match_stats, "word", "left").fillna(
        0, ["articles", "in_titles"]
    )
    return topic_stats.withColumnRenamed("word", "topic")


def count_edge_support(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """For each distinct edge, count the texts that mention its source, its target and both.

    Each word's short adjacency list is passed into the scan, so co-occurrence is checked map-side
    without shuffling word pairs or mentions. Self-loops provide the per-word mention counts.
    """
    distinct_edges = materialize(edges.select("src", "dst").distinct())
    with_self_loops = distinct_edges.selectExpr(
        "stack(3, src, dst, src, src, dst, dst) AS (word, target)"
    )
    adjacency = store(
        with_self_loops.groupBy("word").agg(F.collect_set("target").alias("targets"))
    )
    cooccurrences = Lexicon(adjacency).scan(
        texts.select("text"), _find_cooccurring_edges, "src string, dst string"
    )
    edge_counts = store(
        cooccurrences.groupBy("src", "dst").agg(F.count("*").alias("both_articles"))
    ).for_join()
    word_counts = edge_counts.where("src = dst").drop("dst")
    count_cols = ["src_articles", "dst_articles", "both_articles"]
    return (
        distinct_edges.join(edge_counts, ["src", "dst"], "left")
        .join(word_counts.toDF("src", "src_articles"), "src", "left")
        .join(word_counts.toDF("dst", "dst_articles"), "dst", "left")
        .fillna(0, count_cols)
        .select("src", "dst", *count_cols)
        .withColumn(
            "jaccard",
            F.expr(
                "try_divide(both_articles, src_articles + dst_articles - both_articles)"
            ),
        )
    )


def top_context_words(
    topics: DataFrame,
    texts: DataFrame,
    dictionary: DataFrame,
    radius: int,
    top_k: int,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top_k`` most frequent terms within ``radius`` tokens of each ``topic``, with ``rank`` and ``pairs``.

    Topics are added to the dictionary for base segmentation, so they stay single tokens unless ``rules`` split them.
    """
    words = dictionary.selectExpr("word", "false AS is_topic").union(
        topics.selectExpr("topic", "true")
    )
    segmenter = Segmenter(
        words.groupBy("word").agg(F.max("is_topic").alias("is_topic")), rules=rules
    )
    context_sql = f"slice(words, greatest(place + 1 - {radius}, 1), least(place, {radius}) + 1 + {radius})"
    pair_counts = (
        segmenter.terms(texts.select("text"), "is_topic")
        .selectExpr("terms.word AS words", "terms.is_topic AS flags")
        .selectExpr("words", "posexplode(flags) AS (place, is_topic)")
        .where("is_topic")
        .selectExpr("words[place] AS topic", f"explode({context_sql}) AS word")
        .where(f"length(word) >= {MIN_TERM_LENGTH} AND word != topic")
        .groupBy("topic", "word")
        .agg(F.count("*").alias("pairs"))
    )
    top_words = top_per_group(
        pair_counts, ["topic"], [F.desc("pairs"), F.col("word")], top_k
    )
    return top_words.select("topic", "word", "rank", "pairs")


def _extract_mentions(found: MatchBatch) -> Columns:
    """Return one row per article and matched word, flagging whether the first match is in the title."""
    row_indices, first_matches = find_first_matches(found.text, found.matches)
    articles = found.rows.select(["id", "create_time", "title_length"]).take(
        row_indices
    )
    in_title = (
        first_matches.start - found.text.bounds[row_indices]
        < articles["title_length"].to_numpy()
    )
    return [
        to_contiguous_array(found.words["word"]).take(first_matches.entry),
        articles["id"],
        articles["create_time"],
        in_title,
    ]


def _find_cooccurring_edges(found: MatchBatch) -> Columns:
    """Return one row per text and edge whose source and target both occur in that text."""
    row_indices, first_matches = find_first_matches(found.text, found.matches)
    sources, target_lists = (
        to_contiguous_array(found.words[name]).take(first_matches.entry)
        for name in ("word", "targets")
    )
    source_indices = pc.list_parent_indices(target_lists).to_numpy()
    targets = target_lists.flatten()
    vocabulary = sources.unique()
    # Word IDs are 1-based here, reserving 0 for targets that do not occur in this batch.
    mention_keys = pa.array(
        encode_pair_keys(row_indices, lookup_indices(sources, vocabulary) + 1)
    )
    has_both = (
        lookup_indices(
            encode_pair_keys(
                row_indices[source_indices], lookup_indices(targets, vocabulary) + 1
            ),
            mention_keys,
        )
        >= 0
    )
    return [sources.take(source_indices[has_both]), targets.filter(has_both)]
