"""Streaming jobs that read a source table's files.

Each job processes the available files, ``files_per_batch`` per micro-batch, and returns its stored
result. A rerun with the same ``output`` resumes from the checkpoint. If ``every`` is set to a trigger
interval such as ``"1 minute"``, the job keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import DEFAULT_DAY, Day, start_of_day, resolve_day
from topicloom.operators.expansion import LayerSizes
from topicloom.operators.keywords import KeywordExtractor, document_frequencies
from topicloom.operators.vocabulary import MIN_COUNT
from topicloom.runtime import resolve_output_dir
from topicloom.sources.batch_tables import BatchTable
from topicloom.sources.inputs import Inputs, Source
from topicloom.streaming import articles, bursts, graph, topic_counts
from topicloom.streaming.runner import run_streams

_FILES_PER_BATCH = 10_000


def stream_topic_counts(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update daily topic counts, handling late and duplicate mentions.

    Writes to ``counts``. Rows missing a timestamp or name go to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    stream_df = inputs.stream("news_topics", files_per_batch)
    counts_table = topic_counts.counts_table(spark, output_dir)
    run_streams(
        spark,
        output_dir,
        every,
        counts=topic_counts.count_topics(stream_df, inputs.vectors(), counts_table),
        quarantine=topic_counts.quarantine_mentions(
            stream_df, f"{output_dir}/quarantine"
        ),
    )
    return counts_table.read()


def stream_topic_bursts(
    spark: SparkSession,
    source: Source,
    *,
    gap_minutes: int = 30,
    min_mentions: int = 5,
    files_per_batch: int = _FILES_PER_BATCH,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Detect bursts: topic sessions with at least ``min_mentions`` and no gap over ``gap_minutes``. Writes ``spells``."""
    output_dir = resolve_output_dir(spark, output)
    stream_df = Inputs(spark, source).stream("news_topics", files_per_batch)
    sessions_table = bursts.sessions_table(spark, output_dir)
    run_streams(
        spark,
        output_dir,
        every,
        spells=bursts.sessionize_mentions(stream_df, sessions_table, gap_minutes),
    )
    return sessions_table.read().where(F.col("mentions") >= min_mentions)


def stream_topic_graph(
    spark: SparkSession,
    source: Source,
    *,
    layers: LayerSizes = LayerSizes(),
    files_per_batch: int = _FILES_PER_BATCH,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert a cumulative word graph into ``edges`` as mentions arrive, tracking each edge's first and last day."""
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    stream_df = inputs.stream("news_topics", files_per_batch)
    edges_table = graph.edges_table(spark, output_dir)
    run_streams(
        spark,
        output_dir,
        every,
        edges=graph.upsert_graph_edges(stream_df, inputs.search(), layers, edges_table),
    )
    return edges_table.read()


def stream_corpus_vocabulary(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = MIN_COUNT,
    files_per_batch: int = _FILES_PER_BATCH,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Segment incoming articles into ``corpus``, update ``vocabulary``, and return the words that meet ``min_count``."""
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    stream_df = inputs.stream("news_articles", files_per_batch)
    segmenter = inputs.basic_segmenter()
    corpus_table = articles.corpus_table(spark, output_dir)
    vocabulary_table = articles.vocabulary_table(spark, output_dir)
    run_streams(
        spark,
        output_dir,
        every,
        corpus=articles.append_to_corpus(
            stream_df, segmenter, corpus_table, vocabulary_table
        ),
    )
    return vocabulary_table.read().where(F.col("occurrences") >= min_count)


def stream_article_keywords(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    top: int = 10,
    files_per_batch: int = _FILES_PER_BATCH,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract ``keywords`` from articles on arrival, using document frequencies from the articles before ``day``.

    The first run writes these to ``frequencies`` and later runs reuse them, so that scores stay comparable.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    segmenter = inputs.basic_segmenter()
    archive_df = inputs.article_texts(
        where=F.col("create_time") < start_of_day(resolve_day(day))
    )
    frequencies_table = BatchTable(
        spark, f"{output_dir}/frequencies", "word string, documents bigint"
    )
    frequencies_table.append(0, document_frequencies(archive_df, segmenter))

    stream_df = inputs.stream("news_articles", files_per_batch)
    keywords_table = articles.keywords_table(spark, output_dir)
    writer = articles.append_keywords(
        stream_df,
        segmenter,
        KeywordExtractor(frequencies_table.read()),
        top,
        keywords_table,
    )
    run_streams(spark, output_dir, every, keywords=writer)
    return keywords_table.read()
