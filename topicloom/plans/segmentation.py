"""Word segmentation jobs for articles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.ambiguity import find_ambiguous_spans
from topicloom.operators.dictionary import dictionary_words, load_ambiguity_rules
from topicloom.operators.modes import (
    BASIC,
    LEARNING,
    PRECISE,
    segment,
    segment_with_tags,
)
from topicloom.runtime import resolve_output_dir, small_batches
from topicloom.sources.batch_tables import KeyedTable, checksum
from topicloom.sources.inputs import Inputs, Source


def segment_articles(
    spark: SparkSession, source: Source, *, mode: str = LEARNING, text: str = "content"
) -> DataFrame:
    """Segment each article's content or title in the given mode, applying the source's ambiguity rules if any."""
    inputs = Inputs(spark, source)
    return segment(
        inputs.article_texts("id", text=text),
        inputs.dictionary_for(mode),
        mode,
        inputs.ambiguity_rules(),
    )


def segment_basic(spark: SparkSession, source: Source) -> DataFrame:
    """Cut every article by longest dictionary match."""
    return segment_articles(spark, source, mode=BASIC)


def segment_precise(spark: SparkSession, source: Source) -> DataFrame:
    """Segment each article into its most probable word sequence based on dictionary frequencies."""
    return segment_articles(spark, source, mode=PRECISE)


def segment_with_new_words(spark: SparkSession, source: Source) -> DataFrame:
    """Discover new words in the corpus and use them to segment each article. No state persists between runs."""
    return segment_articles(spark, source, mode=LEARNING)


def segment_tagged(
    spark: SparkSession, source: Source, *, mode: str = BASIC
) -> DataFrame:
    """Segment each article into (word, dictionary tag) pairs."""
    inputs = Inputs(spark, source)
    return segment_with_tags(
        inputs.article_texts("id"), inputs.dictionary(), mode, inputs.ambiguity_rules()
    )


def segment_with_ambiguity_rules(
    spark: SparkSession, source: Source, *, mode: str = BASIC
) -> DataFrame:
    """Segment each article, with editor-defined rules overriding the default segmentation of matching phrases.

    Rules are loaded from the source's rule file, falling back to the ``ambiguity_rule_lines`` table.
    """
    inputs = Inputs(spark, source)
    rules = load_ambiguity_rules(inputs.ambiguity_rule_lines())
    return segment(inputs.article_texts("id"), inputs.dictionary_for(mode), mode, rules)


def segment_titles_by_mode(
    spark: SparkSession,
    source: Source,
    *,
    modes: Sequence[str] = (BASIC, PRECISE, "base"),
) -> DataFrame:
    """Segment all titles once per mode. Mode names are case-sensitive; an unknown mode yields empty lists."""
    mode_dfs = (
        segment_articles(spark, source, mode=mode, text="title").withColumn(
            "mode", F.lit(mode)
        )
        for mode in modes
    )
    return reduce(DataFrame.union, mode_dfs).select("id", "mode", "words")


def segment_ambiguities(spark: SparkSession, source: Source) -> DataFrame:
    """Find spans with conflicting dictionary segmentations, as candidates for ambiguity rules."""
    inputs = Inputs(spark, source)
    return find_ambiguous_spans(inputs.article_texts(), inputs.dictionary_words())


def resegment_after_additions(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply dictionary additions to the stored basic segmentation and return the changed articles.

    The first run writes a baseline to ``segmented`` using the original dictionary. Only articles whose
    segmentation changes are upserted. Each new version of the additions is applied; rerunning with
    unchanged additions is idempotent, even if the previous run was interrupted.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    corpus_table = segmented_corpus_table(spark, output_dir)
    if not corpus_table.has(0):
        baseline_df = inputs.basic_segmenter().words(inputs.article_texts("id"))
        with small_batches(spark):
            corpus_table.upsert(0, baseline_df.withColumn("old_count", F.lit(0)))
    added_words_df = dictionary_words(inputs.addition_lines())
    batch_id = corpus_table.batch_for(
        checksum(inputs.dictionary_words().union(added_words_df))
    )
    if not corpus_table.has(batch_id):
        segmenter = inputs.basic_segmenter(added_words_df)
        stored_df = corpus_table.read().selectExpr(
            "id", "size(words) AS old_count", "concat_ws(' ', words) AS old_cut"
        )
        resegmented_df = segmenter.words(stored_df.withColumn("text", F.col("old_cut")))
        with small_batches(spark):
            corpus_table.upsert(
                batch_id,
                resegmented_df.where(
                    "size(words) != old_count OR concat_ws(' ', words) != old_cut"
                ),
            )
    return corpus_table.changes(batch_id).selectExpr(
        "id", "old_count", "size(words) AS new_count", "words"
    )


def segmented_corpus_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that stores each article's segmentation and its word count before the last change."""
    return KeyedTable(
        spark,
        f"{output_dir}/segmented",
        "id bigint, words array<string>, old_count int",
        ["id"],
    )
