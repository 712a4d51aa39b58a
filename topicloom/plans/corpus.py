"""Jobs that filter, profile and assemble the training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import is_trainable
from topicloom.operators import corpus
from topicloom.runtime import resolve_output_dir
from topicloom.sources.inputs import Inputs, Source
from topicloom.sources.sinks import write_table


def text_strip_white_space(spark: SparkSession, source: Source) -> DataFrame:
    """Remove whitespace from all article titles and bodies, the first step of every analysis."""
    return corpus.strip_articles(Inputs(spark, source).table("news_articles"))


def corpus_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Select article bodies for training: those that start with a Han character and exceed five characters."""
    return (
        Inputs(spark, source)
        .table("news_articles")
        .where(is_trainable("content"))
        .select("id", "content")
    )


def corpus_filter_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily counts of articles and characters kept or dropped by the training filter, by reason."""
    return corpus.build_filter_report(Inputs(spark, source).table("news_articles"))


def corpus_file_listing(spark: SparkSession, source: Source) -> DataFrame:
    """List the crawled files in the root directory and its immediate subdirectories, with their sizes."""
    return corpus.list_files(Inputs(spark, source).crawl_files(every_file=True))


def corpus_union(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Union articles, crawled files and the line corpus into one training corpus. Writes ``corpus``."""
    inputs = Inputs(spark, source)
    lines = inputs.corpus_lines(in_order=True)
    texts = corpus.combine_corpora(
        inputs.table("news_articles"), inputs.crawl_files(), lines
    )
    return write_table(texts, f"{resolve_output_dir(spark, output)}/corpus")


def corpus_short_words(spark: SparkSession, source: Source) -> DataFrame:
    """Count short lines in the line corpus as standalone words and flag those already in the dictionary."""
    inputs = Inputs(spark, source)
    return corpus.count_short_words(inputs.corpus_lines(), inputs.dictionary_words())
