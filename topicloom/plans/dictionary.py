"""Jobs that load, merge, evaluate and refine the segmentation dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import to_day_column
from topicloom.operators.dictionary import (
    diff_dictionary,
    faulty_lines,
    load_dictionary,
    load_user_words,
    with_new_words,
)
from topicloom.operators.dictionary_learning import grow_dictionary, refit_frequencies
from topicloom.operators.vocabulary import dictionary_coverage
from topicloom.runtime import resolve_output_dir
from topicloom.sources.batch_tables import checksum
from topicloom.sources.inputs import Inputs, Source, merged_dictionary
from topicloom.sources.sinks import write_table


def user_words_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the user word list (new words already known to editors). Returns no rows if the list is missing."""
    return load_user_words(Inputs(spark, source).user_word_lines())


def dictionary_load(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse the raw dictionary into one row per word. Writes ``dictionary`` and ``faulty_lines``."""
    output_dir = resolve_output_dir(spark, output)
    lines = Inputs(spark, source).dictionary_lines()
    write_table(faulty_lines(lines), f"{output_dir}/faulty_lines")
    return write_table(load_dictionary(lines), f"{output_dir}/dictionary")


def dictionary_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert the additions into the stored dictionary and return each word with its latest ``change``.

    The first run writes the base dictionary to ``merged_dictionary``, which other jobs can use as
    their dictionary location. Rerunning with the same additions is idempotent, even if the previous
    run did not complete. Malformed lines from both inputs are written to ``faulty_lines``.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    base = inputs.dictionary_lines()
    additions = inputs.addition_lines()
    write_table(faulty_lines(base.union(additions)), f"{output_dir}/faulty_lines")
    table = merged_dictionary(spark, f"{output_dir}/merged_dictionary")
    table.upsert(0, load_dictionary(base).withColumn("change", F.lit("unchanged")))
    table.upsert(
        table.batch_for(checksum(additions)),
        diff_dictionary(table.read(), load_dictionary(additions)),
    )
    return table.read()


def dictionary_coverage_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily dictionary coverage of the articles to show when the dictionary needs new words."""
    inputs = Inputs(spark, source)
    texts = inputs.article_texts(to_day_column(), where=F.isnotnull("create_time"))
    return dictionary_coverage(texts, inputs.basic_segmenter())


def dictionary_frequency_refit(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Re-estimate dictionary frequencies by iteratively segmenting all articles and recounting their words.

    Writes ``dictionary``, which other jobs can use as their dictionary location.
    """
    inputs = Inputs(spark, source)
    refitted = refit_frequencies(
        inputs.article_texts(), inputs.dictionary(), iterations
    )
    return write_table(
        refitted, f"{resolve_output_dir(spark, output)}/dictionary"
    ).select("word", "old_freq", "freq")


def dictionary_self_growth(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Iteratively expand the dictionary from all corpora, merging shorter tokens into longer names.

    The user word list is added first. Writes the expanded ``dictionary`` and returns the discovered
    words, each with the iteration that found it, its component tokens in that iteration and its scores.
    """
    inputs = Inputs(spark, source)
    user_words = load_user_words(inputs.user_word_lines()).where("word != ''")
    initial_dictionary = with_new_words(
        inputs.dictionary(),
        user_words.join(inputs.dictionary_words(), "word", "left_anti"),
    )
    expanded_dictionary, discovered_words = grow_dictionary(
        inputs.all_texts(), initial_dictionary, iterations
    )
    write_table(expanded_dictionary, f"{resolve_output_dir(spark, output)}/dictionary")
    return discovered_words
