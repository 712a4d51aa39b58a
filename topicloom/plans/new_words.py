"""Jobs that discover new (out-of-dictionary) words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.dictionary import load_user_words
from topicloom.operators.new_words import (
    top_new_words,
    discover_words,
    new_words_per_text,
    exclude_listed_words,
)
from topicloom.sources.inputs import Inputs, Source


def new_words_corpus(
    spark: SparkSession, source: Source, *, top: int = 100
) -> DataFrame:
    """Return the top new words across all articles, or a single row with an empty word if none are found."""
    inputs = Inputs(spark, source)
    return top_new_words(
        discover_words(inputs.article_texts(), inputs.dictionary_words()), top
    )


def new_words_unlisted(
    spark: SparkSession, source: Source, *, top: int = 100
) -> DataFrame:
    """Find the top new words across all articles, then exclude those already in the user word list."""
    user_words = load_user_words(Inputs(spark, source).user_word_lines())
    return exclude_listed_words(
        new_words_corpus(spark, source, top=top), user_words
    ).select("word", "score")


def new_words_per_article(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Find new words, such as names, in each article using only that article's text."""
    inputs = Inputs(spark, source)
    return new_words_per_text(
        inputs.article_texts("id"), "id", inputs.dictionary_words(), top
    )


def new_words_per_article_unlisted(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Find each article's top new words, then exclude those already in the user word list."""
    user_words = load_user_words(Inputs(spark, source).user_word_lines())
    return exclude_listed_words(
        new_words_per_article(spark, source, top=top), user_words
    )
