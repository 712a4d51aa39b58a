"""Jobs that extract TF-IDF keywords using basic-mode segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import DEFAULT_DAY, Day, to_day_column, within_days
from topicloom.operators.expansion import LayerSizes, expand_graph
from topicloom.operators.keywords import (
    MIN_TERM_LENGTH,
    KeywordExtractor,
    document_frequencies,
    keywords_per_day,
)
from topicloom.sources.inputs import Inputs, Source


def article_keywords(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Extract each article's top keywords, with their normalized scores and frequencies."""
    inputs = Inputs(spark, source)
    # Segmenting twice (for document frequencies and for scoring) is cheaper than materializing the tokens.
    texts = inputs.article_texts("id")
    segmenter = inputs.basic_segmenter()
    extractor = KeywordExtractor(document_frequencies(texts, segmenter))
    return extractor.keywords(segmenter.word_counts(texts, MIN_TERM_LENGTH), "id", top)


def daily_keywords(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """Extract the top TF-IDF keywords per day, treating each day's articles as one document."""
    inputs = Inputs(spark, source)
    texts = inputs.article_texts(to_day_column(), where=F.isnotnull("create_time"))
    return keywords_per_day(
        inputs.basic_segmenter().word_counts(texts, MIN_TERM_LENGTH), top
    )


def keyword_seeded_graph(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    top: int = 10,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """Build a day's word graph, seeded with its articles' top in-vocabulary keywords instead of the topic table."""
    inputs = Inputs(spark, source)
    segmenter = inputs.basic_segmenter()
    vectors = inputs.vectors()
    frequencies = document_frequencies(inputs.article_texts(), segmenter)
    day_word_counts = segmenter.word_counts(
        inputs.article_texts("id", where=within_days(day)), MIN_TERM_LENGTH
    )
    keywords = KeywordExtractor(frequencies).keywords(
        day_word_counts, "id", top, among=vectors
    )
    return expand_graph(
        keywords.selectExpr("word AS topic"), inputs.search(), layers
    ).drop("similarity")
