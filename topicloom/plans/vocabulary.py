"""Vocabulary reports for the training corpus (using basic segmentation) and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import LOOK_BACK_DAYS, to_day_column
from topicloom.operators import vocabulary
from topicloom.operators.vocabulary import MIN_COUNT
from topicloom.sources.inputs import Inputs, Source


def vocabulary_counts(
    spark: SparkSession, source: Source, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count the words in the training corpus and keep those frequent enough to get a vector."""
    inputs = Inputs(spark, source)
    counts = vocabulary.count_vocabulary(
        inputs.training_texts(), inputs.basic_segmenter()
    )
    return vocabulary.filter_frequent_words(counts, min_count)


def vocabulary_index(spark: SparkSession, source: Source) -> DataFrame:
    """Assign contiguous indices to the model's words in sorted order, so they are stable across runs."""
    return vocabulary.assign_word_indices(Inputs(spark, source).vectors()).rows


def model_vocabulary_gaps(
    spark: SparkSession, source: Source, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Report which words a new training run would add to the stored model, keep, or drop."""
    inputs = Inputs(spark, source)
    counts = vocabulary.count_vocabulary(
        inputs.training_texts(), inputs.basic_segmenter()
    )
    return vocabulary.diff_vocabulary(counts, inputs.vectors(), min_count)


def vocabulary_size_approx(
    spark: SparkSession, source: Source, *, look_back: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Estimate the number of distinct words per day and per training window, to size a model before training."""
    inputs = Inputs(spark, source)
    texts = inputs.training_texts(to_day_column(), where=F.isnotnull("create_time"))
    return vocabulary.estimate_vocabulary_sizes(
        inputs.basic_segmenter().word_counts(texts), look_back
    )
