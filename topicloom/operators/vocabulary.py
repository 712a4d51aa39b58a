"""Vocabulary statistics for a segmented corpus. ``bags`` holds one bag of words (``counts``) per text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import count_pairs, sizes_to_offsets
from topicloom.functions.matching import is_han
from topicloom.operators.lexicon import Columns
from topicloom.operators.ranking import number_rows
from topicloom.operators.segmenter import SegmentedBatch, Segmenter
from topicloom.runtime import MaterializedFrame, store

# Minimum number of occurrences for a word to get a vector.
MIN_COUNT = 5
# Sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def explode_word_counts(bags: DataFrame) -> DataFrame:
    """Explode ``counts`` into one row per text and distinct ``word``, with its ``occurrences`` in that text."""
    return bags.select(
        *bags.drop("counts").columns, F.explode("counts").alias("word", "occurrences")
    )


def count_vocabulary(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Segment the texts and return each ``word`` with its ``occurrences`` and document frequency (``articles``).

    A sentinel row for the empty string has zero occurrences and the total number of texts in ``articles``.
    """
    batch_counts = segmenter.scan(
        texts.select("text"),
        _count_batch_words,
        "word string, occurrences long, articles long",
    )
    return batch_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("articles").alias("articles")
    )


def filter_frequent_words(
    vocabulary: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Keep words with at least ``min_count`` occurrences and add their ``share`` of all tokens."""
    counts = store(vocabulary.where("word != ''"), words="sum(occurrences)")
    share = F.col("occurrences") / F.lit(counts.totals["words"])
    return counts.rows.where(F.col("occurrences") >= min_count).withColumn(
        "share", share
    )


def assign_word_indices(words: DataFrame) -> MaterializedFrame:
    """Assign each distinct ``word`` a zero-based ``idx`` in code point order."""
    return number_rows(words.select("word"), ["word"], "idx")


def diff_vocabulary(
    vocabulary: DataFrame, vectors: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Report how retraining would change a model's vocabulary, with ``status`` 'kept', 'added' or 'dropped'."""
    corpus_words = vocabulary.where("word != ''").selectExpr(
        "word", "occurrences", "false AS in_model"
    )
    return (
        corpus_words.union(vectors.selectExpr("word", "0", "true"))
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.max("in_model").alias("in_model"),
        )
        .where(f"in_model OR occurrences >= {min_count}")
        .selectExpr(
            "word",
            "occurrences",
            f"CASE WHEN occurrences < {min_count} THEN 'dropped' WHEN in_model THEN 'kept' ELSE 'added' END AS status",
        )
    )


def estimate_vocabulary_sizes(bags: DataFrame, look_back: int) -> DataFrame:
    """Return the token count (``words``) and approximate daily and rolling vocabulary sizes per ``day``.

    The rolling window covers the day and the preceding ``look_back`` days. Tasks shuffle one
    HyperLogLog sketch per day instead of the words, and the sketches are merged for each window.
    """
    daily = (
        explode_word_counts(bags)
        .groupBy("day")
        .agg(
            F.sum("occurrences").alias("words"),
            F.hll_sketch_agg("word", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily.selectExpr("*", f"explode(sequence(0, {look_back})) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr("max(words) FILTER (WHERE age = 0) AS words"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_vocabulary"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS window_vocabulary"),
        )
        .where("words IS NOT NULL")
    )


def dictionary_coverage(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Compute coverage per ``day`` from the counts of in-dictionary tokens and unmatched Han characters."""

    def count_tokens(pieces: SegmentedBatch) -> Columns:
        is_known = pieces.entries >= 0
        masks = (
            np.ones_like(is_known),
            is_known,
            ~is_known & is_han(pieces.text.points[pieces.starts]),
        )
        return [np.diff(sizes_to_offsets(mask)[pieces.offsets()]) for mask in masks]

    sums = (F.sum(name).alias(name) for name in ("words", "known_words", "unknown_han"))
    return (
        segmenter.summarize(
            texts, count_tokens, "words long, known_words long, unknown_han long"
        )
        .groupBy("day")
        .agg(F.count("*").alias("articles"), *sums)
        .withColumn(
            "coverage", F.expr("try_divide(known_words, known_words + unknown_han)")
        )
    )


def _count_batch_words(pieces: SegmentedBatch) -> Columns:
    words = pieces.words().dictionary_encode()
    word_ids = words.indices.to_numpy()
    _, distinct_ids_per_text, _ = count_pairs(
        pieces.text.rows_at(pieces.starts), word_ids
    )
    return [
        pa.concat_arrays([words.dictionary, pa.array([""])]),
        np.append(np.bincount(word_ids), 0),
        np.append(np.bincount(distinct_ids_per_text), len(pieces.rows)),
    ]
