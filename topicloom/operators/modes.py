"""Segment texts using a named segmentation mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import trim_padding
from topicloom.operators.dictionary import with_new_words
from topicloom.operators.new_words import discover_words
from topicloom.operators.segmenter import Segmenter
from topicloom.runtime import small_batches

# BASIC: longest match. PRECISE: most probable segmentation. LEARNING: PRECISE after new word discovery.
BASIC, PRECISE, LEARNING = "Base", "To", "Nlp"
MODES = (BASIC, PRECISE, LEARNING)


def segment(
    texts: DataFrame,
    dictionary: DataFrame,
    mode: str = LEARNING,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Replace the ``text`` column with its segmented ``words``. An unknown mode produces empty arrays."""
    if mode not in MODES:
        return _with_empty_arrays(texts, "words", "array<string>")
    return create_segmenter(texts, dictionary, mode, rules).words(texts)


def segment_with_tags(
    texts: DataFrame,
    dictionary: DataFrame,
    mode: str = LEARNING,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Replace the ``text`` column with ``terms``: trimmed words and their dictionary tags (null if missing)."""
    if mode not in MODES:
        return _with_empty_arrays(
            texts, "terms", "array<struct<word: string, tag: string>>"
        )
    tagged = create_segmenter(texts, dictionary, mode, rules).terms(texts, "tag")
    # Dictionary words are already trimmed, so only standalone control characters need trimming.
    trimmed = F.transform(
        "terms", lambda term: term.withField("word", trim_padding(term["word"]))
    )
    return tagged.withColumn(
        "terms",
        F.when(F.expr("array_min(terms.word) < '!'"), trimmed).otherwise(
            F.col("terms")
        ),
    )


def create_segmenter(
    texts: DataFrame, dictionary: DataFrame, mode: str, rules: DataFrame | None
) -> Segmenter:
    """Create a segmenter for one of the ``MODES``. Learning mode adds new words discovered in ``texts``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}")
    # The segmenter materializes its dictionary, so both word discovery passes run inside this context.
    with small_batches(texts.sparkSession):
        if mode == LEARNING:
            dictionary = with_new_words(dictionary, discover_words(texts, dictionary))
        return Segmenter(dictionary, precise=mode != BASIC, rules=rules)


def _with_empty_arrays(texts: DataFrame, output_col: str, data_type: str) -> DataFrame:
    return (
        texts.where("text IS NOT NULL")
        .drop("text")
        .withColumn(output_col, F.array().cast(data_type))
    )
