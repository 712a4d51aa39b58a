"""Learn word boundaries from gold-standard sentences and evaluate segmentations against them.

The model corrects the precise-mode segmentation. A count-based naive Bayes classifier predicts whether a
word starts at each character, using the surrounding characters and their dictionary segmentation.
A model is a table of ``fold``, ``slot`` and ``weight``, with weights expressed as log odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import sizes_to_offsets, encode_pair_keys
from topicloom.functions.boundary_cues import (
    NO_FEATURE,
    NUM_FEATURE_SLOTS,
    compute_feature_slots,
)
from topicloom.functions.text import WHITE_SPACE, strip_white_space
from topicloom.operators.folds import NUM_FOLDS, UNSEEN_FOLD, sum_out_of_fold
from topicloom.operators.lexicon import Columns
from topicloom.operators.segmenter import SegmentedBatch, Segmenter
from topicloom.runtime import materialize_lookup_table, materialize

# Each feature's counts are smoothed with this many pseudo-counts from the prior of its context ("situation").
_SMOOTHING = 3.0
# Fall back to the dictionary segmentation when the log odds are this close to 0.
_UNDECIDED_MARGIN = 0.01


def prepare_gold_sentences(sentences: DataFrame) -> DataFrame:
    """Replace non-null ``terms`` with stripped, non-empty ``true_words`` and their concatenated ``text``."""
    has_white_space = F.concat_ws("", "terms.word").rlike(f"[{WHITE_SPACE}]")
    stripped = F.when(
        has_white_space, F.transform("terms.word", strip_white_space)
    ).otherwise(F.col("terms.word"))
    words = F.array_remove(F.array_compact(stripped), "")
    gold_df = (
        sentences.where("terms IS NOT NULL")
        .withColumn("true_words", words)
        .drop("terms")
    )
    return gold_df.withColumn("text", F.concat_ws("", "true_words"))


def evaluate_segmentation(segmented_df: DataFrame) -> DataFrame:
    """Compare ``words`` with ``true_words`` and return one row of totals, ``precision``, ``recall`` and ``f1``.

    Both lists must concatenate to the same text. A predicted word is correct if a gold word has the same start and end.
    """
    count_columns = ["true_words", "cut_words", "correct"]

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gold, predicted = (
                encode_pair_keys(bounds[:-1], bounds[1:])
                for bounds in map(_compute_word_offsets, batch.columns)
            )
            correct = np.intersect1d(gold, predicted, assume_unique=True)
            yield pa.record_batch(
                [[len(gold)], [len(predicted)], [len(correct)]], names=count_columns
            )

    return (
        segmented_df.select("true_words", "words")
        .mapInArrow(count_matches, ", ".join(f"{name} long" for name in count_columns))
        .selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns))
        .selectExpr(
            "*",
            "try_divide(correct, cut_words) AS precision",
            "try_divide(correct, true_words) AS recall",
            "try_divide(2 * correct, true_words + cut_words) AS f1",
        )
    )


class BoundaryLearner:
    """Trains and applies word boundary models for a given dictionary."""

    def __init__(self, dictionary: DataFrame):
        self._segmenter = Segmenter(dictionary.select("word", "freq"), precise=True)

    def train(self, sentences: DataFrame) -> DataFrame:
        """Train a model for each fold from sentences with ``fold``, ``text`` and ``true_words``."""
        examples = self._segmenter.scan(
            sentences.select("fold", "text", "true_words"),
            _build_examples,
            "fold int, situation int, slot int, starts int",
        ).withColumn("seen", F.lit(1))
        counts = materialize(
            sum_out_of_fold(examples, ["situation", "slot"], ["starts", "seen"])
        )
        context_counts = counts.where("slot = situation")
        priors = context_counts.selectExpr(
            "fold", "situation", "(starts + 0.5D) / (seen + 1) AS prior"
        )
        return (
            counts.join(materialize_lookup_table(priors), ["fold", "situation"])
            .groupBy("fold", "slot", F.expr("slot = situation AS is_situation"))
            .agg(
                F.expr("sum(starts) AS starts"),
                F.expr("sum(seen) AS seen"),
                F.expr("sum(prior * seen) / sum(seen) AS prior"),
            )
            .withColumn(
                "share",
                F.expr(f"(starts + {_SMOOTHING}D * prior) / (seen + {_SMOOTHING}D)"),
            )
            .withColumn("prior_odds", F.expr("prior / (1 - prior)"))
            .selectExpr(
                "fold",
                "slot",
                "ln(if(is_situation, prior_odds, share / (1 - share) / prior_odds)) AS weight",
            )
        )

    def cut(self, texts: DataFrame, model: DataFrame) -> DataFrame:
        """Replace ``text`` with its predicted ``words``, using the model for the row's ``fold`` if that column exists.

        A model has a fixed number of feature slots, so it is always broadcast and applying it needs no shuffle.
        """
        is_held_out = "fold" in texts.columns
        first_fold, fold_count = (0, NUM_FOLDS) if is_held_out else (UNSEEN_FOLD, 1)
        model_table = model.where(
            F.col("fold").between(first_fold, first_fold + fold_count - 1)
        ).toArrow()
        dense_weights = np.zeros((fold_count, NUM_FEATURE_SLOTS), np.float32)
        dense_weights[
            model_table["fold"].to_numpy() - first_fold, model_table["slot"].to_numpy()
        ] = model_table["weight"].to_numpy()
        broadcast_weights = texts.sparkSession.sparkContext.broadcast(dense_weights)

        def resegment(pieces: SegmentedBatch) -> Columns:
            text = pieces.text
            slots = compute_feature_slots(text, pieces.starts, pieces.entries >= 0)
            log_odds = broadcast_weights.value[
                _assign_character_folds(pieces) if is_held_out else 0, slots
            ].sum(axis=0)
            is_start = np.append(log_odds > _UNDECIDED_MARGIN, True)
            is_start[pieces.starts] = log_odds[pieces.starts] > -_UNDECIDED_MARGIN
            is_start[text.bounds] = True
            return [text.word_lists(np.flatnonzero(is_start[:-1]))]

        return self._segmenter.summarize(texts, resegment, "words array<string>")


def _build_examples(pieces: SegmentedBatch) -> Columns:
    """Build one row per character and feature: fold, context, feature slot and label (1 if a gold word starts there)."""
    slots = compute_feature_slots(pieces.text, pieces.starts, pieces.entries >= 0)
    labels = np.zeros(len(pieces.text) + 1, np.int32)
    labels[_compute_word_offsets(pieces.rows["true_words"])] = 1
    feature_indices, char_indices = np.nonzero(slots != NO_FEATURE)
    return [
        _assign_character_folds(pieces)[char_indices],
        slots[0, char_indices],
        slots[feature_indices, char_indices],
        labels[char_indices],
    ]


def _assign_character_folds(pieces: SegmentedBatch) -> np.ndarray:
    """Return the fold of each character."""
    return np.repeat(pieces.rows["fold"].to_numpy(), np.diff(pieces.text.bounds))


def _compute_word_offsets(word_lists: pa.Array) -> np.ndarray:
    """Return each word's start offset in the concatenation of all lists, followed by the total length."""
    return sizes_to_offsets(pc.utf8_length(word_lists.flatten()).to_numpy())
