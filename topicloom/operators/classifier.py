"""A naive Bayes classifier that is trained by aggregating counts and applied by looking up weights.

An example's features are a coarse context (``situation``) and some finer-grained features. Given the context,
each finer feature is treated as independent evidence for the ``label``. The model is a table of ``fold``,
``feature``, ``label`` and ``weight``, so it may grow as large as the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from topicloom.functions.batches import (
    to_list_array,
    to_contiguous_array,
    split_by_size,
    lookup_indices,
)
from topicloom.operators.blocks import map_with_entries
from topicloom.operators.folds import sum_out_of_fold
from topicloom.runtime import materialize_lookup_table, materialize

_SCORES_PER_BATCH = 1 << 20
# Each feature's label counts are smoothed with this many pseudo-counts from the prior of its context.
_SMOOTHING = 3.0
# Bias feature present in every example. Its weights are so small that they only matter for unseen contexts.
_ALWAYS, _SLIGHT = 0, 1e-4


def features(context: Column, feature_columns: Sequence[Column]) -> Column:
    """Build the hashed ``features`` array: the context first, then each feature, or null where it does not apply."""
    hashed = (
        F.when(feature.isNotNull(), F.xxhash64(context, F.lit(index), feature))
        for index, feature in enumerate(feature_columns)
    )
    return F.array(F.xxhash64(context), *hashed).alias("features")


def train_classifier(examples: DataFrame) -> DataFrame:
    """Train a model for each fold from examples with ``fold``, ``features`` and ``label``."""
    observations = examples.selectExpr(
        "fold",
        "label",
        "features[0] AS situation",
        "explode(features) AS feature",
        "1 AS seen",
    )
    counts = materialize(
        sum_out_of_fold(
            observations.dropna(), ["situation", "feature", "label"], ["seen"]
        )
    )
    context_counts = counts.where("feature = situation")
    priors = context_counts.selectExpr(
        "fold",
        "situation",
        "label",
        "seen / sum(seen) OVER (PARTITION BY fold, situation) AS prior",
    )
    feature_counts = counts.where("feature != situation").join(
        materialize_lookup_table(priors), ["fold", "situation", "label"]
    )
    label_counts = context_counts.groupBy("fold", "label").agg(
        F.sum("seen").alias("seen")
    )
    return (
        context_counts.selectExpr("fold", "feature", "label", "1 + ln(seen) AS weight")
        .union(
            feature_counts.selectExpr(
                "fold", "feature", "label", f"log1p(seen / ({_SMOOTHING}D * prior))"
            )
        )
        .union(
            label_counts.select(
                "fold", F.lit(_ALWAYS), "label", _SLIGHT * F.log1p("seen")
            )
        )
    )


class FeatureWeights:
    """An in-memory lookup over model ``entries`` that maps each feature to its labels and their weights."""

    def __init__(self, entries: pa.Table):
        self._keys, labels, self._weights = (
            to_contiguous_array(entries[name]) for name in ("key", "labels", "weights")
        )
        # Weights are positive, so the leading null is predicted only when there is no evidence for any label.
        self._choices = pa.concat_arrays(
            [pa.nulls(1, pa.string()), labels.flatten().unique().sort()]
        )
        self._numbers = to_list_array(
            labels.offsets.to_numpy(), lookup_indices(labels.values, self._choices)
        )

    def find(self, keys: pa.ListArray) -> np.ndarray:
        """Return the entry index for each of the flattened ``keys``, or -1 if the key is missing."""
        return lookup_indices(keys.flatten(), self._keys).astype(np.int32)

    def decide(self, entry_indices: np.ndarray) -> pa.Array:
        """Return the highest-scoring label for each row of ``entry_indices``."""
        best_indices = np.zeros(len(entry_indices), np.int64)
        num_labels = len(self._choices)
        for batch_slice in split_by_size(
            np.full(len(entry_indices), num_labels), _SCORES_PER_BATCH
        ):
            rows = entry_indices[batch_slice]
            flat_indices = pa.array(rows.ravel(), mask=rows.ravel() < 0)
            label_indices = self._numbers.take(flat_indices)
            score_indices = (
                pc.list_parent_indices(label_indices).to_numpy()
                // rows.shape[1]
                * num_labels
                + label_indices.flatten().to_numpy()
            )
            scores = np.bincount(
                score_indices,
                self._weights.take(flat_indices).flatten().to_numpy(),
                len(rows) * num_labels,
            )
            best_indices[batch_slice] = scores.reshape(len(rows), -1).argmax(axis=1)
        return self._choices.take(best_indices)


def classify(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Replace each example's ``fold`` and ``features`` with the label ``predicted`` by that fold's materialized model.

    The prediction is null only if that model had no training examples.
    """

    def predict_batch(
        batch: pa.RecordBatch, feature_weights: FeatureWeights
    ) -> Iterator[pa.RecordBatch]:
        predicted = feature_weights.decide(
            feature_weights.find(batch["keys"]).reshape(len(batch), -1)
        )
        yield batch.drop_columns("keys").append_column("predicted", predicted)

    output_schema = StructType(
        [
            *examples.drop("fold", "features").schema,
            StructField("predicted", StringType()),
        ]
    )
    return map_with_weights(examples, model, predict_batch, output_schema)


def map_with_weights(
    df: DataFrame,
    model: DataFrame,
    func: Callable[[pa.RecordBatch, FeatureWeights], Iterator[pa.RecordBatch]],
    output_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to batches of ``df`` with the weights of their ``features`` from the materialized ``model``.

    ``fold`` and ``features`` are replaced by ``keys``: one per feature, followed by the key of the bias feature.
    """
    weights_df = (
        model.groupBy(F.xxhash64("feature", "fold").alias("key"))
        .agg(F.expr("collect_list(struct(label, float(weight) AS weight)) AS votes"))
        .selectExpr("key", "votes.label AS labels", "votes.weight AS weights")
    )

    def process_batches(
        batches: Iterable[pa.RecordBatch], entries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        feature_weights = FeatureWeights(entries)
        return (
            output
            for batch in batches
            if len(batch)
            for output in func(batch, feature_weights)
        )

    keys_expr = f"transform(array_append(features, {_ALWAYS}L), feature -> xxhash64(feature, fold)) AS keys"
    keyed_df = df.selectExpr(*df.drop("fold", "features").columns, keys_expr)
    return map_with_entries(
        keyed_df, F.col("keys"), materialize(weights_df), process_batches, output_schema
    )
