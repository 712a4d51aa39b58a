"""Find spans of text whose dictionary-based segmentation is ambiguous."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions import cuts
from topicloom.functions.batches import to_list_array, count_pairs
from topicloom.operators.lexicon import Columns, MatchBatch, Lexicon
from topicloom.runtime import store

_SPAN_SCHEMA = "forward_words array<string>, backward_words array<string>, occurrences long, articles long"


def find_ambiguous_spans(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each ``span`` that forward and backward maximum matching segment differently.

    Spans are delimited by boundaries common to both segmentations. The result includes ``forward_words``,
    ``backward_words``, the number of ``occurrences`` and the number of ``articles`` containing the span.
    """
    return (
        Lexicon(store(dictionary.select("word")))
        .scan(texts.select("text"), _find_batch_ambiguities, _SPAN_SCHEMA)
        .groupBy("forward_words", "backward_words")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("articles").alias("articles"),
        )
        .selectExpr("array_join(forward_words, '') AS span", "*")
    )


def _find_batch_ambiguities(found: MatchBatch) -> Columns:
    """Return both segmentations, the occurrence count and the text count for each distinct ambiguous span in a batch."""
    text = found.text
    forward_starts = cuts.segment_starts(
        cuts.longest_match_steps(len(text), found.matches)
    )
    backward_starts = cuts.backward_match_starts(len(text), found.matches)
    boundary_counts = np.bincount(
        np.concatenate([forward_starts, backward_starts]), minlength=len(text)
    )
    shared_starts = np.flatnonzero(boundary_counts == 2)
    ambiguous_indices = np.unique(
        np.searchsorted(shared_starts, np.flatnonzero(boundary_counts == 1)) - 1
    )

    span_ids = (
        text.split_at(shared_starts)
        .take(ambiguous_indices)
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, first_indices, occurrences = np.unique(
        span_ids, return_index=True, return_counts=True
    )
    _, distinct_ids_per_text, _ = count_pairs(
        text.rows_at(shared_starts[ambiguous_indices]), span_ids
    )
    segmentations = [
        to_list_array(
            np.searchsorted(starts, np.append(shared_starts, len(text))),
            text.split_at(starts),
        ).take(ambiguous_indices[first_indices])
        for starts in (forward_starts, backward_starts)
    ]
    return [*segmentations, occurrences, np.bincount(distinct_ids_per_text)]
