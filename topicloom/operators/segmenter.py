"""Segmentation of unspaced text into dictionary words and single characters."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions import cuts
from topicloom.functions.batches import to_list_array, to_contiguous_array, count_pairs
from topicloom.functions.matching import CodePointBatch
from topicloom.operators.lexicon import Columns, MatchBatch, Lexicon
from topicloom.runtime import store


@dataclass(frozen=True)
class SegmentedBatch:
    """A segmented batch of ``rows``, with each token's start offset and dictionary index (``entries``, -1 if absent).

    ``ruled_tags`` holds the tags that disambiguation rules, if any, assign to the tokens of matched phrases.
    """

    rows: pa.RecordBatch
    text: CodePointBatch
    starts: np.ndarray
    entries: np.ndarray
    dictionary: pa.Table
    ruled_tags: pa.Array | None = None

    def words(self) -> pa.StringArray:
        """Return the tokens as strings."""
        return self.text.split_at(self.starts)

    def lengths(self) -> np.ndarray:
        """Return each token's length in characters."""
        return np.diff(self.starts, append=len(self.text))

    def offsets(self) -> np.ndarray:
        """Return the index of each text's first token, followed by the total token count."""
        return np.searchsorted(self.starts, self.text.bounds)

    def lookup(self, column: str) -> pa.Array:
        """Return each token's value in a dictionary column, or null if absent. Rule tags take precedence."""
        values = to_contiguous_array(self.dictionary[column]).take(
            pa.array(self.entries, mask=self.entries < 0)
        )
        return (
            pc.coalesce(self.ruled_tags, values)
            if column == "tag" and self.ruled_tags is not None
            else values
        )


class Segmenter:
    """Segments the ``text`` column of a DataFrame using a dictionary.

    Whitespace is removed first, rows with null text are dropped, and other columns pass through.
    The default mode uses forward maximum matching and needs only the dictionary's ``word`` column.
    ``precise`` mode picks the most probable segmentation based on the ``freq`` column and requires one
    row per word. ``rules`` (``phrase``, ``pieces``, ``tags``) override the segmentation of matched phrases.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        precise: bool = False,
        rules: DataFrame | None = None,
    ):
        if rules is not None:
            phrases = rules.selectExpr(
                "phrase AS word",
                "transform(pieces, piece -> length(piece)) AS _rule",
                "tags AS _rule_tags",
            )
            dictionary = dictionary.withColumn("_is_word", F.lit(True)).join(
                phrases, "word", "full"
            )
        materialized = (
            store(dictionary, freq="1 + coalesce(sum(freq + 1L), 0)")
            if precise
            else store(dictionary)
        )
        self._total_freq = materialized.totals.get("freq")
        self._types = dict(dictionary.dtypes)
        self._lexicon = Lexicon(materialized)

    def words(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``words``, an ordered array of its tokens."""
        return self.summarize(
            texts,
            lambda batch: [batch.text.word_lists(batch.starts)],
            "words array<string>",
        )

    def terms(self, texts: DataFrame, column: str) -> DataFrame:
        """Replace ``text`` with ``terms``, pairing each token with its value in a dictionary column, or null."""

        def build_terms(batch: SegmentedBatch) -> Columns:
            terms = pa.StructArray.from_arrays(
                [batch.words(), batch.lookup(column)], ["word", column]
            )
            return [to_list_array(batch.offsets(), terms)]

        return self.summarize(
            texts,
            build_terms,
            f"terms array<struct<word: string, {column}: {self._types[column]}>>",
        )

    def word_counts(self, texts: DataFrame, min_length: int = 1) -> DataFrame:
        """Replace ``text`` with ``counts``, a frequency map of tokens with at least ``min_length`` characters.

        Counting within each text avoids the shuffle that grouping by text and word would require.
        """

        def count_words(batch: SegmentedBatch) -> Columns:
            meets_min_length = batch.lengths() >= min_length
            words = batch.words().filter(meets_min_length).dictionary_encode()
            row_indices, word_ids, counts = count_pairs(
                batch.text.rows_at(batch.starts[meets_min_length]),
                words.indices.to_numpy(),
            )
            offsets = np.searchsorted(
                row_indices, np.arange(len(batch.rows) + 1)
            ).astype(np.int32)
            return [
                pa.MapArray.from_arrays(
                    offsets, words.dictionary.take(word_ids), counts.astype(np.int32)
                )
            ]

        return self.summarize(texts, count_words, "counts map<string, int>")

    def summarize(
        self,
        texts: DataFrame,
        summary_fn: Callable[[SegmentedBatch], Columns],
        summary_schema: str,
    ) -> DataFrame:
        """Replace ``text`` with the columns from ``summary_fn``: one value per text, matching ``summary_schema``."""
        passthrough_fields = [field for field in texts.schema if field.name != "text"]
        schema = StructType([*passthrough_fields, *StructType.fromDDL(summary_schema)])
        return self.scan(
            texts,
            lambda batch: [
                *(batch.rows[field.name] for field in passthrough_fields),
                *summary_fn(batch),
            ],
            schema,
        )

    def scan(
        self,
        texts: DataFrame,
        batch_fn: Callable[[SegmentedBatch], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each segmented batch, producing any number of rows with the given ``schema``."""
        total_freq = self._total_freq
        return self._lexicon.scan(
            texts,
            lambda match_batch: batch_fn(_segment_batch(match_batch, total_freq)),
            schema,
        )


def _segment_batch(match_batch: MatchBatch, total_freq: int | None) -> SegmentedBatch:
    """Segment a batch by maximum probability if ``total_freq`` is given, otherwise by longest match."""
    size = len(match_batch.text)
    matches = match_batch.matches
    dictionary = match_batch.words
    rule_steps = 0
    eligible_matches = matches
    applied_rules = None
    if "_rule" in dictionary.column_names:
        rule_steps, no_rule_overlap, applied_rules = cuts.rule_based_steps(
            size, matches, dictionary["_rule"]
        )
        eligible_matches = matches.where(
            no_rule_overlap
            & dictionary["_is_word"].is_valid().to_numpy()[matches.entry]
        )
    if total_freq is None:
        steps = cuts.longest_match_steps(size, eligible_matches)
    else:
        costs = cuts.segment_costs(
            dictionary["freq"].fill_null(0).to_numpy(), total_freq
        )
        steps = cuts.min_cost_steps(
            size,
            eligible_matches,
            costs[eligible_matches.entry],
            cuts.segment_costs(0, total_freq),
        )
    steps = np.where(rule_steps, rule_steps, steps)

    starts = cuts.segment_starts(steps)
    selected_indices = np.flatnonzero(steps[matches.start] == matches.length)
    entries = np.full(size, -1)
    entries[matches.start[selected_indices]] = matches.entry[selected_indices]
    tags = None
    if applied_rules is not None:
        is_rule_token = rule_steps[starts] > 0
        flattened_tags = (
            to_contiguous_array(dictionary["_rule_tags"]).take(applied_rules).flatten()
        )
        tags = flattened_tags.take(
            pa.array(np.cumsum(is_rule_token) - 1, mask=~is_rule_token)
        )
    return SegmentedBatch(
        match_batch.rows, match_batch.text, starts, entries[starts], dictionary, tags
    )
