"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, and a document that contains the window contains all of them.
Because full overlap is required, the prefix filter needs only one shingle, and the rarest one in the corpus gives
the fewest candidates. Documents are scanned without a shuffle; only the words around a candidate match are joined.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import to_list_array, sizes_to_offsets
from topicloom.llm.frames import apply_text_kernel, slice_batches, join_results
from topicloom.llm.kernels.arrays import ranges
from topicloom.llm.kernels.shingles import shingle_hashes
from topicloom.llm.kernels.words import ALPHANUMERIC, WordBatch, window_hashes
from topicloom.operators.sieve import BloomFilter
from topicloom.runtime import (
    MaterializedFrame,
    materialize_lookup_table,
    scratch_tables,
    store,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_SHINGLE_WORDS = 5
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every shingle in the corpus is checked against a Bloom filter, so oversize filters by this factor to limit false positives.
_FILTER_SIZE_FACTOR = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` columns to ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the entire item if it is shorter.
    ``n_hit`` counts the words covered by matching windows, and ``item_ids`` lists the matched items as sorted
    strings. A document is contaminated if it has a match and matches cover at least ``min_hit_percent`` of its words.

    Null and empty texts have no words. Each row is evaluated independently on its full text, even if its id is null
    or duplicated. Items that share an id count as one; an item with a null id counts toward ``n_hit`` but is not
    listed. An empty benchmark matches nothing.
    """
    texts = documents.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )
    with scratch_tables(documents.sparkSession) as materializer:
        windows = materializer(_extract_windows(benchmark, window))
        shingles = store(
            _extract_shingles(windows),
            materializer,
            count="count(*)",
            widths=f"collect_set(least(length, {_SHINGLE_WORDS}))",
        )
        widths = shingles.totals["widths"]
        frequencies = materialize_lookup_table(
            _frequencies(texts, _build_hash_filter(shingles), widths), materializer
        )
        rarest_shingles = materialize_lookup_table(
            _select_rarest_shingles(shingles.rows, frequencies), materializer
        )
        prefixes = store(
            windows.join(rarest_shingles, "window"), materializer, count="count(*)"
        )
        matches = store(
            _verify_matches(
                _build_probes(texts, _build_hash_filter(prefixes), widths, window),
                prefixes,
            )
        )

    def build_result(match: Column) -> Column:
        n_hit = F.coalesce(match["n_hit"], F.lit(0))
        return F.struct(
            n_hit.alias("n_hit"),
            F.coalesce(match["item_ids"], F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )

    n_words = apply_text_kernel(
        lambda batch: pa.array(WordBatch(batch, ALPHANUMERIC).counts), "long", "text"
    )
    return join_results(documents.withColumn("n_words", n_words), matches, build_result)


def _extract_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and ``window`` (space-joined words), with each window's ``length``."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    windows_expr = "transform(sequence(1, size(words) - length + 1), at -> array_join(slice(words, at, length), ' '))"
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .where("size(words) > 0")
        .selectExpr("item_id", "words", f"least(size(words), {width}) AS length")
        .selectExpr("item_id", "length", f"explode({windows_expr}) AS window")
        .distinct()
    )


def _extract_shingles(windows: DataFrame) -> DataFrame:
    """Explode each distinct ``window`` into one row per shingle, with its hash (``token``) and offset (``place``)."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        tokens, counts = shingle_hashes(WordBatch(texts), _SHINGLE_WORDS)
        return to_list_array(sizes_to_offsets(counts), tokens.view(np.int64))

    distinct_windows = windows.select("window", "length").distinct()
    hashed = distinct_windows.withColumn(
        "tokens", apply_text_kernel(hash_shingles, "array<long>", "window")
    )
    return hashed.selectExpr("window", "length", "posexplode(tokens) AS (place, token)")


def _build_hash_filter(table: MaterializedFrame) -> BloomFilter:
    return BloomFilter(
        table.rows.select("token"), _FILTER_SIZE_FACTOR * table.totals["count"]
    )


def _filter_shingles(
    words: WordBatch, bloom_filter: BloomFilter, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width, yield the text indices, first-word indices and tokens of the shingles that pass ``bloom_filter``."""
    hashes = words.hashes()
    for width in widths:
        text_indices, starts = words.windows(width)
        tokens = window_hashes(hashes, starts, width).view(np.int64)
        passed = np.flatnonzero(bloom_filter.passes(tokens))
        yield text_indices[passed], starts[passed], tokens[passed]


def _frequencies(
    texts: DataFrame, bloom_filter: BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Compute the corpus-wide ``frequency`` of each ``token`` that may occur in the benchmark."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for _, _, tokens in _filter_shingles(
                WordBatch(batch["text"], ALPHANUMERIC), bloom_filter, widths
            ):
                yield pa.record_batch(
                    list(np.unique(tokens, return_counts=True)), ["token", "count"]
                )

    counts = texts.select("text").mapInArrow(count_tokens, "token long, count long")
    return counts.groupBy("token").agg(F.sum("count").alias("frequency"))


def _select_rarest_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingle as its prefix. Windows with a shingle absent from the corpus cannot match and are dropped."""
    return (
        shingles.join(frequencies, "token", "left")
        .groupBy("window")
        .agg(
            F.expr(
                "min(struct(coalesce(frequency, 0) AS frequency, token, place)) AS rarest"
            )
        )
        .where("rarest.frequency > 0")
        .select("window", "rarest.token", "rarest.place")
    )


def _build_probes(
    texts: DataFrame, bloom_filter: BloomFilter, widths: Sequence[int], window_size: int
) -> DataFrame:
    """Return each shingle that may be a prefix, with its ``position`` and the surrounding words as ``context``.

    The context starts ``before`` words before the shingle and covers any window that contains the shingle.
    """

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"], ALPHANUMERIC)
            for text_indices, starts, tokens in _filter_shingles(
                words, bloom_filter, widths
            ):
                position = starts - words.offsets[text_indices]
                words_before = np.minimum(position, window_size - 1)
                context_sizes = words_before + np.minimum(
                    words.counts[text_indices] - position, window_size
                )
                context_indices = ranges(starts - words_before, context_sizes)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_indices).cast(pa.int64()),
                        "version": batch["version"].take(text_indices),
                        "n_words": words.counts[text_indices],
                        "token": tokens,
                        "position": position,
                        "before": words_before,
                        "context": to_list_array(
                            sizes_to_offsets(context_sizes),
                            words.passages(context_indices, context_indices).view(
                                pa.string()
                            ),
                        ),
                    }
                )

    schema = "doc_id long, version long, n_words long, token long, position long, before long, context array<string>"
    return texts.mapInArrow(extract_probes, schema)


def _verify_matches(probes: DataFrame, prefixes: MaterializedFrame) -> DataFrame:
    """Return ``n_hit`` and ``item_ids`` for each document that contains a benchmark window."""
    covered_words_expr = """aggregate(
        array_sort(spans), struct(0L AS words, 0L AS reached),
        (so_far, span) -> struct(
            so_far.words + greatest(span.stop - greatest(span.start, so_far.reached), 0) AS words,
            greatest(so_far.reached, span.stop) AS reached),
        so_far -> so_far.words)"""
    return (
        probes.join(prefixes.for_join(), "token")
        .withColumn("start", F.expr("position - place"))
        .where(
            """CASE WHEN n_words >= length AND start BETWEEN 0 AND n_words - length
                    THEN array_join(slice(context, before - place + 1, length), ' ') = window END"""
        )
        .groupBy("doc_id", "version")
        .agg(
            F.expr("collect_set(struct(start, start + length AS stop)) AS spans"),
            F.expr("array_sort(collect_set(item_id)) AS item_ids"),
        )
        .selectExpr("doc_id", "version", f"{covered_words_expr} AS n_hit", "item_ids")
    )
