"""Deduplicate repeated word sequences by doubling the window width at each level.

A long window can only repeat if every shorter window inside it does. The first level therefore finds duplicate
short windows and keeps only the pieces of text with a long enough run of them. Each subsequent level doubles
the width and reads only the remaining candidates, until none are left or the full width is reached. Longer
duplicates need no additional level because they are unions of full-width windows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.exchange import (
    Fingerprints,
    ShardRequest,
    query_shards,
    find_duplicate_hashes,
    assign_blocks,
    get_num_partitions,
    hash_to_shard,
)
from topicloom.llm.frames import select_valid_documents, apply_text_kernel, join_results
from topicloom.llm.kernels.arrays import Grouping, as_struct, changes, find_runs
from topicloom.llm.kernels.words import WordBatch, window_hashes
from topicloom.llm.spans import (
    PIECE_SCHEMA,
    SPAN_SCHEMA,
    flatten_spans,
    merge_spans,
    to_span_list,
    make_sub_pieces,
    make_sub_spans,
)
from topicloom.runtime import MaterializedFrame, scratch_tables, store

WINDOW_WORDS = 20

_MAX_FIRST_WIDTH = 8
_BYTES_PER_WORD = 6
# The last level shards windows by one hash and compares them by a second hash that uses this base.
_SECOND_HASH_BASE = 0xC2B2AE3D27D4EB4F
_CLAIM_DTYPE = np.dtype(
    [("hash", np.uint64), ("doc_id", np.int64), ("position", np.int32)]
)


def remove_repeated_windows(
    documents: DataFrame, window: int = WINDOW_WORDS, keep_layout: bool = True
) -> DataFrame:
    """Return ``documents`` with ``n_words``, ``n_removed``, ``kept_text`` and the removed word ``spans``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    a ``window`` of words that also starts earlier in the input: in a smaller ``doc_id``, or at an earlier position
    in the same one. ``kept_text`` holds the remaining words with their whitespace, or single-spaced if ``keep_layout``
    is false. Windows are compared by hash, with a false match probability of about 1e-13 each at any corpus size.

    A null text has no words and yields an empty ``kept_text``. Rows with a null id are excluded from matching.
    Duplicate rows do not count as earlier than each other, so they get the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        span_starts, span_stops = flatten_spans(starts, stops, words.offsets)
        n_removed = np.diff(
            np.append(0, np.cumsum(span_stops - span_starts))[
                np.searchsorted(span_starts, words.offsets)
            ]
        )
        remaining = words.without(span_starts, span_stops - 1)
        kept_text = remaining if keep_layout else WordBatch(remaining).single_spaced()
        return as_struct(n_words=words.counts, n_removed=n_removed, kept_text=kept_text)

    def build_result(spans: Column) -> Column:
        schema = "n_words long, n_removed long, kept_text string"
        return apply_text_kernel(
            remove_spans, schema, "text", spans["starts"], spans["stops"]
        ).withField("spans", to_span_list(spans))

    return join_results(
        documents, _find_repeated_spans(documents, window), build_result
    )


def level_widths(window: int) -> list[int]:
    """Return the window width for each level."""
    return (
        [window]
        if window <= _MAX_FIRST_WIDTH
        else [*level_widths((window + 1) // 2), window]
    )


def _find_repeated_spans(documents: DataFrame, window: int) -> MaterializedFrame:
    spark = documents.sparkSession
    pieces = select_valid_documents(documents).selectExpr(
        "doc_id", "version", "0L AS start", "binary(text) AS text"
    )
    total_bytes = pieces.select(F.sum(F.length("text"))).first()[0]
    with scratch_tables(spark) as materializer:
        for width in level_widths(window):
            if not total_bytes:
                return merge_spans(spark.createDataFrame([], SPAN_SCHEMA))
            blocks, estimated_windows = (
                assign_blocks(pieces, total_bytes, "doc_id", "version", "start"),
                total_bytes // _BYTES_PER_WORD,
            )
            if width < window:
                candidates = find_duplicate_hashes(
                    blocks,
                    estimated_windows,
                    partial(_build_candidate_filter, width=width, window=window),
                    PIECE_SCHEMA,
                )
                materialized = store(candidates, materializer, size="sum(length(text))")
                pieces, total_bytes = materialized.rows, materialized.totals["size"]
        build_claims = partial(
            _claim_first_occurrences,
            window=window,
            shards=get_num_partitions(spark, 8 * estimated_windows),
        )
        return merge_spans(
            query_shards(
                blocks,
                build_claims,
                _resolve_claims,
                record=_CLAIM_DTYPE,
                reply=bool,
                schema=SPAN_SCHEMA,
            )
        )


def _build_candidate_filter(pieces: pa.Table, width: int, window: int) -> Fingerprints:
    """Build a filter that keeps runs of at least ``window`` words in which every ``width``-word window repeats."""
    words = WordBatch(pieces["text"])
    piece_indices, window_starts = words.windows(width)

    def select_candidates(is_duplicate: np.ndarray) -> pa.Table:
        begin, end = find_runs(is_duplicate, changes(piece_indices))
        is_long = end - begin + width > window
        row_indices = piece_indices[begin[is_long]]
        first_word = window_starts[begin[is_long]]
        last_word = window_starts[end[is_long] - 1] + width - 1
        return make_sub_pieces(
            pieces,
            row_indices,
            first_word - words.offsets[row_indices],
            words.passages(first_word, last_word),
        )

    return Fingerprints(
        window_hashes(words.hashes(), window_starts, width), select_candidates
    )


def _claim_first_occurrences(
    pieces: pa.Table, window: int, shards: int
) -> ShardRequest:
    """Claim each window's first occurrence in the block as its global first; all other occurrences are duplicates."""
    words = WordBatch(pieces["text"])
    hashes, (piece_indices, window_starts) = words.hashes(), words.windows(window)
    offsets = window_starts - words.offsets[piece_indices]
    groups = Grouping(window_hashes(hashes, window_starts, window))
    claims = np.empty(len(groups.sizes), _CLAIM_DTYPE)
    claims["hash"] = window_hashes(
        hashes, window_starts[groups.order[groups.starts]], window, _SECOND_HASH_BASE
    )
    claims["doc_id"], claims["position"], is_local_first = _find_first_occurrences(
        groups,
        pieces["doc_id"].to_numpy()[piece_indices],
        pieces["start"].to_numpy()[piece_indices] + offsets,
    )

    def build_duplicate_spans(is_global_first: np.ndarray) -> pa.Table:
        begin, end = find_runs(
            ~(is_local_first & groups.to_rows(is_global_first)), changes(piece_indices)
        )
        return make_sub_spans(
            pieces, piece_indices[begin], offsets[begin], end - begin + window - 1
        )

    return ShardRequest(
        claims, hash_to_shard(groups.keys[0], shards), build_duplicate_spans
    )


def _resolve_claims(claims: np.ndarray) -> np.ndarray:
    return _find_first_occurrences(
        Grouping(claims["hash"].copy()), claims["doc_id"].copy(), claims["position"]
    )[2]


def _find_first_occurrences(
    groups: Grouping, doc_id: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the earliest document and position of each group, and a mask of the rows that match both."""
    first_doc = groups.reduce(np.minimum, doc_id)
    position = np.where(
        doc_id == groups.to_rows(first_doc), position, np.iinfo(np.int32).max
    )
    first_position = groups.reduce(np.minimum, position)
    return first_doc, first_position, position == groups.to_rows(first_position)
