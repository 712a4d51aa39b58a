"""Deduplicate byte strings across documents by ranking suffixes with distributed prefix doubling.

A position's rank is the order of its suffix in the suffix array, based on the first ``width`` bytes. Each round
pairs every rank with the one ``offset`` positions ahead, range-partitions and sorts the pairs, and uses their
sort order as the ranks for ``width + offset`` bytes (Manber and Myers, 1993). A position is dropped once its rank is
unique. Rounds stop when none remain, or when ranks cover the minimum length, so equal ranks imply equal strings.

Ranks are many times larger than the text, so two exact prefilters run first. Positions whose anchor appears in no
other document are skipped (see ``anchors``), and identical pieces are ranked only in the earliest document. Both
run twice: with short anchors over the whole corpus, then with full-length anchors over the remainder.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import sizes_to_offsets
from topicloom.llm.anchors import find_shared_chunks
from topicloom.llm.exchange import (
    ShardRequest,
    block_bytes,
    query_shards,
    assign_blocks,
    get_num_partitions,
)
from topicloom.llm.frames import (
    select_valid_documents,
    apply_text_kernel,
    slice_batches,
    join_results,
)
from topicloom.llm.kernels import arrays
from topicloom.llm.kernels.arrays import (
    Grouping,
    byte_sizes,
    changes,
    sizes_to_item_indices,
    pack,
    ranges,
    find_runs,
    unpack,
)
from topicloom.llm.spans import (
    PIECE_SCHEMA,
    SPAN_SCHEMA,
    flatten_spans,
    merge_spans,
    to_span_list,
    make_sub_pieces,
    make_sub_spans,
)
from topicloom.runtime import Materializer, scratch_tables, store

_log = logging.getLogger(__name__)

MIN_BYTES = 50

_FIRST_ANCHOR_SHARE = 0.64
_RANK_BYTES = 8
_PAIR_DTYPE = np.dtype([("first", np.uint64), ("second", np.uint64)])
# "note" holds the pair's count within its block or, in the last round, its minimum doc_id within the block.
_ANNOTATED_PAIR_DTYPE = np.dtype([*_PAIR_DTYPE.descr, ("note", np.int64)])
_UNIQUE_RANK = 0
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1 << 21


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``documents`` with ``kept_bytes`` and the removed byte ``spans``, merged into maximal runs.

    A byte of the UTF-8 ``text`` is removed if it is part of a ``min_bytes``-byte substring that also occurs in an
    input document with a smaller ``doc_id``. Duplicates within a document are kept. Substrings are compared exactly,
    not by hash. A span may end mid-character, so ``kept_bytes`` is binary.

    A null text is treated as empty. Rows with a null id are excluded from matching. Rows with the same id do not
    count as earlier than each other. Texts of any length are ranked in overlapping pieces of bounded size.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")

    def remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        data = unpack(texts)
        offsets = sizes_to_offsets(byte_sizes(texts))
        span_starts, span_stops = flatten_spans(starts, stops, offsets)
        removed_before = sizes_to_offsets(span_stops - span_starts)[
            np.searchsorted(span_starts, offsets)
        ]
        return pack(
            data[~arrays.ranges_to_mask(span_starts, span_stops, len(data))],
            np.diff(offsets - removed_before),
        )

    def build_result(spans: Column) -> Column:
        kept_bytes = apply_text_kernel(
            remove_spans, "binary", "text", spans["starts"], spans["stops"]
        )
        return F.struct(
            kept_bytes.alias("kept_bytes"), to_span_list(spans).alias("spans")
        )

    with scratch_tables(documents.sparkSession) as materializer:
        duplicate_spans, candidates = _prefilter_pieces(
            documents, min_bytes, materializer
        )
        merged_spans = merge_spans(
            duplicate_spans.union(
                find_repeated_spans(candidates, min_bytes, materializer)
            )
        )
    return join_results(documents, merged_spans, build_result)


def split_into_pieces(documents: DataFrame, length: int) -> DataFrame:
    """Split texts into pieces of bounded size, so that each ``length``-byte window is in exactly one piece."""
    stride = block_bytes(documents.sparkSession) // _RANK_BYTES
    starts_expr = f"sequence(0L, length(bytes) - {length}, {stride})"
    piece_expr = f"start -> struct(start, substring(bytes, start + 1, {stride + length - 1}) AS text)"
    return (
        select_valid_documents(documents)
        .where(F.octet_length("text") >= length)
        .selectExpr("doc_id", "version", "binary(text) AS bytes")
        .selectExpr(
            "doc_id", "version", f"inline(transform({starts_expr}, {piece_expr}))"
        )
        .toDF("doc_id", "version", "start", "text")
    )


def find_repeated_spans(
    pieces: DataFrame, length: int, materializer: Materializer
) -> DataFrame:
    """Rank the suffixes of ``pieces`` and return the spans of ``length``-byte substrings seen in an earlier document."""
    spark = pieces.sparkSession
    widths = rank_widths(length)
    for width, next_width in pairwise(widths):
        step = _DoublingRound(
            width, next_width - width, length, reads_bytes=width == widths[0]
        )
        pieces, total_bytes = _materialize_with_size(pieces, materializer)
        num_positions = total_bytes if step.reads_bytes else total_bytes // _RANK_BYTES
        _log.info(
            "ranking %d positions by their first %d bytes", num_positions, next_width
        )
        if not num_positions:
            return spark.createDataFrame([], SPAN_SCHEMA)
        blocks = assign_blocks(
            pieces, _RANK_BYTES * num_positions, "doc_id", "version", "start"
        )
        step = replace(
            step, splitters=_sample_range_bounds(pieces, num_positions, step)
        )
        if next_width < length:
            pieces = query_shards(
                blocks,
                step.rerank,
                _rank_pairs,
                record=_ANNOTATED_PAIR_DTYPE,
                reply=np.uint32,
                schema=PIECE_SCHEMA,
            )
    return query_shards(
        blocks,
        step.decide,
        _min_doc_id_per_pair,
        record=_ANNOTATED_PAIR_DTYPE,
        reply=np.int64,
        schema=SPAN_SCHEMA,
    )


def rank_widths(length: int) -> list[int]:
    """Return the prefix length that ranks cover initially (when raw bytes serve as ranks) and after each round."""
    half = (length + 1) // 2
    return [half, length] if half <= _RANK_BYTES else [*rank_widths(half), length]


def _prefilter_pieces(
    documents: DataFrame, length: int, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of pieces duplicated from an earlier document, and the pieces that still need ranking."""
    pieces = split_into_pieces(documents, length)
    total_bytes = documents.select(F.sum(F.octet_length("text"))).first()[0]
    duplicate_spans = []
    for anchor_bytes in (round(_FIRST_ANCHOR_SHARE * length), length):
        shared_chunks = materializer(
            find_shared_chunks(pieces, total_bytes, length, anchor_bytes)
        )
        doc_id_bounds = shared_chunks.groupBy("text").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
        )
        duplicate_texts = materializer(
            doc_id_bounds.where("first_doc < last_doc")
        ).hint("merge")
        marked_chunks = shared_chunks.join(duplicate_texts, "text", "left").selectExpr(
            "doc_id",
            "version",
            "start",
            "start + length(text) AS stop",
            "if(doc_id > first_doc, NULL, text) AS text",
        )
        marked_chunks, total_bytes = _materialize_with_size(marked_chunks, materializer)
        pieces = marked_chunks.where("text IS NOT NULL").drop("stop")
        duplicate_spans.append(marked_chunks.where("text IS NULL").drop("text"))
    return reduce(DataFrame.union, duplicate_spans), pieces


def _materialize_with_size(
    pieces: DataFrame, materializer: Materializer
) -> tuple[DataFrame, int]:
    materialized = store(pieces, materializer, size="sum(length(text))")
    return materialized.rows, materialized.totals["size"] or 0


@dataclass(frozen=True)
class _DoublingRound:
    """One prefix-doubling round. A piece's ``text`` holds raw bytes in the first round and per-position ranks after."""

    width: int
    offset: int
    length: int
    reads_bytes: bool
    splitters: np.ndarray | None = None

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's rank, the rank ``offset`` positions ahead, and the number of pairs per piece."""
        if self.reads_bytes:
            sizes = byte_sizes(texts)
            padded = np.append(unpack(texts), np.zeros(7, np.uint8))
            ranks = arrays.sliding_uint64_view(padded, ">").astype(np.uint64) >> 8 * (
                _RANK_BYTES - self.width
            )
            counts = sizes - self.width + 1 - self.offset
        else:
            sizes = byte_sizes(texts) // _RANK_BYTES
            ranks = unpack(texts, np.uint64)
            counts = sizes - self.offset
        positions = ranges(sizes_to_offsets(sizes)[:-1], counts)
        return ranks[positions], ranks[positions + self.offset], counts

    def rerank(self, pieces: pa.Table) -> ShardRequest:
        """Request new ranks and keep only sufficiently long runs of non-unique ranks."""
        *rank_pairs, counts = self.pairs(pieces["text"])
        groups = Grouping(*rank_pairs)
        records, shards = self._records(groups, groups.sizes)

        def build_ranked_pieces(local_ranks: np.ndarray) -> pa.Table:
            ranks = groups.to_rows(shards.astype(np.uint64) << 32 | local_ranks)
            piece_indices = sizes_to_item_indices(counts)
            begin, end = find_runs(
                ranks.astype(np.uint32) != _UNIQUE_RANK, changes(piece_indices)
            )
            is_long = end - begin + self.width + self.offset > self.length
            begin, end, row_indices = (
                begin[is_long],
                end[is_long],
                piece_indices[begin[is_long]],
            )
            return make_sub_pieces(
                pieces,
                row_indices,
                begin - sizes_to_offsets(counts)[row_indices],
                arrays.pack_ranges(ranks, begin, end),
            )

        return ShardRequest(records, shards, build_ranked_pieces)

    def decide(self, pieces: pa.Table) -> ShardRequest:
        """Request the minimum ``doc_id`` of each full-length substring and emit its spans in later documents."""
        *rank_pairs, counts = self.pairs(pieces["text"])
        groups = Grouping(*rank_pairs)
        piece_indices = sizes_to_item_indices(counts)
        doc_id = pieces["doc_id"].to_numpy()[piece_indices]

        def build_duplicate_spans(first_docs: np.ndarray) -> pa.Table:
            begin, end = find_runs(
                doc_id > groups.to_rows(first_docs), changes(piece_indices)
            )
            row_indices = piece_indices[begin]
            return make_sub_spans(
                pieces,
                row_indices,
                begin - sizes_to_offsets(counts)[row_indices],
                end - begin + self.length - 1,
            )

        return ShardRequest(
            *self._records(groups, groups.reduce(np.minimum, doc_id)),
            build_duplicate_spans,
        )

    def _records(
        self, groups: Grouping, aggregates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        split_indices = np.searchsorted(
            np.rec.fromarrays(groups.keys, _PAIR_DTYPE).view(np.ndarray), self.splitters
        )
        records = np.rec.fromarrays(
            [*groups.keys, aggregates], _ANNOTATED_PAIR_DTYPE
        ).view(np.ndarray)
        return records, sizes_to_item_indices(
            np.diff(split_indices, prepend=0, append=len(records))
        )


def _sample_range_bounds(
    pieces: DataFrame, num_positions: int, step: _DoublingRound
) -> np.ndarray:
    """Sample bounds that split the pairs into similarly sized ranges. They affect load balance, never sort order."""
    num_partitions = get_num_partitions(
        pieces.sparkSession, _RANK_BYTES * num_positions
    )
    stride = num_positions // min(_SAMPLES_PER_RANGE * num_partitions, _MAX_SAMPLES) + 1

    def sample_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            first, second, _ = step.pairs(batch["text"])
            sample_slice = slice(int(arrays.mix64(first).sum()) % stride, None, stride)
            pairs = np.column_stack([first[sample_slice], second[sample_slice]])
            yield pa.record_batch({"pair": pack(pairs, np.full(len(pairs), 2))})

    samples = np.unique(
        unpack(
            pieces.select("text")
            .mapInArrow(sample_pairs, "pair binary")
            .toArrow()["pair"],
            _PAIR_DTYPE,
        )
    )
    return samples[:: max(len(samples) // num_partitions, 1)][1:]


def _group_pairs(records: np.ndarray) -> Grouping:
    return Grouping(records["first"].copy(), records["second"].copy())


def _rank_pairs(records: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based dense rank within its range, or ``_UNIQUE_RANK`` if it occurs only once."""
    groups = _group_pairs(records)
    local_ranks = np.arange(1, len(groups.sizes) + 1)
    return groups.to_rows(
        np.where(groups.reduce(np.add, records["note"]) > 1, local_ranks, _UNIQUE_RANK)
    )


def _min_doc_id_per_pair(records: np.ndarray) -> np.ndarray:
    groups = _group_pairs(records)
    return groups.to_rows(groups.reduce(np.minimum, records["note"]))
