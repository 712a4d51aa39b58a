"""Helpers for pieces (document segments that may still contain duplicate text) and spans (ranges to remove)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.runtime import MaterializedFrame, store

PIECE_SCHEMA = "doc_id long, version long, start long, text binary"
SPAN_SCHEMA = "doc_id long, version long, start long, stop long"


def make_sub_pieces(
    pieces: pa.Table, row_indices: np.ndarray, offsets: np.ndarray, text: pa.Array
) -> pa.Table:
    """Create pieces containing ``text`` that start at ``offsets`` within the parent pieces at ``row_indices``."""
    return _resolve_offsets(pieces, row_indices, offsets).append_column("text", text)


def make_sub_spans(
    pieces: pa.Table, row_indices: np.ndarray, offsets: np.ndarray, length: np.ndarray
) -> pa.Table:
    """Create spans of ``length`` units that start at ``offsets`` within the parent pieces at ``row_indices``."""
    span_starts = _resolve_offsets(pieces, row_indices, offsets)
    return span_starts.append_column(
        "stop", pc.add(span_starts["start"], pa.array(length, pa.int64()))
    )


def merge_spans(spans: DataFrame) -> MaterializedFrame:
    """Merge overlapping or adjacent ``spans`` and return their ``starts`` and ``stops`` for each document."""
    return store(
        spans.groupBy("doc_id", "version")
        .agg(
            F.expr("sort_array(collect_list(start)) AS opens"),
            F.expr("sort_array(collect_list(stop)) AS closes"),
        )
        .selectExpr(
            "doc_id",
            "version",
            "filter(opens, (start, i) -> coalesce(get(closes, i - 1) < start, true)) AS starts",
            "filter(closes, (stop, i) -> coalesce(get(opens, i + 1) > stop, true)) AS stops",
        )
    )


def to_span_list(merged: Column) -> Column:
    """Convert a ``merge_spans`` row to an array of (``start``, ``stop``) structs; null becomes an empty array."""
    spans = F.zip_with(
        merged["starts"],
        merged["stops"],
        lambda a, b: F.struct(a.alias("start"), b.alias("stop")),
    )
    return F.coalesce(spans, F.array())


def flatten_spans(
    starts: pa.Array, stops: pa.Array, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-document spans into batch-relative positions, given each document's start in ``doc_offsets``."""
    base_offsets = doc_offsets[pc.list_parent_indices(starts).to_numpy()]
    return (
        starts.flatten().to_numpy() + base_offsets,
        stops.flatten().to_numpy() + base_offsets,
    )


def _resolve_offsets(
    pieces: pa.Table, row_indices: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    starts = pa.array(pieces["start"].to_numpy()[row_indices] + offsets)
    return (
        pieces.select(["doc_id", "version"])
        .take(row_indices)
        .append_column("start", starts)
    )
