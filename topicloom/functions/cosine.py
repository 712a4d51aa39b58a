"""Cosine similarity search between a batch of query vectors and a block of word vectors.

A fast single-precision matrix product prunes the words that cannot qualify, even allowing for
rounding error. The few remaining candidates are then rescored in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.functions.batches import (
    to_list_array,
    to_contiguous_array,
    from_matrix,
    sizes_to_offsets,
    encode_pair_keys,
    lookup_indices,
    to_matrix,
)

# Round cosines to six decimals before comparing, so that summation order cannot affect the ranking.
_MILLION = 1_000_000
_QUERY_BATCH_SIZE = 128

# Words in code point order, and their L2-normalized vectors.
WordBlock = tuple[pa.Array, np.ndarray]


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize ``vectors`` in double precision, leaving zero vectors unchanged."""
    matrix = to_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def word_block(vectors: pa.Table | pa.RecordBatch) -> WordBlock:
    """Build a ``WordBlock`` by sorting rows by ``word`` and normalizing each ``vector``."""
    vectors = vectors.sort_by("word")
    return to_contiguous_array(vectors["word"]), normalize_rows(vectors["vector"])


def nearest_in_block(
    queries: pa.RecordBatch,
    block: WordBlock,
    rounded: bool = True,
    least: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest words in the block for each query (``src``, ``vector``, ``k``, ``excluded``).

    ``least`` is an optional minimum cosine per query. Words that can neither reach nor tie with it may be omitted.
    """
    words, matrix = block
    excluded_rows = pc.list_parent_indices(queries["excluded"]).to_numpy()
    excluded_columns = lookup_indices(queries["excluded"].flatten(), words)
    for offset, vectors, approx_cosines in _approximate_cosines(queries, matrix):
        k_values = queries["k"].to_numpy()[offset : offset + len(vectors)]
        in_batch = (
            (excluded_rows >= offset)
            & (excluded_rows < offset + len(vectors))
            & (excluded_columns >= 0)
        )
        approx_cosines[excluded_rows[in_batch] - offset, excluded_columns[in_batch]] = (
            -np.inf
        )
        cutoffs = _top_k_lower_bound(approx_cosines, k_values.max())
        if least is not None:
            cutoffs = np.maximum(
                cutoffs, least[offset : offset + len(vectors), None], dtype=np.float32
            )
        rows, columns, cosines = _score_candidates(
            vectors, matrix, approx_cosines, cutoffs
        )

        # Candidates are already ordered by query and word, so a stable sort breaks ties by word.
        if rounded:
            distances = _MILLION - np.rint(cosines * _MILLION).astype(np.int64)
            order = np.argsort(encode_pair_keys(rows, distances), kind="stable")
        else:
            order = np.lexsort((-cosines, rows))
        rank = (
            np.arange(1, len(rows) + 1)
            - np.searchsorted(rows, np.arange(len(vectors)))[rows]
        )
        top_k = np.flatnonzero(rank <= k_values[rows])
        yield pa.record_batch(
            {
                "src": queries["src"].take(offset + rows[top_k]),
                "dst": words.take(columns[order[top_k]]),
                "similarity": cosines[order[top_k]],
                "rank": rank[top_k].astype(np.int32),
                "k": k_values[rows[top_k]],
            }
        )


class NearestNeighborAccumulator:
    """Accumulate each query's top-k neighbors across blocks, using its ``least`` cosine as a pruning threshold."""

    def __init__(self, queries: pa.RecordBatch, rounded: bool = True):
        self._sources = queries["src"]
        self._least = np.array(queries["least"])
        self._rounded = rounded
        query_ids = pa.array(np.arange(len(queries)))
        self._queries = queries.select(["vector", "k", "excluded"]).append_column(
            "src", query_ids
        )
        self._best: list[pa.RecordBatch] = []

    def meet(self, rows: np.ndarray, block: WordBlock) -> None:
        """Search ``block`` for the queries at ``rows`` and merge the results into their top-k neighbors."""
        candidates = nearest_in_block(
            self._queries.take(rows), block, self._rounded, self._least[rows]
        )
        links = pa.concat_batches([*self._best, *candidates])
        cosines = links["similarity"].to_numpy()
        score = (
            np.rint(cosines * _MILLION).astype(np.int64) if self._rounded else cosines
        )
        sort_keys = [
            ("src", "ascending"),
            ("score", "descending"),
            ("dst", "ascending"),
        ]
        links = (
            links.append_column("score", pa.array(score))
            .sort_by(sort_keys)
            .drop_columns("score")
        )
        query_ids = links["src"].to_numpy()
        k_values = links["k"].to_numpy()
        rank = (
            np.arange(1, len(query_ids) + 1)
            - sizes_to_offsets(np.bincount(query_ids))[query_ids]
        ).astype(np.int32)
        np.maximum.at(
            self._least,
            query_ids[rank == k_values],
            links["similarity"].to_numpy()[rank == k_values],
        )
        self._best = [
            _with_column(links, "rank", pa.array(rank)).filter(rank <= k_values)
        ]

    def links(self) -> list[pa.RecordBatch]:
        """Return the accumulated neighbors with the same schema as ``nearest_in_block``."""
        return [
            _with_column(links, "src", self._sources.take(links["src"]))
            for links in self._best
        ]


def nearest_to_members(
    wanted: pa.RecordBatch, block: WordBlock, rounded: bool = True
) -> Iterator[pa.RecordBatch]:
    """Find the ``k`` nearest other words for each row (``src``, ``k``) whose ``src`` is in the block."""
    words, matrix = block
    word_indices = lookup_indices(wanted["src"], words)
    members = wanted.filter(word_indices >= 0)
    queries = {
        "src": members["src"],
        "vector": from_matrix(matrix[word_indices[word_indices >= 0]]),
        "k": members["k"],
        "excluded": to_list_array(np.arange(len(members) + 1), members["src"]),
    }
    return nearest_in_block(pa.record_batch(queries), block, rounded)


def pairs_in_block(
    queries: pa.RecordBatch, block: WordBlock, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield pairs of a query (``src``, ``vector``) and a block word with a cosine of at least ``threshold``.

    Each pair is ordered lexicographically. ``at_home`` marks a query from this block, whose words are then
    all queries too. To avoid duplicates, such a query is only paired with words that sort after it.
    """
    words, matrix = block
    is_nonzero = matrix.any(axis=1)
    for offset, vectors, approx_cosines in _approximate_cosines(queries, matrix):
        rows, columns, cosines = _score_candidates(
            vectors, matrix, approx_cosines, threshold
        )
        sources = queries["src"].take(offset + rows)
        targets = words.take(columns)
        smaller = pc.min_element_wise(sources, targets)
        larger = pc.max_element_wise(sources, targets)
        dedup_mask = pc.or_(
            pc.less(sources, targets), pc.invert(queries["at_home"].take(offset + rows))
        )
        pairs = pa.record_batch({"src": smaller, "dst": larger, "similarity": cosines})
        is_similar = (
            (cosines.round(6) >= threshold)
            & vectors.any(axis=1)[rows]
            & is_nonzero[columns]
        )
        yield pairs.filter(pc.and_(dedup_mask, is_similar))


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(name), name, values)


def _approximate_cosines(
    queries: pa.RecordBatch, matrix: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row offset, unit vectors and single-precision cosines with all words for each query mini-batch."""
    matrix_f32 = matrix.astype(np.float32)
    buffer = np.empty((min(_QUERY_BATCH_SIZE, len(queries)), len(matrix)), np.float32)
    for offset in range(0, len(queries) if len(matrix) else 0, _QUERY_BATCH_SIZE):
        vectors = normalize_rows(queries["vector"].slice(offset, _QUERY_BATCH_SIZE))
        yield offset, vectors, np.matmul(
            vectors.astype(np.float32), matrix_f32.T, out=buffer[: len(vectors)]
        )


def _top_k_lower_bound(approx_cosines: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's ``k``-th largest cosine: the smallest of its top ``k`` group maxima."""
    num_rows, num_columns = approx_cosines.shape
    num_groups = min(max(8 * int(k), 512), num_columns)
    maxima = (
        approx_cosines[:, : num_columns - num_columns % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    kth_index = max(num_groups - k, 0)
    return np.maximum(np.partition(maxima, kth_index, axis=1)[:, kth_index, None], -1)


def _score_candidates(
    vectors: np.ndarray,
    matrix: np.ndarray,
    approx_cosines: np.ndarray,
    least: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and exact cosine of every pair that might reach or tie with ``least``."""
    tolerance = 1 / _MILLION + 2 * (matrix.shape[1] + 2) * np.finfo(np.float32).eps
    rows, columns = np.divmod(
        np.flatnonzero(approx_cosines >= least - tolerance), len(matrix)
    )
    if len(rows) > len(matrix):
        return rows, columns, (vectors @ matrix.T)[rows, columns]
    return rows, columns, np.einsum("ij,ij->i", vectors[rows], matrix[columns])
