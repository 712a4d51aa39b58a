"""Corpus-wide deduplication of exact and near-duplicate lines."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.edit_join import find_similar_edges
from topicloom.llm.edit_screen import prefilter_candidates
from topicloom.llm.frames import (
    select_valid_documents,
    apply_text_kernel,
    slice_batches,
    join_results,
)
from topicloom.llm.groups import SimilaritySpec, find_group_roots, link_items
from topicloom.llm.kernels.arrays import as_struct, byte_sizes, compute_digests, pack
from topicloom.llm.kernels.edit_distance import EditMatcher
from topicloom.llm.kernels.simhash import SimHasher
from topicloom.llm.kernels.words import (
    ALPHANUMERIC,
    encode_texts,
    decoded_lengths,
    single_spaced,
)
from topicloom.operators.graph_algorithms import contract_to_stars
from topicloom.runtime import (
    Materializer,
    MaterializedFrame,
    materialize_lookup_table,
    scratch_tables,
    small_batches,
    store,
)

MIN_SIMILARITY = 0.9
BLOCKS = 24
BLOCK_BYTES = 5

_PLACE = "place struct<doc_id: long, version: long, line: int>"
_DOCUMENT_BYTES = 4 << 20


def remove_repeated_lines(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    *,
    blocks: int = BLOCKS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate lines, adding ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``kept_text``.

    Lines are normalized before comparison: A-Z is lowercased and each run of ASCII punctuation and whitespace becomes
    one space. Lines with edit similarity of at least ``min_similarity`` are linked. In each connected component, the
    first line of the smallest ``doc_id`` is kept verbatim; all other occurrences are removed with their line endings.

    An exact prefilter excludes lines that cannot match any other. Candidates whose SimHashes match in at least one
    of ``blocks`` blocks are verified first, which connects large clusters of near-duplicates cheaply. An exact
    similarity join then finds the remaining edges, so ``blocks`` and ``block_bytes`` never affect the result.

    Lines without letters or digits are always kept. Null text has zero lines and stays null. Rows with a null id
    are left unchanged and do not affect other rows. Duplicate rows get the same result; different texts with the
    same id are ordered by hash.
    """
    if not 0 < min_similarity <= 1 or not 1 <= block_bytes <= 8:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and block_bytes from 1 to 8"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    similarity_spec = SimilaritySpec(
        block_bytes,
        lambda normalized: EditMatcher(normalized, threshold),
        EditMatcher.pairs,
    )
    spark = documents.sparkSession
    texts = select_valid_documents(documents)

    with scratch_tables(spark) as materialize:
        with small_batches(spark, _DOCUMENT_BYTES):
            exact_duplicates = store(
                _merge_by_document(
                    _find_duplicate_lines(
                        materialize(_hash_lines(texts)), "digest", materialize
                    )
                ),
                materialize,
            )
            flagged = texts.join(
                exact_duplicates.for_join(), ["doc_id", "version"], "left"
            )
            distinct_lines = (
                _extract_normalized_lines(flagged)
                .sortWithinPartitions("length")
                .withColumn("root", F.monotonically_increasing_id())
            )
            candidates = prefilter_candidates(
                materialize(distinct_lines), threshold, materialize
            ).withColumnRenamed("root", "id")
            lines = store(
                _add_fingerprints(candidates, SimHasher(blocks * block_bytes)),
                materialize,
                size="sum(length(sketch))",
            )
        roots = _group_similar_lines(lines, similarity_spec, threshold, materialize)
        members = materialize(
            lines.rows.join(roots.for_join(), "id").select("place", "root")
        )
        all_duplicates = store(
            _merge_by_document(
                exact_duplicates.rows.union(
                    _find_duplicate_lines(members, "root", materialize)
                )
            )
        )

    def build_result(match: Column) -> Column:
        schema = "n_lines long, removed_lines array<int>, kept_text string"
        return apply_text_kernel(
            _drop_lines, schema, "text", F.coalesce(match["numbers"], F.array())
        )

    return join_results(documents, all_duplicates, build_result)


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Normalize case, punctuation and whitespace in ``lines`` for comparison."""
    return single_spaced(lines, ALPHANUMERIC)


def _group_similar_lines(
    lines: MaterializedFrame,
    similarity_spec: SimilaritySpec,
    threshold: Fraction,
    materialize: Materializer,
) -> MaterializedFrame:
    """Return the ``id`` and connected component ``root`` of each line that has a near-duplicate."""
    star_edges = link_items(lines, similarity_spec, materialize)
    roots = find_group_roots(star_edges, materialize)
    lines_with_roots = lines.rows.join(roots.for_join(), "id", "left").selectExpr(
        "coalesce(root, id) AS root", "text", "length"
    )
    missed_edges = find_similar_edges(
        lines_with_roots, threshold, materialize, screened=True
    )
    return find_group_roots(
        contract_to_stars(missed_edges.union(star_edges)), materialize
    )


def _find_duplicate_lines(
    lines: DataFrame, group_col: str, materialize: Materializer
) -> DataFrame:
    """Return the document key and line number (as a ``numbers`` array) of all but the first ``place`` per group."""
    groups = lines.groupBy(group_col).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    duplicates = lines.join(
        materialize_lookup_table(groups.where("size > 1").drop("size"), materialize),
        group_col,
    ).where("place != first")
    return duplicates.selectExpr(
        "place.doc_id", "place.version", "array(place.line) AS numbers"
    )


def _merge_by_document(duplicates: DataFrame) -> DataFrame:
    merged = F.expr(
        "sort_array(array_distinct(flatten(collect_list(numbers)))) AS numbers"
    )
    return duplicates.groupBy("doc_id", "version").agg(merged)


def _lines(documents: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield line locations and normalized text, skipping lines that normalize to empty or are listed in ``numbers``."""
    for batch in slice_batches(documents, 2 * _DOCUMENT_BYTES):
        split = pc.split_pattern(batch["text"].cast(pa.large_binary()), "\n")
        offsets = split.offsets.to_numpy()
        row_indices = pc.list_parent_indices(split).to_numpy()
        line_numbers = (np.arange(len(row_indices)) - offsets[row_indices]).astype(
            np.int32
        )
        locations = as_struct(
            doc_id=batch["doc_id"].take(row_indices),
            version=batch["version"].take(row_indices),
            line=line_numbers,
        )
        keep_mask = byte_sizes(split.flatten()) > 0
        if "numbers" in batch.schema.names:
            counts = pc.list_value_length(batch["numbers"]).fill_null(0).to_numpy()
            keep_mask[
                np.repeat(offsets[:-1], counts) + batch["numbers"].flatten().to_numpy()
            ] = False
        for lines in slice_batches(
            [
                pa.record_batch({"place": locations, "text": split.flatten()}).filter(
                    keep_mask
                )
            ]
        ):
            normalized = normalize_lines(lines["text"])
            has_words = byte_sizes(normalized) > 0
            yield lines["place"].filter(has_words), normalized.filter(has_words)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the location (``place``) and ``digest`` of each non-empty normalized line."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"place": locations, "digest": compute_digests(normalized)})
            for locations, normalized in _lines(batches)
        )

    return texts.mapInArrow(hash_batches, f"{_PLACE}, digest binary")


def _extract_normalized_lines(texts: DataFrame) -> DataFrame:
    """Return the location (``place``), ``text`` and ``length`` of each normalized line not listed in ``numbers``."""

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations, normalized in _lines(batches):
            yield pa.record_batch(
                {
                    "place": locations,
                    "text": normalized,
                    "length": decoded_lengths(normalized),
                }
            )

    return texts.mapInArrow(extract_lines, f"{_PLACE}, text string, length long")


def _add_fingerprints(lines: DataFrame, simhash: SimHasher) -> DataFrame:
    """Add a ``sketch`` column containing the SimHash fingerprint of ``text``."""

    def compute_fingerprints(normalized: pa.Array) -> pa.Array:
        hashes = simhash(normalized)
        return pack(hashes, np.full(len(normalized), hashes.shape[1]))

    return lines.withColumn(
        "sketch", apply_text_kernel(compute_fingerprints, "binary", "text")
    )


def _drop_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    output_texts = encode_texts(texts)
    for row in np.flatnonzero(pc.list_value_length(numbers).to_numpy()).tolist():
        to_remove = set(numbers[row].values.to_numpy().tolist())
        output_texts[row] = b"\n".join(
            line
            for i, line in enumerate(output_texts[row].split(b"\n"))
            if i not in to_remove
        )
    return as_struct(
        n_lines=pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1).fill_null(
            0
        ),
        removed_lines=numbers,
        kept_text=pa.array(
            output_texts,
            pa.binary(),
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        ).view(pa.string()),
    )
