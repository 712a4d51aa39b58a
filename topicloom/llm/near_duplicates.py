"""Near-duplicate document detection using fast similarity sketches, LSH banding and exact verification."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.frames import (
    select_valid_documents,
    apply_text_kernel,
    unique_column_name,
    join_results,
)
from topicloom.llm.groups import SimilaritySpec, find_first_occurrences
from topicloom.llm.kernels.arrays import as_struct, compute_digests, mix64, pack
from topicloom.llm.kernels.shingles import (
    JaccardMatcher,
    shingle_sets,
    similarity_sketches,
)
from topicloom.runtime import (
    MaterializedFrame,
    materialize_lookup_table,
    scratch_tables,
    store,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BAND_ROWS = 6
MISS_PROBABILITY = 1e-6


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    *,
    width: int = SHINGLE_WORDS,
    band_rows: int = BAND_ROWS,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Cluster near-duplicate ``documents``, adding the columns ``n_shingles``, ``component_id`` and ``kept``.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; shorter texts form a single
    shingle. Documents are linked if the Jaccard similarity of their full sets is at least ``threshold``. Candidate
    pairs must match in an LSH band of ``band_rows`` sketch values, and the band count is chosen so that a pair at the
    threshold is missed with probability at most ``miss_probability``. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and that document is kept.

    Texts that are null or contain no words are never linked. Neither are rows with a null id, which are kept and
    have a null component. Rows that share an id are evaluated by their own text; duplicate rows get the same result.
    """
    components = _find_duplicate_components(
        documents, threshold, width, band_rows, miss_probability
    )

    def build_result(match: Column) -> Column:
        component_id = F.coalesce(match["component_id"], F.col("doc_id"))
        return F.struct(
            F.coalesce(match["n_shingles"], F.lit(0)).alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    return join_results(documents, components, build_result)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with the input schema and one row per id and text."""
    components = _find_duplicate_components(
        documents, threshold, SHINGLE_WORDS, BAND_ROWS, MISS_PROBABILITY
    )
    component_col = unique_column_name(documents, "first")
    hash_col = unique_column_name(documents, "text_hash")
    joined = join_results(
        documents,
        components,
        lambda match: F.struct(match["component_id"].alias(component_col)),
    )
    canonical = joined.where(
        f"{component_col} IS NULL OR {component_col} = doc_id"
    ).withColumn(hash_col, F.xxhash64("text"))
    return canonical.dropDuplicates(["doc_id", hash_col]).drop(component_col, hash_col)


def compute_num_bands(threshold: float, band_rows: int, miss_probability: float) -> int:
    """Return the minimum LSH band count whose false negative rate at ``threshold`` is at most ``miss_probability``."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_probability) / math.log1p(-(threshold**band_rows)))
    )


def _find_duplicate_components(
    documents: DataFrame,
    threshold: float,
    width: int,
    band_rows: int,
    miss_probability: float,
) -> MaterializedFrame:
    """Return ``n_shingles`` for every text, and ``component_id`` for those linked to another text."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    n_bands = compute_num_bands(threshold, band_rows, miss_probability)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, counts = shingle_sets(texts, width)
        sketches = similarity_sketches(shingles, counts, n_bands * band_rows)
        band_keys = mix64(sketches).reshape(len(texts), n_bands, band_rows).sum(axis=2)
        digest = compute_digests(pack(shingles, counts))
        return as_struct(
            n_shingles=counts,
            digest=digest,
            sketch=pack(band_keys, np.full(len(texts), n_bands)),
        )

    with scratch_tables(documents.sparkSession) as materialize:

        def fetch_texts(items: DataFrame) -> DataFrame:
            item_keys = materialize_lookup_table(
                items.select("id", "place.*"), materialize
            )
            return (
                select_valid_documents(documents)
                .join(item_keys, ["doc_id", "version"])
                .select("id", "text")
            )

        doc_key = F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("version"),
        )
        signature = apply_text_kernel(
            compute_signatures, "n_shingles long, digest binary, sketch binary", "text"
        )
        signatures = documents.select(
            doc_key.alias("place"), signature.alias("signature")
        )
        signatures = materialize(signatures.select("place", "signature.*"))
        is_eligible = F.expr("n_shingles > 0 AND place.doc_id IS NOT NULL")
        similarity_spec = SimilaritySpec(
            8, partial(JaccardMatcher, width=width, threshold=exact_threshold)
        )
        first_occurrences = materialize_lookup_table(
            find_first_occurrences(
                signatures.where(is_eligible), similarity_spec, fetch_texts, materialize
            ),
            materialize,
        )
        component_id = F.when(is_eligible, F.col("first.doc_id")).alias("component_id")
        return store(
            signatures.join(first_occurrences, "digest", "left")
            .select("place.*", "n_shingles", component_id)
            .distinct()
        )
