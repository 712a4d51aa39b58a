from __future__ import annotations

import random
from hashlib import sha256

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import jobs
from topicloom.llm.spans import merge_spans
from topicloom.llm.suffixes import (
    rank_widths,
    remove_repeated_bytes,
    find_repeated_spans,
    split_into_pieces,
)
from topicloom.runtime import materialize


def test_rank_widths_double_until_length_threshold():
    assert [rank_widths(length) for length in (2, 16, 50)] == [
        [1, 2],
        [8, 16],
        [7, 13, 25, 50],
    ]


def test_handles_edge_cases_and_duplicates_at_length_threshold(spark, as_if_large):
    digits = "".join(map(str, range(100, 140)))
    boundary_docs = [
        (50, digits),
        (51, digits[7:57]),
        (52, f"-{digits[:49]}-"),
        (53, "é" * 25),
        (54, "è" + "é" * 25 + "è"),
    ]
    documents = made_up.make_edge_case_documents() + boundary_docs
    deduped_df = remove_repeated_bytes(made_up.create_documents_df(spark, documents))
    assert_rows(
        deduped_df.select("doc_id", "kept_bytes", "spans"),
        brute_force.repeated_bytes(documents, 50),
    )


def test_suffix_ranking_matches_brute_force_without_prefiltering(spark):
    documents = [
        (doc_id, "".join(random.Random(doc_id).choices("\0a", k=900)))
        for doc_id in range(12)
    ]
    spans = find_repeated_spans(
        split_into_pieces(made_up.create_documents_df(spark, documents), 21),
        21,
        materialize,
    )
    expected = [
        (doc_id, doc_spans)
        for doc_id, _, doc_spans in brute_force.repeated_bytes(documents, 21)
        if doc_spans
    ]
    assert expected
    assert_rows(
        merge_spans(spans).rows.selectExpr("doc_id", "arrays_zip(starts, stops)"),
        expected,
    )


def test_matches_brute_force_on_sample(spark, sample_tables, sample_documents):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in sample_documents}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in brute_force.repeated_bytes(
            sample_documents, 50
        )
    ]
    assert_rows(jobs.suffix_array_dedup(spark, sample_tables), expected)
