from __future__ import annotations

from hashlib import sha256

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import jobs
from topicloom.llm.substrings import level_widths, remove_repeated_windows


def test_level_widths_double_until_window_size():
    assert [level_widths(window) for window in (3, 20, 50)] == [
        [3],
        [5, 10, 20],
        [7, 13, 25, 50],
    ]


def test_handles_edge_cases_and_duplicates_at_window_size(spark, as_if_large):
    boundary_docs = [
        (50, made_up.generate_text("edge", 30)),
        (51, made_up.generate_text("edge", 20)),
        (52, made_up.generate_text("edge", 19) + " no"),
    ]
    documents = made_up.make_edge_case_documents() + boundary_docs
    deduped_df = remove_repeated_windows(
        made_up.create_documents_df(spark, documents), keep_layout=False
    )
    expected = brute_force.repeated_windows(documents, 20)
    assert_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept_text"), expected
    )


def test_preserves_whitespace_and_reports_spans_as_word_offsets(spark):
    documents = [(1, "a b c"), (2, " x\n\na  b\tc y\nz a b c"), (3, "A b c")]
    deduped_df = remove_repeated_windows(
        made_up.create_documents_df(spark, documents), window=3
    ).select("kept_text", "spans", "start")
    assert_rows(
        deduped_df,
        [
            ("a b c", [], "mine"),
            (" x\n\ny\nz ", [(1, 4), (6, 9)], "mine"),
            ("A b c", [], "mine"),
        ],
    )


def test_corpus_without_duplicates_is_unchanged(spark):
    documents = [(1, made_up.generate_text(1, 50)), (2, made_up.generate_text(2, 50))]
    assert_rows(
        remove_repeated_windows(made_up.create_documents_df(spark, documents)).select(
            "doc_id", "kept_text"
        ),
        documents,
    )


def test_matches_brute_force_on_sample(spark, sample_tables, sample_documents):
    expected = brute_force.repeated_windows(sample_documents, 20)
    expected_hashed = [
        (*counts, sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in expected
    ]
    assert_rows(jobs.substring_dedup(spark, sample_tables), expected_hashed)
