from __future__ import annotations

from hashlib import sha256

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import jobs
from topicloom.llm.decontamination import find_contamination

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def run_contamination_check(spark, documents, items):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    return find_contamination(
        made_up.create_documents_df(spark, documents), benchmark_df
    ).select(COLUMNS)


def test_edge_cases_match_brute_force(spark, as_if_large):
    passage = made_up.generate_text("passage", 60)
    items = [
        (10, passage.replace(" ", ", ")),
        (9, passage[100:260]),
        (9, made_up.generate_text("story", 13)),
        (8, "TWO words!"),
        (8, "TWO words!"),
        (7, "echo"),
        (6, made_up.generate_text(4, 12)),
        (5, made_up.generate_text("absent", 30)),
        (4, "words two"),
        (None, made_up.generate_text(3, 20)),
        (3, None),
        (2, " ... "),
    ]
    documents = made_up.make_edge_case_documents()
    assert_rows(
        run_contamination_check(spark, documents, items),
        brute_force.compute_contamination(documents, items),
    )


def test_contamination_requires_full_ngram_match_and_five_percent_overlap(spark):
    item = [f"q{i}" for i in range(13)]
    texts = [
        item + ["x"] * 247,
        ["x"] * 248 + item,
        item[:12],
        item[1:],
        [*item[:6], "x", *item[6:]],
    ]
    result_df = run_contamination_check(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
        [(1, " ".join(item))],
    )
    assert_rows(
        result_df.where("n_hit > 0"),
        [(0, 260, 13, ["1"], True), (1, 261, 13, ["1"], False)],
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_rows(
        run_contamination_check(spark, [(1, "some words")], []), [(1, 2, 0, [], False)]
    )


def test_sample_data_matches_brute_force(spark, sample_tables, sample_documents):
    items = spark.read.parquet(f"{sample_tables}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force.compute_contamination(
            sample_documents, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(jobs.benchmark_decontamination(spark, sample_tables), expected)
