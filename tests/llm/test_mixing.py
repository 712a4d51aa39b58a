from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import made_up
from topicloom.llm.mixing import mix_sources, compute_source_rates


def create_corpus_df(spark, num_docs=20_000):
    source_expr = "CASE WHEN id < 4 THEN 'tiny' WHEN id % 10 = 0 THEN NULL WHEN id % 10 < 3 THEN 'cold' ELSE 'hot' END"
    return spark.range(num_docs).selectExpr(
        "id AS doc_id", "'' AS text", f"{source_expr} AS source", "id % 10 AS n_chars"
    )


def test_source_counts_match_weights_at_high_sampling_rates(spark, either_way):
    mixed_rows = mix_sources(
        create_corpus_df(spark), {"hot": 1, None: 1, "tiny": 2, "absent": 5}, epochs=2
    ).collect()
    expected = {"hot": 10_000, None: 10_000, "tiny": 20_000}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected, rel=0.04
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)


def test_copy_counts_follow_poisson_distribution(spark):
    mixed_df = mix_sources(
        create_corpus_df(spark).withColumn("source", F.lit("one")), epochs=1.5
    )
    histogram = Counter(Counter(row.doc_id for row in mixed_df.collect()).values())
    for count in range(1, 6):
        assert histogram[count] / 20_000 == pytest.approx(
            math.exp(-1.5) * 1.5**count / math.factorial(count), abs=0.01
        )


def test_row_order_is_randomized_and_depends_only_on_seed(spark):
    documents_df = create_corpus_df(spark, 500)
    runs = (
        mix_sources(documents_df),
        mix_sources(documents_df.repartition(7)),
        mix_sources(documents_df, seed=1),
    )
    baseline_ids, repartitioned_ids, reseeded_ids = (
        [row.doc_id for row in run.collect()] for run in runs
    )
    assert (
        baseline_ids == repartitioned_ids
        and baseline_ids != reseeded_ids
        and baseline_ids != sorted(baseline_ids)
    )


def test_default_weights_are_derived_from_source_size(spark):
    df = spark.createDataFrame(
        [("a", 90), ("a", None), ("b", 10), ("c", 0)], "source string, n_chars long"
    )
    rates = dict(
        compute_source_rates(df, size=F.col("n_chars"))
        .select("source", "rate")
        .collect()
    )
    assert rates == pytest.approx({"a": 75 / 90, "b": 25 / 10, "c": 0})


def test_preserves_edge_case_rows_without_python_udfs(spark, capsys):
    documents = made_up.make_edge_case_documents()
    mixed_df = mix_sources(
        made_up.create_documents_df(spark, documents).withColumn(
            "source", F.lit("one")
        ),
        epochs=25,
    )
    rows = mixed_df.select("doc_id", "text", "copies", "_law").collect()
    assert Counter(row[:2] for row in rows) == {
        row[:2]: row.copies * documents.count(row[:2]) for row in rows
    }
    assert {(*row[:2], row._law) for row in rows} == {
        (*document, "mine") for document in documents
    }
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
