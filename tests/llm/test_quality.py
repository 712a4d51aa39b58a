from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import jobs, quality_rules
from topicloom.llm.quality import order_rules, plan_cascade, run_rules
from topicloom.llm.quality_rules import (
    CHARACTERS,
    LINES,
    REPEATS,
    STANDARD_RULES,
    WORDS,
    Measure,
    Rule,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_edge_case_counts_match_brute_force(spark):
    documents = made_up.make_edge_case_documents()
    documents_df = made_up.create_documents_df(spark, documents)
    result_df = plan_cascade(documents_df).apply(
        documents_df, [WORDS, CHARACTERS, LINES, REPEATS]
    )
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [
            (doc_id, *brute_force.compute_quality_counts(text))
            for doc_id, text in documents
        ],
    )
    assert result_df.where(
        "kept AND n_words < 50 OR kept = isnotnull(rejected_by)"
    ).isEmpty()


def test_each_rule_rejects_violating_text_and_keeps_clean_text():
    clean_text = made_up.generate_text(1, 80)
    # Synthetic low-quality and toxic text.
    violations_by_rule = {
        "too_short": made_up.generate_text(1, quality_rules.MIN_WORDS - 1),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text + "\nmore" * 9,
        "short_words": " ".join(clean_text),
        "long_words": clean_text.replace(" ", ""),
        "symbols": clean_text.replace(" ", " | "),
        "few_letters": " ".join(map(str, range(100))),
        "shouting": clean_text.upper(),
        "insults": f"{clean_text} you Idiot, you moron!",
    }
    for rule in STANDARD_RULES:
        assert run_rules(
            pa.array([clean_text, violations_by_rule[rule.name]]), [rule]
        ).field("kept").to_pylist() == [True, False]


def test_later_rules_skip_rejected_rows():
    seen_texts = []

    def record_inputs(texts):
        seen_texts.extend(texts.to_pylist())
        return {"watched": np.zeros(len(texts))}

    texts = ["short", made_up.generate_text(1, 80), None]
    spy_rule = Rule(
        "late",
        (Measure(("watched",), record_inputs),),
        lambda counts: counts["watched"] > 0,
    )
    run_rules(pa.array(texts), [STANDARD_RULES[0], spy_rule])
    assert seen_texts == [texts[1]]


def test_rules_are_ordered_by_new_rejections_per_marginal_cost():
    rules = [
        Rule(name, (measure,), None)
        for name, measure in zip("abcd", [REPEATS, LINES, WORDS, WORDS])
    ]
    outcome_counts = {
        (1, 0, 0, 0): 40,
        (0, 1, 1, 0): 20,
        (0, 0, 0, 1): 1,
        (0, 0, 0, 0): 39,
    }
    cascade = order_rules(
        rules, {REPEATS: 10.0, LINES: 2.0, WORDS: 1.0}, outcome_counts
    )
    assert [step.rule.name for step in cascade.steps] == ["c", "d", "a", "b"]
    assert cascade.steps[0].rejection == 0.2


def test_sample_matches_brute_force_counts_and_quality_labels(
    spark, sample_tables, sample_documents
):
    result_df = jobs.quality_rules(spark, sample_tables).checkpoint()
    expected_counts = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in sample_documents
    ]
    assert_rows(
        result_df.drop("kept"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_counts],
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    labeled_df = result_df.join(
        spark.read.parquet(f"{sample_tables}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.where("NOT base_failed AND toxic = 0")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.99
    )
