from __future__ import annotations

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import jobs
from topicloom.llm.near_duplicates import compute_num_bands, find_near_duplicates


def run_near_dedup(spark, documents, threshold):
    result_df = find_near_duplicates(
        made_up.create_documents_df(spark, documents), threshold
    )
    return result_df.select("doc_id", "n_shingles", "component_id", "kept")


def test_handles_edge_cases_transitive_duplicates_and_exact_threshold(spark):
    words = [f"w{i}" for i in range(400)]
    chain_docs = [
        (200 - step, " ".join(words[100 + 6 * step : 204 + 6 * step]))
        for step in range(25)
    ]
    boundary_docs = [
        (300, " ".join(words[:24])),
        (301, " ".join(words[:21])),
        (302, " ".join(words[4:24])),
    ]
    documents = made_up.make_edge_case_documents() + chain_docs + boundary_docs
    expected = list(brute_force.near_duplicates(documents, 0.85))
    assert {
        (200, 100, 176, False),
        (301, 17, 300, False),
        (302, 16, 302, True),
        (25, 1, 24, False),
    } <= set(expected)
    assert_rows(run_near_dedup(spark, documents, 0.85), expected)


def test_splitting_oversized_group_preserves_components(spark, as_if_large):
    base_text = made_up.generate_text("hot", 120)
    variants = [made_up.edited(base_text, 1 + seed % 4, seed) for seed in range(120)]
    documents = list(
        enumerate(
            variants
            + [f"{variant} more" for variant in variants[::3]]
            + [variants[0]] * 40
        )
    )
    expected = list(brute_force.near_duplicates(documents, 0.8))
    assert 20 < len({row[2] for row in expected}) < 100
    assert_rows(run_near_dedup(spark, documents, 0.8), expected)


def test_num_bands_is_minimal_for_target_false_negative_rate():
    num_bands = compute_num_bands(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** num_bands <= 1e-6 < (1 - 0.85**6) ** (num_bands - 1)


def test_matches_brute_force_on_sample(spark, sample_tables, sample_documents):
    assert_rows(
        jobs.minhash_near_dedup(spark, sample_tables),
        brute_force.near_duplicates(sample_documents, 0.85),
    )
