from __future__ import annotations

import textwrap

import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.llm import brute_force, made_up
from topicloom.llm import jobs
from topicloom.llm.license_templates import STANDARD_TEMPLATES
from topicloom.llm.licenses import TemplateIndex, scan_licenses

FULL_TEXTS = {
    name: " ".join(text.split()) for name, text in STANDARD_TEMPLATES if len(text) > 150
}


def test_detects_embedded_and_reformatted_license_notices(spark):
    filler = made_up.generate_text(1, 30_000)
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    header = textwrap.indent(textwrap.fill(FULL_TEXTS["MIT"].upper(), 50), " * ")
    expected = {
        f"/* Copyright 2020 Nobody\n{header}\n */\n{filler}": ["MIT"],
        f"{filler}. Licensed under CC BY-NC 4.0. {filler}": ["CC-BY-NC-4.0"],
        f"All rights reserved.\n{filler}\n{FULL_TEXTS['BSD-2-Clause']}": [
            "BSD-2-Clause",
            all_rights_reserved,
        ],
        FULL_TEXTS["Apache-2.0"]: ["Apache-2.0"],
        "Released under the bridge. All rights are under the license of the king.": [],
    }
    scanned_df = scan_licenses(
        made_up.create_documents_df(spark, list(enumerate(expected)))
    )
    assert_rows(
        scanned_df.select("doc_id", "matches.license"), enumerate(expected.values())
    )


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_length_filter_retains_best_matching_template(name):
    index = TemplateIndex(STANDARD_TEMPLATES, 0.8)
    normalized = " ".join(brute_force.alphanumeric_words(FULL_TEXTS[name]))
    texts = [
        made_up.edited(normalized, 3, name)[: len(normalized) * tenths // 10]
        for tenths in range(5, 11)
    ]
    for text, matches in zip(texts, index.scan(pa.array(texts)).to_pylist()):
        best_score = max(
            brute_force.dice(text, template.text) for template in STANDARD_TEMPLATES
        )
        assert [match["dice"] for match in matches] == (
            [best_score] if best_score >= 0.8 else []
        )
    assert len(index.candidates(normalized.count(" "))) < 20


def test_edge_case_documents_match_no_license(spark):
    documents = made_up.make_edge_case_documents()
    scanned_df = scan_licenses(made_up.create_documents_df(spark, documents)).select(
        "doc_id", "license", "dice", "matches", "_result"
    )
    assert_rows(
        scanned_df, [(doc_id, None, None, [], "mine") for doc_id, _ in documents]
    )


def test_detects_all_license_notices_in_sample(spark, sample_tables, sample_documents):
    licenses_by_doc = dict(
        jobs.license_scan(spark, sample_tables).select("doc_id", "licenses").collect()
    )
    for doc_id, text in sample_documents:
        assert bool(licenses_by_doc[doc_id]) == (
            "icense" in text or "rights reserved" in text
        )
        assert ("MIT" in licenses_by_doc[doc_id]) == ("MIT License" in text)
