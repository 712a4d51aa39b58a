"""Check that every job handles empty input tables."""

from __future__ import annotations

import pytest

from tests.comparing import assert_rows
from topicloom.cli import discover_jobs

EMPTY_INPUT_ROWS = {
    "new_words_corpus": [("", 1, 0, 0.0, 0.0, 0.0)],
    "new_words_unlisted": [("无", 0.0)],
    "segment_accuracy": [("Base", 0, 0, 0, None), ("To", 0, 0, 0, None)],
}


@pytest.mark.parametrize("name", discover_jobs())
def test_job_on_empty_tables(spark, empty_tables, name):
    assert_rows(
        discover_jobs()[name](spark, empty_tables), EMPTY_INPUT_ROWS.get(name, [])
    )
