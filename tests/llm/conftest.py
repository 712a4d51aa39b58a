from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from topicloom.llm.exchange import BLOCK_BYTES_KEY


@pytest.fixture
def as_if_large(without_broadcasts, configure):
    """Force the large-input code paths on small inputs: no broadcasts, many blocks, split clusters and texts."""
    configure({BLOCK_BYTES_KEY: "16000"})


@pytest.fixture(scope="session")
def sample_documents(sample_tables) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
