"""Check end-to-end job output, including digests, against reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows
from topicloom.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "sql", "finding"),
    [
        pytest.param(
            jobs.benchmark_decontamination,
            jobs_sql.BENCHMARK_DECONTAMINATION,
            "contaminated",
            id="hits",
        ),
        pytest.param(
            jobs.minhash_near_dedup,
            jobs_sql.MINHASH_NEAR_DEDUP,
            "NOT kept",
            id="near copies",
        ),
        pytest.param(
            jobs.substring_dedup,
            jobs_sql.SUBSTRING_DEDUP,
            "n_removed > 0",
            id="repeated windows",
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_tables, job, sql, finding):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, pq.read_table(f"{sample_tables}/{name}.parquet"))
        conn.execute(f"CREATE TABLE expected AS {sql}")
        expected = conn.table("expected")
        actual = job(spark, sample_tables)
        assert expected.filter(finding).fetchall()
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())
