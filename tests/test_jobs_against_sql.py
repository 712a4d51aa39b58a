"""Compare each job that has a reference SQL query against that query's result in DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from tests.comparing import assert_matches_sql
from topicloom import plans


def get_jobs_with_reference_sql():
    """Yield a test case for each job whose uppercased name is a constant in its sibling ``_sql`` module."""
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        jobs_module = importlib.import_module(f"topicloom.plans.{name}")
        queries = vars(importlib.import_module(f"topicloom.plans.{name}_sql"))
        for job_name, job in vars(jobs_module).items():
            if (
                getattr(job, "__module__", None) == jobs_module.__name__
                and job_name.upper() in queries
            ):
                yield pytest.param(job, queries[job_name.upper()], id=job_name)


@pytest.mark.parametrize(("job", "sql"), list(get_jobs_with_reference_sql()))
@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
