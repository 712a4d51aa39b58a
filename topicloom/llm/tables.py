"""Readers for the corpus tables, each stored as a ``NAME.parquet`` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.runtime import repartition_if_small
from topicloom.sources.tables import table_path


def read_documents(
    spark: SparkSession, tables_dir: str, dealt_out: bool = True
) -> DataFrame:
    """Read ``doc_id``, ``text``, ``source`` and any other columns; ``dealt_out`` repartitions small inputs to use all cores."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return repartition_if_small(documents, "doc_id") if dealt_out else documents


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` of raw web pages."""
    return repartition_if_small(
        spark.read.parquet(table_path(tables_dir, "pages")), "page_id"
    )


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of evaluation items that must be excluded from training."""
    return spark.read.parquet(table_path(tables_dir, "benchmark"))
