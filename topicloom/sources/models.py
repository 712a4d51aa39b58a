"""Save and load word vector models, stored as Parquet tables with ``word`` and ``vector`` columns.

Each save writes a new ``version-N`` subdirectory of the model directory, and each load reads the latest complete
version. A failed save therefore leaves the model intact, and jobs reading an older version can still finish.
Older versions are never loaded again and can be expired.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.filesystem import (
    list_entry_names,
    exists,
    is_file,
    is_write_complete,
)
from topicloom.sources.sinks import write_table
from topicloom.sources.tables import conform_to_schema

_VERSION = re.compile(r"version-([1-9]\d*)")


class ModelNotReady(FileNotFoundError):
    """Raised when a model is missing or only partially written."""


def save_model(vectors_df: DataFrame, path: str) -> DataFrame:
    """Save ``vectors_df``, including any extra columns, as a new model version at ``path`` and read it back."""
    conform_to_schema(vectors_df, "word_vectors")
    next_version = max(_list_versions(vectors_df.sparkSession, path), default=0) + 1
    return write_table(vectors_df, f"{path}/version-{next_version}")


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains at least one complete model version."""
    return _find_latest_version_path(spark, path) is not None


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load ``word`` and ``vector`` from ``save_model`` output, a Parquet table, or a saved Spark Word2Vec model."""
    data_path = _find_latest_version_path(spark, path) or (
        f"{path}/data" if exists(spark, f"{path}/metadata") else path
    )
    return conform_to_schema(read_model_table(spark, data_path), "word_vectors")


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any model stored as a Parquet table, raising ``ModelNotReady`` if it is missing or incomplete."""
    if not exists(spark, path):
        raise ModelNotReady(f"there is no model at {path}")
    if not is_file(spark, path) and not is_write_complete(spark, path):
        raise ModelNotReady(f"the model at {path} is only half written; save it again")
    return spark.read.parquet(path)


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_VERSION.fullmatch, list_entry_names(spark, path))
        if match
    ]


def _find_latest_version_path(spark: SparkSession, path: str) -> str | None:
    version_dirs = (
        f"{path}/version-{version}"
        for version in sorted(_list_versions(spark, path), reverse=True)
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if is_write_complete(spark, version_dir)
        ),
        None,
    )
