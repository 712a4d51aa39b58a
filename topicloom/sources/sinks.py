"""Write output tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from topicloom.sources.filesystem import list_entry_names

# Entries Spark creates in an output directory: data files, checksums, partitions, success markers and staging data.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-.*|\w+=.*|\.?_SUCCESS.*|_temporary|\.spark-staging-.*"
)


class NotAnOutput(FileExistsError):
    """Raised when an output path contains anything other than previous Spark output."""


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` holds only complete or partial Spark output."""
    for name in list_entry_names(frame.sparkSession, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise NotAnOutput(
                f"{path} holds {name}, which no job wrote; choose another path"
            )
    return frame.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` to ``path`` as Parquet, overwriting any existing table, and read it back."""
    output_df = (
        frame if partition_by is None else _rebalance_by_partition(frame, partition_by)
    )
    create_overwrite_writer(output_df, path).parquet(path, partitionBy=partition_by)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def replace_partitions(frame: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions of the table at ``path`` that appear in ``frame``."""
    writer = (
        _rebalance_by_partition(frame, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path, partitionBy=partition_by)


def _rebalance_by_partition(frame: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance on ``partition_col`` to avoid small files. Unlike ``repartition``, this splits skewed partitions."""
    return frame.hint("rebalance", F.col(partition_col))
