"""Read UTF-8 text by line or as whole files. Spark skips empty files and names that start with ``.`` or ``_``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.ranking import number_rows
from topicloom.runtime import get_parallelism
from topicloom.sources.filesystem import absolute_path, full_uri

# Spark reports file paths as URIs, where a plus sign is literal and must not be decoded as a space.
_FILE_PATH = "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"


def read_lines(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """Read a file, or a directory recursively, into ``line_id``, ``file_name`` and ``line`` columns.

    If ``ordered`` is set, lines are numbered consecutively from 1 across files in path order, which requires
    a sort. Otherwise, ids are only guaranteed to be unique.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        f"{_FILE_PATH} AS file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "make_valid_utf8(value) AS line",
    )
    if ordered:
        numbered_df = number_rows(
            lines_df, ["file_path", "block", "line_id"], "number"
        ).rows
        lines_df = numbered_df.withColumn("line_id", F.col("number") + 1)
    return lines_df.selectExpr(
        "line_id", "substring_index(file_path, '/', -1) AS file_name", "line"
    )


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Read files recursively into ``file_path`` (relative to ``root``) and ``body`` columns, one row per file."""
    prefix = absolute_path(spark, root).rstrip("/") + "/"
    return spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(
        F.expr(f"substr({_FILE_PATH}, {len(prefix) + 1}) AS file_path"),
        F.expr("make_valid_utf8(value) AS body"),
    )


def read_every_file(spark: SparkSession, root: str) -> DataFrame:
    """Like ``read_whole_files``, but include empty and hidden files. Requires a filesystem that PyArrow supports.

    The driver lists only the top-level entries. Subdirectories are listed in one stage and files are read in
    another, so all cores are used even when one directory contains most of the files.
    """
    filesystem, base_path = fs.FileSystem.from_uri(full_uri(spark, root))
    prefix = base_path.rstrip("/") + "/"

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in filesystem.get_file_info(batch["path"].to_pylist()):
                is_dir = entry.type == fs.FileType.Directory
                infos = (
                    filesystem.get_file_info(
                        fs.FileSelector(entry.path, recursive=True)
                    )
                    if is_dir
                    else [entry]
                )
                yield pa.record_batch(
                    [[info.path for info in infos if info.is_file]], schema=batch.schema
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with filesystem.open_input_stream(path) as file:
                    body = file.read().decode(errors="replace")
                yield pa.record_batch(
                    {"file_path": [path.removeprefix(prefix)], "body": [body]}
                )

    entry_paths = pa.array(
        [entry.path for entry in filesystem.get_file_info(fs.FileSelector(base_path))],
        pa.string(),
    )
    top_level_df = spark.createDataFrame(pa.table({"path": entry_paths})).repartition(
        get_parallelism(spark)
    )
    paths_df = top_level_df.mapInArrow(list_files, "path string").repartition(
        get_parallelism(spark), "path"
    )
    return paths_df.mapInArrow(read_files, "file_path string, body string")
