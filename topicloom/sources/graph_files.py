"""Readers and writers for the text formats used to publish graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources.sinks import create_overwrite_writer

EDGE_COLUMNS = ["src_idx", "src", "dst_idx", "dst"]
_EDGE_SCHEMA = "src_idx bigint, src string, dst_idx bigint, dst string"
_UNQUOTED_EDGE = r"(?s)\A([0-9]+),(.+),([0-9]+),(.+)\z"
# RFC 4180 quoting. Whitespace in words is preserved, and a fixed line separator preserves embedded line breaks.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def topic_list_path(edge_path: str) -> str:
    """Return the directory for a graph's topic list, a sibling of ``edge_path``."""
    return edge_path.rstrip("/") + "topic"


def write_edge_list(edges: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with headerless ``src_idx,src,dst_idx,dst`` CSV, quoted where needed."""
    create_overwrite_writer(
        _repartition_for_output(edges.select(EDGE_COLUMNS), single_file), path
    ).options(**_CSV_OPTIONS).csv(path)


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge list written by ``write_edge_list``."""
    edges = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=_EDGE_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return edges.fillna("", ["src", "dst"])


def parse_unquoted_edges(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column as the legacy unquoted edge format, in which words may contain commas.

    Returns each distinct line with its occurrence count (``copies``) and number of possible parses
    (``readings``). The edge columns are null unless there is exactly one parse.
    """
    after_first_index = F.regexp_extract("line", r"(?s)\A[0-9]+,(.*)", 1)
    parse_count = F.regexp_count(after_first_index, F.lit("(?s).(?=,[0-9]+,.)"))
    fields = [
        F.when(
            F.col("readings") == 1, F.regexp_extract("line", _UNQUOTED_EDGE, group)
        ).alias(name)
        for group, name in enumerate(EDGE_COLUMNS, 1)
    ]
    return (
        lines.groupBy("line")
        .agg(F.count("*").alias("copies"))
        .withColumn("readings", parse_count)
        .select("*", *fields)
        .withColumns(
            {name: F.col(name).try_cast("bigint") for name in ("src_idx", "dst_idx")}
        )
    )


def format_topic_lines(topics: DataFrame) -> DataFrame:
    """Return ``topic``, ``weight`` and a ``line`` formatted as ``(topic,weight)``.

    The weight is formatted with one decimal place and never in scientific notation.
    """
    return topics.selectExpr(
        "topic",
        "weight",
        "concat('(', topic, ',', CAST(weight AS decimal(20, 1)), ')') AS line",
    )


def write_topic_list(topics: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``topics`` as text, formatted by ``format_topic_lines``."""
    create_overwrite_writer(
        _repartition_for_output(format_topic_lines(topics).select("line"), single_file),
        path,
    ).text(path)


def _repartition_for_output(rows: DataFrame, single_file: bool) -> DataFrame:
    """Repartition to one partition if ``single_file``. Unlike ``coalesce``, this keeps upstream stages parallel."""
    return rows.repartition(1) if single_file else rows
