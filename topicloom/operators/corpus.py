"""Select and combine texts into a training corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import Day, to_day_column, window_bounds
from topicloom.functions.text import (
    is_short,
    is_trainable,
    starts_with_han,
    strip_white_space,
)

_DATE_WINDOW_SQL = """
    SELECT id, title, content, to_date(create_time) AS day
    FROM {table}
    WHERE create_time >= TIMESTAMP_NTZ '{start}' AND create_time < TIMESTAMP_NTZ '{end}'
"""


def id_in_range(min_id: int | None, max_id: int | None) -> Column:
    """Return an inclusive range predicate on ``id``. A bound of ``None`` leaves that side unbounded."""
    lower_bound_check = F.lit(True) if min_id is None else F.col("id") >= min_id
    return (
        lower_bound_check
        if max_id is None
        else lower_bound_check & (F.col("id") <= max_id)
    )


def date_window_sql(table: str, day: Day = None, look_back: int = 0) -> str:
    """Build a Spark SQL query for articles from ``day`` (default: today) and the previous ``look_back`` days."""
    start, end = window_bounds(day, look_back)
    return _DATE_WINDOW_SQL.format(table=table, start=start, end=end)


def filter_date_window(
    articles: DataFrame, day: Day = None, look_back: int = 0
) -> DataFrame:
    """Return the articles from ``day`` (default: today) and the previous ``look_back`` days."""
    return articles.sparkSession.sql(
        date_window_sql("{articles}", day, look_back), articles=articles
    )


def strip_articles(articles: DataFrame) -> DataFrame:
    """Remove whitespace from ``title`` and ``content`` and count the ``removed`` characters."""
    length_sql = "coalesce(length(title), 0) + coalesce(length(content), 0)"
    stripped = articles.select(
        "id",
        strip_white_space("title").alias("title"),
        strip_white_space("content").alias("content"),
        F.expr(length_sql).alias("raw_size"),
    )
    return stripped.selectExpr(
        "id", "title", "content", f"raw_size - ({length_sql}) AS removed"
    )


def build_filter_report(articles: DataFrame) -> DataFrame:
    """Report ``articles``, ``characters`` and ``share`` by ``day`` and training filter ``outcome``."""
    outcome = (
        F.when(F.isnull("content"), "null")
        .when(F.col("content") == "", "empty")
        .when(~starts_with_han("content"), "not_han")
        .when(is_short("content"), "too_short")
        .otherwise("kept")
    )
    return (
        articles.groupBy(to_day_column(), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("articles"),
            F.expr("coalesce(sum(length(content)), 0) AS characters"),
        )
        .selectExpr("*", "articles / sum(articles) OVER (PARTITION BY day) AS share")
    )


def list_files(files: DataFrame) -> DataFrame:
    """List files and their sizes in the root and its immediate subfolders, skipping hidden root entries."""
    return (
        files.withColumn("names", F.split("file_path", "/"))
        .where("size(names) <= 2 AND NOT startswith(file_path, '.')")
        .selectExpr(
            "file_path",
            "if(size(names) = 2, names[0], NULL) AS folder",
            "element_at(names, -1) AS file_name",
            "bigint(length(body)) AS characters",
        )
    )


def combine_corpora(
    articles: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Union the trainable texts from all three sources as ``source``, ``source_key`` and ``text``.

    Only files directly inside a top-level folder are included; neither name may start with ``.`` or ``_``.
    """
    visible_files = files.where(
        F.col("file_path").rlike(r"\A(?![._])[^/]*/(?![._])[^/]*\z")
    )
    return (
        articles.selectExpr(
            "'article' AS source", "string(id) AS source_key", "content AS text"
        )
        .union(visible_files.selectExpr("'file'", "file_path", "body"))
        .union(lines.selectExpr("'line'", "string(line_id)", "line"))
        .where(is_trainable("text"))
    )


def extract_short_words(lines: DataFrame) -> DataFrame:
    """Return each short line that starts with a Han character, unmodified, as a ``word``."""
    return lines.where(starts_with_han("line") & is_short("line")).selectExpr(
        "line AS word"
    )


def count_short_words(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each short word and add an ``in_dictionary`` flag."""
    counts = (
        extract_short_words(lines)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    known_words = dictionary.selectExpr("word", "true AS in_dictionary").distinct()
    return counts.join(known_words, "word", "left").fillna(False, "in_dictionary")
