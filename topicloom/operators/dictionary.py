"""Parse dictionaries and word lists from raw lines.

A dictionary line has the format ``word<TAB>tag<TAB>frequency``. Input rows have the columns
``line_id`` (load order), ``file_name`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import parse_count, strip_white_space, trim_padding

# Defaults for entries with a missing or unparseable frequency.
DEFAULT_TAG = "userDefine"
DEFAULT_FREQ = 10


def dictionary_words(lines: DataFrame) -> DataFrame:
    """Extract each non-empty ``word``, keeping duplicates. This is sufficient for basic segmentation."""
    return lines.select(_field(0).alias("word")).where("word != ''")


def load_dictionary(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate by ``word``, keeping the last line's ``tag``, ``freq``, ``line_id`` and ``file_name``."""
    parsed = lines.withColumns(
        {"word": _field(0), "tag": _field(1), "freq": parse_count(_raw_field(2))}
    )
    entry_sql = f"""struct(if(freq IS NULL, '{DEFAULT_TAG}', tag) AS tag, coalesce(freq, {DEFAULT_FREQ}) AS freq,
                       line_id, file_name)"""
    latest_entries = (
        parsed.where("word != ''")
        .groupBy("word")
        .agg(F.expr(f"max_by({entry_sql}, line_id) AS entry"))
    )
    return latest_entries.select("word", "entry.*")


def load_raw_tags(lines: DataFrame) -> DataFrame:
    """Return the last ``tag`` per ``word``, even if its line has no frequency. Missing tags become empty strings."""
    parsed = lines.select(
        _field(0).alias("word"),
        F.coalesce(_field(1), F.lit("")).alias("tag"),
        "line_id",
    )
    return (
        parsed.where("word != ''")
        .groupBy("word")
        .agg(F.max_by("tag", "line_id").alias("tag"))
    )


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines for editors to fix, with the reason in ``problem``."""
    has_invalid_freq = _raw_field(2).isNotNull() & parse_count(_raw_field(2)).isNull()
    problem = F.when(_field(0) == "", "empty_word").when(
        has_invalid_freq, "unreadable_frequency"
    )
    return lines.withColumn("problem", problem).where("problem IS NOT NULL")


def diff_dictionary(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the new or changed entries in ``updates``, with ``change`` set to 'inserted' or 'updated'."""
    old_entries = existing.selectExpr("word", "tag AS old_tag", "freq AS old_freq")
    return (
        updates.join(old_entries, "word", "left")
        .where("old_freq IS NULL OR old_freq != freq OR old_tag != tag")
        .selectExpr(
            "word",
            "tag",
            "freq",
            "if(old_freq IS NULL, 'inserted', 'updated') AS change",
        )
    )


def with_new_words(dictionary: DataFrame, words: DataFrame) -> DataFrame:
    """Append ``words`` with the default tag and frequency. They must be distinct and absent from ``dictionary``."""
    new_entries = words.select(
        "word", F.lit(DEFAULT_TAG).alias("tag"), F.lit(DEFAULT_FREQ).alias("freq")
    )
    return dictionary.select("word", "tag", "freq").unionByName(new_entries)


def load_user_words(lines: DataFrame) -> DataFrame:
    """Return each user-defined word with its ``occurrences`` and ``first_line``, skipping lines without a tab."""
    return (
        lines.where(F.col("line").contains("\t"))
        .groupBy(_field(0).alias("word"))
        .agg(F.count("*").alias("occurrences"), F.min("line_id").alias("first_line"))
    )


def load_ambiguity_rules(lines: DataFrame) -> DataFrame:
    """Parse ``token<TAB>tag<TAB>token<TAB>tag...`` lines into ``phrase``, ``pieces`` and ``tags``.

    The phrase is the concatenation of the tokens, and missing tags are null. Only the last rule per phrase is kept.
    """
    fields = F.transform(F.split("line", "\t"), strip_white_space)
    terms_sql = "transform(fields, (piece, place) -> struct(piece, nullif(get(fields, place + 1), '') AS tag))"
    return (
        lines.select("line_id", fields.alias("fields"))
        .selectExpr(
            "line_id",
            f"filter({terms_sql}, (term, place) -> place % 2 = 0 AND term.piece != '') AS terms",
        )
        .where("size(terms) > 0")
        .groupBy(F.array_join("terms.piece", "").alias("phrase"))
        .agg(F.max_by("terms", "line_id").alias("terms"))
        .selectExpr("phrase", "terms.piece AS pieces", "terms.tag AS tags")
    )


def _raw_field(index: int) -> Column:
    return (
        F.get(F.split("line", "\t"), index)
        if index
        else F.substring_index("line", "\t", 1)
    )


def _field(index: int) -> Column:
    return trim_padding(_raw_field(index))
