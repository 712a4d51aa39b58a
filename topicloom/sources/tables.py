"""Read source tables from a directory of Parquet tables or from a database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType, StructType

from topicloom.sources.filesystem import is_file

SCHEMAS = {
    "news_topics": "id bigint, create_time timestamp_ntz, name string",
    "news_articles": "id bigint, title string, content string, create_time timestamp_ntz",
    "word_vectors": "word string, vector array<float>",
    "topic_requests": "request_id bigint, input_topic string, first_layer string, second_layer string",
    "dictionary_lines": "line_id bigint, file_name string, line string",
    "dictionary_additions": "line_id bigint, file_name string, line string",
    "user_word_lines": "line_id bigint, line string",
    "ambiguity_rule_lines": "line_id bigint, line string",
    "crawl_files": "file_path string, body string",
    "corpus_lines": "line_id bigint, line string",
    "tagged_sentences": "sentence_id bigint, terms array<struct<word: string, tag: string>>",
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


class JdbcPartitioning(NamedTuple):
    """Range partitioning for a parallel JDBC read. The bounds set the partition stride and do not filter rows."""

    lowest: int
    highest: int
    count: int


@dataclass(frozen=True)
class Database:
    """A JDBC source.

    ``properties`` holds the connection properties (user, password, ...). ``table_names`` maps the names in
    ``SCHEMAS`` to database table names. A read runs up to ``connections`` concurrent queries.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 10

    def read(
        self,
        spark: SparkSession,
        name: str,
        split: JdbcPartitioning | Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table, partitioned by the id ranges or SQL predicates in ``split``.

        By default, the range between the table's minimum and maximum id is divided evenly.
        """
        table = self.table_names.get(name, name)
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        key_col, key_type = SCHEMAS[name].partition(",")[0].split()
        if split is None and key_type == "bigint":
            bounds_query = f"(SELECT MIN({key_col}) AS lowest, MAX({key_col}) AS highest FROM {table}) bounds"
            lower_bound, upper_bound = spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).collect()[0]
            split = JdbcPartitioning(
                int(lower_bound or 0), int(upper_bound or 0), self.connections
            )
        if isinstance(split, JdbcPartitioning):
            return spark.read.jdbc(
                self.url, table, key_col, *split, properties=properties
            )
        return spark.read.jdbc(
            self.url, table, predicates=split and list(split), properties=properties
        )


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``, which may be a single file or a directory."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables: str | Database,
    name: str,
    *,
    verify: bool = False,
    split: JdbcPartitioning | Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema.

    Database tables are always validated against the schema. Parquet files are validated only if
    ``verify`` is set, which requires reading their footers.
    """
    if isinstance(tables, Database):
        return conform_to_schema(tables.read(spark, name, split), name)
    if verify:
        return conform_to_schema(spark.read.parquet(table_path(tables, name)), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    path = table_path(base_dir, name)
    # A file stream source requires a directory or a glob, so use a glob for a single file.
    source_path = f"{path}*" if is_file(spark, path) else path
    reader = spark.readStream.schema(SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_path)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name``, widening integer types, or raise ``SchemaMismatch``."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    errors = []
    for column in expected_schema:
        actual_type = actual_types.get(column.name)
        if actual_type is None:
            errors.append(f"{column.name} is missing")
        elif not _is_compatible_type(actual_type, column.dataType):
            errors.append(
                f"{column.name} is {actual_type.simpleString()}, not {column.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
    return df.select(
        *(
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in expected_schema
        )
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    is_integral = isinstance(actual, IntegralType) or (
        isinstance(actual, DecimalType) and actual.scale == 0
    )
    return actual.simpleString() == expected.simpleString() or (
        is_integral and isinstance(expected, LongType)
    )
