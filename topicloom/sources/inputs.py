"""Load all job inputs from a single set of configured locations."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.text import is_trainable
from topicloom.operators.corpus import combine_corpora
from topicloom.operators.dictionary import (
    dictionary_words,
    load_ambiguity_rules,
    load_dictionary,
)
from topicloom.operators.modes import BASIC
from topicloom.operators.neighbors import ExactSearch, NeighborSearch, PrecomputedSearch
from topicloom.operators.segmenter import Segmenter
from topicloom.operators.topics import get_valid_mentions
from topicloom.runtime import repartition_if_small
from topicloom.sources.batch_tables import KeyedTable
from topicloom.sources.filesystem import exists, glob_paths
from topicloom.sources.models import load_model, read_model_table
from topicloom.sources.tables import (
    SCHEMAS,
    Database,
    read_table,
    read_table_stream,
    table_path,
)
from topicloom.sources.text_files import read_every_file, read_lines, read_whole_files


@dataclass(frozen=True)
class Locations:
    """Locations of the job inputs. Each optional path overrides the corresponding source table."""

    tables: str | Database
    model: str | None = None
    dictionary: str | None = None
    dictionary_additions: str | None = None
    user_words: str | None = None
    ambiguity_rules: str | None = None
    crawl_files: str | None = None
    corpus_lines: str | None = None
    neighbors: str | None = None


# A job's input source: a directory of tables, a database, or explicit input locations.
Source = str | os.PathLike | Database | Locations


def as_locations(source: Source) -> Locations:
    """Normalize ``source`` to ``Locations``."""
    if isinstance(source, Locations):
        return source
    return Locations(source if isinstance(source, Database) else os.fspath(source))


def merged_dictionary(spark: SparkSession, path: str) -> KeyedTable:
    """Return the dictionary table that additions are upserted into, with each word's latest ``change``."""
    return KeyedTable(
        spark, path, "word string, tag string, freq int, change string", ["word"]
    )


class Inputs:
    """The inputs of a job as DataFrames."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.locations = as_locations(source)

    def table(self, name: str, **options) -> DataFrame:
        """Read a raw source table, passing ``options`` to ``read_table``."""
        return read_table(self.spark, self.locations.tables, name, **options)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a file stream."""
        if isinstance(self.locations.tables, Database):
            raise ValueError(
                "streams are read from a folder of tables, not from a database"
            )
        return read_table_stream(
            self.spark, self.locations.tables, name, files_per_batch
        )

    def mentions(self) -> DataFrame:
        """Return the topic mentions that have a timestamp and a name, with their ``day`` and ``topic``."""
        return get_valid_mentions(self.table("news_topics"))

    def article_texts(
        self, *columns: Column | str, where: Column | None = None, text: str = "content"
    ) -> DataFrame:
        """Return ``columns`` and the non-null ``text`` of articles matching ``where``, repartitioned if small."""
        articles = self.table("news_articles").where(F.isnotnull(text))
        if where is not None:
            articles = articles.where(where)
        return repartition_if_small(articles, "id").select(
            *columns, F.col(text).alias("text")
        )

    def training_texts(
        self, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Return ``article_texts`` restricted to trainable articles."""
        trainable = is_trainable("content")
        return self.article_texts(
            *columns, where=trainable if where is None else trainable & where
        )

    def all_training_texts(self) -> DataFrame:
        """Return the ``text`` of all trainable articles, crawled files and corpus lines."""
        articles = repartition_if_small(self.table("news_articles"), "id")
        lines = repartition_if_small(self.corpus_lines(), "line_id")
        return combine_corpora(
            articles, repartition_if_small(self.crawl_files(), "file_path"), lines
        ).select("text")

    def all_texts(self) -> DataFrame:
        """Return the non-null ``text`` of all articles, crawled files and corpus lines."""
        files = repartition_if_small(self.crawl_files(every_file=True), "file_path")
        lines = repartition_if_small(self.corpus_lines(), "line_id")
        return (
            self.article_texts()
            .union(files.select("body"))
            .union(lines.select("line"))
            .dropna()
        )

    def tagged_sentences(self) -> DataFrame:
        """Return the manually segmented and tagged sentences, repartitioned if small."""
        return repartition_if_small(self.table("tagged_sentences"), "sentence_id")

    def vectors(self) -> DataFrame:
        """Load the stored word vectors."""
        path = self.locations.model
        return load_model(self.spark, path) if path else self.table("word_vectors")

    def search(self) -> NeighborSearch:
        """Create an exact nearest-neighbor search over the model, using precomputed ``neighbors`` if configured."""
        path = self.locations.neighbors
        if path:
            return PrecomputedSearch(self.vectors(), read_model_table(self.spark, path))
        return ExactSearch(self.vectors())

    def dictionary_lines(self) -> DataFrame:
        """Read the raw dictionary lines."""
        return self._lines(self.locations.dictionary, "dictionary_lines")

    def addition_lines(self) -> DataFrame:
        """Read the raw lines to merge into the dictionary."""
        return self._lines(self.locations.dictionary_additions, "dictionary_additions")

    def dictionary(self) -> DataFrame:
        """Load ``word``, ``tag`` and ``freq`` from raw lines or from a dictionary table written by a job."""
        table = self._dictionary_table()
        return (
            load_dictionary(self.dictionary_lines()) if table is None else table
        ).select("word", "tag", "freq")

    def dictionary_words(self) -> DataFrame:
        """Return only the dictionary's words, without deduplicating, which avoids the shuffle in ``dictionary``."""
        table = self._dictionary_table()
        return (
            dictionary_words(self.dictionary_lines())
            if table is None
            else table.select("word")
        )

    def dictionary_for(self, mode: str) -> DataFrame:
        """Return the dictionary with the columns that segmentation in ``mode`` requires."""
        return self.dictionary_words() if mode == BASIC else self.dictionary()

    def basic_segmenter(self, more_words: DataFrame | None = None) -> Segmenter:
        """Create a longest-match segmenter from the dictionary, any ``more_words`` and the ambiguity rules."""
        words = self.dictionary_words()
        if more_words is not None:
            words = words.union(more_words.select("word"))
        return Segmenter(words, rules=self.ambiguity_rules())

    def ambiguity_rules(self) -> DataFrame | None:
        """Load the curated rules for segmenting ambiguous phrases, or return ``None`` if not configured."""
        return (
            load_ambiguity_rules(self.ambiguity_rule_lines())
            if self.locations.ambiguity_rules
            else None
        )

    def ambiguity_rule_lines(self) -> DataFrame:
        """Read the raw ambiguity rule lines."""
        return self._lines(self.locations.ambiguity_rules, "ambiguity_rule_lines")

    def user_word_lines(self) -> DataFrame:
        """Read the raw lines of the user word list, or return an empty DataFrame if it is missing."""
        path = self.locations.user_words
        tables = self.locations.tables
        expected_path = path or (
            table_path(tables, "user_word_lines") if isinstance(tables, str) else None
        )
        if expected_path and not exists(self.spark, expected_path):
            return self.spark.createDataFrame([], SCHEMAS["user_word_lines"])
        return self._lines(path, "user_word_lines")

    def corpus_lines(self, in_order: bool = False) -> DataFrame:
        """Read the corpus with one sentence or word per line, passing ``in_order`` to ``read_lines``."""
        path = self.locations.corpus_lines
        return (
            read_lines(self.spark, path, in_order)
            if path
            else self.table("corpus_lines")
        )

    def crawl_files(self, every_file: bool = False) -> DataFrame:
        """Read one row per crawled file. Directory reads skip hidden and empty files unless ``every_file`` is set."""
        root = self.locations.crawl_files
        read_files = read_every_file if every_file else read_whole_files
        return read_files(self.spark, root) if root else self.table("crawl_files")

    def _lines(self, path: str | None, table_name: str) -> DataFrame:
        return read_lines(self.spark, path) if path else self.table(table_name)

    def _dictionary_table(self) -> DataFrame | None:
        path = self.locations.dictionary
        if path and glob_paths(self.spark, f"{path}/*.parquet"):
            return read_model_table(self.spark, path)
        if path and merged_dictionary(self.spark, path).next_batch():
            return merged_dictionary(self.spark, path).read()
        return None
