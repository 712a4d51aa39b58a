"""End-to-end jobs. Each applies one operator to a table in the input directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm import quality_rules as rules
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.extraction import extract_main_text, train_extractor
from topicloom.llm.language_model import train_language_model
from topicloom.llm.licenses import scan_licenses
from topicloom.llm.lines import remove_repeated_lines
from topicloom.llm.mixing import mix_sources
from topicloom.llm.near_duplicates import find_near_duplicates
from topicloom.llm.page_labels import label_pages
from topicloom.llm.quality import plan_cascade
from topicloom.llm.substrings import remove_repeated_windows
from topicloom.llm.suffixes import remove_repeated_bytes
from topicloom.llm.tables import read_benchmark, read_documents, read_pages


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Find each document's best-matching license and list all licenses detected in it."""
    licenses = F.array_join(
        F.array_sort(F.array_distinct("matches.license")), ","
    ).alias("licenses")
    scanned = scan_licenses(read_documents(spark, tables))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        F.size("matches").cast("long").alias("n_matches"),
        licenses,
    )


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the standard quality rules on each document and report the counts used by the base rules."""
    documents = read_documents(spark, tables)
    evaluated = plan_cascade(documents).apply(
        documents, [rules.WORDS, rules.CHARACTERS, rules.LINES, rules.REPEATS]
    )
    base_failed = f"n_words < {rules.MIN_WORDS} OR 100 * n_repeat_words > {rules.MAX_REPEAT_PERCENT} * n_words"
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, F.expr(base_failed).alias("base_failed"), "kept"
    )


def benchmark_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    return find_contamination(
        read_documents(spark, tables), read_benchmark(spark, tables)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Train the extractor on a sample of the pages and extract the main text of every page."""
    pages = read_pages(spark, tables)
    extracted = extract_main_text(pages, train_extractor(label_pages(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def minhash_near_dedup(
    spark: SparkSession, tables: str, *, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a component of near-duplicates and flag the first document in each as kept."""
    components = find_near_duplicates(read_documents(spark, tables), threshold)
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every previously seen 20-word window and return a digest of the remaining words."""
    deduplicated = remove_repeated_windows(
        read_documents(spark, tables), keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def lm_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Train the language model on an 80% split of the documents and score every document."""
    documents = read_documents(spark, tables).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 5 <=> 1")
    )
    model = train_language_model(documents.where("NOT held_out"))
    scored = model.score(documents).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def source_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, tables, dealt_out=False))


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Keep one line from each group of near-duplicates and return every document with its remaining text."""
    return remove_repeated_lines(read_documents(spark, tables)).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.col("kept_text").alias("text"),
    )


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every 50-byte window found in an earlier document and return a digest of the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_bytes(read_documents(spark, tables)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
