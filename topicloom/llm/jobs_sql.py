"""DuckDB reference queries for the corpus jobs. They compare words directly, without hashing or pruning."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(
    table: str, key_column: str, text_expr: str, pattern: str, width: int
) -> str:
    """Build a query that tokenizes ``table`` into one row per ``word``.

    Each row has the word's position (``place``), the text's word count (``n_words``) and the n-gram of up to
    ``width`` words starting at that position (``run``).
    """
    return f"""
    SELECT *, list(word) OVER (PARTITION BY {key_column} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) run
    FROM (SELECT {key_column}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key_column}, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table}))"""


BENCHMARK_DECONTAMINATION = f"""
WITH items AS MATERIALIZED (SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, text FROM benchmark),
words AS ({_words("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN, 13)}),
windows AS (
    SELECT DISTINCT item_id, run
    FROM ({_words("items", "item", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN, 13)}) JOIN items USING (item)
    WHERE len(run) = least(n_words, 13)),
runs AS (
    SELECT doc_id, place, run[1:width] AS run
    FROM words JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= sizes.n_words, false) AS contaminated
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM words) sizes USING (doc_id)
LEFT JOIN hits USING (doc_id)
"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_words("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_WHITESPACE_PATTERN, 5)})
    WHERE len(run) = least(n_words, 5)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM sized one JOIN sized other USING (run)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH words AS ({_words("documents", "doc_id", "text", _NON_WHITESPACE_PATTERN, 20)}),
starts AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats FROM words),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
