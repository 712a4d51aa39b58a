"""DuckDB reference queries for the basic segmentation jobs."""

from topicloom.plans.shared_sql import (
    TOKEN_CTES,
    basic_segmentation_sql,
    entries,
    trim_sql,
)

SEGMENT_BASIC = f"""
    WITH {TOKEN_CTES}
    SELECT id, coalesce(list(word ORDER BY start) FILTER (word IS NOT NULL), []) AS words
    FROM contents LEFT JOIN pieces USING (id) GROUP BY id"""

SEGMENT_TAGGED = f"""
    WITH {TOKEN_CTES}
    SELECT id,
           coalesce(list({{word: {trim_sql("word")}, tag: tag}} ORDER BY start)
                    FILTER (word IS NOT NULL), []) AS terms
    FROM contents LEFT JOIN pieces USING (id) LEFT JOIN dictionary USING (word) GROUP BY id"""

RESEGMENT_AFTER_ADDITIONS = f"""
    WITH {TOKEN_CTES},
    merged AS MATERIALIZED (SELECT word FROM dictionary UNION SELECT word FROM ({entries("dictionary_additions")})),
    {basic_segmentation_sql("new_pieces", "contents", "merged")}
    SELECT id, len(earlier)::int AS old_count, len(words)::int AS new_count, words
    FROM (SELECT id, list(word ORDER BY start) AS earlier FROM pieces GROUP BY id)
    JOIN (SELECT id, list(word ORDER BY start) AS words FROM new_pieces GROUP BY id) USING (id)
    WHERE earlier <> words"""
