"""DuckDB reference queries for the vocabulary reports."""

from topicloom.plans.shared_sql import TOKEN_CTES

TRAINING_WORDS = f"""
    WITH {TOKEN_CTES}
    SELECT word, count(*) AS occurrences, count(DISTINCT id) AS articles, min(day) AS first_day
    FROM pieces JOIN contents USING (id) WHERE trainable GROUP BY word"""

VOCABULARY_COUNTS = f"""
    SELECT word, occurrences, articles, occurrences / sum(occurrences) OVER () AS share
    FROM ({TRAINING_WORDS}) QUALIFY occurrences >= 5"""

VOCABULARY_INDEX = (
    "SELECT word, row_number() OVER (ORDER BY word) - 1 AS idx FROM word_vectors"
)

MODEL_VOCABULARY_GAPS = f"""
    SELECT word, coalesce(counted.occurrences, 0) AS occurrences,
           CASE WHEN vector IS NULL THEN 'added' WHEN counted.occurrences >= 5 THEN 'kept' ELSE 'dropped' END AS status
    FROM ({TRAINING_WORDS}) counted FULL JOIN word_vectors USING (word)
    WHERE vector IS NOT NULL OR counted.occurrences >= 5"""
