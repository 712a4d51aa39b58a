"""DuckDB reference queries for the dictionary jobs."""

from topicloom.plans.shared_sql import HAN, TOKEN_CTES, entries, field

USER_WORDS_LOAD = f"""
    SELECT {field(1)} AS word, count(*) AS occurrences, min(line_id) AS first_line
    FROM user_word_lines WHERE contains(line, chr(9)) GROUP BY word"""

DICTIONARY_LOAD = entries("dictionary_lines")

DICTIONARY_UPSERT = f"""
    SELECT word, coalesce(added.tag, base.tag) AS tag, coalesce(added.freq, base.freq) AS freq,
           CASE WHEN base.freq IS NULL THEN 'inserted'
                WHEN added.tag <> base.tag OR added.freq <> base.freq THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM ({entries("dictionary_lines")}) base FULL JOIN ({entries("dictionary_additions")}) added USING (word)"""

DICTIONARY_COVERAGE_DAILY = f"""
    WITH {TOKEN_CTES}
    SELECT day, count(DISTINCT id) AS articles, count(word) AS words, count(freq) AS known_words,
           count(*) FILTER (freq IS NULL AND regexp_full_match(word, '{HAN}')) AS unknown_han,
           known_words / nullif(known_words + unknown_han, 0) AS coverage
    FROM contents LEFT JOIN pieces USING (id) LEFT JOIN dictionary USING (word)
    WHERE day IS NOT NULL GROUP BY day"""
