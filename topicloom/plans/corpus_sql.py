"""DuckDB reference queries for the corpus jobs."""

from topicloom.plans.shared_sql import DICTIONARY, HAN, TRAINABLE, remove_whitespace_sql

TEXT_STRIP_WHITE_SPACE = f"""
    SELECT id, {remove_whitespace_sql("raw.title")} AS title, {remove_whitespace_sql("raw.content")} AS content,
           (length(concat(raw.title, raw.content))
            - length({remove_whitespace_sql("concat(raw.title, raw.content)")}))::int AS removed
    FROM news_articles raw"""

CORPUS_CLEAN = f"SELECT id, content FROM news_articles WHERE {TRAINABLE}"

CORPUS_FILTER_REPORT = f"""
    SELECT *, articles / sum(articles) OVER (PARTITION BY day) AS share
    FROM (SELECT create_time::date AS day,
                 CASE WHEN content IS NULL THEN 'null'
                      WHEN content = '' THEN 'empty'
                      WHEN NOT regexp_matches(content, '^{HAN}') THEN 'not_han'
                      WHEN length(content) <= 5 THEN 'too_short'
                      ELSE 'kept' END AS outcome,
                 count(*) AS articles, coalesce(sum(length(content)), 0)::bigint AS characters
          FROM news_articles GROUP BY ALL)"""

CORPUS_FILE_LISTING = """
    SELECT file_path, if(len(names) = 2, names[1], NULL) AS folder, names[-1] AS file_name, length(body) AS characters
    FROM (SELECT *, string_split(file_path, '/') AS names FROM crawl_files)
    WHERE len(names) <= 2 AND NOT starts_with(names[1], '.')"""

CORPUS_UNION = f"""
    SELECT source, source_key, content AS text
    FROM (SELECT 'article' AS source, id::varchar AS source_key, content FROM news_articles
          UNION ALL
          SELECT 'line', line_id::varchar, line FROM corpus_lines
          UNION ALL
          SELECT 'file', file_path, body FROM (SELECT *, string_split(file_path, '/') AS names FROM crawl_files)
          WHERE len(names) = 2 AND left(names[1], 1) NOT IN ('.', '_') AND left(names[2], 1) NOT IN ('.', '_'))
    WHERE {TRAINABLE}"""

CORPUS_SHORT_WORDS = f"""
    WITH {DICTIONARY}
    SELECT line AS word, count(*) AS occurrences, line IN (SELECT word FROM dictionary) AS in_dictionary
    FROM corpus_lines WHERE regexp_matches(line, '^{HAN}') AND length(line) <= 5 GROUP BY line"""
