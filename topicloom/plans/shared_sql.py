"""Shared CTEs for the DuckDB reference queries, which reproduce job results at default settings."""

DAY = "DATE '2018-07-15'"
HAN = r"[\x{4E00}-\x{9FCC}]"
TRAINABLE = f"regexp_matches(content, '^{HAN}') AND length(content) > 5"


def remove_whitespace_sql(expr: str) -> str:
    """Return SQL that removes whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '[\t-\r \x{{3000}}]', '', 'g')"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing characters up to U+0020 from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def field(position: int) -> str:
    """Return SQL that extracts and trims the tab-separated field of ``line`` at the 1-based ``position``."""
    return trim_sql(f"split_part(line, chr(9), {position})")


def entries(table: str) -> str:
    """Return a query that parses a dictionary table and deduplicates it, keeping the last line for each word."""
    return f"""
        SELECT word, if(readable, tag, 'userDefine') AS tag, if(readable, TRY_CAST(freq AS int), 10) AS freq,
               line_id, file_name
        FROM (SELECT {field(1)} AS word, {field(2)} AS tag, {field(3)} AS freq,
                     regexp_full_match(freq, '[0-9]{{1,9}}') AS readable, line_id, file_name
              FROM {table})
        WHERE word <> ''
        QUALIFY row_number() OVER (PARTITION BY word ORDER BY line_id DESC) = 1"""


def basic_segmentation_sql(cte_name: str, texts_table: str, words_table: str) -> str:
    """Build ``cte_name(id, start, word)``: longest-match tokens of ``texts_table(id, text)`` using ``words_table(word)``."""
    return f"""
    {cte_name}_steps AS MATERIALIZED (
        SELECT id, start, coalesce(max(word), any_value(left(ahead, 1))) AS word
        FROM (SELECT id, start, ahead, unnest(range(1, length(ahead) + 1)) AS size
              FROM (SELECT id, start, substr(text, start, (SELECT coalesce(max(length(word)), 1) FROM {words_table})) AS ahead
                    FROM (SELECT id, text, unnest(range(1, length(text) + 1)) AS start FROM {texts_table})))
        LEFT JOIN {words_table} ON word = left(ahead, size)
        GROUP BY id, start),
    {cte_name} AS MATERIALIZED (
        WITH RECURSIVE walk AS (
            SELECT * FROM {cte_name}_steps WHERE start = 1
            UNION ALL
            SELECT step.* FROM walk
            JOIN {cte_name}_steps step ON step.id = walk.id AND step.start = walk.start + length(walk.word))
        SELECT * FROM walk)"""


def cosine(left: str, right: str) -> str:
    """Return SQL for the double-precision cosine similarity of two vectors, which is 0 if either is all zeros."""
    left = f"{left}::double[]"
    right = f"{right}::double[]"
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def mean_vectors_sql(tokens_table: str) -> str:
    """Return a query for the count and mean ``vector`` of in-vocabulary tokens per ``id`` in ``tokens_table``."""
    return f"""
        SELECT id, any_value(known_words)::int AS known_words, list(mean ORDER BY place) AS vector
        FROM (SELECT id, place, count(*) AS known_words, avg(value::double) AS mean
              FROM (SELECT id, unnest(vector) AS value, generate_subscripts(vector, 1) AS place
                    FROM {tokens_table} JOIN word_vectors USING (word))
              GROUP BY id, place)
        GROUP BY id"""


DICTIONARY = f"dictionary AS MATERIALIZED ({entries('dictionary_lines')})"

CONTENTS = f"""
    contents AS MATERIALIZED (
        SELECT id, create_time::date AS day, {TRAINABLE} AS trainable, {remove_whitespace_sql("content")} AS text
        FROM news_articles WHERE content IS NOT NULL)"""

TOKEN_CTES = f"{DICTIONARY}, {CONTENTS}, {basic_segmentation_sql('pieces', 'contents', 'dictionary')}"

MENTIONS = """
    mentions AS (
        SELECT id, create_time, name, create_time::date AS day, split_part(name, '#', 1) AS topic
        FROM news_topics WHERE create_time IS NOT NULL AND name IS NOT NULL),
    daily AS (
        SELECT day, topic, count(*) AS mentions, topic IN (SELECT word FROM word_vectors) AS in_model
        FROM mentions GROUP BY day, topic)"""

NEAREST_NEIGHBORS = f"""
    nearest AS MATERIALIZED (
        SELECT src, dst, similarity,
               row_number() OVER (PARTITION BY src ORDER BY round(similarity, 6) DESC, dst)::int AS rank
        FROM (SELECT a.word AS src, b.word AS dst, {cosine("a.vector", "b.vector")} AS similarity
              FROM word_vectors a JOIN word_vectors b ON a.word <> b.word)),
    numbers AS (SELECT word, row_number() OVER (ORDER BY word) - 1 AS idx FROM word_vectors)"""

GRAPHS = f"""
    {MENTIONS}, {NEAREST_NEIGHBORS},
    first_layers AS (SELECT day, nearest.* FROM daily JOIN nearest ON src = topic AND rank <= 10),
    graphs AS (
        SELECT 1 AS layer, * FROM first_layers
        UNION ALL
        SELECT 2, day, nearest.*
        FROM (SELECT DISTINCT day, dst AS target FROM first_layers) JOIN nearest ON src = target AND rank <= 5),
    seeds AS (SELECT topic, mentions FROM daily WHERE day = {DAY} AND in_model),
    edges AS MATERIALIZED (SELECT * EXCLUDE (day) FROM graphs WHERE day = {DAY})"""
