"""DuckDB reference queries for the keyword jobs."""

from topicloom.plans.shared_sql import DAY, NEAREST_NEIGHBORS, TOKEN_CTES

_TERMS_CTE = f"""
    {TOKEN_CTES},
    terms AS MATERIALIZED (
        SELECT id, day, word, count(*) AS tf
        FROM pieces JOIN contents USING (id) WHERE length(word) >= 2 GROUP BY ALL)"""


def keyword_shares_sql(archive: str = "true", wanted: str = "true") -> str:
    """Build a query for each article's top ten terms by TF-IDF.

    The ``wanted`` predicate filters candidate terms, and ``archive`` selects the articles used to compute IDF.
    """
    return f"""
    WITH {_TERMS_CTE},
    scored AS (
        SELECT id, word, tf,
               tf * ln((SELECT count(*) + 1 FROM contents WHERE {archive}) / (coalesce(df, 0) + 1)) AS score
        FROM terms LEFT JOIN (SELECT word, count(*) AS df FROM terms WHERE {archive} GROUP BY word) USING (word)
        WHERE {wanted}),
    kept AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, word)::int AS rank
        FROM scored QUALIFY rank <= 10)
    SELECT id, word, rank, score / if(sum(score) OVER own < 0.1, 1, sum(score) OVER own) AS score_share,
           tf / sum(tf) OVER own AS freq_share
    FROM kept WINDOW own AS (PARTITION BY id)"""


ARTICLE_KEYWORDS = keyword_shares_sql()

DAILY_KEYWORDS = f"""
    WITH {_TERMS_CTE},
    scored AS (
        SELECT *, occurrences * ln((SELECT count(DISTINCT day) + 1 FROM contents)
                                   / (count(*) OVER (PARTITION BY word) + 1)) AS score
        FROM (SELECT day, word, sum(tf)::bigint AS occurrences FROM terms WHERE day IS NOT NULL GROUP BY ALL))
    SELECT day, word, row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, word)::int AS rank,
           occurrences, score
    FROM scored QUALIFY rank <= 10"""

KEYWORD_SEEDED_GRAPH = f"""
    WITH {NEAREST_NEIGHBORS},
    keywords AS ({keyword_shares_sql(wanted=f"day = {DAY} AND word IN (SELECT word FROM word_vectors)")}),
    first_layer AS MATERIALIZED (FROM nearest WHERE rank <= 10 AND src IN (SELECT word FROM keywords))
    SELECT 1 AS layer, src, dst, rank FROM first_layer
    UNION ALL
    SELECT 2, src, dst, rank FROM nearest WHERE rank <= 5 AND src IN (SELECT dst FROM first_layer)"""
