"""DuckDB reference queries for the new-word discovery jobs."""

from topicloom.plans.shared_sql import CONTENTS, DICTIONARY, HAN, field


def _build_scored_cte(scope_expr: str) -> str:
    """Build the ``scored`` CTE: out-of-dictionary Han n-grams and their statistics, grouped by ``scope_expr``."""
    return f"""
    {DICTIONARY}, {CONTENTS},
    grams AS MATERIALIZED (
        SELECT scope, substr(around, 2, size) AS word, left(around, 1) AS before, substr(around, size + 2, 1) AS after
        FROM (SELECT scope, substr(edged, start, 6) AS around, unnest([1, 2, 3, 4]) AS size
              FROM (SELECT {scope_expr} AS scope, ' ' || text || ' ' AS edged, unnest(range(1, length(text) + 1)) AS start
                    FROM contents))
        WHERE regexp_full_match(word, '{HAN}+')),
    counts AS MATERIALIZED (
        SELECT scope, word, min(n)::bigint AS n, min(entropy) AS freedom, min(symbols) AS variety
        FROM (SELECT scope, word, sum(seen) AS n, count(*) AS symbols, -sum(share * ln(share)) AS entropy
              FROM (SELECT scope, word, side, count(*) AS seen,
                           count(*) / sum(count(*)) OVER (PARTITION BY scope, word, side) AS share
                    FROM (SELECT scope, word, unnest([1, 2]) AS side, unnest([before, after]) AS symbol FROM grams)
                    GROUP BY scope, word, side, symbol)
              GROUP BY scope, word, side)
        GROUP BY scope, word),
    splits AS MATERIALIZED (
        SELECT *, left(word, cut) AS head, substr(word, cut + 1) AS tail
        FROM (SELECT *, unnest(range(1, length(word))) AS cut FROM counts ANTI JOIN dictionary USING (word) WHERE n > 1)
        JOIN (SELECT scope, sum(n) AS total FROM counts WHERE length(word) = 1 GROUP BY scope) USING (scope)),
    scored AS MATERIALIZED (
        SELECT splits.scope, splits.word, splits.n AS occurrences, splits.freedom, splits.variety,
               min(ln(splits.n * total / (a.n * b.n))) AS cohesion, cohesion + splits.freedom AS score
        FROM splits
        LEFT JOIN counts a ON a.scope = splits.scope AND a.word = head
        LEFT JOIN counts b ON b.scope = splits.scope AND b.word = tail
        GROUP BY 1, 2, 3, 4, 5)"""


_BEST_WORDS_CTE = f"""
    {_build_scored_cte("0")},
    best AS MATERIALIZED (
        SELECT word, row_number() OVER (ORDER BY round(score, 6) DESC, word)::int AS rank,
               occurrences, cohesion, freedom, score
        FROM scored WHERE occurrences >= 5 AND cohesion >= 4 AND freedom >= 1 QUALIFY rank <= 100)"""

NEW_WORDS_CORPUS = f"""
    WITH {_BEST_WORDS_CTE}
    SELECT * FROM best UNION ALL SELECT '', 1, 0, 0, 0, 0 WHERE NOT EXISTS (FROM best)"""

NEW_WORDS_UNLISTED = f"""
    WITH {_BEST_WORDS_CTE}
    SELECT word, score FROM best WHERE word NOT IN (SELECT {field(1)} FROM user_word_lines WHERE contains(line, chr(9)))
    UNION ALL SELECT '无', 0 WHERE NOT EXISTS (FROM best)"""

NEW_WORDS_PER_ARTICLE = f"""
    WITH {_build_scored_cte("id")}
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(found.score, 6) DESC, found.word)::int AS rank,
           coalesce(found.word, '') AS word, coalesce(found.score, 0) AS score
    FROM contents LEFT JOIN (FROM scored WHERE variety >= 2) found ON scope = id
    QUALIFY rank <= 10"""

NEW_WORDS_PER_ARTICLE_UNLISTED = f"""
    SELECT id, rank, if(found.word = '', '无', found.word) AS word, score
    FROM ({NEW_WORDS_PER_ARTICLE}) found
    WHERE found.word = '' OR found.word NOT IN (SELECT {field(1)} FROM user_word_lines WHERE contains(line, chr(9)))"""
