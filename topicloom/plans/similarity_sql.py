"""DuckDB reference queries for the exact similarity jobs."""

from topicloom.plans.shared_sql import (
    DAY,
    MENTIONS,
    NEAREST_NEIGHBORS,
    TOKEN_CTES,
    basic_segmentation_sql,
    cosine,
    mean_vectors_sql,
    remove_whitespace_sql,
)

WORD_NEIGHBORS_ALL = f"WITH {NEAREST_NEIGHBORS} SELECT src, dst, rank, similarity FROM nearest WHERE rank <= 10"

SIMILAR_WORD_PAIRS = f"""
    WITH {NEAREST_NEIGHBORS}
    SELECT src AS word_a, dst AS word_b, similarity FROM nearest WHERE src < dst AND round(similarity, 6) >= 0.8"""

MISSING_TOPIC_NEIGHBORS = f"""
    WITH {MENTIONS},
    phrases AS (SELECT topic AS id, {remove_whitespace_sql("topic")} AS text FROM daily WHERE day = {DAY} AND NOT in_model),
    {basic_segmentation_sql("pieces", "phrases", "word_vectors")}
    SELECT id AS topic, word, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 6) DESC, word)::int AS rank,
           similarity
    FROM (SELECT id, word, {cosine("phrase.vector", "model.vector")} AS similarity
          FROM ({mean_vectors_sql("pieces")}) phrase, word_vectors model)
    ANTI JOIN pieces USING (id, word) QUALIFY rank <= 10"""

ARTICLE_VECTORS = f"""
    WITH {TOKEN_CTES}
    SELECT id, words, known_words, vector
    FROM ({mean_vectors_sql("pieces")}) JOIN (SELECT id, count(*)::int AS words FROM pieces GROUP BY id) USING (id)"""

ARTICLE_NEAREST_TOPIC = f"""
    WITH {TOKEN_CTES}, {MENTIONS}
    SELECT id, day, topic, {cosine("article.vector", "model.vector")} AS similarity
    FROM ({mean_vectors_sql("pieces")}) article JOIN contents USING (id) JOIN daily USING (day)
    JOIN word_vectors model ON word = topic
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(similarity, 6) DESC, topic) = 1"""
