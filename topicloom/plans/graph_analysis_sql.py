"""DuckDB reference queries for the graph analysis jobs."""

from topicloom.plans.shared_sql import CONTENTS, DAY, GRAPHS

FIRST_LAYER_INDEGREE = f"""
    WITH {GRAPHS}
    SELECT dst AS word, count(*) AS in_degree, sum(mentions)::bigint AS mentions,
           dst IN (SELECT topic FROM seeds) AS is_seed
    FROM edges JOIN seeds ON topic = src WHERE layer = 1 GROUP BY dst"""

RELATED_TOPICS = f"""
    WITH {GRAPHS},
    lists AS (SELECT src AS topic, list(dst) AS words FROM edges WHERE layer = 1 GROUP BY src)
    SELECT a.topic AS topic_a, b.topic AS topic_b, len(list_intersect(a.words, b.words))::int AS shared_words,
           shared_words / list_unique(a.words || b.words) AS jaccard,
           list_contains(a.words, b.topic) OR list_contains(b.words, a.topic) AS linked
    FROM lists a JOIN lists b ON a.topic < b.topic WHERE list_has_any(a.words, b.words)"""

GRAPH_NODES = f"""
    WITH {GRAPHS}
    SELECT word, if(topic IS NULL, (SELECT min(layer) FROM edges WHERE dst = word), 0) AS level,
           coalesce(seeds.mentions, 0) AS mentions,
           (SELECT count(DISTINCT dst) FROM edges WHERE src = word) AS out_degree,
           (SELECT count(DISTINCT src) FROM edges WHERE dst = word) AS in_degree
    FROM (SELECT topic AS word FROM seeds UNION SELECT dst FROM edges) LEFT JOIN seeds ON topic = word"""

TOPIC_RELATED_WORDS = f"""
    WITH {GRAPHS}
    SELECT topic, word, min(hops) AS hops, count(*)::int AS paths, max(strength) AS strength
    FROM (SELECT src AS topic, dst AS word, 1 AS hops, similarity AS strength FROM edges WHERE layer = 1
          UNION ALL
          SELECT a.src, b.dst, 2, a.similarity * b.similarity
          FROM edges a JOIN edges b ON b.src = a.dst WHERE a.layer = 1 AND b.layer = 2)
    WHERE word <> topic GROUP BY topic, word"""

GRAPH_COMPONENTS = f"""
    WITH {GRAPHS},
    links AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
    reached AS (
        WITH RECURSIVE walk(word, other) AS (
            SELECT word, word FROM (SELECT topic AS word FROM seeds UNION SELECT dst FROM edges)
            UNION
            SELECT word, dst FROM walk JOIN links ON src = other)
        FROM walk)
    SELECT word, min(other) AS component, count(*) AS words, count(topic) AS topics
    FROM reached LEFT JOIN seeds ON topic = other GROUP BY word"""

GRAPH_DAY_CHANGES = f"""
    WITH {GRAPHS},
    earlier AS (SELECT layer, src, dst FROM graphs WHERE day = {DAY} - 1),
    later AS (SELECT layer, src, dst FROM edges)
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

EDGE_ARTICLE_SUPPORT = f"""
    WITH {GRAPHS}, {CONTENTS}
    SELECT src, dst, count(*) FILTER (has_src) AS src_articles, count(*) FILTER (has_dst) AS dst_articles,
           count(*) FILTER (has_src AND has_dst) AS both_articles,
           both_articles / nullif(count(*) FILTER (has_src OR has_dst), 0) AS jaccard
    FROM (SELECT src, dst, src <> '' AND contains(text, src) AS has_src, dst <> '' AND contains(text, dst) AS has_dst
          FROM (SELECT DISTINCT src, dst FROM edges) LEFT JOIN contents ON true)
    GROUP BY src, dst"""
