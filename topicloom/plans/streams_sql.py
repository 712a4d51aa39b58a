"""DuckDB reference queries for the streaming jobs' final state after all input is processed."""

from topicloom.plans.keywords_sql import keyword_shares_sql
from topicloom.plans.shared_sql import DAY, GRAPHS, MENTIONS
from topicloom.plans.vocabulary_sql import TRAINING_WORDS

STREAM_TOPIC_COUNTS = f"""
    WITH {MENTIONS}
    SELECT day, topic, count(DISTINCT id) AS mentions, max(create_time) AS last_time,
           topic IN (SELECT word FROM word_vectors) AS in_model
    FROM mentions GROUP BY day, topic"""

STREAM_TOPIC_BURSTS = f"""
    WITH {MENTIONS},
    paused AS (
        SELECT *, create_time - lag(create_time) OVER (PARTITION BY topic ORDER BY create_time, id) AS pause
        FROM (SELECT DISTINCT id, topic, create_time FROM mentions)),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY topic ORDER BY create_time, id) AS spell
        FROM paused)
    SELECT topic, min(create_time) AS first_time, max(create_time) AS last_time, count(*) AS mentions
    FROM numbered GROUP BY topic, spell HAVING count(*) >= 5"""

STREAM_TOPIC_GRAPH = f"""
    WITH {GRAPHS}
    SELECT layer, src, dst, min(day) AS first_day, max(day) AS last_day FROM graphs GROUP BY ALL"""

STREAM_CORPUS_VOCABULARY = f"SELECT * FROM ({TRAINING_WORDS}) WHERE occurrences >= 5"

STREAM_ARTICLE_KEYWORDS = keyword_shares_sql(archive=f"day < {DAY}")
