"""DuckDB reference queries for the topic reports."""

from topicloom.plans.shared_sql import (
    CONTENTS,
    DAY,
    DICTIONARY,
    MENTIONS,
    basic_segmentation_sql,
    remove_whitespace_sql,
    trim_sql,
)

TOPIC_DAILY_COUNTS = f"""
    WITH {MENTIONS}
    SELECT today.day, today.topic, today.mentions, sum(past.mentions)::bigint AS window_mentions
    FROM daily today JOIN daily past ON past.topic = today.topic AND past.day BETWEEN today.day - 10 AND today.day
    GROUP BY ALL"""

TOPIC_DAILY_TOP = f"""
    WITH {MENTIONS},
    details AS (
        SELECT day, topic, substr(name, length(topic) + 2) AS top_detail
        FROM mentions WHERE top_detail <> '' GROUP BY day, topic, top_detail
        QUALIFY row_number() OVER (PARTITION BY day, topic ORDER BY count(*) DESC, top_detail) = 1)
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, topic)::int AS rank, topic, mentions,
           mentions / sum(mentions) OVER (PARTITION BY day) AS share, top_detail
    FROM daily LEFT JOIN details USING (day, topic) QUALIFY rank <= 10"""

TOPIC_TRENDING = f"""
    WITH {MENTIONS}
    SELECT *, (mentions / sum(mentions) OVER ()) / (nullif(past_mentions, 0) / sum(past_mentions) OVER ()) AS lift
    FROM (SELECT topic, count(*) FILTER (day = {DAY}) AS mentions, count(*) FILTER (day < {DAY}) AS past_mentions
          FROM mentions WHERE day BETWEEN {DAY} - 10 AND {DAY} GROUP BY topic)
    QUALIFY mentions > 0"""

TOPICS_MISSING_FROM_MODEL = f"""
    WITH {MENTIONS}
    SELECT topic, mentions, min(day) OVER (PARTITION BY topic) AS first_day
    FROM daily WHERE NOT in_model QUALIFY day = {DAY}"""

TOPIC_MODEL_COVERAGE = f"""
    WITH {MENTIONS}
    SELECT *, known_topics / topics AS topic_share, known_mentions / mentions AS mention_share
    FROM (SELECT day, count(*) AS topics, count(*) FILTER (in_model) AS known_topics,
                 sum(daily.mentions)::bigint AS mentions, sum(if(in_model, daily.mentions, 0))::bigint AS known_mentions
          FROM daily GROUP BY day)"""

MANUAL_TOPIC_LIST = f"""
    SELECT *, 0.3::double AS weight, topic IN (SELECT word FROM word_vectors) AS in_model
    FROM (SELECT request_id, generate_subscripts(topics, 1)::int AS position, unnest(topics) AS topic
          FROM (SELECT request_id, string_split({trim_sql("input_topic")}, ',') AS topics FROM topic_requests))"""

TOPIC_ARTICLE_MATCHES = f"""
    WITH {MENTIONS},
    recent AS MATERIALIZED (
        SELECT id, create_time, {remove_whitespace_sql("title")} AS title, {remove_whitespace_sql("content")} AS content
        FROM news_articles WHERE create_time::date BETWEEN {DAY} - 10 AND {DAY})
    SELECT topic, count(id) AS articles, count(*) FILTER (contains(title, topic)) AS in_titles,
           first(id ORDER BY create_time DESC, id DESC) AS latest_id
    FROM (SELECT topic FROM daily WHERE day = {DAY} AND topic <> '')
    LEFT JOIN recent ON contains(title, topic) OR contains(content, topic)
    GROUP BY topic"""

TOPIC_CONTEXT_WORDS = f"""
    WITH {MENTIONS}, {DICTIONARY}, {CONTENTS},
    topics AS (SELECT topic AS word FROM daily WHERE day = {DAY} AND topic <> ''),
    words AS MATERIALIZED (SELECT word FROM dictionary UNION SELECT word FROM topics),
    {basic_segmentation_sql("pieces", "contents", "words")},
    placed AS (SELECT id, word, row_number() OVER (PARTITION BY id ORDER BY start) AS place FROM pieces),
    counted AS (
        SELECT topic, word, count(*) AS pairs
        FROM (SELECT id, word AS topic, unnest(range(place - 5, place + 6)) AS place
              FROM placed SEMI JOIN topics USING (word))
        JOIN placed USING (id, place)
        WHERE length(word) >= 2 AND word <> topic GROUP BY ALL)
    SELECT topic, word, row_number() OVER (PARTITION BY topic ORDER BY pairs DESC, word)::int AS rank, pairs
    FROM counted QUALIFY rank <= 10"""
