"""DuckDB reference queries for the ingest jobs."""

from topicloom.plans.shared_sql import DAY

ARTICLE_ID_RANGE = (
    "SELECT id, title, content FROM news_articles WHERE id BETWEEN 4120000 AND 4128693"
)

DEFAULT_DAY_ARTICLES = f"""
    SELECT id, title, content, create_time::date AS day FROM news_articles WHERE day BETWEEN {DAY} - 10 AND {DAY}"""

TOPIC_TABLE_INGEST = """
    SELECT DISTINCT id, create_time, name, create_time::date AS day, split_part(name, '#', 1) AS topic,
           CASE WHEN create_time IS NULL THEN 'no_time' WHEN name IS NULL THEN 'no_name' ELSE 'stored' END AS status
    FROM news_topics"""

ARTICLE_INCREMENTAL_INGEST = f"""
    SELECT id, title, content, create_time,
           if(create_time::date <= {DAY}, 1, 2) AS first_load, if(create_time::date < {DAY} - 10, 1, 2) AS last_load
    FROM news_articles"""
