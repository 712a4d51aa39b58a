"""DuckDB reference queries for the topic graph jobs that use a stored model."""

from topicloom.plans.shared_sql import GRAPHS, NEAREST_NEIGHBORS, trim_sql

TOPIC_GRAPH_DAILY = f"""
    WITH {GRAPHS}
    SELECT layer, a.idx AS src_idx, src, b.idx AS dst_idx, dst
    FROM edges JOIN numbers a ON a.word = src JOIN numbers b ON b.word = dst"""

TOPIC_GRAPH_BACKFILL = f"WITH {GRAPHS} SELECT day, layer, src, dst, rank FROM graphs"

TOPIC_GRAPH_MANUAL = f"""
    WITH {NEAREST_NEIGHBORS},
    requests AS (
        SELECT request_id, {trim_sql("input_topic")} AS topics,
               TRY_CAST(regexp_extract({trim_sql("first_layer")}, '^[0-9]{{1,9}}$') AS int) AS first_size,
               TRY_CAST(regexp_extract({trim_sql("second_layer")}, '^[0-9]{{1,9}}$') AS int) AS second_size
        FROM topic_requests),
    first_links AS (
        SELECT request_id, second_size, src, rank, dst
        FROM (SELECT *, unnest(string_split(topics, ',')) AS topic
              FROM requests WHERE first_size > 0 AND second_size > 0)
        JOIN nearest ON src = topic AND rank <= first_size),
    links AS (
        SELECT request_id, 1 AS layer, src, rank, dst FROM first_links
        UNION ALL
        SELECT request_id, 2, src, rank, dst
        FROM (SELECT DISTINCT request_id, second_size, dst AS target FROM first_links)
        JOIN nearest ON src = target AND rank <= second_size)
    SELECT request_id, layer, a.idx AS src_idx, src, rank, b.idx AS dst_idx, dst
    FROM links JOIN numbers a ON a.word = src JOIN numbers b ON b.word = dst"""
