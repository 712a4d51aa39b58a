"""DuckDB reference queries for the publishing jobs."""

from topicloom.plans.shared_sql import DAY, MENTIONS
from topicloom.plans.topic_graph_sql import TOPIC_GRAPH_DAILY

EDGE_LIST_EXPORT = f"SELECT src_idx, src, dst_idx, dst FROM ({TOPIC_GRAPH_DAILY})"

TOPIC_LIST_EXPORT = f"""
    WITH {MENTIONS}
    SELECT topic, mentions::double AS weight, '(' || topic || ',' || mentions || '.0)' AS line
    FROM daily WHERE day = {DAY} AND in_model"""

MODEL_SAVE_LOAD = "SELECT word, vector FROM word_vectors"
