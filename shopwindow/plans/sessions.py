"""Queries over the shopping sessions of the raw event log (``shop_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwindow.operators import sessions
from shopwindow.plans.event_log import events


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each viewed product: its sessions with a view, and those with a cart or purchase event too."""
    return sessions.product_funnel(events(spark, tables_dir))


# --- the same results in DuckDB SQL, over the tables registered as views ------------------

PRODUCT_FUNNEL_SQL = """
SELECT v.product_id, count(*)::BIGINT AS view_sessions, count(c.user_session)::BIGINT AS cart_sessions,
       count(p.user_session)::BIGINT AS purchase_sessions
FROM (SELECT DISTINCT product_id, user_session FROM shop_events
      WHERE event_type = 'view' AND product_id IS NOT NULL AND user_session IS NOT NULL) v
LEFT JOIN (SELECT DISTINCT product_id, user_session FROM shop_events WHERE event_type = 'cart') c
       ON c.product_id = v.product_id AND c.user_session = v.user_session
LEFT JOIN (SELECT DISTINCT product_id, user_session FROM shop_events WHERE event_type = 'purchase') p
       ON p.product_id = v.product_id AND p.user_session = v.user_session
GROUP BY 1
"""
