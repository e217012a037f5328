"""Tumbling event-time windows and the per-window view count.

``count_views`` is the flagship operator. It is one ``groupBy`` on the window
and the product id, so Spark plans a partial (map-side) count before the
shuffle: a product that holds a large share of all events collapses to one row
per task and window before anything moves across the network. The same plan
runs as a stateful streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = "1 hour"


def assign_window(df: DataFrame, ts: str = "event_ts", size: str = HOUR) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling window.

    Windows are half-open: an event on the hour starts its window. Rows without
    a time are dropped.
    """
    w = F.window(ts, size)
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def count_views(views: DataFrame, ts: str = "event_ts", key: str = "product_id",
                size: str = HOUR) -> DataFrame:
    """Views per window and product: ``window_start, window_end, product_id, view_count``.

    Events are counted, not users; a null product id forms its own group.
    Works on batch and streaming input; on a stream declare the watermark on
    ``ts`` before calling.
    """
    return (views.groupBy(F.window(ts, size).alias("window"), key)
            .agg(F.count(F.lit(1)).alias("view_count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    key, "view_count"))


def drop_null_products(counts: DataFrame) -> DataFrame:
    """The rows a snapshot may hold: those with a product id."""
    return counts.where(F.col("product_id").isNotNull())
