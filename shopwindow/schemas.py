"""Declared schemas of every table and message the library reads or writes.

Nothing is inferred: every scan passes one of these, so a malformed file fails
loudly and column pruning reaches the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw clickstream export, nine columns in file order.
EVENT_LOG = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

# The five columns the ingest job publishes.
WIRE_COLUMNS = ["event_time", "event_type", "product_id", "category_id", "user_id"]

# One broker record, as the Kafka source delivers it.
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# The fields the counter reads from a message, all as text.
DECODED_FIELDS = ["event_time", "event_type", "product_id", "user_id"]

# Product names, keyed by product id text.
CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

# Pending name changes for the catalog.
CATALOG_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

# The stored snapshot: every column text, as the store keeps it.
STORED_SNAPSHOT = T.StructType([
    T.StructField("window_start", T.StringType(), False),
    T.StructField("window_end", T.StringType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("view_count", T.StringType(), False),
    T.StructField("updated_at", T.StringType(), False),
])

# The snapshot after a typed read.
SNAPSHOT = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("updated_at", T.StringType()),
])

# Hourly counts before they are stamped.
HOURLY_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("view_count", T.LongType()),
])

# The snapshot joined to display names and clock labels.
ENRICHED = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("window_label", T.StringType()),
])

KPI = T.StructType([
    T.StructField("total_views", T.LongType()),
    T.StructField("num_products", T.LongType()),
    T.StructField("num_windows", T.LongType()),
    T.StructField("top_product", T.StringType()),
    T.StructField("top_product_views", T.LongType()),
])
