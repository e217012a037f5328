"""Batch queries over broker records (``event_messages``), the streaming job's input.

A record counts as a view when its JSON payload decodes to ``event_type``
exactly 'view' and an ``event_time`` of the form 'yyyy-MM-dd HH:mm:ss UTC'.
Re-sent copies count again and the record timestamp plays no part, so these
batch results equal what the streaming job converges to in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions import parse_event_time, payload_text
from shopwindow.operators import reports
from shopwindow.operators.enrich import typed_snapshot
from shopwindow.operators.events import counted_message_views, decode_messages, keep_event_type
from shopwindow.operators.ranking import count_ranking_order, global_row_number
from shopwindow.operators.upsert import upsert_by_key
from shopwindow.operators.windows import HOUR, count_views, drop_null_products
from shopwindow.session import scratch_path
from shopwindow.sinks.snapshot import SnapshotStore, read_snapshot_table
from shopwindow.sources.tables import (
    read_broker_records,
    read_catalog,
    table_path,
)

TOP_N = 8  # the dashboard's default ranking length


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker records table ``event_messages``."""
    return read_broker_records(spark, table_path(tables_dir, "event_messages"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog table ``product_catalog``."""
    return read_catalog(spark, table_path(tables_dir, "product_catalog"))


def hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per product and hour of the broker records, null-id group included."""
    return count_views(counted_message_views(records(spark, tables_dir)))


def stored_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the snapshot sink stores: hourly counts with a product id."""
    return drop_null_products(hourly_views(spark, tables_dir))


def payload_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text, unchanged."""
    return records(spark, tables_dir).select(
        "partition", "offset", payload_text("value").alias("payload"))


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's four event fields as text, identified by partition and offset."""
    return decode_messages(records(spark, tables_dir), keep=("partition", "offset"))


def null_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the counted views that carry no product id."""
    views = counted_message_views(records(spark, tables_dir)).where(F.col("product_id").isNull())
    return (views.groupBy(F.window("event_ts", HOUR).alias("w"))
            .agg(F.count(F.lit(1)).cast("long").alias("view_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "view_count"))


def sink_rows_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the final snapshot write holds, and the views it must hold back.

    Computed as one aggregate over the hourly counts: the same figures the
    snapshot sink observes while writing.
    """
    null_id = F.col("product_id").isNull()
    return hourly_views(spark, tables_dir).agg(
        F.count_if(~null_id).cast("long").alias("rows_written"),
        F.coalesce(F.sum(F.when(null_id, F.col("view_count"))), F.lit(0)).cast("long")
        .alias("null_id_views"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("counted_views"))


def ranked_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hourly counts ranked 1, 2, 3 ... in one order across every window.

    The rank is computed with a distributed range sort (``global_row_number``),
    not a single-partition window.
    """
    counts = hourly_views(spark, tables_dir)
    return global_row_number(counts, count_ranking_order(), name="rank").select(
        "window_start", "window_end", "product_id", "view_count", "rank")


def top_products(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed products over all windows, end to end from the records."""
    views = counted_message_views(records(spark, tables_dir)).where(F.col("product_id").isNotNull())
    totals = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("view_count"))
    return reports.top_products(totals, n, catalog(spark, tables_dir))


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over the snapshot the stream would keep, end to end."""
    return reports.kpis(stored_hourly_views(spark, tables_dir), catalog(spark, tables_dir))


LATE_AFTER_SECONDS = 600  # the streaming watermark delay: 10 minutes


def late_view_records(spark: SparkSession, tables_dir: str,
                      late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per event-time hour: counted views, and those that reached the broker late.

    A view is late when its broker record time trails its event time by more
    than ``late_after_seconds`` (the watermark delay). Complete mode still
    counts such records; update and append modes may drop them. ``max_delay_s``
    is the largest trail in whole seconds.
    """
    decoded = decode_messages(records(spark, tables_dir), keep=("timestamp",))
    views = (keep_event_type(decoded)
             .select("timestamp", parse_event_time("event_time").alias("event_ts"))
             .where(F.col("event_ts").isNotNull()))
    delay = F.unix_micros("timestamp") - F.unix_micros("event_ts")
    return (views.groupBy(F.window("event_ts", HOUR).alias("w"))
            .agg(F.count(F.lit(1)).cast("long").alias("view_count"),
                 F.count_if(delay > late_after_seconds * 1_000_000).cast("long").alias("late_count"),
                 F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_s"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "view_count", "late_count", "max_delay_s"))


def resent_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time hour: counted views, and how many repeat an earlier identical payload.

    Re-sent copies count again in every view count; this shows how much they
    add. Identical payloads decode to the same window; they are grouped by window
    and SHA-256, so payloads themselves are not shuffled.
    """
    decoded = decode_messages(records(spark, tables_dir), keep=("value",))
    views = (keep_event_type(decoded)
             .select(F.sha2("value", 256).alias("payload"), parse_event_time("event_time").alias("event_ts"))
             .where(F.col("event_ts").isNotNull()))
    per_payload = (views.groupBy(F.window("event_ts", HOUR).alias("w"), "payload")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_payload.groupBy("w")
            .agg(F.sum("n").cast("long").alias("view_count"),
                 F.sum(F.col("n") - 1).cast("long").alias("resent_copies"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "view_count", "resent_copies"))


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the work folder and read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot_keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new hourly counts into the stored snapshot by (window_start, product_id).

    A new row replaces the stored row with the same key; stored rows without a
    new one keep their count; new keys are added. The merged table is written
    as a new snapshot table; ``source`` tells which side each row came from.
    The new counts and the merged rows are each computed once and kept in the
    work folder.
    """
    stored = typed_snapshot(read_snapshot_table(spark, table_path(tables_dir, "view_snapshot")))
    keys = ["window_start", "product_id"]
    cols = ["window_start", "window_end", "product_id", "view_count"]
    fresh = _kept(stored_hourly_views(spark, tables_dir).select(*cols), "new_counts")
    merged = _kept(upsert_by_key(stored.select(*cols), fresh, keys, source_col="source"), "merged_counts")
    SnapshotStore(spark, scratch_path(spark, "merged_snapshot")).replace(merged.drop("source"))
    return merged.select(*cols, "source")


# --- the same results in DuckDB SQL, over the tables registered as views ------------------

# Payloads decoded as the counter reads them: only complete JSON objects count.
DECODED_RECORDS_SQL = r"""
payloads AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM event_messages),
decoded AS (
  SELECT "partition", "offset",
         json_extract_string(j, '$.event_time') AS event_time,
         json_extract_string(j, '$.event_type') AS event_type,
         json_extract_string(j, '$.product_id') AS product_id,
         json_extract_string(j, '$.user_id') AS user_id
  FROM payloads),
counted_views AS (
  SELECT try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts, product_id
  FROM decoded
  WHERE event_type = 'view'
    AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
    AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL),
hourly AS (
  SELECT date_trunc('hour', ts) AS window_start,
         date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
         product_id, count(*)::BIGINT AS view_count
  FROM counted_views GROUP BY ALL)
"""

HOURLY_VIEWS_SQL = "WITH " + DECODED_RECORDS_SQL + "SELECT * FROM hourly"

PAYLOAD_TEXTS_SQL = 'SELECT "partition", "offset", decode(value) AS payload FROM event_messages'

DECODED_MESSAGES_SQL = "WITH " + DECODED_RECORDS_SQL + "SELECT * FROM decoded"

NULL_PRODUCT_VIEWS_SQL = "WITH " + DECODED_RECORDS_SQL + """
SELECT window_start, window_end, view_count FROM hourly WHERE product_id IS NULL
"""

SINK_ROWS_WRITTEN_SQL = "WITH " + DECODED_RECORDS_SQL + """
SELECT count(*) FILTER (WHERE product_id IS NOT NULL)::BIGINT AS rows_written,
       coalesce(sum(view_count) FILTER (WHERE product_id IS NULL), 0)::BIGINT AS null_id_views,
       coalesce(sum(view_count), 0)::BIGINT AS counted_views
FROM hourly
"""

RANKED_COUNTS_SQL = "WITH " + DECODED_RECORDS_SQL + """
SELECT window_start, window_end, product_id, view_count,
       row_number() OVER (ORDER BY view_count DESC, window_start, product_id NULLS LAST)::BIGINT AS rank
FROM hourly
"""

TOP_PRODUCTS_SQL = "WITH " + DECODED_RECORDS_SQL + """,
totals AS (SELECT product_id, sum(view_count) AS v FROM hourly
           WHERE product_id IS NOT NULL GROUP BY 1 ORDER BY v DESC, product_id LIMIT 8)
SELECT row_number() OVER (ORDER BY t.v DESC, t.product_id)::BIGINT AS rank, t.product_id,
       coalesce(c.product_name, t.product_id) AS product_name, t.v::BIGINT AS view_count
FROM totals t LEFT JOIN product_catalog c ON c.product_id = t.product_id
"""

KPIS_SQL = "WITH " + DECODED_RECORDS_SQL + """,
scope AS (SELECT * FROM hourly WHERE product_id IS NOT NULL),
lead AS (SELECT s.product_id, coalesce(c.product_name, s.product_id) AS name, sum(view_count) AS v
         FROM scope s LEFT JOIN product_catalog c ON c.product_id = s.product_id
         GROUP BY ALL ORDER BY v DESC, s.product_id LIMIT 1)
SELECT coalesce((SELECT sum(view_count) FROM scope), 0)::BIGINT AS total_views,
       (SELECT count(DISTINCT product_id) FROM scope)::BIGINT AS num_products,
       (SELECT count(DISTINCT window_start) FROM scope)::BIGINT AS num_windows,
       coalesce((SELECT name FROM lead), '—') AS top_product,
       coalesce((SELECT v FROM lead), 0)::BIGINT AS top_product_views
"""

SNAPSHOT_KEYED_UPSERT_SQL = "WITH " + DECODED_RECORDS_SQL + r""",
fresh AS (SELECT * FROM hourly WHERE product_id IS NOT NULL),
old AS (
  SELECT try_strptime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
         try_strptime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end, product_id,
         coalesce(CASE WHEN isfinite(TRY_CAST(trim(view_count) AS DOUBLE))
              THEN TRY_CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END, 0) AS view_count
  FROM view_snapshot)
SELECT window_start, window_end, product_id, view_count, 'new' AS source FROM fresh
UNION ALL
SELECT o.window_start, o.window_end, o.product_id, o.view_count, 'stored' AS source
FROM old o ANTI JOIN fresh f ON o.window_start = f.window_start AND o.product_id = f.product_id
"""

LATE_VIEW_RECORDS_SQL = r"""
WITH payloads AS (
  SELECT "timestamp" AS rec_ts,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM event_messages),
views AS (
  SELECT rec_ts, try_strptime(json_extract_string(j, '$.event_time'), '%Y-%m-%d %H:%M:%S UTC') AS ts
  FROM payloads
  WHERE json_extract_string(j, '$.event_type') = 'view'
    AND regexp_full_match(json_extract_string(j, '$.event_time'),
                          '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')),
lags AS (
  SELECT ts, epoch_us(rec_ts) - epoch_us(ts) AS delay FROM views WHERE ts IS NOT NULL)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS view_count,
       count(*) FILTER (WHERE delay > 600000000)::BIGINT AS late_count,
       floor(max(delay) / 1000000)::BIGINT AS max_delay_s
FROM lags GROUP BY 1, 2
"""

RESENT_COPIES_SQL = r"""
WITH payloads AS (
  SELECT value,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM event_messages),
views AS (
  SELECT value, try_strptime(json_extract_string(j, '$.event_time'), '%Y-%m-%d %H:%M:%S UTC') AS ts
  FROM payloads
  WHERE json_extract_string(j, '$.event_type') = 'view'
    AND regexp_full_match(json_extract_string(j, '$.event_time'),
                          '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')),
per_payload AS (
  SELECT date_trunc('hour', ts) AS window_start, value, count(*) AS n
  FROM views WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, sum(n)::BIGINT AS view_count,
       sum(n - 1)::BIGINT AS resent_copies
FROM per_payload GROUP BY 1
"""
