"""Queries over the raw clickstream export (``shop_events``).

Each function takes a session and the folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame. Counting rules everywhere: a
counted view has ``event_type`` exactly 'view' and an event time of the form
'yyyy-MM-dd HH:mm:ss UTC'; exact copies count each time; arrival order does not
matter; windows are one hour, epoch-aligned, start inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.functions import parse_any_event_time, parse_event_time, window_label
from shopwindow.operators import reports
from shopwindow.operators.enrich import name_products
from shopwindow.operators.events import (
    counted_log_views,
    counted_message_views,
    keep_event_type,
    timed_events,
    to_wire_messages,
)
from shopwindow.operators.windows import HOUR, assign_window, count_views, drop_null_products
from shopwindow.schemas import WIRE_COLUMNS
from shopwindow.sources.tables import read_catalog, read_event_log, table_path

TOP_N = 8  # the dashboard's default ranking length


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event log table ``shop_events``."""
    return read_event_log(spark, table_path(tables_dir, "shop_events"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog table ``product_catalog``."""
    return read_catalog(spark, table_path(tables_dir, "product_catalog"))


def event_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five columns the ingest job sends, every row, nothing parsed or filtered."""
    return events(spark, tables_dir).select(*WIRE_COLUMNS)


def view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine columns of the rows whose ``event_type`` is exactly 'view'."""
    return keep_event_type(events(spark, tables_dir))


def event_time_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-null event-time text with the UTC instant it names (or null)."""
    texts = events(spark, tables_dir).select("event_time").where(F.col("event_time").isNotNull())
    return texts.distinct().select("event_time", parse_event_time("event_time").alias("event_ts"))


def event_time_texts_any_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like ``event_time_texts`` but also reading the wrapped 'd/M/yy<TAB>...' form."""
    texts = events(spark, tables_dir).select("event_time").where(F.col("event_time").isNotNull())
    return texts.distinct().select("event_time", parse_any_event_time("event_time").alias("event_ts"))


def windowed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with a parseable time, assigned to its one-hour window."""
    timed = timed_events(events(spark, tables_dir)).select("event_ts", "event_type", "product_id")
    return assign_window(timed).select(
        "event_ts", "event_type", "product_id", "window_start", "window_end")


def hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per product in every one-hour window; null product ids form one group."""
    return count_views(counted_log_views(events(spark, tables_dir)))


def wire_round_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode views as wire messages, decode them as the stream does, and count.

    Equals ``hourly_views`` over the same table: the codec loses nothing the
    counter reads.
    """
    messages = to_wire_messages(keep_event_type(events(spark, tables_dir))).select("value")
    return count_views(counted_message_views(messages))


def sent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and view messages sent by the ingest job, in one pass."""
    return events(spark, tables_dir).agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.count_if(F.col("event_type") == "view").cast("long").alias("views_sent"))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per clock hour across all days, and the number of days behind each.

    Counted per window first (one row per hour that has views, after a
    map-side partial count), then folded into the 24 clock labels.
    """
    views = counted_log_views(events(spark, tables_dir))
    per_window = (views.groupBy(F.window("event_ts", HOUR).alias("w"))
                  .agg(F.count(F.lit(1)).alias("n")))
    labelled = per_window.select(window_label("w.start", "w.end").alias("window_label"), "n")
    return labelled.groupBy("window_label").agg(
        F.sum("n").cast("long").alias("view_count"),
        F.count(F.lit(1)).cast("long").alias("num_windows"))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per product over the whole log, with display names.

    Counted per id first; only the per-product totals meet the catalog.
    """
    views = counted_log_views(events(spark, tables_dir)).where(F.col("product_id").isNotNull())
    totals = views.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("view_count"))
    return name_products(totals, catalog(spark, tables_dir)).select(
        "product_id", "product_name", "view_count")


def top_products_per_window(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed products in every hour, straight from the log, named.

    Ranked per window on ids; only the kept rows meet the catalog.
    """
    counts = drop_null_products(count_views(counted_log_views(events(spark, tables_dir))))
    return reports.top_products_per_window(counts, n, catalog(spark, tables_dir))



def count_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the raw log's rows divide between counted views and each reason not to count.

    Reasons, first match wins: ``null_event_type``; ``other_event_type``;
    ``view_variant`` (a case or space variant of 'view', left out by the exact
    rule); ``null_event_time``; ``wrapped_time`` (the wrapped export form, which
    the strict rule does not read); ``unparseable_time``; ``null_product`` (a
    counted view without a product id, which the snapshot leaves out);
    ``counted``. One aggregation pass; ``share`` is the fraction of all rows.
    """
    kind, when = F.col("event_type"), F.col("event_time")
    reason = (F.when(kind.isNull(), "null_event_type")
              .when(F.lower(F.trim(kind)) != "view", "other_event_type")
              .when(kind != "view", "view_variant")
              .when(when.isNull(), "null_event_time")
              .when(parse_event_time(when).isNull() & parse_any_event_time(when).isNotNull(),
                    "wrapped_time")
              .when(parse_event_time(when).isNull(), "unparseable_time")
              .when(F.col("product_id").isNull(), "null_product")
              .otherwise("counted"))
    per_reason = (events(spark, tables_dir).select(reason.alias("reason"))
                  .groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    # At most eight reasons, so one window partition over them stays small.
    total = F.sum("rows").over(Window.partitionBy())
    return per_reason.select("reason", "rows", (F.col("rows") / total).alias("share"))

# --- the same results in DuckDB SQL, over the tables registered as views ------------------

# Counted views of the raw log: exact 'view', strict 'yyyy-MM-dd HH:mm:ss UTC' times.
COUNTED_LOG_VIEWS_SQL = r"""
counted_views AS (
  SELECT try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts,
         CAST(product_id AS VARCHAR) AS product_id
  FROM shop_events
  WHERE event_type = 'view'
    AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
    AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL),
hourly AS (
  SELECT date_trunc('hour', ts) AS window_start,
         date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
         product_id, count(*)::BIGINT AS view_count
  FROM counted_views GROUP BY ALL)
"""

HOURLY_VIEWS_SQL = "WITH " + COUNTED_LOG_VIEWS_SQL + "SELECT * FROM hourly"

EVENT_SCAN_SQL = "SELECT event_time, event_type, product_id, category_id, user_id FROM shop_events"

VIEW_EVENTS_SQL = "SELECT * FROM shop_events WHERE event_type = 'view'"

EVENT_TIME_TEXTS_SQL = r"""
SELECT event_time,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS event_ts
FROM (SELECT DISTINCT event_time FROM shop_events WHERE event_time IS NOT NULL)
"""

EVENT_TIME_TEXTS_ANY_FORM_SQL = r"""
SELECT event_time,
       coalesce(
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END,
         CASE WHEN regexp_full_match(event_time, '\d{1,2}/\d{1,2}/\d{2}\t\d{2}:\d{2}:\d{2}\tUTC')
              THEN try_strptime(event_time, '%d/%m/%y' || chr(9) || '%H:%M:%S' || chr(9) || 'UTC')
         END) AS event_ts
FROM (SELECT DISTINCT event_time FROM shop_events WHERE event_time IS NOT NULL)
"""

WINDOWED_EVENTS_SQL = r"""
WITH timed AS (
  SELECT try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_ts, event_type, product_id
  FROM shop_events
  WHERE regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC'))
SELECT event_ts, event_type, product_id, date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end
FROM timed WHERE event_ts IS NOT NULL
"""

SENT_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views_sent
FROM shop_events
"""

HOUR_OF_DAY_PROFILE_SQL = "WITH " + COUNTED_LOG_VIEWS_SQL + """
SELECT strftime(date_trunc('hour', ts), '%H:%M') || ' - '
       || strftime(date_trunc('hour', ts) + INTERVAL 1 HOUR, '%H:%M') AS window_label,
       count(*)::BIGINT AS view_count,
       count(DISTINCT date_trunc('hour', ts))::BIGINT AS num_windows
FROM counted_views GROUP BY 1
"""

PRODUCT_TOTALS_SQL = "WITH " + COUNTED_LOG_VIEWS_SQL + """
SELECT v.product_id, coalesce(c.product_name, v.product_id) AS product_name,
       count(*)::BIGINT AS view_count
FROM counted_views v LEFT JOIN product_catalog c ON c.product_id = v.product_id
WHERE v.product_id IS NOT NULL GROUP BY v.product_id, c.product_name
"""

TOP_PRODUCTS_PER_WINDOW_SQL = "WITH " + COUNTED_LOG_VIEWS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY view_count DESC, product_id) AS rank
  FROM hourly WHERE product_id IS NOT NULL)
SELECT r.window_start, r.rank::BIGINT AS rank, r.product_id,
       coalesce(c.product_name, r.product_id) AS product_name, r.view_count
FROM ranked r LEFT JOIN product_catalog c ON c.product_id = r.product_id
WHERE r.rank <= 8
"""

COUNT_COVERAGE_SQL = r"""
WITH reasons AS (
  SELECT CASE
    WHEN event_type IS NULL THEN 'null_event_type'
    WHEN lower(trim(event_type)) <> 'view' THEN 'other_event_type'
    WHEN event_type <> 'view' THEN 'view_variant'
    WHEN event_time IS NULL THEN 'null_event_time'
    WHEN NOT (regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
              AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL)
         AND regexp_full_match(event_time, '\d{1,2}/\d{1,2}/\d{2}\t\d{2}:\d{2}:\d{2}\tUTC')
         AND try_strptime(event_time, '%d/%m/%y' || chr(9) || '%H:%M:%S' || chr(9) || 'UTC') IS NOT NULL
      THEN 'wrapped_time'
    WHEN NOT (regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
              AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL)
      THEN 'unparseable_time'
    WHEN product_id IS NULL THEN 'null_product'
    ELSE 'counted' END AS reason
  FROM shop_events)
SELECT reason, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM reasons GROUP BY reason
"""
