"""Checks of the stored snapshot and the topic behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwindow.operators import audit
from shopwindow.plans import broker, snapshot_reports
from shopwindow.session import scratch_path


def snapshot_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot against a fresh count of the broker records, row by row."""
    return audit.reconcile(snapshot_reports.snapshot(spark, tables_dir), broker.stored_hourly_views(spark, tables_dir))


def dead_letter_job(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the topic's records that no snapshot can use to a quarantine table, and return it."""
    path = quarantine or scratch_path(spark, "quarantine")
    rejected = audit.rejected_records(broker.records(spark, tables_dir))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


# --- the same results in DuckDB SQL, over the tables registered as views ------------------

SNAPSHOT_RECONCILIATION_SQL = "WITH " + snapshot_reports.ENRICHED_SNAPSHOT_SQL + "," + broker.DECODED_RECORDS_SQL + """
SELECT coalesce(s.window_start, h.window_start) AS window_start, coalesce(s.product_id, h.product_id) AS product_id,
       s.view_count AS stored_views, h.view_count AS counted_views,
       CASE WHEN s.product_id IS NULL THEN 'missing' WHEN h.product_id IS NULL THEN 'extra'
            WHEN s.view_count = h.view_count THEN 'match' ELSE 'differs' END AS status
FROM snap s FULL JOIN (SELECT * FROM hourly WHERE product_id IS NOT NULL) h
  ON s.window_start = h.window_start AND s.product_id = h.product_id
"""

DEAD_LETTER_SQL = r"""
WITH parsed AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM event_messages),
judged AS (
  SELECT topic, "partition", "offset",
         CASE WHEN j IS NULL THEN 'payload'
              WHEN json_extract_string(j, '$.event_type') IS DISTINCT FROM 'view' THEN NULL
              WHEN NOT coalesce(regexp_full_match(json_extract_string(j, '$.event_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC'), false)
                OR try_strptime(json_extract_string(j, '$.event_time'), '%Y-%m-%d %H:%M:%S UTC') IS NULL THEN 'event_time'
              WHEN json_extract_string(j, '$.product_id') IS NULL THEN 'product_id' END AS reason, value
  FROM parsed)
SELECT * FROM judged WHERE reason IS NOT NULL
"""
