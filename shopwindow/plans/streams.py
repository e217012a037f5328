"""Streaming queries, run as bounded available-now backfills over record files.

In production the record stream comes from Kafka (``sources.kafka_stream``);
here it is the folder holding ``event_messages.parquet`` read as a file stream
with the broker-record schema. Each function runs the stream until everything
available is processed, then returns the table the job keeps. Checkpoints and
output tables live in a fresh folder under the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.operators.windows import count_views
from shopwindow.plans.jobs import dashboard_entries
from shopwindow.schemas import HOURLY_COUNTS
from shopwindow.session import scratch_path
from shopwindow.sinks.snapshot import SnapshotStore
from shopwindow.sinks.versioned import VersionedTable
from shopwindow.sources.streams import broker_record_stream, event_file_stream
from shopwindow.sources.tables import read_catalog, read_closed_windows, table_path
from shopwindow.streaming.counter import hourly_counts_from_events, hourly_counts_from_records
from shopwindow.streaming.jobs import (
    RANKED_COUNTS,
    enrich_batch,
    run_to_end,
    start_closed_window_stream,
    start_console_ranking,
    start_snapshot_stream,
    start_table_stream,
    start_update_stream,
)
from shopwindow.streaming.ledger import WindowLedger, start_ledger_stream

ENRICHED_COUNTS = T.StructType(HOURLY_COUNTS.fields + [T.StructField("product_name", T.StringType())])

RECORD_FILES = "event_messages.parquet"
EVENT_FILES = "shop_events.parquet"


def record_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  file_glob: str | None = RECORD_FILES) -> DataFrame:
    """The streaming hourly counter over broker-record files in ``folder``."""
    stream = broker_record_stream(spark, folder, file_glob, max_files_per_trigger)
    return hourly_counts_from_records(stream)


def run_snapshot_job(spark: SparkSession, folder: str, store_root: str, checkpoint: str,
                     file_glob: str | None = RECORD_FILES, max_files_per_trigger: int | None = None,
                     trigger: str = "available_now", stamp_at=None,
                     keep_versions: int = 3, partition_by_date: bool = False) -> SnapshotStore:
    """Run the snapshot stream over the records in ``folder`` and return its store.

    Restarting with the same ``store_root`` and ``checkpoint`` resumes where the
    previous run stopped. Each batch rewrites the whole table, so only the last
    ``keep_versions`` versions this run wrote are kept on storage.
    ``partition_by_date`` lays each version out in one folder per UTC day.
    """
    store = SnapshotStore(spark, store_root, keep_versions=keep_versions,
                          partition_by_date=partition_by_date)
    counts = record_counts(spark, folder, max_files_per_trigger, file_glob)
    run_to_end(start_snapshot_stream(counts, store, checkpoint, trigger=trigger, stamp_at=stamp_at))
    return store


def stream_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot job: complete hourly counts kept as an atomically replaced table."""
    base = scratch_path(spark, "snapshot_stream")
    store = run_snapshot_job(spark, tables_dir, f"{base}/table", f"{base}/checkpoint")
    return store.read()


def live_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the snapshot stream, then build the dashboard from the table it wrote, without a catalog."""
    base = scratch_path(spark, "live_dashboard")
    run_snapshot_job(spark, tables_dir, f"{base}/table", f"{base}/checkpoint")
    return dashboard_entries(SnapshotStore(spark, f"{base}/table").read())


def stream_hourly_views_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-mode counts, null-id group included; late records still count."""
    base = scratch_path(spark, "complete_counts")
    table = VersionedTable(spark, f"{base}/table", HOURLY_COUNTS)
    counts = record_counts(spark, tables_dir)
    run_to_end(start_table_stream(counts, table, f"{base}/checkpoint", trigger="available_now",
                                  query_name="complete_counts"))
    return table.read_or_empty()


def stream_closed_windows_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode counts: each window once, after the watermark passes its end."""
    base = scratch_path(spark, "closed_windows")
    counts = record_counts(spark, tables_dir)
    run_to_end(start_closed_window_stream(counts, f"{base}/table", f"{base}/checkpoint",
                                          trigger="available_now"))
    return read_closed_windows(spark, f"{base}/table")


def stream_update_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-mode counts applied to a snapshot with keyed upserts."""
    base = scratch_path(spark, "update_counts")
    store = SnapshotStore(spark, f"{base}/table")
    counts = record_counts(spark, tables_dir)
    run_to_end(start_update_stream(counts, store, f"{base}/checkpoint", trigger="available_now"))
    return store.read()


def run_ledger_job(spark: SparkSession, folder: str, root: str, checkpoint: str,
                   file_glob: str | None = RECORD_FILES, max_files_per_trigger: int | None = None,
                   trigger: str = "available_now") -> WindowLedger:
    """Count the records in ``folder`` into the ledger at ``root``; a restart goes on where the last run stopped."""
    ledger = WindowLedger(spark, root)
    records = broker_record_stream(spark, folder, file_glob, max_files_per_trigger)
    run_to_end(start_ledger_stream(records, ledger, checkpoint, trigger))
    return ledger


def closed_and_late_views(ledger: WindowLedger) -> DataFrame:
    """Views of every closed window and product: those counted in time, and those that came after it closed.

    Their sum is the window's full count.
    """
    keys, none = ["window_start", "window_end", "product_id"], F.lit(0).cast("long")
    closed = ledger.closed_counts().select(*keys, F.col("view_count").alias("closed_views"), none.alias("late_views"))
    late = count_views(ledger.late_views()).select(*keys, none.alias("closed_views"), F.col("view_count").alias("late_views"))
    return closed.unionByName(late).groupBy(*keys).agg(
        F.sum("closed_views").alias("closed_views"), F.sum("late_views").alias("late_views"))


def stream_enriched_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-mode counts kept joined to catalog names (a stream-static join per batch)."""
    base = scratch_path(spark, "enriched_stream")
    catalog = read_catalog(spark, table_path(tables_dir, "product_catalog"))
    table = VersionedTable(spark, f"{base}/table", ENRICHED_COUNTS)
    counts = record_counts(spark, tables_dir)
    run_to_end(start_table_stream(counts, table, f"{base}/checkpoint",
                                  transform=enrich_batch(catalog), trigger="available_now",
                                  query_name="enriched_counts"))
    return table.read_or_empty().select("window_start", "window_end", "product_id", "product_name",
                               "view_count")


def console_ranking_job(spark: SparkSession, tables_dir: str, num_rows: int = 20) -> DataFrame:
    """Print each batch's top rows of the full ranking; return the last batch's rows."""
    base = scratch_path(spark, "console_ranking")
    table = VersionedTable(spark, f"{base}/table", RANKED_COUNTS)
    counts = record_counts(spark, tables_dir)
    run_to_end(start_console_ranking(counts, f"{base}/checkpoint", num_rows, table=table,
                                     trigger="available_now"))
    return table.read_or_empty()


def stream_landing_files(spark: SparkSession, tables_dir: str,
                         file_glob: str | None = EVENT_FILES) -> DataFrame:
    """Complete hourly counts of event-log files dropped into a landing folder."""
    base = scratch_path(spark, "landing_counts")
    table = VersionedTable(spark, f"{base}/table", HOURLY_COUNTS)
    counts = hourly_counts_from_events(event_file_stream(spark, tables_dir, file_glob))
    run_to_end(start_table_stream(counts, table, f"{base}/checkpoint", trigger="available_now",
                                  query_name="landing_counts"))
    return table.read_or_empty()




# --- the same results in DuckDB SQL, over the tables registered as views ------------------

def _record_sql(tail: str) -> str:
    from shopwindow.plans.broker import DECODED_RECORDS_SQL

    return "WITH " + DECODED_RECORDS_SQL + tail


# Append mode emits the windows that end at or before the final watermark.
CLOSED_WINDOWS_SQL = _record_sql("""
SELECT window_start, window_end, product_id, view_count FROM hourly
WHERE window_end <= (SELECT max(ts) FROM counted_views) - INTERVAL 10 MINUTE
""")

ENRICHED_COUNTS_SQL = _record_sql("""
SELECT h.window_start, h.window_end, h.product_id,
       coalesce(c.product_name, h.product_id) AS product_name, h.view_count
FROM hourly h LEFT JOIN product_catalog c ON c.product_id = h.product_id
WHERE h.product_id IS NOT NULL
""")

LIVE_DASHBOARD_SQL = _record_sql(""",
snap AS (SELECT * FROM hourly WHERE product_id IS NOT NULL),
top AS (SELECT product_id, sum(view_count)::BIGINT AS v, row_number() OVER (ORDER BY sum(view_count) DESC, product_id) AS rank
        FROM snap GROUP BY 1)
SELECT 'kpi' AS section, 1::BIGINT AS position, NULL::TIMESTAMP AS window_start, NULL AS product_name,
       coalesce(sum(view_count), 0)::BIGINT AS value FROM snap
UNION ALL SELECT 'kpi', 2, NULL, NULL, count(DISTINCT product_id) FROM snap
UNION ALL SELECT 'kpi', 3, NULL, NULL, count(DISTINCT window_start) FROM snap
UNION ALL SELECT 'kpi', 4, NULL, coalesce(max(product_id), '—'), coalesce(max(v), 0) FROM top WHERE rank = 1
UNION ALL SELECT 'top', rank, NULL, product_id, v FROM top WHERE rank <= 8
UNION ALL SELECT 'detail', row_number() OVER (ORDER BY window_start, view_count DESC, product_id), window_start, product_id,
                 view_count FROM snap
""")

CONSOLE_RANKING_SQL = _record_sql("""
SELECT * FROM (
  SELECT window_start, window_end, product_id, view_count,
         row_number() OVER (ORDER BY view_count DESC, window_start, product_id NULLS LAST)::BIGINT AS rank
  FROM hourly) WHERE rank <= 20
""")
