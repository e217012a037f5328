"""Long-running streaming jobs built on the hourly counter.

Every job keeps a checkpoint, so a restart resumes from the last committed
offsets and state instead of forgetting all counts. Sinks that replace a
table go through ``foreachBatch`` into a versioned table keyed by the
checkpoint location and batch id, so a batch replayed after a failure is
written at most once and readers never see a partial table.

Set ``spark.sql.shuffle.partitions`` before a stream's first start: the state
store is partitioned by it and the value is fixed in the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopwindow.functions import utc_date
from shopwindow.operators.enrich import name_products
from shopwindow.operators.ranking import count_ranking_order, rank_top_rows
from shopwindow.sinks.snapshot import SnapshotStore
from shopwindow.sinks.versioned import VersionedTable

# The rows the console ranking keeps: hourly counts with their rank.
RANKED_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("rank", T.LongType()),
])


def unique_name(name: str) -> str:
    """A query name no other active query in the session uses."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def stream_id(batch: DataFrame, checkpoint: str) -> str:
    """The id a stream keeps in its checkpoint; a fresh checkpoint at an old path gives a new one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or checkpoint


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``available_now`` (process what exists, then stop), ``once``, an interval
    such as ``'30 seconds'``, or None for Spark's default (as fast as possible)."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_snapshot_stream(counts: DataFrame, store: SnapshotStore, checkpoint: str,
                          trigger: str | None = None, stamp_at=None,
                          metrics: list[dict] | None = None) -> StreamingQuery:
    """Keep the snapshot table equal to the complete hourly result.

    Creates the table if absent, then replaces it atomically on every batch.
    Views without a product id are left out of the table; each batch's counts
    of rows written and views held back are appended to ``metrics`` when given.
    """
    store.init()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, writer=stream_id(batch, checkpoint), batch_id=batch_id, stamp_at=stamp_at)
        if metrics is not None:
            metrics.append({"batch_id": batch_id, **store.last_metrics})

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(unique_name("hourly_snapshot")))
    return with_trigger(writer, trigger).start()


def start_table_stream(counts: DataFrame, table: VersionedTable, checkpoint: str,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       trigger: str | None = None, query_name: str = "hourly_table") -> StreamingQuery:
    """Keep ``table`` equal to ``transform(complete result)`` after every batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        table.replace(rows, writer=stream_id(batch, checkpoint), batch_id=batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(unique_name(query_name)))
    return with_trigger(writer, trigger).start()


def enrich_batch(catalog: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    """A batch transform naming the stored rows from a fixed catalog."""

    def named(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("product_id").isNotNull())
        return name_products(rows, catalog).select(
            "window_start", "window_end", "product_id", "product_name", "view_count")

    return named


def start_console_ranking(counts: DataFrame, checkpoint: str, num_rows: int = 20,
                          table: VersionedTable | None = None,
                          trigger: str | None = None) -> StreamingQuery:
    """Print the top ``num_rows`` of the full ranking each batch, cells untruncated.

    Only the top rows are computed (a distributed top-k), not a full sort of the
    state. When ``table`` is given, the printed rows are also kept there.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        top = rank_top_rows(batch, count_ranking_order(), num_rows).persist()
        try:
            print(f"-------------------------------------------\nBatch: {batch_id}\n"
                  "-------------------------------------------")
            top.orderBy("rank").show(num_rows, truncate=False)
            if table is not None:
                table.replace(top, writer=stream_id(batch, checkpoint), batch_id=batch_id)
        finally:
            top.unpersist()

    writer = (counts.writeStream.outputMode("complete").foreachBatch(show_batch)
              .option("checkpointLocation", checkpoint).queryName(unique_name("console_ranking")))
    return with_trigger(writer, trigger).start()


def start_closed_window_stream(counts: DataFrame, path: str, checkpoint: str,
                               trigger: str | None = None) -> StreamingQuery:
    """Append each window once, after the watermark passes its end.

    State for closed windows is evicted. Rows land in a Parquet table
    partitioned by the window's UTC date; the file sink's own log makes the
    output exactly-once across restarts.
    """
    rows = counts.withColumn("window_date", utc_date("window_start"))
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .partitionBy("window_date").option("path", path)
              .option("checkpointLocation", checkpoint).queryName(unique_name("closed_windows")))
    return with_trigger(writer, trigger).start()


def start_update_stream(counts: DataFrame, store: SnapshotStore, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Apply each batch's changed counters to the snapshot with a keyed upsert.

    In update mode records behind the watermark are dropped and the state of
    closed windows is evicted.
    """
    store.init()

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, writer=stream_id(batch, checkpoint), batch_id=batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
              .option("checkpointLocation", checkpoint).queryName(unique_name("update_counts")))
    return with_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (available-now) run and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
    return query
