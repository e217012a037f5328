"""Hourly counts that become final, late views kept aside, and a log of every batch.

Spark's own aggregation drops views whose window is closed and counts the dropped
rows only after combining them, so neither the views nor their number can be had
from it. The ledger keeps the same rules in plain tables instead: the watermark
is the latest event time of all earlier batches minus a delay, and a view is late
when its window ends at or before it.

Each batch writes the counts of the windows it touched or still keeps open, split
into closed and open ones, and its late views. Only then one row is added to the
log, which is what readers go by. A batch that fails half way leaves folders that
no reader looks at, and a batch repeated after a restart is recognised by its
number. What a batch reads and writes grows with the open windows, not with the
history.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopwindow.functions import parse_event_time
from shopwindow.operators.events import VIEW, decode_messages
from shopwindow.operators.windows import assign_window, count_views
from shopwindow.schemas import HOURLY_COUNTS
from shopwindow.session import job_description
from shopwindow.sinks.files import remove_folder
from shopwindow.sources.paths import is_missing_path
from shopwindow.streaming.jobs import stream_id, unique_name, with_trigger

DELAY_SECONDS = 600  # the watermark trails the latest event time by 10 minutes

BATCH_LOG = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("first_record", T.TimestampType()),  # the broker times the batch spans
    T.StructField("last_record", T.TimestampType()),
    T.StructField("latest_event", T.TimestampType()),  # of this and all earlier batches
    T.StructField("rows_written", T.LongType()),  # distinct windows and products among the stored views
    T.StructField("stored_views", T.LongType()),
    T.StructField("held_back_views", T.LongType()),  # in time, but without a product id
    T.StructField("late_views", T.LongType()),
])
_STATE = T.StructType(HOURLY_COUNTS.fields + [
    T.StructField("attempt", T.StringType()), T.StructField("closed", T.BooleanType())])
_LATE = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("event_ts", T.TimestampType()),
    T.StructField("product_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("attempt", T.StringType())])


@dataclass
class _Batch:
    stream: str
    batch_id: int
    attempt: str
    latest_event: int | None  # microseconds since the epoch


def timed_records(records: DataFrame) -> DataFrame:
    """Every broker record with its time; ``event_ts`` is null unless it is a counted view."""
    time = F.when(F.col("event_type") == VIEW, parse_event_time("event_time"))
    return decode_messages(records, keep=("timestamp",)).select("timestamp", time.alias("event_ts"), "product_id", "user_id")


class WindowLedger:
    """The tables of one ledger, under one folder."""

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = DELAY_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay_seconds = delay_seconds
        self._last: _Batch | None = None
        self._own_attempts: set[str] = set()

    # -- reading ----------------------------------------------------------------
    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as err:
            if is_missing_path(err):
                return self.spark.createDataFrame([], schema)
            raise

    def batches(self) -> DataFrame:
        """The log: one row for each finished batch."""
        return self._read("log", BATCH_LOG)

    def _finished(self, name: str, schema: T.StructType) -> DataFrame:
        return self._read(name, schema).join(self.batches().select("attempt"), "attempt", "left_semi")

    def closed_counts(self) -> DataFrame:
        """Final counts of closed windows; each window and product was written once."""
        return self._finished("counts", _STATE).where("closed").select(*HOURLY_COUNTS.names)

    def open_counts(self) -> DataFrame:
        """Counts so far of the windows that can still change."""
        last = self._last_batch()
        if last is None:
            return self.spark.createDataFrame([], HOURLY_COUNTS)
        return self._read(self._open_folder(last), HOURLY_COUNTS)

    @staticmethod
    def _open_folder(batch: _Batch) -> str:
        return f"counts/attempt={batch.attempt}/closed=false"

    def late_views(self) -> DataFrame:
        """Views that came after their window had closed, one row each."""
        return self._finished("late", _LATE).drop("attempt")

    def _last_batch(self) -> _Batch | None:
        if self._last is None:
            row = (self.batches().orderBy(F.desc("batch_id"))
                   .select("stream", "batch_id", "attempt", F.unix_micros("latest_event")).first())
            self._last = _Batch(*row) if row else None
        return self._last

    # -- writing ----------------------------------------------------------------
    def add(self, batch: DataFrame, stream: str, batch_id: int) -> None:
        """Count one batch of ``timed_records``; a batch that is in the log already changes nothing."""
        last = self._last_batch()
        if last and last.stream != stream:
            raise ValueError(f"{self.root} belongs to another stream; start it from that checkpoint or in a new folder")
        if last and batch_id <= last.batch_id:
            return
        # Payloads are decoded once, though late views are looked for after the counting.
        batch = batch.select("timestamp", "event_ts", "product_id", "user_id").persist(StorageLevel.MEMORY_AND_DISK)
        # One small row per window and product; records that are no views share those without a window.
        hour = F.expr("timestamp_seconds(unix_seconds(event_ts) - pmod(unix_seconds(event_ts), 3600))")
        counts = batch.groupBy(hour.alias("window_start"), "product_id").agg(
            F.count("event_ts").alias("view_count"), F.max("event_ts").alias("latest_event"),
            F.min("timestamp").alias("first_record"), F.max("timestamp").alias("last_record"))
        counts = counts.withColumn("window_end", F.expr("window_start + interval 1 hour")).withColumn(
            "late", self._closes(last.latest_event if last else None)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with job_description(self.spark, f"shopwindow: batch {batch_id} of {self.root}"):
                self._write(batch, counts, stream, batch_id, last)
        finally:
            counts.unpersist()
            batch.unpersist()

    def _closes(self, latest: int | None) -> Column:
        """Whether a window is closed once ``latest`` is the latest event time seen."""
        if latest is None:
            return F.lit(False)
        return F.unix_micros("window_end") <= latest - self.delay_seconds * 1_000_000

    def _write(self, batch: DataFrame, counts: DataFrame, stream: str, batch_id: int, last: _Batch | None) -> None:
        attempt = f"{batch_id:09d}-{uuid.uuid4().hex[:12]}"
        views, named = F.col("view_count"), F.col("product_id").isNotNull()
        total = lambda which: F.coalesce(F.sum(F.when(which, views)), F.lit(0))
        late, held_back, stored, written, first_record, last_record, latest = counts.agg(
            total(F.col("late")), total(~F.col("late") & ~named), total(~F.col("late") & named),
            F.count_if(~F.col("late") & named & (views > 0)), F.unix_micros(F.min("first_record")),
            F.unix_micros(F.max("last_record")), F.unix_micros(F.max("latest_event"))).first()
        latest = max((t for t in (latest, last and last.latest_event) if t is not None), default=None)

        if late:
            gone = assign_window(batch.where("event_ts is not null")).where(self._closes(last.latest_event))
            gone.select(*_LATE.names[:-1]).write.parquet(f"{self.root}/late/attempt={attempt}")
        fresh = counts.where("window_start is not null and not late").select(*HOURLY_COUNTS.names)
        (self.open_counts().unionByName(fresh).groupBy("window_start", "window_end", "product_id")
         .agg(F.sum("view_count").alias("view_count")).withColumn("closed", self._closes(latest))
         .write.partitionBy("closed").parquet(f"{self.root}/counts/attempt={attempt}"))

        time = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
        row = [F.lit(stream), F.lit(batch_id), F.lit(attempt), time(first_record), time(last_record), time(latest),
               F.lit(written), F.lit(stored), F.lit(held_back), F.lit(late)]
        (self.spark.range(0, 1, 1, 1).select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(row, BATCH_LOG)])
         .write.mode("append").parquet(f"{self.root}/log"))
        if last and last.attempt in self._own_attempts:  # its open windows live on in this batch
            remove_folder(self.spark, f"{self.root}/{self._open_folder(last)}")
        self._own_attempts.add(attempt)
        self._last = _Batch(stream, batch_id, attempt, latest)


def start_ledger_stream(records: DataFrame, ledger: WindowLedger, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Keep ``ledger`` up to date with a stream of broker records."""

    def add(batch: DataFrame, batch_id: int) -> None:
        ledger.add(batch, stream_id(batch, checkpoint), batch_id)

    writer = (timed_records(records).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint).queryName(unique_name("window_ledger")))
    return with_trigger(writer, trigger).start()
