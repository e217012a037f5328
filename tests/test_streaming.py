"""Streaming counter: late data per output mode, split invariance and restarts."""

from __future__ import annotations

import json
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from shopwindow.plans import broker
from shopwindow.plans.streams import record_counts, run_snapshot_job
from shopwindow.schemas import BROKER_RECORD, HOURLY_COUNTS
from shopwindow.sinks.snapshot import SnapshotStore
from shopwindow.sinks.versioned import VersionedTable
from shopwindow.sources.tables import read_broker_records, table_path
from shopwindow.streaming.jobs import (
    run_to_end,
    start_closed_window_stream,
    start_table_stream,
    start_update_stream,
)

DAY = "2021-03-05"
# One list per micro-batch: (clock time, product); all made-up views on one day.
BATCHES = [
    [("10:05", "a"), ("10:59", "a"), ("11:00", "b")],
    [("12:30", "a")],
    [("12:31", "b")],
    [("10:30", "a"), ("12:05", "a")],
    [("14:00", "c")],
]


def _write_batches(spark, folder: Path, batches) -> None:
    """Write one record file per batch, with rising modification times."""
    base = 1_600_000_000
    for i, batch in enumerate(batches):
        rows = []
        for j, (clock, pid) in enumerate(batch):
            payload = json.dumps({"event_time": f"{DAY} {clock}:00 UTC", "event_type": "view",
                                  "product_id": pid})
            rows.append((None, payload.encode(), "t", 0, i * 100 + j, None, 0))
        out = folder / f"batch-{i}"
        spark.createDataFrame(rows, BROKER_RECORD).coalesce(1).write.parquet(str(out))
        for part in out.glob("*.parquet"):
            target = folder / f"{i:03d}-{part.name}"
            part.rename(target)
            os.utime(target, (base + i * 10, base + i * 10))


def _as_map(df):
    return {(r.window_start.strftime("%H:%M"), r.product_id): r.view_count for r in df.collect()}


def _dropped(query) -> int:
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for p in query.recentProgress for op in p.get("stateOperators", []))


def test_late_data_in_complete_mode(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    _write_batches(spark, landing, BATCHES)
    table = VersionedTable(spark, f"{scratch}/table", HOURLY_COUNTS)
    counts = record_counts(spark, str(landing), max_files_per_trigger=1, file_glob="*.parquet")
    q = run_to_end(start_table_stream(counts, table, f"{scratch}/cp", trigger="available_now"))
    assert _as_map(table.read()) == {("10:00", "a"): 3, ("11:00", "b"): 1, ("12:00", "a"): 2,
                                     ("12:00", "b"): 1, ("14:00", "c"): 1}
    assert _dropped(q) == 0


def test_late_data_in_update_mode(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    _write_batches(spark, landing, BATCHES)
    store = SnapshotStore(spark, f"{scratch}/table")
    counts = record_counts(spark, str(landing), max_files_per_trigger=1, file_glob="*.parquet")
    q = run_to_end(start_update_stream(counts, store, f"{scratch}/cp", trigger="available_now"))
    # Only the 10:30 view (its window closed) is lost: 10:00 a stays at 2, while
    # 12:05, behind the watermark but in an open window, still counts.
    assert _as_map(store.read()) == {("10:00", "a"): 2, ("11:00", "b"): 1, ("12:00", "a"): 2,
                                     ("12:00", "b"): 1, ("14:00", "c"): 1}
    assert _dropped(q) >= 1


def test_late_data_in_append_mode(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    _write_batches(spark, landing, BATCHES)
    counts = record_counts(spark, str(landing), max_files_per_trigger=1, file_glob="*.parquet")
    q = run_to_end(start_closed_window_stream(counts, f"{scratch}/out", f"{scratch}/cp",
                                              trigger="available_now"))
    got = _as_map(spark.read.parquet(f"{scratch}/out"))
    assert got == {("10:00", "a"): 2, ("11:00", "b"): 1, ("12:00", "a"): 2, ("12:00", "b"): 1}
    assert _dropped(q) == 1


def _split_records(spark, sf_dir: str, folder: Path, pieces: int) -> None:
    records = read_broker_records(spark, table_path(sf_dir, "event_messages"))
    for i in range(pieces):
        part = records.where(F.pmod(F.col("offset"), F.lit(pieces)) == i)
        part.coalesce(1).write.parquet(str(folder / f"piece-{i}"))
        for f in (folder / f"piece-{i}").glob("*.parquet"):
            target = folder / f"{i:03d}-{f.name}"
            f.rename(target)
            os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))


def test_stream_equals_batch_however_split(spark, sf_small, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    _split_records(spark, sf_small, landing, 4)
    table = VersionedTable(spark, f"{scratch}/table", HOURLY_COUNTS)
    counts = record_counts(spark, str(landing), max_files_per_trigger=1, file_glob="*.parquet")
    run_to_end(start_table_stream(counts, table, f"{scratch}/cp", trigger="available_now"))
    got = Counter(tuple(r) for r in table.read().collect())
    want = Counter(tuple(r) for r in broker.hourly_views(spark, sf_small).collect())
    assert got == want


def test_restart_resumes_without_loss_or_double_count(spark, sf_small, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    staging = Path(scratch) / "staging"
    staging.mkdir()
    _split_records(spark, sf_small, staging, 4)
    files = sorted(staging.glob("*.parquet"))
    root, cp = f"{scratch}/snapshot", f"{scratch}/cp"
    for f in files[:2]:
        f.rename(landing / f.name)
    run_snapshot_job(spark, str(landing), root, cp, file_glob="*.parquet", max_files_per_trigger=1)
    for f in files[2:]:
        f.rename(landing / f.name)
    store = run_snapshot_job(spark, str(landing), root, cp, file_glob="*.parquet",
                             max_files_per_trigger=1)
    got = Counter((r.window_start, r.product_id, r.view_count) for r in store.read().collect())
    want = Counter((r.window_start, r.product_id, r.view_count)
                   for r in broker.stored_hourly_views(spark, sf_small).collect())
    assert got == want
    stamps = {r.updated_at for r in store.read().collect()}
    assert len(stamps) == 1


def test_ingest_then_stream_equals_backfill(spark, sf_small, scratch):
    from shopwindow.operators.events import keep_event_type, to_wire_messages
    from shopwindow.plans import event_log, jobs

    folder = f"{scratch}/topic"
    messages = to_wire_messages(keep_event_type(event_log.events(spark, sf_small)))
    sent = jobs.publish_messages(messages, folder=folder)
    assert sent["views_sent"] == event_log.sent_counts(spark, sf_small).first().views_sent
    store = run_snapshot_job(spark, folder, f"{scratch}/snapshot", f"{scratch}/cp", file_glob=None)
    streamed = Counter((r.window_start, r.product_id, r.view_count) for r in store.read().collect())
    backfill = jobs.backfill_snapshot_from_files(spark, sf_small, f"{scratch}/backfill")
    batch = Counter((r.window_start, r.product_id, r.view_count) for r in backfill.collect())
    assert streamed == batch


def test_closed_window_reads_prune_by_day(spark, scratch):
    from shopwindow.sources.tables import read_closed_windows

    landing = Path(scratch) / "landing"
    landing.mkdir()
    _write_batches(spark, landing, BATCHES)
    counts = record_counts(spark, str(landing), max_files_per_trigger=1, file_glob="*.parquet")
    run_to_end(start_closed_window_stream(counts, f"{scratch}/out", f"{scratch}/cp",
                                          trigger="available_now"))
    day = read_closed_windows(spark, f"{scratch}/out", DAY, DAY)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_date" in plan
    assert day.count() == 4
    assert read_closed_windows(spark, f"{scratch}/out", "2021-03-06").count() == 0


def test_csv_landing_folder_stream_equals_batch(spark, sf_small, scratch):
    from shopwindow.plans import event_log
    from shopwindow.sources.streams import event_file_stream
    from shopwindow.streaming.counter import hourly_counts_from_events

    events = event_log.events(spark, sf_small)
    (events.repartition(3).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{scratch}/landing"))
    table = VersionedTable(spark, f"{scratch}/table", HOURLY_COUNTS)
    stream = event_file_stream(spark, f"{scratch}/landing", "*.csv", max_files_per_trigger=1, fmt="csv")
    run_to_end(start_table_stream(hourly_counts_from_events(stream), table, f"{scratch}/cp",
                                  trigger="available_now"))
    got = Counter(tuple(r) for r in table.read().collect())
    want = Counter(tuple(r) for r in event_log.hourly_views(spark, sf_small).collect())
    assert got == want


def _keyed(df):
    return Counter((r.window_start, r.product_id, r.view_count) for r in df.collect())


def test_snapshot_jobs_equal_the_batch_count(spark, sf_small, odd_dir):
    from shopwindow.plans import jobs, streams
    from shopwindow.plans import event_log

    for tables in (sf_small, odd_dir):
        snap = streams.stream_snapshot_job(spark, tables)
        assert _keyed(snap) == _keyed(broker.stored_hourly_views(spark, tables))
        assert len({r.updated_at for r in snap.collect()}) <= 1
        backfill = jobs.backfill_snapshot_from_files(spark, tables)
        want = event_log.hourly_views(spark, tables).where(F.col("product_id").isNotNull())
        assert _keyed(backfill) == _keyed(want)
        stamps = {r.updated_at for r in backfill.collect()}
        assert len(stamps) == 1 and next(iter(stamps)).endswith("+00:00")


def test_update_mode_into_a_date_partitioned_store(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    _write_batches(spark, landing, BATCHES)
    store = SnapshotStore(spark, f"{scratch}/table", partition_by_date=True)
    counts = record_counts(spark, str(landing), max_files_per_trigger=1, file_glob="*.parquet")
    run_to_end(start_update_stream(counts, store, f"{scratch}/cp", trigger="available_now"))
    assert _as_map(store.read(DAY, DAY)) == {("10:00", "a"): 2, ("11:00", "b"): 1,
                                             ("12:00", "a"): 2, ("12:00", "b"): 1,
                                             ("14:00", "c"): 1}
    assert store.read("2021-03-06").count() == 0
