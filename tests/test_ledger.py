"""The window ledger: closed counts, late views and the batch log, with failures and restarts."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shopwindow.plans import broker
from shopwindow.plans.streams import closed_and_late_views, run_ledger_job
from shopwindow.schemas import BROKER_RECORD
from shopwindow.streaming import ledger as module
from shopwindow.streaming.ledger import WindowLedger, timed_records


def records(spark, *events):
    """Broker records made up for the test, from (clock time, product, event type)."""
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(None, json.dumps({"event_time": f"2026-03-01 {clock}:00 UTC", "event_type": kind, "product_id": product}).encode(),
             "t", 0, i, at, 0) for i, (clock, product, kind) in enumerate(events)]
    return spark.createDataFrame(rows, BROKER_RECORD)


BATCHES = [
    [("10:05", 1, "view"), ("10:50", 1, "view"), ("10:55", None, "view"), ("11:09", 2, "view")],  # leaves 10:59 as watermark
    [("10:01", 1, "view"), ("11:10", 2, "view")],  # its first view is in time, as 10:00 is still open; leaves 11:00
    [("10:59", 1, "view"), ("10:59", 3, "view"), ("11:00", 2, "view"), ("11:30", 2, "cart")],  # two views too late
    [("11:30", 2, "View")],
    [("14:00", 4, "view"), ("09:00", None, "view")],
]


def test_windows_close_once_and_late_views_are_kept(spark, scratch):
    kept = WindowLedger(spark, f"{scratch}/ledger")
    for i, batch in enumerate(BATCHES):
        kept.add(timed_records(records(spark, *batch)), "s", i)
    log = [tuple(r) for r in kept.batches().orderBy("batch_id").select(
        "rows_written", "stored_views", "held_back_views", "late_views").collect()]
    assert log == [(2, 3, 1, 0), (2, 2, 0, 0), (1, 1, 0, 2), (0, 0, 0, 0), (1, 1, 0, 1)]
    found = {(r["window_start"].hour, r["product_id"]): (r["closed_views"], r["late_views"])
             for r in closed_and_late_views(kept).collect()}
    assert found == {(10, "1"): (3, 1), (10, None): (1, 0), (10, "3"): (0, 1), (11, "2"): (3, 0), (9, None): (0, 1)}
    assert [(r["product_id"], r["view_count"]) for r in kept.open_counts().collect()] == [("4", 1)]


def test_late_views_are_found_without_reading_the_batch_again(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    kept = WindowLedger(spark, f"{scratch}/ledger")
    for i, events in enumerate(BATCHES[:3]):
        batch = timed_records(records(spark, *events))
        kept.add(batch.mapInArrow(counting, batch.schema), "s", i)
    assert kept.late_views().count() == 2
    assert read.value == sum(map(len, BATCHES[:3]))


def test_a_failed_batch_is_repeated_and_a_finished_one_is_not(spark, scratch, monkeypatch):
    first, second = (timed_records(records(spark, *b)) for b in BATCHES[:2])
    kept = WindowLedger(spark, f"{scratch}/ledger")
    kept.add(first, "s", 0)
    monkeypatch.setattr(module, "BATCH_LOG", None)  # the batch fails when all but its log row is written
    with pytest.raises(TypeError):  # zip() over no columns
        kept.add(second, "s", 1)
    monkeypatch.undo()
    again = WindowLedger(spark, f"{scratch}/ledger")
    for _ in range(2):
        again.add(second, "s", 1)
    assert again.batches().count() == 2
    assert {(r["product_id"], r["view_count"]) for r in again.closed_counts().collect()} == {("1", 3), (None, 1)}
    with pytest.raises(ValueError, match="another stream"):
        again.add(second, "other", 2)


def test_stream_in_pieces_loses_no_view(spark, sf_small, scratch):
    source = broker.records(spark, sf_small).orderBy("timestamp")
    for part in range(3):
        source.where(F.dayofmonth("timestamp") % 3 == part).write.mode("append").parquet(f"{scratch}/landing")
        kept = run_ledger_job(spark, f"{scratch}/landing", f"{scratch}/ledger", f"{scratch}/checkpoint", file_glob=None)
    assert kept.batches().count() == 3 and kept.late_views().count() > 0
    views = (kept.closed_counts().union(kept.open_counts())).agg(F.sum("view_count")).first()[0] + kept.late_views().count()
    assert views == broker.hourly_views(spark, sf_small).agg(F.sum("view_count")).first()[0]
