"""Sinks (snapshot store, CSV report, CSV scan), global ranking and plan shapes."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.operators import reports
from shopwindow.operators.enrich import enrich
from shopwindow.operators.ranking import global_row_number
from shopwindow.plans import broker, event_log, snapshot_reports
from shopwindow.sinks.files import BOM, write_csv_report
from shopwindow.sinks.snapshot import SnapshotStore, init_snapshot_table, read_snapshot_table
from shopwindow.sinks.versioned import VersionedTable
from shopwindow.sources.tables import read_event_csv, read_stored_snapshot

UTC = dt.timezone.utc
STAMP = dt.datetime(2026, 3, 29, 0, 4, 12, 345678, tzinfo=UTC)


def _counts(spark, rows):
    # Made-up hourly counts, built by the test.
    return spark.createDataFrame(
        [(dt.datetime(2021, 3, 5, h, tzinfo=UTC), dt.datetime(2021, 3, 5, h + 1, tzinfo=UTC), p, n)
         for h, p, n in rows],
        "window_start timestamp, window_end timestamp, product_id string, view_count long")


def test_replace_keeps_only_the_new_rows(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/snap")
    assert store.init() is True
    assert store.init() is False
    assert store.read().count() == 0
    store.replace(_counts(spark, [(10, "a", 5), (11, "b", 2), (12, None, 4)]), stamp_at=STAMP)
    assert store.last_metrics["rows_written"] == 2
    assert store.last_metrics["null_id_views"] == 4
    store.replace(_counts(spark, [(12, "c", 1)]), stamp_at=STAMP)
    rows = store.read_stored().collect()
    assert [(r.window_start, r.product_id, r.view_count, r.updated_at) for r in rows] == [
        ("2021-03-05 12:00:00", "c", "1", "2026-03-29T00:04:12+00:00")]
    store.replace(_counts(spark, []))
    assert store.read().count() == 0


def test_replayed_batch_is_written_once(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/snap")
    first = store.replace(_counts(spark, [(10, "a", 5)]), writer="cp", batch_id=3)
    again = store.replace(_counts(spark, [(10, "a", 99)]), writer="cp", batch_id=3)
    assert again.version == first.version
    assert [r.view_count for r in store.read().collect()] == [5]


def test_missing_snapshot_reads_empty_and_broken_one_raises(spark, scratch):
    assert read_stored_snapshot(spark, f"{scratch}/nowhere").count() == 0
    assert reports.freshness(read_stored_snapshot(spark, f"{scratch}/nowhere")).first()[0] == "—"
    broken = Path(scratch) / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"this is not parquet")
    with pytest.raises(Exception):
        read_stored_snapshot(spark, str(broken)).collect()


def test_init_leaves_an_existing_plain_table_alone(spark, sf_small, scratch):
    root = f"{scratch}/existing"
    read_stored_snapshot(spark, f"{sf_small}/view_snapshot.parquet").write.parquet(root)
    before = sorted(tuple(r) for r in read_snapshot_table(spark, root).collect())
    assert init_snapshot_table(spark, root) is False
    assert sorted(tuple(r) for r in read_snapshot_table(spark, root).collect()) == before
    assert init_snapshot_table(spark, f"{scratch}/fresh") is True
    assert read_snapshot_table(spark, f"{scratch}/fresh").columns == [
        "window_start", "window_end", "product_id", "view_count", "updated_at"]


def test_csv_report_has_bom_header_and_order(spark, sf_small, scratch):
    e = enrich(snapshot_reports.snapshot(spark, sf_small), snapshot_reports.catalog(spark, sf_small))
    report = reports.report_rows(e)
    out = Path(scratch) / "report"
    write_csv_report(report, str(out))
    files = list(out.glob("part-*.csv"))
    assert len(files) == 1
    raw = files[0].read_bytes()
    assert raw.startswith(BOM.encode("utf-8"))
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .csv(str(out)).collect()
    expected = [(r.window_label, r.product_id, r.product_name, str(r.view_count))
                for r in report.orderBy("rank").collect()]
    assert [tuple("" if v is None else v for v in r) for r in back] == \
        [tuple("" if v is None else v for v in r) for r in expected]


def test_event_log_csv_round_trip(spark, odd_dir, scratch):
    events = event_log.events(spark, odd_dir)
    out = f"{scratch}/events_csv"
    (events.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_event_csv(spark, out)
    def canon(rows):
        return sorted((tuple("" if v is None else str(v) for v in r) for r in rows))
    assert canon(back.collect()) == canon(events.collect())


def test_wrapped_csv_line(spark, scratch):
    # A made-up export line in the wrapped form: one quoted field per line.
    path = Path(scratch) / "wrapped.csv"
    path.write_text('"event_time,event_type,product_id,category_id,category_code,brand,price,'
                    'user_id,user_session"\n'
                    '"5/3/21\t10:00:00\tUTC,view,7,1999999999999999999,,acme,1.50,1,s-1"\n')
    row = read_event_csv(spark, str(path), wrapped=True).first()
    assert row.event_time == "5/3/21\t10:00:00\tUTC"
    assert row.category_id == 1999999999999999999
    assert row.category_code is None
    assert str(row.price) == "1.50"


def test_global_row_number_matches_a_full_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "c", "é"]) , rng.randint(0, 5), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v long, id long")
    order = [F.desc("v"), F.asc_nulls_last("k"), F.asc("id")]
    want = [r[2] for r in sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or "", r[2]))]
    for partitions in (7, None):
        ranked = global_row_number(df.repartition(5), order, "pos", partitions=partitions)
        got = [r.id for r in ranked.orderBy("pos").collect()]
        assert got == want
        assert [r.pos for r in ranked.orderBy("pos").collect()] == list(range(1, 3001))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_prunes_and_pushes_down(spark, sf_small):
    plan = _plan(event_log.hourly_views(spark, sf_small))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,view)]" in plan
    assert "ReadSchema: struct<event_time:string,event_type:string,product_id:bigint>" in plan
    assert "partial_count" in plan
    assert "Python" not in plan


def test_top_n_uses_a_distributed_top_k(spark, sf_small):
    plan = _plan(snapshot_reports.top_products(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    per_window = _plan(snapshot_reports.top_products_per_window(spark, sf_small))
    assert "WindowGroupLimit" in per_window


def test_broker_payload_is_parsed_once(spark, sf_small):
    plan = _plan(broker.hourly_views(spark, sf_small))
    assert plan.count("from_json") == 1
    assert "json_tuple" not in plan


def test_no_query_runs_python_per_row(spark, sf_small):
    for query in (event_log.hourly_views, broker.hourly_views, snapshot_reports.kpis,
                  snapshot_reports.view_share, snapshot_reports.trend_series):
        plan = _plan(query(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_missing_event_log_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        event_log.event_scan(spark, f"{scratch}/none").collect()


def test_superseded_versions_of_this_writer_are_dropped(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/snap", keep_versions=2, readable_seconds=0)
    for n in range(4):
        store.replace(_counts(spark, [(10, "a", n)]))
    versions = sorted(p.name for p in Path(f"{scratch}/snap").glob("v-*"))
    assert len(versions) == 2
    assert [r.view_count for r in store.read().collect()] == [3]


def test_ingest_stops_with_a_message_when_input_is_missing(spark, scratch):
    from shopwindow.plans import jobs

    with pytest.raises(FileNotFoundError, match="event log not found"):
        jobs.ingest_views_to_wire(spark, f"{scratch}/none")


def test_published_messages_decode_to_exactly_their_fields(spark, sf_small, odd_dir):
    import json

    from shopwindow.plans import jobs

    for tables in (sf_small, odd_dir):
        messages = jobs.ingest_views_to_wire(spark, tables).collect()
        assert messages and all(m.key is None for m in messages)
        for m in messages:
            body = json.loads(bytes(m.value).decode("utf-8"))
            fields = {k: getattr(m, k) for k in
                      ("event_time", "event_type", "product_id", "category_id", "user_id")}
            assert body == {k: v for k, v in fields.items() if v is not None}
            assert m.event_type == "view"


def test_commit_log_rolls_over_into_buckets(spark, scratch):
    from shopwindow.schemas import HOURLY_COUNTS

    table = VersionedTable(spark, f"{scratch}/t", HOURLY_COUNTS, commits_per_bucket=2)
    for batch in range(5):
        table.replace(_counts(spark, [(10, "a", batch)]), writer="cp", batch_id=batch)
    assert len(list(Path(f"{scratch}/t/_commits").glob("b=*"))) == 3
    reader = VersionedTable(spark, f"{scratch}/t", HOURLY_COUNTS, commits_per_bucket=2)
    assert reader.latest_commit().version == 4
    assert [r.view_count for r in reader.read().collect()] == [4]
    assert reader.replayed("cp", 4).version == 4
    assert reader.replayed("cp", 5) is None
    assert reader.replayed("other", 0) is None


def test_sink_metrics_equal_the_rows_written_report(spark, sf_mid, scratch):
    store = SnapshotStore(spark, f"{scratch}/snap")
    store.replace(broker.hourly_views(spark, sf_mid))
    report = broker.sink_rows_written(spark, sf_mid).first()
    assert store.last_metrics["rows_written"] == report.rows_written
    assert store.last_metrics["null_id_views"] == report.null_id_views
    assert store.last_metrics["views_written"] + report.null_id_views == report.counted_views
    assert store.read().count() == report.rows_written


def test_date_partitioned_snapshot_reads_only_the_asked_days(spark, sf_mid, scratch):
    counts = broker.stored_hourly_views(spark, sf_mid)
    flat = SnapshotStore(spark, f"{scratch}/flat")
    flat.replace(counts, stamp_at=STAMP)
    dated = SnapshotStore(spark, f"{scratch}/dated", partition_by_date=True)
    assert dated.init() is True
    dated.replace(counts, stamp_at=STAMP)
    assert sorted(tuple(r) for r in dated.read().collect()) == \
        sorted(tuple(r) for r in flat.read().collect())
    day = dated.read_stored("2026-03-14", "2026-03-14")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_date" in plan
    days = {r.window_start[:10] for r in day.collect()}
    assert days == {"2026-03-14"}
    assert day.count() == flat.read_stored("2026-03-14", "2026-03-14").count()
    folders = list(Path(f"{scratch}/dated").glob("v-*/window_date=*"))
    assert 0 < len(folders) <= 40


def test_date_partitioned_snapshot_empties_cleanly(spark, scratch):
    dated = SnapshotStore(spark, f"{scratch}/dated", partition_by_date=True)
    dated.replace(_counts(spark, [(10, "a", 5)]))
    assert dated.read().count() == 1
    dated.replace(_counts(spark, []))
    assert dated.read().count() == 0
    assert dated.last_metrics["rows_written"] == 0


def test_multiline_csv_cells_need_the_opt_in(spark, scratch):
    # A made-up export whose category path holds a line break inside quotes.
    path = Path(scratch) / "events.csv"
    path.write_text("event_time,event_type,product_id,category_id,category_code,brand,price,"
                    "user_id,user_session\n"
                    '2021-03-05 10:00:00 UTC,view,7,1999999999999999999,"home.\nlamps",acme,1.50,1,s-1\n'
                    "2021-03-05 10:05:00 UTC,cart,8,2,,acme,2.00,2,s-2\n")
    rows = read_event_csv(spark, str(path), multiline=True).collect()
    assert len(rows) == 2
    assert rows[0].category_code == "home.\nlamps"
    assert rows[0].category_id == 1999999999999999999
    assert rows[1].event_type == "cart"


def test_the_last_write_to_finish_is_read(spark, scratch):
    """A slow write that began first but ended last is the current version, whatever came in between."""
    table = lambda: VersionedTable(spark, f"{scratch}/table", T.StructType([T.StructField("n", T.LongType())]))
    value = lambda n: spark.range(n, n + 1).toDF("n")
    slow, between = table(), [1, 2]

    class Slow(VersionedTable):
        def _next_version(self):  # its rows are written; two other writers finish before it commits
            while between:
                table().replace(value(between.pop(0)))
            return super()._next_version()

    slow = Slow(spark, slow.root, slow.schema)
    slow.replace(value(99))
    assert [r["n"] for r in table().read().collect()] == [99]
    assert not table()._claim(table().latest_commit().version)


def test_a_reader_outlasts_later_writes(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/snap", keep_versions=1)
    store.replace(_counts(spark, [(10, "a", 5)]))
    reading = store.read()
    for n in range(3):
        store.replace(_counts(spark, [(10, "a", n)]))
    assert [r["view_count"] for r in reading.collect()] == [5]
