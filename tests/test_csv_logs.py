"""CSV exports whose files differ in their headers, and wrapped exports."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from shopwindow.cli import main
from shopwindow.plans import jobs
from shopwindow.sinks.snapshot import SnapshotStore
from shopwindow.sources.csv_logs import csv_layouts, read_event_csv
from shopwindow.sources.streams import event_file_stream

# Made-up exports: other orders, an unknown column, a byte-order mark, quoted and empty cells.
FILES = {
    "a [1] b.csv": "user_id,event_type,product_id,event_time,category_id\n1,view,7,2026-03-01 10:00:00 UTC,2053013555631882655\n"
                   ',"view","",N/A,\n1, view,7,2026-03-01 10:00:00 UTC,5\n',
    "b.csv": "\ufeffbrand,colour,category_id,product_id,event_time,user_id,event_type\n"
             '"a, ""b""",red,6,8,2026-03-01 11:00:00 UTC,2,view\nx,red,6,8,2026-03-01 11:00:00 UTC,2,cart\n',
    "empty.csv": "",
}


@pytest.fixture()
def exports(scratch):
    folder = Path(scratch) / "logs"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_each_file_is_read_by_its_own_header(spark, exports):
    assert sorted(len(names) for names in csv_layouts(spark, exports)) == [5, 7]
    rows = {(r["user_id"], r["event_type"], r["product_id"], r["event_time"], r["category_id"], r["brand"])
            for r in read_event_csv(spark, exports).collect()}
    assert rows == {
        (1, "view", 7, "2026-03-01 10:00:00 UTC", 2053013555631882655, None), (None, "view", None, "N/A", None, None),
        (1, " view", 7, "2026-03-01 10:00:00 UTC", 5, None), (2, "view", 8, "2026-03-01 11:00:00 UTC", 6, 'a, "b"'),
        (2, "cart", 8, "2026-03-01 11:00:00 UTC", 6, "x")}


def test_views_of_all_files_are_published(spark, exports):
    found = jobs.ingest_csv_views(spark, exports).collect()
    messages = sorted((json.loads(bytes(r["value"])) for r in found), key=str)
    assert all(r["key"] is None for r in found)
    assert messages == [
        {"event_time": "2026-03-01 10:00:00 UTC", "event_type": "view", "product_id": 7, "category_id": 2053013555631882655, "user_id": 1},
        {"event_time": "2026-03-01 11:00:00 UTC", "event_type": "view", "product_id": 8, "category_id": 6, "user_id": 2},
        {"event_time": "N/A", "event_type": "view"}]
    assert sorted((r["product_id"] or 0, r["event_time"]) for r in found) == sorted(
        (m.get("product_id", 0), m["event_time"]) for m in messages)


def test_a_missing_file_or_column_stops_the_job(spark, exports):
    with pytest.raises(FileNotFoundError, match="none.csv"):
        jobs.ingest_csv_views(spark, f"{exports}/none.csv")
    (Path(exports) / "c.csv").write_text("event_time,event_type,user_id\n")
    with pytest.raises(ValueError, match="c.csv lacks the columns product_id, category_id"):
        jobs.ingest_csv_views(spark, exports)


def test_a_landing_stream_keeps_columns_apart(spark, scratch, exports):
    with pytest.raises(ValueError, match="differ in their columns"):
        event_file_stream(spark, exports, "*.csv", fmt="csv")
    folder = Path(scratch) / "landing"
    folder.mkdir()
    (folder / "first.csv").write_text(FILES["b.csv"].replace("\ufeff", ""))
    stream = event_file_stream(spark, str(folder), "*.csv", fmt="csv")
    run = lambda: (stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
                   .trigger(availableNow=True).start().awaitTermination())
    run()
    assert {(r["product_id"], r["event_time"]) for r in spark.read.parquet(f"{scratch}/out").collect()} == {
        (8, "2026-03-01 11:00:00 UTC")}
    (folder / "second.csv").write_text(FILES["a [1] b.csv"])
    with pytest.raises(Exception, match="second.csv"):
        run()


def test_wrapped_export_keeps_cells_apart(spark, scratch):
    header = "event_time\t,event_ty\tpe,product_id,category_id,category_code,brand,price,user_id,user_session"
    records = [header, "2026-03-01 10:00:00 UTC,view,7,,,,,,", "1/3/26\t10:59:59\tUTC,view,7,,\"a,b\",\"say \"\"hi\"\"\",1.50,1,s",
               "2026-03-01 10:00:00 UTC,view,7,,\"two\nlines, \"\"quoted\"\"\",x,,,", "1/3/2026\t10:00:00\tUTC,view,7,,,,,,",
               "2026-03-01 11:00:00 UTC,view,,,,,,,", "2026-03-01 11:00:00 UTC,View,7,,,,,,"]
    path = Path(scratch) / "export.csv"
    path.write_text("".join('"' + r.replace('"', '""') + '"\n' for r in records))
    rows = read_event_csv(spark, str(path), wrapped=True, multiline=True).collect()
    assert [(r["category_code"], r["brand"]) for r in rows[1:3]] == [("a,b", 'say "hi"'), ('two\nlines, "quoted"', "x")]
    assert main(["backfill", "--export", str(path), "--snapshot", f"{scratch}/snapshot"]) == 0
    found = SnapshotStore(spark, f"{scratch}/snapshot").read().collect()
    assert [(r["product_id"], r["view_count"]) for r in found] == [("7", 3)]
