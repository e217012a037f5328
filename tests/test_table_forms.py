"""Tables in other forms: folders of part files, reordered CSV, payloads that are nearly JSON."""

import csv
import glob

from shopwindow.functions.wire import decode_fields
from shopwindow.plans import streams
from shopwindow.schemas import DECODED_FIELDS
from shopwindow.sinks.files import write_csv_report
from shopwindow.sources.tables import read_event_csv


def test_stream_reads_a_folder_of_part_files_like_one_file(spark, sf_small, scratch):
    spark.read.parquet(f"{sf_small}/event_messages.parquet").repartition(3).write.parquet(
        f"{scratch}/event_messages.parquet")
    whole = sorted(map(str, streams.stream_hourly_views_complete(spark, sf_small).collect()))
    assert whole and whole == sorted(map(str, streams.stream_hourly_views_complete(spark, scratch).collect()))


def test_only_whole_json_objects_are_decoded(spark):
    # Payloads made up for the test, some damaged on purpose.
    good = ['{"event_type": "view"}', ' {"event_type":"view", "note":"it\'s \\" here"} ']
    bad = ["{'event_type': 'view'}", '{"event_type": "view"} x', '{"event_type": "view"}{}', '{"event_type": "view"},{}', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(decode_fields("t").alias(*DECODED_FIELDS))
    assert [r["event_type"] for r in rows.collect()] == ["view"] * 2 + [None] * 6


def test_csv_report_and_reordered_log(spark, scratch):
    names = ['6" lamp, red', "back\\slash", "two\nlines", "plain"]  # made up for the test
    rows = [(i, "w", str(i), n, i) for i, n in enumerate(names)]
    report = spark.createDataFrame(rows, "rank int, window_label string, product_id string, product_name string, view_count int")
    write_csv_report(report.repartition(3), f"{scratch}/report")
    with open(glob.glob(f"{scratch}/report/part-*.csv")[0], encoding="utf-8-sig", newline="") as file:
        assert [r[2] for r in csv.reader(file)][1:] == names
    with open(f"{scratch}/log.csv", "w") as file:
        file.write("user_id,event_type,product_id,event_time,category_id\n7,view,12,2026-03-01 00:00:00 UTC,2053013555631882655\n")
    row = read_event_csv(spark, f"{scratch}/log.csv").first()
    assert (row["event_type"], row["product_id"], row["category_id"], row["brand"]) == ("view", 12, 2053013555631882655, None)
