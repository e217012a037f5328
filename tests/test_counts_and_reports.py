"""Counting, enrichment and report semantics on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from shopwindow.operators import reports
from shopwindow.operators.enrich import enrich, name_products
from shopwindow.operators.events import counted_message_views
from shopwindow.operators.upsert import apply_catalog_changes, upsert_by_key
from shopwindow.operators.windows import count_views
from shopwindow.plans import broker

H = 3600
T10 = 1614938400  # 2021-03-05 10:00:00 UTC


def _records(spark, payloads):
    rows = [(None if p is None else p.encode("utf-8"),) for p in payloads]
    return spark.createDataFrame(rows, "value binary")


def _msg(time, kind, pid=..., quoted=False):
    body = {"event_time": time, "event_type": kind}
    if pid is not ...:
        body["product_id"] = str(pid) if quoted else pid
    return json.dumps(body)


def test_decoding_and_window_edges(spark):
    # Made-up broker payloads covering window edges, filters and broken input.
    payloads = [
        _msg("2021-03-05 10:00:00 UTC", "view", 7),
        _msg("2021-03-05 10:00:00 UTC", "view", 7),
        _msg("2021-03-05 10:59:59 UTC", "view", 7, quoted=True),
        _msg("2021-03-05 11:00:00 UTC", "view", 7),
        _msg("2021-03-05 10:10:00 UTC", "View", 7),
        _msg("2021-03-05 10:10:00 UTC", "cart", 7),
        _msg("5/3/21 10:10:00 UTC", "view", 7),
        _msg("2021-03-05 10:10:00 UTC", "view"),
        "not json",
    ]
    counts = count_views(counted_message_views(_records(spark, payloads)))
    got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.product_id): r.view_count
           for r in counts.collect()}
    assert got == {(T10, "7"): 3, (T10, None): 1, (T10 + H, "7"): 1}


def test_hot_product_counts_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(6000):
        pid = 1 if rng.random() < 0.34 else rng.randint(2, 50)  # one product holds a third
        secs = T10 + rng.randint(0, 30 * H)
        rows.append((dt.datetime.fromtimestamp(secs, dt.timezone.utc), str(pid)))
    df = spark.createDataFrame(rows, "event_ts timestamp, product_id string").repartition(16)
    got = {(r.window_start.timestamp(), r.product_id): r.view_count
           for r in count_views(df).collect()}
    want = Counter(((ts.timestamp() // H) * H, pid) for ts, pid in rows)
    assert got == dict(want)


def _snapshot(spark):
    # Made-up snapshot rows and catalog names, built by the test.
    rows = [("2021-03-05 10:00:00", "a", 5), ("2021-03-05 10:00:00", "b", 3),
            ("2021-03-05 11:00:00", "c", 4), ("2021-03-05 23:00:00", "d", 1),
            ("2021-03-06 10:00:00", "a", 2), ("2021-03-06 10:00:00", "b", 1),
            ("2021-03-06 11:00:00", "e", 2)]
    df = spark.createDataFrame(rows, "ws string, product_id string, view_count long")
    start = F.to_timestamp(F.concat("ws", F.lit(" UTC")), "yyyy-MM-dd HH:mm:ss z")
    return df.select(start.alias("window_start"), (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                     "product_id", "view_count", F.lit("2021-03-07T00:00:00+00:00").alias("updated_at"))


def _catalog(spark):
    return spark.createDataFrame([("a", "Lamp"), ("b", "Mug"), ("c", "Mug"), ("d", None), ("z", "Desk")],
                                 "product_id string, product_name string")


def _kpi(df):
    return tuple(df.first())


def test_kpis_in_every_scope(spark):
    snap, cat = _snapshot(spark), _catalog(spark)
    assert _kpi(reports.kpis(snap, cat)) == (18, 5, 5, "Lamp", 7)
    assert _kpi(reports.kpis(reports.scope_to_label(snap, "10:00 - 11:00"), cat)) == (11, 2, 2, "Lamp", 7)
    start = dt.datetime(2021, 3, 5, 10, tzinfo=dt.timezone.utc)
    assert _kpi(reports.kpis(reports.scope_to_window(snap, start), cat)) == (8, 2, 1, "Lamp", 5)
    assert _kpi(reports.kpis(reports.scope_to_window(snap, "2021-03-05 10:00:00"), cat)) == \
        (8, 2, 1, "Lamp", 5)
    assert _kpi(reports.kpis(snap.where(F.lit(False)), cat)) == (0, 0, 0, "—", 0)
    display = reports.kpi_display(reports.kpis(snap, cat)).first()
    assert display.total_views_text == "18" and display.top_product == "Lamp"


def test_rankings_break_ties_by_text(spark):
    snap, cat = _snapshot(spark), _catalog(spark)
    top = [(r.rank, r.product_id, r.view_count) for r in reports.top_products(snap, 2, cat).collect()]
    assert sorted(top) == [(1, "a", 7), (2, "b", 4)]
    names = [(r.rank, r.product_name, r.view_count)
             for r in reports.top_names(enrich(snap, cat), 1).collect()]
    assert names == [(1, "Mug", 8)]
    lead = reports.leading_product(snap, cat).first()
    assert (lead.product_id, lead.product_name, lead.view_count) == ("a", "Lamp", 7)


def test_share_of_the_top_products(spark):
    shares = {r.product_name: round(r.share, 6) for r in reports.view_share(_snapshot(spark), 3, _catalog(spark)).collect()}
    assert shares == {"Mug": 0.533333, "Lamp": 0.466667}


def test_heat_matrix_fills_gaps_with_zero(spark):
    labels = ["10:00 - 11:00", "11:00 - 12:00", "23:00 - 00:00"]
    matrix = reports.heat_matrix(enrich(_snapshot(spark), _catalog(spark)), labels)
    got = {r.product_name: tuple(r[label] for label in labels) for r in matrix.collect()}
    assert got == {"Lamp": (7, 0, 0), "Mug": (4, 4, 0), "d": (0, 0, 1), "e": (0, 2, 0)}
    derived = reports.heat_matrix(enrich(_snapshot(spark), _catalog(spark)))
    assert derived.columns[1:] == labels


def test_names_fall_back_to_ids(spark):
    named = {r.product_id: r.product_name for r in name_products(_snapshot(spark), _catalog(spark)).collect()}
    assert named == {"a": "Lamp", "b": "Mug", "c": "Mug", "d": "d", "e": "e"}
    bare = {r.product_id: r.product_name for r in name_products(_snapshot(spark), None).collect()}
    assert all(k == v for k, v in bare.items())


def test_catalog_upsert(spark):
    ts = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame(
        [(1, "b", "Cup", ts), (2, "e", "Pen", ts), (3, "b", "Bowl", ts - dt.timedelta(days=1)),
         (4, "d", "Old", ts), (5, "d", None, ts)],
        "change_id long, product_id string, product_name string, changed_at timestamp")
    updated = {r.product_id: r.product_name for r in apply_catalog_changes(_catalog(spark), changes).collect()}
    assert updated == {"a": "Lamp", "b": "Cup", "c": "Mug", "d": None, "e": "Pen", "z": "Desk"}


def test_keyed_upsert_marks_sources(spark):
    old = spark.createDataFrame([("w1", "a", 1), ("w1", "b", 2)], "w string, p string, n long")
    new = spark.createDataFrame([("w1", "b", 5), ("w2", "a", 1)], "w string, p string, n long")
    got = {(r.w, r.p): (r.n, r.source) for r in upsert_by_key(old, new, ["w", "p"], "source").collect()}
    assert got == {("w1", "a"): (1, "stored"), ("w1", "b"): (5, "new"), ("w2", "a"): (1, "new")}


def test_trend_and_name_filter(spark):
    e = enrich(_snapshot(spark), _catalog(spark))
    trend = reports.trend_series(e, 1).collect()
    assert {r.product_id for r in trend} == {"b", "c"}
    assert [r.window_start for r in trend] == sorted(r.window_start for r in trend)
    chosen = reports.trend_series(e, names=["Lamp", "e"]).collect()
    assert {r.product_id for r in chosen} == {"a", "e"}
    assert reports.trend_series(e, names=[]).count() == 0
    assert reports.keep_names(e, []).count() == 0
    assert {r.product_id for r in reports.keep_names(e, ["Lamp"]).collect()} == {"a"}


def test_dashboard_refresh_writes_every_output(spark, sf_small, scratch):
    from shopwindow.plans import jobs, snapshot_reports

    manifest = {r.output: r.row_count for r in jobs.dashboard_refresh(spark, sf_small, f"{scratch}/dash").collect()}
    assert set(manifest) == {"kpis", "top_products", "view_share", "trend_series", "heat_matrix",
                             "detail_report", "freshness", "window_list", "product_names",
                             "detail_report_csv"}
    assert manifest["kpis"] == 1 and manifest["freshness"] == 1
    assert manifest["detail_report"] == snapshot_reports.snapshot(spark, sf_small).count()
    assert manifest["top_products"] == 8


def test_headline_figures_decode_the_records_once(spark, sf_small):
    plan = broker.kpis(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
