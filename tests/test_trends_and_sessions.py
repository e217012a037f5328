"""Hourly changes, trailing figures, session funnels and the snapshot audit on hand-made rows."""

from __future__ import annotations

import datetime as dt

from shopwindow.operators import audit, sessions, spans, trends

SNAPSHOT = "window_start timestamp, product_id string, view_count long"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{text}:00:00+00:00")


def clock(value: dt.datetime) -> str:
    return value.astimezone(dt.timezone.utc).strftime("%d %H")


def test_changes_cross_midnight_but_not_gaps_nor_the_last_hour(spark):
    rows = [(at("01 22"), "a", 5), (at("01 23"), "a", 7), (at("02 00"), "a", 4),  # over midnight
            (at("02 05"), "a", 9), (at("02 05"), "b", 0)]  # after a gap, in the last stored hour
    found = trends.hourly_changes(spark.createDataFrame(rows, SNAPSHOT)).orderBy("window_start", "product_id").collect()
    assert [(clock(r[0]), r["product_id"], r["view_count"], r["previous_count"], r["change"]) for r in found] == [
        ("01 22", "a", 5, 0, 5), ("01 23", "a", 7, 5, 2), ("02 00", "a", 4, 7, -3), ("02 01", "a", 0, 4, -4),
        ("02 05", "a", 9, 0, 9), ("02 05", "b", 0, 0, 0)]
    assert sum(r["change"] for r in found if r["product_id"] == "a") == 9
    assert trends.hourly_changes(spark.createDataFrame([], SNAPSHOT)).count() == 0


def test_any_span_equals_a_recount(spark):
    rows = [(at(f"{1 + h // 24:02d} {h % 24:02d}"), f"p{h * k % 7}", h * k % 11) for h in range(0, 200) for k in (1, 2, 3) if h % 9]
    rows = list({r[:2]: r for r in rows}.values())
    summaries = spans.span_summaries(spark.createDataFrame(rows, SNAPSHOT))
    wanted = [(at("01 00"), at("01 01")), (at("01 05"), at("01 06")), (at("01 03"), at("01 23")), (at("01 05"), at("04 19")),
              (at("02 00"), at("03 00")), (at("02 06"), at("02 18")), (at("01 00"), at("20 00"))]
    found = spans.span_kpis(summaries, spark.createDataFrame(wanted, "span_start timestamp, span_end timestamp")).collect()
    expected = set()
    for start, end in wanted:
        totals = {}
        for window, product, views in rows:
            if start <= window < end:
                totals[product] = totals.get(product, 0) + views
        if totals:
            top = min(totals, key=lambda p: (-totals[p], p))
            windows = {w for w, *_ in rows if start <= w < end}
            expected.add((clock(start), clock(end), sum(totals.values()), len(totals), len(windows), top, totals[top]))
    assert {(clock(r[0]), clock(r[1]), *r[2:]) for r in found} == expected


def test_summaries_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(spans, "ROWS_AT_ONCE", 100)
    rows = [(at(f"01 {h:02d}"), f"p{p}", 1) for h in range(24) for p in range(20)]
    summaries = spans.span_summaries(spark.createDataFrame(rows, SNAPSHOT)).localCheckpoint()
    found = spans.span_kpis(summaries, spans.trailing_spans(summaries, 24))
    assert {r["num_products"] for r in found.collect()} == {20}
    dealt = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [product_id" in dealt and f"], {1 + summaries.count() // 100}" in dealt


def test_funnel_counts_sessions_not_events(spark):
    rows = [(1, "s", "view"), (1, "s", "view"), (1, "s", "purchase"),  # bought without a cart event
            (1, "t", "cart"), (1, "t", "view"), (1, "u", "View"), (1, "u", "cart"),  # u never viewed it
            (1, "T", "view"), (2, "s", "cart"), (3, None, "view"), (None, "s", "view"), (4, "s", "view"), (4, "s", "remove_from_cart")]
    events = spark.createDataFrame(rows, "product_id long, user_session string, event_type string")
    expected = [(1, 3, 1, 1), (4, 1, 0, 0)]
    assert sorted(map(tuple, sessions.product_funnel(events).collect())) == expected
    assert sorted(map(tuple, sessions.product_funnel(events.union(events)).collect())) == expected


def test_audit_tells_a_stored_zero_from_no_row(spark):
    hour = at("01 10")
    stored = spark.createDataFrame([(hour, "a", 3), (hour, "b", 0), (hour, "c", 2), (hour, "01", 1)], SNAPSHOT)
    counted = spark.createDataFrame([(hour, "a", 3), (hour, "c", 5), (hour, "d", 4), (hour, "1", 1)], SNAPSHOT)
    found = audit.reconcile(stored, counted)
    assert sorted(tuple(r[1:]) for r in found.collect()) == [
        ("01", 1, None, "extra"), ("1", None, 1, "missing"), ("a", 3, 3, "match"), ("b", 0, None, "extra"),
        ("c", 2, 5, "differs"), ("d", None, 4, "missing")]
    assert sorted(map(tuple, audit.audit_summary(found).collect())) == [
        ("differs", 1, 2, 5), ("extra", 2, 1, 0), ("match", 1, 3, 3), ("missing", 2, 0, 5)]


def test_dashboard_of_an_empty_snapshot(spark):
    from shopwindow.plans.jobs import dashboard_entries
    from shopwindow.schemas import HOURLY_COUNTS

    assert sorted(map(tuple, dashboard_entries(spark.createDataFrame([], HOURLY_COUNTS)).collect())) == [
        ("kpi", 1, None, None, 0), ("kpi", 2, None, None, 0), ("kpi", 3, None, None, 0), ("kpi", 4, None, "—", 0)]


def test_records_are_rejected_for_the_first_reason(spark):
    # Payloads made up for the test, some damaged on purpose.
    time = '"event_time":"2026-03-01 10:00:00 UTC"'
    payloads = [None, b"", b'{"event_type":"view"', b"[]", b'{"event_type":"view","product_id":1}', b'{"event_type":"view","event_time":"N/A"}',
                f'{{"event_type":"view",{time},"product_id":null}}'.encode(), f'{{"event_type":"view",{time},"product_id":1}}'.encode(),
                b'{"event_type":"View"}', b"{}"]
    rows = spark.createDataFrame([("t", 0, i, p) for i, p in enumerate(payloads)], "topic string, partition int, offset long, value binary")
    found = audit.rejected_records(rows).orderBy("offset").collect()
    assert [(r["offset"], r["reason"]) for r in found] == [
        (0, "payload"), (1, "payload"), (2, "payload"), (3, "payload"), (4, "event_time"), (5, "event_time"), (6, "product_id")]
    assert [r["value"] if r["value"] is None else bytes(r["value"]) for r in found] == payloads[:7]


def test_surges_are_measured_against_the_same_hour_of_the_week_before(spark):
    rows = [(at(f"{d:02d} 10"), "steady", 100) for d in range(1, 10)] + [
        (at("01 10"), "old", 70), (at("08 10"), "old", 10), (at("08 10"), "new", 5), (at("08 11"), "zero", 0),
        (at("09 10"), "old", 10), (at("08 09"), "early", 3), (at("09 10"), "a", 5), (at("09 10"), "b", 5)]
    found = trends.surging_products(spark.createDataFrame(rows, SNAPSHOT), n=2).orderBy("window_start", "rank").collect()
    assert [(clock(r[0]), r["rank"], r["product_id"], r["view_count"], r["earlier_views"]) for r in found] == [
        ("08 10", 1, "new", 5, 0), ("09 10", 1, "old", 10, 10), ("09 10", 2, "a", 5, 0)]
    assert trends.surging_products(spark.createDataFrame([], SNAPSHOT)).count() == 0
