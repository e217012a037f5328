"""Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.plans import broker, event_log, snapshot_reports


def _epoch_rows(df):
    cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, T.TimestampType)
            else F.col(c.name) for c in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_queries_agree_across_session_zones(spark, sf_small):
    queries = [event_log.hourly_views, broker.hourly_views, snapshot_reports.enriched_views,
               snapshot_reports.window_text_round_trip, snapshot_reports.restamped,
               snapshot_reports.kpis_for_window, snapshot_reports.hour_of_day_profile,
               event_log.hour_of_day_profile]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for zone in ("UTC", "Asia/Kathmandu", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [_epoch_rows(q(spark, sf_small)) for q in queries]
        assert results["Asia/Kathmandu"] == results["UTC"]
        assert results["America/New_York"] == results["UTC"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
