"""Invariants that tie the reports together, on the mid-size and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopwindow.operators.events import counted_log_views
from shopwindow.plans import broker, event_log, snapshot_reports


@pytest.fixture(params=["mid", "odd"])
def tables(request, sf_mid, odd_dir):
    return sf_mid if request.param == "mid" else odd_dir


def test_hourly_counts_sum_to_the_counted_views(spark, tables):
    counted = counted_log_views(event_log.events(spark, tables)).count()
    total = event_log.hourly_views(spark, tables).agg(F.sum("view_count")).first()[0] or 0
    assert total == counted
    written = broker.sink_rows_written(spark, tables).first()
    stored = broker.stored_hourly_views(spark, tables).agg(F.sum("view_count")).first()[0] or 0
    assert written.counted_views == stored + written.null_id_views


def test_enrichment_keeps_every_row(spark, tables):
    assert snapshot_reports.enriched_views(spark, tables).count() == \
        snapshot_reports.snapshot_scan(spark, tables).count()


def test_heat_matrix_cells_sum_to_total_views(spark, tables):
    matrix = snapshot_reports.heat_matrix(spark, tables)
    labels = [c for c in matrix.columns if c != "product_name"]
    cells = matrix.select(sum(F.col(f"`{c}`") for c in labels).alias("s")).agg(F.sum("s")).first()[0]
    total = snapshot_reports.total_views(spark, tables).first()[0]
    assert cells == total


def test_shares_sum_to_one(spark, tables):
    shares = [r.share for r in snapshot_reports.view_share(spark, tables).collect()]
    assert shares and abs(sum(shares) - 1.0) < 1e-9


def test_profile_and_totals_agree(spark, tables):
    total = snapshot_reports.total_views(spark, tables).first()[0]
    by_label = snapshot_reports.hour_of_day_profile(spark, tables).agg(F.sum("view_count")).first()[0]
    by_name = snapshot_reports.name_totals(spark, tables).agg(F.sum("view_count")).first()[0]
    by_product = snapshot_reports.product_totals(spark, tables).agg(F.sum("view_count")).first()[0]
    assert total == by_label == by_name == by_product
    kpi = snapshot_reports.kpis(spark, tables).first()
    assert kpi.total_views == total
    assert kpi.num_windows == snapshot_reports.window_list(spark, tables).count()
