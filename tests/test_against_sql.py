"""Every batch query equals its DuckDB statement on the test tables.

Runs at sf0.01 and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same
from shopwindow.plans import audit, broker, catalog, event_log, sessions, snapshot_reports, streams, trends

CASES = [
    ("event_scan", event_log.event_scan, event_log.EVENT_SCAN_SQL),
    ("view_events", event_log.view_events, event_log.VIEW_EVENTS_SQL),
    ("event_time_texts", event_log.event_time_texts, event_log.EVENT_TIME_TEXTS_SQL),
    ("event_time_any_form", event_log.event_time_texts_any_form,
     event_log.EVENT_TIME_TEXTS_ANY_FORM_SQL),
    ("windowed_events", event_log.windowed_events, event_log.WINDOWED_EVENTS_SQL),
    ("hourly_views", event_log.hourly_views, event_log.HOURLY_VIEWS_SQL),
    ("wire_round_trip", event_log.wire_round_trip_counts, event_log.HOURLY_VIEWS_SQL),
    ("sent_counts", event_log.sent_counts, event_log.SENT_COUNTS_SQL),
    ("log_hour_profile", event_log.hour_of_day_profile, event_log.HOUR_OF_DAY_PROFILE_SQL),
    ("log_product_totals", event_log.product_totals, event_log.PRODUCT_TOTALS_SQL),
    ("log_top_per_window", event_log.top_products_per_window,
     event_log.TOP_PRODUCTS_PER_WINDOW_SQL),
    ("count_coverage", event_log.count_coverage, event_log.COUNT_COVERAGE_SQL),
    ("payload_texts", broker.payload_texts, broker.PAYLOAD_TEXTS_SQL),
    ("decoded_messages", broker.decoded_messages, broker.DECODED_MESSAGES_SQL),
    ("record_hourly_views", broker.hourly_views, broker.HOURLY_VIEWS_SQL),
    ("null_product_views", broker.null_product_views, broker.NULL_PRODUCT_VIEWS_SQL),
    ("sink_rows_written", broker.sink_rows_written, broker.SINK_ROWS_WRITTEN_SQL),
    ("ranked_counts", broker.ranked_counts, broker.RANKED_COUNTS_SQL),
    ("record_top_products", broker.top_products, broker.TOP_PRODUCTS_SQL),
    ("record_kpis", broker.kpis, broker.KPIS_SQL),
    ("snapshot_keyed_upsert", broker.snapshot_keyed_upsert, broker.SNAPSHOT_KEYED_UPSERT_SQL),
    ("late_view_records", broker.late_view_records, broker.LATE_VIEW_RECORDS_SQL),
    ("resent_copies", broker.resent_copies, broker.RESENT_COPIES_SQL),
    ("snapshot_scan", snapshot_reports.snapshot_scan, snapshot_reports.SNAPSHOT_SCAN_SQL),
    ("lenient_counts", snapshot_reports.lenient_counts, snapshot_reports.LENIENT_COUNTS_SQL),
    ("window_text_round_trip", snapshot_reports.window_text_round_trip,
     snapshot_reports.WINDOW_TEXT_ROUND_TRIP_SQL),
    ("window_labels", snapshot_reports.window_labels, snapshot_reports.WINDOW_LABELS_SQL),
    ("window_list", snapshot_reports.window_list, snapshot_reports.WINDOW_LIST_SQL),
    ("id_as_name", snapshot_reports.id_as_name, snapshot_reports.ID_AS_NAME_SQL),
    ("enriched_views", snapshot_reports.enriched_views, snapshot_reports.ENRICHED_VIEWS_SQL),
    ("product_names", snapshot_reports.product_names, snapshot_reports.PRODUCT_NAMES_SQL),
    ("catalog_coverage", snapshot_reports.catalog_coverage,
     snapshot_reports.CATALOG_COVERAGE_SQL),
    ("product_totals", snapshot_reports.product_totals, snapshot_reports.PRODUCT_TOTALS_SQL),
    ("name_totals", snapshot_reports.name_totals, snapshot_reports.NAME_TOTALS_SQL),
    ("total_views", snapshot_reports.total_views, snapshot_reports.TOTAL_VIEWS_SQL),
    ("distinct_products", snapshot_reports.distinct_products,
     snapshot_reports.DISTINCT_PRODUCTS_SQL),
    ("distinct_windows", snapshot_reports.distinct_windows,
     snapshot_reports.DISTINCT_WINDOWS_SQL),
    ("kpis", snapshot_reports.kpis, snapshot_reports.KPIS_SQL),
    ("kpis_for_label", snapshot_reports.kpis_for_label, snapshot_reports.KPIS_FOR_LABEL_SQL),
    ("kpis_for_window", snapshot_reports.kpis_for_window, snapshot_reports.KPIS_FOR_WINDOW_SQL),
    ("kpi_display", snapshot_reports.kpi_display, snapshot_reports.KPI_DISPLAY_SQL),
    ("leading_product", snapshot_reports.leading_product, snapshot_reports.LEADING_PRODUCT_SQL),
    ("top_products", snapshot_reports.top_products, snapshot_reports.TOP_PRODUCTS_SQL),
    ("top_products_for_label", snapshot_reports.top_products_for_label,
     snapshot_reports.TOP_PRODUCTS_FOR_LABEL_SQL),
    ("top_products_for_window", snapshot_reports.top_products_for_window,
     snapshot_reports.TOP_PRODUCTS_FOR_WINDOW_SQL),
    ("top_products_per_window", snapshot_reports.top_products_per_window,
     snapshot_reports.TOP_PRODUCTS_PER_WINDOW_SQL),
    ("top_names", snapshot_reports.top_names, snapshot_reports.TOP_NAMES_SQL),
    ("view_share", snapshot_reports.view_share, snapshot_reports.VIEW_SHARE_SQL),
    ("trend_series", snapshot_reports.trend_series, snapshot_reports.TREND_SERIES_SQL),
    ("product_name_filter", snapshot_reports.product_name_filter,
     snapshot_reports.PRODUCT_NAME_FILTER_SQL),
    ("product_name_list", snapshot_reports.product_name_list,
     snapshot_reports.PRODUCT_NAME_LIST_SQL),
    ("detail_order", snapshot_reports.detail_order, snapshot_reports.DETAIL_ORDER_SQL),
    ("detail_report", snapshot_reports.detail_report_export, snapshot_reports.DETAIL_REPORT_SQL),
    ("hour_profile", snapshot_reports.hour_of_day_profile,
     snapshot_reports.HOUR_OF_DAY_PROFILE_SQL),
    ("freshness", snapshot_reports.freshness, snapshot_reports.FRESHNESS_SQL),
    ("restamped", snapshot_reports.restamped, snapshot_reports.RESTAMPED_SQL),
    ("updated_catalog", catalog.catalog_upsert_job, catalog.UPDATED_CATALOG_SQL),
    ("enriched_after_upsert", catalog.enriched_views_after_upsert,
     catalog.ENRICHED_AFTER_UPSERT_SQL),
    ("rising_falling", trends.rising_falling_products, trends.RISING_FALLING_PRODUCTS_SQL),
    ("surging_products", trends.surging_products, trends.SURGING_PRODUCTS_SQL),
    ("rolling_kpis", trends.rolling_kpis, trends.ROLLING_KPIS_SQL),
    ("product_funnel", sessions.product_funnel, sessions.PRODUCT_FUNNEL_SQL),
    ("reconciliation", audit.snapshot_reconciliation, audit.SNAPSHOT_RECONCILIATION_SQL),
    ("dead_letter", audit.dead_letter_job, audit.DEAD_LETTER_SQL),
]

STREAM_CASES = [
    ("live_dashboard", streams.live_dashboard_job, streams.LIVE_DASHBOARD_SQL),
    ("stream_complete", streams.stream_hourly_views_complete, broker.HOURLY_VIEWS_SQL),
    ("stream_closed_windows", streams.stream_closed_windows_append, streams.CLOSED_WINDOWS_SQL),
    ("stream_enriched", streams.stream_enriched_snapshot, streams.ENRICHED_COUNTS_SQL),
    ("console_ranking", streams.console_ranking_job, streams.CONSOLE_RANKING_SQL),
    ("landing_files", streams.stream_landing_files, event_log.HOURLY_VIEWS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf_mid, name, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,query,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_sql(spark, sf_mid, name, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,query,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_sql_odd(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
