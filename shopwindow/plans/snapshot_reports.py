"""Dashboard queries over the stored snapshot (``view_snapshot``) and the catalog.

The snapshot is read as stored (all text) and typed on the fly: window bounds
from 'yyyy-MM-dd HH:mm:ss' as UTC, counts leniently. Display names come from
``product_catalog`` for the exact id text, else the id itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions import lenient_count, parse_window_text, utc_text, window_label
from shopwindow.operators import reports
from shopwindow.operators.enrich import catalog_coverage as coverage_of
from shopwindow.operators.enrich import enrich, name_fallback, typed_snapshot
from shopwindow.session import scratch_path
from shopwindow.sinks.files import write_csv_report
from shopwindow.sinks.snapshot import batch_stamp, read_snapshot_table
from shopwindow.sources.tables import read_catalog, table_path

TOP_N = 8  # the dashboard's default ranking length
PEAK_LABEL = "20:00 - 21:00"  # default clock-hour scope: the evening peak
PEAK_WINDOW_START = "2026-03-14 20:00:00"  # default exact-window scope (UTC)
# Default write time for re-stamping a stored batch: the stored snapshot's last write.
LAST_WRITE_TIME = "2026-03-29 00:04:12.345678"
TREND_NAMES = ["Lumen Desk Lamp", "Onyx Face Serum"]  # default product choice for name filters


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot ``view_snapshot`` as text (empty when missing)."""
    return read_snapshot_table(spark, table_path(tables_dir, "view_snapshot"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog table ``product_catalog``."""
    return read_catalog(spark, table_path(tables_dir, "product_catalog"))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot rows: timestamps, lenient counts, id and stamp as stored."""
    return typed_snapshot(stored(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched snapshot: typed rows with display names and clock labels."""
    return enrich(snapshot(spark, tables_dir), catalog(spark, tables_dir))


def _utc_instant(text: str):
    """A 'yyyy-MM-dd HH:mm:ss[.ffffff]' literal read as a UTC instant."""
    return F.lit(text.strip() + "Z").cast("timestamp")


def _window_rows(spark: SparkSession, tables_dir: str, start: str) -> DataFrame:
    """Typed rows of one exact window.

    The stored text is compared too, so the predicate reaches the Parquet scan
    and row groups of other windows are skipped; the typed comparison keeps the
    result exact.
    """
    rows = stored(spark, tables_dir).where(F.col("window_start") == F.lit(start))
    return reports.scope_to_window(typed_snapshot(rows), _utc_instant(start))


# --- typed reads ---------------------------------------------------------------

def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, typed: UTC window instants and lenient counts."""
    return snapshot(spark, tables_dir)


def lenient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored count text with the whole number it reads as."""
    texts = stored(spark, tables_dir).select("view_count").distinct()
    return texts.select("view_count", lenient_count("view_count").alias("count_value"))


def window_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window-start text to a UTC instant and back, whatever the session zone."""
    texts = stored(spark, tables_dir).select("window_start").distinct()
    ts = parse_window_text("window_start")
    return texts.select("window_start", ts.alias("window_ts"), utc_text(ts).alias("text_again"))


def window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct window with its dateless clock label."""
    pairs = stored(spark, tables_dir).select("window_start", "window_end").distinct()
    typed = pairs.select(parse_window_text("window_start").alias("window_start"),
                         parse_window_text("window_end").alias("window_end"))
    return typed.withColumn("window_label", window_label("window_start", "window_end"))


def window_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct windows in time order with clock labels and positions: the window-scope choices."""
    return reports.window_list(snapshot(spark, tables_dir))


def id_as_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched snapshot when there is no catalog: ids serve as names."""
    return enrich(snapshot(spark, tables_dir), None)


def enriched_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with its display name and clock label; the join never adds or drops rows."""
    return enriched(spark, tables_dir)


def product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct snapshot product with its display name and whether the catalog named it."""
    return name_fallback(stored(spark, tables_dir), catalog(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and views the catalog names, versus those shown by id."""
    return coverage_of(snapshot(spark, tables_dir), catalog(spark, tables_dir))


# --- totals and headline figures -------------------------------------------------

def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total views per product over all stored windows, with display names."""
    return reports.product_totals(snapshot(spark, tables_dir), catalog(spark, tables_dir))


def name_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total views per display name (byte-exact), with the number of ids sharing it."""
    return reports.name_totals(enriched(spark, tables_dir))


def total_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total views in the stored snapshot, read leniently."""
    return reports.total_views(snapshot(spark, tables_dir))


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct product ids in the stored snapshot."""
    return reports.distinct_products(stored(spark, tables_dir))


def distinct_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct window starts in the stored snapshot."""
    return reports.distinct_windows(snapshot(spark, tables_dir))


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over all windows: views, products, windows and the leading product."""
    return reports.kpis(snapshot(spark, tables_dir), catalog(spark, tables_dir))


def kpis_for_label(spark: SparkSession, tables_dir: str, label: str = PEAK_LABEL) -> DataFrame:
    """Headline figures for one clock hour, merged across every day."""
    rows = reports.scope_to_label(snapshot(spark, tables_dir), label)
    return reports.kpis(rows, catalog(spark, tables_dir))


def kpis_for_window(spark: SparkSession, tables_dir: str,
                    start: str = PEAK_WINDOW_START) -> DataFrame:
    """Headline figures for one exact window."""
    return reports.kpis(_window_rows(spark, tables_dir, start), catalog(spark, tables_dir))


def kpi_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures with thousands separators on the view counts."""
    return reports.kpi_display(kpis(spark, tables_dir))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the snapshot was last written: the greatest stamp, or an em dash."""
    return reports.freshness(stored(spark, tables_dir))


def restamped(spark: SparkSession, tables_dir: str, at: str = LAST_WRITE_TIME) -> DataFrame:
    """Every stored row re-stamped with one write time (UTC, whole seconds)."""
    stamp = batch_stamp(_utc_instant(at) if isinstance(at, str) else at)
    return stored(spark, tables_dir).select("window_start", "product_id", stamp.alias("updated_at"))


# --- rankings ------------------------------------------------------------------

def leading_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most viewed product with its total; no row for an empty snapshot."""
    return reports.leading_product(snapshot(spark, tables_dir), catalog(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed products over all windows, ranked 1..n."""
    return reports.top_products(snapshot(spark, tables_dir), n, catalog(spark, tables_dir))


def top_products_for_label(spark: SparkSession, tables_dir: str, n: int = TOP_N,
                           label: str = PEAK_LABEL) -> DataFrame:
    """The ``n`` most viewed products within one clock-hour label, merged across days."""
    rows = reports.scope_to_label(snapshot(spark, tables_dir), label).drop("window_label")
    return reports.top_products(rows, n, catalog(spark, tables_dir))


def top_products_for_window(spark: SparkSession, tables_dir: str, n: int = TOP_N,
                            start: str = PEAK_WINDOW_START) -> DataFrame:
    """The ``n`` most viewed products in one exact window."""
    return reports.top_products(_window_rows(spark, tables_dir, start), n,
                                catalog(spark, tables_dir))


def top_products_per_window(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed products inside every window, ranked in one pass."""
    return reports.top_products_per_window(snapshot(spark, tables_dir), n,
                                           catalog(spark, tables_dir))


def top_names(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` display names with the most views; the default trend choice."""
    return reports.top_names(enriched(spark, tables_dir), n)


def view_share(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Each name's share of the top ``n`` products' views (the donut chart)."""
    return reports.view_share(snapshot(spark, tables_dir), n, catalog(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Per-window counts of the top ``n`` names over time (the trend lines)."""
    return reports.trend_series(enriched(spark, tables_dir), n)


def product_name_filter(spark: SparkSession, tables_dir: str,
                        names: list[str] | None = None) -> DataFrame:
    """Enriched rows whose display name is one of ``names`` (byte-exact)."""
    chosen = TREND_NAMES if names is None else names
    return reports.keep_names(enriched(spark, tables_dir), chosen).select(
        "window_start", "window_end", "product_id", "product_name", "view_count")


def product_name_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct display names in UTF-8 byte order with positions: the trend choices."""
    return reports.product_name_list(enriched(spark, tables_dir))


def detail_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched row with its detail-table position (window, then views)."""
    return reports.detail_order(enriched(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per clock label across days, with the windows and products behind each."""
    return reports.hour_of_day_profile(snapshot(spark, tables_dir))


def heat_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views by display name and clock label, zero-filled (the dashboard heatmap)."""
    return reports.heat_matrix(enriched(spark, tables_dir))


def detail_report_export(spark: SparkSession, tables_dir: str,
                         out_path: str | None = None) -> DataFrame:
    """Write the detail report as one CSV file and return its rows with ``rank``.

    The rows are numbered once (a written, range-sorted table), so the file and
    the returned rows agree.
    """
    report = reports.report_rows(enriched(spark, tables_dir))
    write_csv_report(report, out_path or scratch_path(spark, "detail_report"))
    return report


# --- the same results in DuckDB SQL, over the tables registered as views ------------------

# The typed snapshot and the enriched snapshot E.
ENRICHED_SNAPSHOT_SQL = r"""
snap AS (
  SELECT CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(window_start, '%Y-%m-%d %H:%M:%S') END AS window_start,
         CASE WHEN regexp_full_match(window_end, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(window_end, '%Y-%m-%d %H:%M:%S') END AS window_end,
         product_id,
         coalesce(CASE WHEN isfinite(TRY_CAST(trim(view_count) AS DOUBLE))
              THEN TRY_CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END, 0) AS view_count,
         updated_at
  FROM view_snapshot),
e AS (
  SELECT s.window_start, s.window_end, s.product_id,
         coalesce(c.product_name, s.product_id) AS product_name, s.view_count, s.updated_at,
         strftime(s.window_start, '%H:%M') || ' - ' || strftime(s.window_end, '%H:%M') AS window_label
  FROM snap s LEFT JOIN product_catalog c ON c.product_id = s.product_id)
"""

_E = "WITH " + ENRICHED_SNAPSHOT_SQL


def _kpis_sql(scope_filter: str) -> str:
    return _E + f""",
scope AS (SELECT * FROM e WHERE {scope_filter}),
lead AS (SELECT product_id, product_name, sum(view_count) AS v FROM scope
         GROUP BY ALL ORDER BY v DESC, product_id LIMIT 1)
SELECT coalesce((SELECT sum(view_count) FROM scope), 0)::BIGINT AS total_views,
       (SELECT count(DISTINCT product_id) FROM scope)::BIGINT AS num_products,
       (SELECT count(DISTINCT window_start) FROM scope)::BIGINT AS num_windows,
       coalesce((SELECT product_name FROM lead), '—') AS top_product,
       coalesce((SELECT v FROM lead), 0)::BIGINT AS top_product_views
"""


def _top_products_sql(scope_filter: str, n: int = TOP_N) -> str:
    return _E + f""",
totals AS (SELECT product_id, product_name, sum(view_count) AS v FROM e WHERE {scope_filter}
           GROUP BY ALL ORDER BY v DESC, product_id LIMIT {n})
SELECT row_number() OVER (ORDER BY v DESC, product_id)::BIGINT AS rank, product_id, product_name,
       v::BIGINT AS view_count FROM totals
"""


SNAPSHOT_SCAN_SQL = _E + "SELECT * FROM snap"
LENIENT_COUNTS_SQL = """
SELECT view_count,
       coalesce(CASE WHEN isfinite(TRY_CAST(trim(view_count) AS DOUBLE))
            THEN TRY_CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END, 0) AS count_value
FROM (SELECT DISTINCT view_count FROM view_snapshot)
"""
WINDOW_TEXT_ROUND_TRIP_SQL = """
SELECT window_start, try_strptime(window_start, '%Y-%m-%d %H:%M:%S') AS window_ts,
       strftime(try_strptime(window_start, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS text_again
FROM (SELECT DISTINCT window_start FROM view_snapshot)
"""
WINDOW_LABELS_SQL = _E + "SELECT DISTINCT window_start, window_end, window_label FROM e"
WINDOW_LIST_SQL = _E + """
SELECT window_start, window_label, row_number() OVER (ORDER BY window_start)::BIGINT AS position
FROM (SELECT DISTINCT window_start, window_label FROM e)
"""
ID_AS_NAME_SQL = _E + """
SELECT window_start, window_end, product_id, product_id AS product_name, view_count, updated_at,
       window_label FROM e
"""
ENRICHED_VIEWS_SQL = _E + "SELECT * FROM e"
PRODUCT_NAMES_SQL = """
SELECT s.product_id, coalesce(c.product_name, s.product_id) AS product_name,
       c.product_name IS NOT NULL AS has_name
FROM (SELECT DISTINCT product_id FROM view_snapshot) s
LEFT JOIN product_catalog c ON c.product_id = s.product_id
"""
CATALOG_COVERAGE_SQL = _E + """,
named_ids AS (SELECT DISTINCT product_id FROM product_catalog WHERE product_name IS NOT NULL),
per AS (SELECT s.product_id, s.v, n.product_id IS NOT NULL AS named
        FROM (SELECT product_id, sum(view_count) AS v FROM snap GROUP BY 1) s
        LEFT JOIN named_ids n ON n.product_id = s.product_id)
SELECT count(*) FILTER (WHERE named)::BIGINT AS named_products,
       count(*) FILTER (WHERE NOT named)::BIGINT AS unnamed_products,
       coalesce(sum(v) FILTER (WHERE named), 0)::BIGINT AS named_views,
       coalesce(sum(v) FILTER (WHERE NOT named), 0)::BIGINT AS unnamed_views
FROM per
"""
PRODUCT_TOTALS_SQL = _E + """
SELECT product_id, product_name, sum(view_count)::BIGINT AS view_count FROM e GROUP BY ALL
"""
NAME_TOTALS_SQL = _E + """
SELECT product_name, sum(view_count)::BIGINT AS view_count,
       count(DISTINCT product_id)::BIGINT AS num_products
FROM e GROUP BY 1
"""
TOTAL_VIEWS_SQL = _E + "SELECT coalesce(sum(view_count), 0)::BIGINT AS total_views FROM snap"
DISTINCT_PRODUCTS_SQL = "SELECT count(DISTINCT product_id)::BIGINT AS num_products FROM view_snapshot"
DISTINCT_WINDOWS_SQL = _E + "SELECT count(DISTINCT window_start)::BIGINT AS num_windows FROM snap"
KPIS_SQL = _kpis_sql("TRUE")
KPIS_FOR_LABEL_SQL = _kpis_sql(f"window_label = '{PEAK_LABEL}'")
KPIS_FOR_WINDOW_SQL = _kpis_sql(f"window_start = TIMESTAMP '{PEAK_WINDOW_START}'")
KPI_DISPLAY_SQL = f"""
SELECT format('{{:,}}', total_views) AS total_views_text, num_products, num_windows, top_product,
       format('{{:,}}', top_product_views) AS top_product_views_text
FROM ({KPIS_SQL})
"""
FRESHNESS_SQL = "SELECT coalesce(max(updated_at), '—') AS last_updated FROM view_snapshot"
RESTAMPED_SQL = """
SELECT window_start, product_id, '2026-03-29T00:04:12+00:00' AS updated_at FROM view_snapshot
"""
LEADING_PRODUCT_SQL = _E + """
SELECT product_id, product_name, sum(view_count)::BIGINT AS view_count FROM e
GROUP BY ALL ORDER BY view_count DESC, product_id LIMIT 1
"""
TOP_PRODUCTS_SQL = _top_products_sql("TRUE")
TOP_PRODUCTS_FOR_LABEL_SQL = _top_products_sql(f"window_label = '{PEAK_LABEL}'")
TOP_PRODUCTS_FOR_WINDOW_SQL = _top_products_sql(f"window_start = TIMESTAMP '{PEAK_WINDOW_START}'")
TOP_PRODUCTS_PER_WINDOW_SQL = _E + f"""
SELECT window_start, rank, product_id, product_name, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY view_count DESC, product_id)::BIGINT AS rank FROM e)
WHERE rank <= {TOP_N}
"""
_TOP_NAMES = f"""
top_names AS (SELECT product_name, sum(view_count) AS v FROM e GROUP BY 1
              ORDER BY v DESC, product_name LIMIT {TOP_N})
"""
TOP_NAMES_SQL = _E + "," + _TOP_NAMES + """
SELECT row_number() OVER (ORDER BY v DESC, product_name)::BIGINT AS rank, product_name,
       v::BIGINT AS view_count FROM top_names
"""
VIEW_SHARE_SQL = _E + f""",
top AS (SELECT product_id, product_name, sum(view_count) AS v FROM e GROUP BY ALL
        ORDER BY v DESC, product_id LIMIT {TOP_N}),
slices AS (SELECT product_name, sum(v)::BIGINT AS view_count FROM top GROUP BY 1)
SELECT product_name, view_count,
       CASE WHEN sum(view_count) OVER () = 0 THEN NULL
            ELSE view_count / sum(view_count) OVER () END AS share
FROM slices
"""
TREND_SERIES_SQL = _E + "," + _TOP_NAMES + """
SELECT window_start, window_label, product_id, product_name, view_count FROM e
WHERE product_name IN (SELECT product_name FROM top_names)
"""
PRODUCT_NAME_FILTER_SQL = _E + """
SELECT window_start, window_end, product_id, product_name, view_count FROM e
WHERE product_name IN ('Lumen Desk Lamp', 'Onyx Face Serum')
"""
PRODUCT_NAME_LIST_SQL = _E + """
SELECT product_name, row_number() OVER (ORDER BY product_name)::BIGINT AS position
FROM (SELECT DISTINCT product_name FROM e)
"""
DETAIL_ORDER_SQL = _E + """
SELECT row_number() OVER (ORDER BY window_start, view_count DESC, product_id)::BIGINT AS position,
       window_start, window_label, product_id, product_name, view_count FROM e
"""
DETAIL_REPORT_SQL = _E + """
SELECT window_label, product_id, product_name, view_count,
       row_number() OVER (ORDER BY window_start, view_count DESC, product_id)::BIGINT AS rank FROM e
"""
HOUR_OF_DAY_PROFILE_SQL = _E + """
SELECT window_label, sum(view_count)::BIGINT AS view_count,
       count(DISTINCT window_start)::BIGINT AS num_windows,
       count(DISTINCT product_id)::BIGINT AS num_products
FROM e GROUP BY 1
"""
STORED_ROWS_SQL = "SELECT * FROM view_snapshot"
