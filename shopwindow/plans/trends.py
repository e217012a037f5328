"""How the stored hourly views develop: hourly changes and trailing headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwindow.operators import spans, trends
from shopwindow.plans.snapshot_reports import ENRICHED_SNAPSHOT_SQL, catalog, snapshot
from shopwindow.session import scratch_path

ROLLING_HOURS = 24


def rising_falling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's change in views from one hour to the next."""
    return trends.hourly_changes(snapshot(spark, tables_dir), catalog(spark, tables_dir))


def surging_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour, the products furthest above their own usual views at that time of day."""
    return trends.surging_products(snapshot(spark, tables_dir), catalog=catalog(spark, tables_dir))


def rolling_kpis(spark: SparkSession, tables_dir: str, hours: int = ROLLING_HOURS,
                 summaries_path: str | None = None) -> DataFrame:
    """Headline figures of the last ``hours`` hours as of every stored hour.

    Writes the summaries behind them to ``summaries_path``; from these alone
    ``spans.span_kpis`` answers any other span of hours.
    """
    path = summaries_path or scratch_path(spark, "span_summaries")
    summaries = spans.span_summaries(snapshot(spark, tables_dir))
    summaries.write.partitionBy("hours").parquet(path)
    stored = spark.read.schema(summaries.schema).parquet(path)
    return spans.span_kpis(stored, spans.trailing_spans(stored, hours), catalog(spark, tables_dir))


# --- the same results in DuckDB SQL, over the tables registered as views ------------------

RISING_FALLING_PRODUCTS_SQL = "WITH " + ENRICHED_SNAPSHOT_SQL + """,
keys AS (SELECT window_start, product_id FROM snap
         UNION SELECT window_start + INTERVAL 1 HOUR, product_id FROM snap)
SELECT k.window_start, k.product_id, coalesce(c.product_name, k.product_id) AS product_name,
       coalesce(n.view_count, 0) AS view_count, coalesce(b.view_count, 0) AS previous_count,
       coalesce(n.view_count, 0) - coalesce(b.view_count, 0) AS change
FROM keys k
LEFT JOIN snap n ON n.window_start = k.window_start AND n.product_id = k.product_id
LEFT JOIN snap b ON b.window_start = k.window_start - INTERVAL 1 HOUR AND b.product_id = k.product_id
LEFT JOIN product_catalog c ON c.product_id = k.product_id
WHERE k.window_start <= (SELECT max(window_start) FROM snap)
"""

SURGING_PRODUCTS_SQL = "WITH " + ENRICHED_SNAPSHOT_SQL + """,
usual AS (
  SELECT e.window_start, e.product_id, e.product_name, e.view_count,
         (SELECT coalesce(sum(b.view_count), 0) FROM snap b, range(1, 8) d(n)
          WHERE b.product_id = e.product_id AND b.window_start = e.window_start - to_days(d.n::INTEGER))::BIGINT AS earlier_views
  FROM e WHERE e.window_start >= (SELECT min(window_start) FROM snap) + INTERVAL 7 DAY)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY 7 * view_count - earlier_views DESC, product_id)::BIGINT AS rank,
       product_id, product_name, view_count, earlier_views
FROM usual WHERE 7 * view_count > earlier_views QUALIFY rank <= 8
"""

ROLLING_KPIS_SQL = "WITH " + ENRICHED_SNAPSHOT_SQL + f""",
spans AS (SELECT DISTINCT window_start + INTERVAL 1 HOUR - INTERVAL {ROLLING_HOURS} HOUR AS span_start,
                 window_start + INTERVAL 1 HOUR AS span_end FROM snap),
totals AS (SELECT span_start, span_end, product_id, product_name, sum(view_count) AS v
           FROM spans JOIN e ON window_start >= span_start AND window_start < span_end GROUP BY ALL),
leaders AS (SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY span_end ORDER BY v DESC, product_id) = 1)
SELECT l.span_start, l.span_end, (SELECT sum(v) FROM totals t WHERE t.span_end = l.span_end)::BIGINT AS total_views,
       (SELECT count(*) FROM totals t WHERE t.span_end = l.span_end)::BIGINT AS num_products,
       (SELECT count(*) FROM spans s WHERE s.span_end > l.span_start AND s.span_end <= l.span_end)::BIGINT AS num_windows,
       l.product_name AS top_product, l.v::BIGINT AS top_product_views
FROM leaders l
"""
