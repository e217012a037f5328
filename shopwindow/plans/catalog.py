"""Catalog maintenance: apply pending name changes, then name the snapshot with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwindow.operators.enrich import enrich, typed_snapshot
from shopwindow.operators.upsert import apply_catalog_changes
from shopwindow.session import scratch_path
from shopwindow.sinks.files import write_table
from shopwindow.sinks.snapshot import read_snapshot_table
from shopwindow.sources.tables import (
    read_catalog,
    read_catalog_changes,
    table_path,
)


def updated_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after its pending changes (latest change per id wins)."""
    catalog = read_catalog(spark, table_path(tables_dir, "product_catalog"))
    changes = read_catalog_changes(spark, table_path(tables_dir, "catalog_changes"))
    return apply_catalog_changes(catalog, changes)


def catalog_upsert_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the updated catalog as a new table and return it as written."""
    path = out_path or scratch_path(spark, "product_catalog")
    write_table(updated_catalog(spark, tables_dir), path)
    return spark.read.parquet(path)


def enriched_views_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows named with the catalog as it stands after its pending changes."""
    snapshot = typed_snapshot(read_snapshot_table(spark, table_path(tables_dir, "view_snapshot")))
    named = enrich(snapshot, updated_catalog(spark, tables_dir))
    return named.select("window_start", "window_end", "product_id", "product_name",
                        "view_count", "window_label")


# --- the same results in DuckDB SQL, over the tables registered as views ------------------

UPDATED_CATALOG_SQL = """
WITH ranked AS (
  SELECT product_id, product_name,
         row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM catalog_changes),
latest AS (SELECT product_id, product_name FROM ranked WHERE rn = 1)
SELECT coalesce(l.product_id, c.product_id) AS product_id,
       CASE WHEN l.product_id IS NOT NULL THEN l.product_name ELSE c.product_name END AS product_name
FROM product_catalog c FULL OUTER JOIN latest l ON c.product_id = l.product_id
"""

ENRICHED_AFTER_UPSERT_SQL = r"""
WITH catalog AS (""" + UPDATED_CATALOG_SQL + r"""),
snap AS (
  SELECT try_strptime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
         try_strptime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end, product_id,
         coalesce(CASE WHEN isfinite(TRY_CAST(trim(view_count) AS DOUBLE))
              THEN TRY_CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END, 0) AS view_count
  FROM view_snapshot)
SELECT s.window_start, s.window_end, s.product_id,
       coalesce(c.product_name, s.product_id) AS product_name, s.view_count,
       strftime(s.window_start, '%H:%M') || ' - ' || strftime(s.window_end, '%H:%M') AS window_label
FROM snap s LEFT JOIN catalog c ON c.product_id = s.product_id
"""
