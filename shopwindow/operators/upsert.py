"""Keyed upserts: catalog name changes and merging new counts into a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per product id: latest ``changed_at``, then largest ``change_id``.

    A ``max`` over a struct is an ordinary aggregate with a map-side partial
    step, so a product changed millions of times costs one row per task before
    the shuffle, and nothing is sorted.
    """
    winner = F.max(F.struct("changed_at", "change_id", "product_name")).alias("_w")
    return changes.groupBy("product_id").agg(winner).select(
        "product_id", F.col("_w.product_name").alias("product_name"))


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after the changes: a change replaces the row with the same id.

    One row per id found in either input. Ids with a change take the winning
    change's name exactly, null included; others keep their catalog name.
    """
    latest = latest_changes(changes).select(
        "product_id", F.col("product_name").alias("_new_name"), F.lit(True).alias("_changed"))
    old = catalog.select("product_id", F.col("product_name").alias("_old_name"))
    return (old.join(latest, "product_id", "full")
            .select("product_id",
                    F.when(F.col("_changed"), F.col("_new_name"))
                    .otherwise(F.col("_old_name")).alias("product_name")))


def upsert_by_key(stored: DataFrame, updates: DataFrame, keys: list[str],
                  source_col: str | None = None) -> DataFrame:
    """Rows of ``updates`` replace rows of ``stored`` with the same key; others stay.

    ``updates`` must be unique per key. With ``source_col`` set, a column tells
    whether each row is ``new`` or ``stored``.
    """
    kept = stored.join(updates.select(*keys), keys, "left_anti")
    fresh = updates.select(*stored.columns)
    if source_col:
        kept = kept.withColumn(source_col, F.lit("stored"))
        fresh = fresh.withColumn(source_col, F.lit("new"))
    return kept.unionByName(fresh)
