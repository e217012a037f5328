"""Typed snapshot reads, catalog naming and clock labels.

The catalog join is a left equi-join on the unique ``product_id``, so it never
adds or drops rows. Spark picks the strategy from the catalog's measured size:
a broadcast hash join while the catalog is under
``spark.sql.autoBroadcastJoinThreshold``, a sort-merge join (with AQE's skew
handling) beyond it. A snapshot row is unique per window and product, so no
product id can flood one join partition with more than one row per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.functions import lenient_count, parse_window_text, window_label


def typed_snapshot(stored: DataFrame) -> DataFrame:
    """Stored text snapshot to typed rows.

    Window bounds are read from 'yyyy-MM-dd HH:mm:ss' as UTC; counts are read
    leniently (non-numbers 0); ``product_id`` and ``updated_at`` pass through.
    """
    return stored.select(
        parse_window_text("window_start").alias("window_start"),
        parse_window_text("window_end").alias("window_end"),
        "product_id",
        lenient_count("view_count").alias("view_count"),
        "updated_at")


def name_products(df: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Add ``product_name``: the catalog's name for the exact id text, else the id.

    With no catalog the id itself is the name. An empty or padded name is kept
    byte for byte; only a missing row or a null name falls back to the id.
    """
    if catalog is None:
        return df.withColumn("product_name", F.col("product_id"))
    names = catalog.select("product_id", F.col("product_name").alias("_catalog_name"))
    return (df.join(names, "product_id", "left")
            .withColumn("product_name", F.coalesce("_catalog_name", "product_id"))
            .drop("_catalog_name"))


def with_window_label(df: DataFrame) -> DataFrame:
    """Add the dateless clock label 'HH:mm - HH:mm' of each window."""
    return df.withColumn("window_label", window_label("window_start", "window_end"))


def enrich(snapshot: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """The enriched snapshot E: typed snapshot rows with names and labels."""
    named = name_products(snapshot, catalog)
    cols = ["window_start", "window_end", "product_id", "product_name", "view_count"]
    if "updated_at" in snapshot.columns:
        cols.append("updated_at")
    return with_window_label(named.select(*cols))


def name_fallback(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct snapshot product id with its display name.

    ``has_name`` tells whether the catalog supplied a non-null name.
    """
    ids = snapshot.select("product_id").distinct()
    names = catalog.select("product_id", F.col("product_name").alias("_catalog_name"))
    return (ids.join(names, "product_id", "left")
            .select("product_id",
                    F.coalesce("_catalog_name", "product_id").alias("product_name"),
                    F.col("_catalog_name").isNotNull().alias("has_name")))


def catalog_coverage(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many products and views the catalog names, versus shown by id.

    Counts are summed per product before the join, so the join sees one row per
    product rather than one per stored window.
    """
    per_product = snapshot.groupBy("product_id").agg(F.sum("view_count").alias("views"))
    names = (catalog.where(F.col("product_name").isNotNull()).select("product_id").distinct()
             .withColumn("_named", F.lit(True)))
    flagged = per_product.join(names, "product_id", "left")
    named = F.col("_named").isNotNull()
    return flagged.agg(
        F.count_if(named).cast("long").alias("named_products"),
        F.count_if(~named).cast("long").alias("unnamed_products"),
        F.coalesce(F.sum(F.when(named, F.col("views"))), F.lit(0)).cast("long").alias("named_views"),
        F.coalesce(F.sum(F.when(~named, F.col("views"))), F.lit(0)).cast("long").alias("unnamed_views"))
