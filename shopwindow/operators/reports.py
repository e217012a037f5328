"""Dashboard reports over the (typed or enriched) snapshot.

Inputs are snapshot rows with ``window_start, window_end, product_id,
view_count`` and, when already enriched, ``product_name`` and ``window_label``.
Reports that rank or total by product id work on ids and attach names only to
the rows they return (``catalog`` argument), so the catalog join touches N
rows instead of the whole snapshot. Reports keyed by name need the enriched
rows.

Ordering rules: counts descending, ties by product id (or name) ascending,
compared as text, i.e. by UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.functions import thousands, window_label
from shopwindow.operators.enrich import name_products
from shopwindow.operators.ranking import global_row_number, rank_top_rows, rank_within

EM_DASH = "—"  # shown for a missing name or time, as the dashboard prints it



def by_views_then_id() -> list:
    """Views descending, then product id ascending as text."""
    return [F.desc("view_count"), F.asc("product_id")]


def by_views_then_name() -> list:
    """Views descending, then display name ascending in byte order."""
    return [F.desc("view_count"), F.asc("product_name")]


def detail_order_keys() -> list:
    """Window ascending, views descending, product id ascending."""
    return [F.asc("window_start"), F.desc("view_count"), F.asc("product_id")]


def _named(df: DataFrame, catalog: DataFrame | None) -> DataFrame:
    return df if "product_name" in df.columns else name_products(df, catalog)


def _labelled(df: DataFrame) -> DataFrame:
    if "window_label" in df.columns:
        return df
    return df.withColumn("window_label", window_label("window_start", "window_end"))


# --- scope -------------------------------------------------------------------

def scope_to_label(df: DataFrame, label: str) -> DataFrame:
    """Rows whose dateless clock label equals ``label`` (merges that hour across days)."""
    return _labelled(df).where(F.col("window_label") == F.lit(label))


def scope_to_window(df: DataFrame, start) -> DataFrame:
    """Rows of one exact window, given its start.

    ``start`` is a Column, a datetime, or 'yyyy-MM-dd HH:mm:ss' text read as UTC.
    """
    if isinstance(start, str):
        start = F.lit(start.strip() + "Z").cast("timestamp")
    elif not isinstance(start, Column):
        start = F.lit(start).cast("timestamp")
    return df.where(F.col("window_start") == start)


def keep_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows whose ``product_name`` equals one of ``names`` byte for byte."""
    if not names:
        return df.where(F.lit(False))
    return df.where(F.col("product_name").isin(list(names)))


# --- totals ------------------------------------------------------------------

def product_totals(df: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Total views per product: ``product_id, product_name, view_count``."""
    keys = ["product_id"] + (["product_name"] if "product_name" in df.columns else [])
    totals = df.groupBy(*keys).agg(F.sum("view_count").cast("long").alias("view_count"))
    return _named(totals, catalog).select("product_id", "product_name", "view_count")


def name_totals(enriched: DataFrame) -> DataFrame:
    """Total views per display name and the number of ids sharing it.

    Summed per (name, id) first, then per name, so no distinct aggregate is
    needed and a name shared by many ids is combined map-side.
    """
    per_id = enriched.groupBy("product_name", "product_id").agg(F.sum("view_count").alias("v"))
    return per_id.groupBy("product_name").agg(
        F.sum("v").cast("long").alias("view_count"),
        F.count(F.lit(1)).cast("long").alias("num_products"))


def total_views(df: DataFrame) -> DataFrame:
    """Sum of all counts; 0 (not null) when there are no rows."""
    return df.agg(F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("total_views"))


def distinct_products(df: DataFrame) -> DataFrame:
    """Exact number of distinct product ids, including products whose counts read as 0."""
    return df.agg(F.count_distinct("product_id").cast("long").alias("num_products"))


def distinct_windows(df: DataFrame) -> DataFrame:
    """Exact number of distinct window starts (the same hour on two days counts twice)."""
    return df.agg(F.count_distinct("window_start").cast("long").alias("num_windows"))


def freshness(df: DataFrame) -> DataFrame:
    """The greatest ``updated_at`` text, or an em dash when there is none."""
    return df.agg(F.coalesce(F.max("updated_at"), F.lit(EM_DASH)).alias("last_updated"))


# --- headline figures ----------------------------------------------------------

def kpis(df: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """One row: total views, distinct products, distinct windows and the leader.

    The leader has the largest total over its windows; a tie goes to the
    smaller id as text. One pass sums the rows per product and per window
    (grouping sets), and one ``min`` over ``(-total, id)`` structs finds the
    leader, whose name alone is looked up. Empty input gives ``0, 0, 0, '—', 0``.
    """
    keys = ["product_id"] + (["product_name"] if "product_name" in df.columns else [])
    sums = df.groupingSets([keys, ["window_start"]], *keys, "window_start").agg(
        F.sum("view_count").alias("views"), F.grouping("window_start").alias("by_product"))
    product = F.col("by_product") == 1
    lead = F.min(F.when(product, F.struct((-F.col("views")).alias("neg_views"), *keys)))
    figures = sums.agg(
        F.sum(F.when(product, F.col("views"))).alias("total_views"),
        F.count_if(product).alias("num_products"),
        F.count_if(~product & F.col("window_start").isNotNull()).alias("num_windows"),
        lead.alias("lead"))
    named = _named(figures.select("*", "lead.*"), catalog)
    return named.select(
        F.coalesce("total_views", F.lit(0)).cast("long").alias("total_views"),
        F.col("num_products").cast("long").alias("num_products"),
        F.col("num_windows").cast("long").alias("num_windows"),
        F.coalesce("product_name", F.lit(EM_DASH)).alias("top_product"),
        F.coalesce(-F.col("neg_views"), F.lit(0)).cast("long").alias("top_product_views"))


def kpi_display(kpi: DataFrame) -> DataFrame:
    """Headline figures for display, with thousands separators on view counts."""
    return kpi.select(
        thousands("total_views").alias("total_views_text"), "num_products", "num_windows",
        "top_product", thousands("top_product_views").alias("top_product_views_text"))


# --- rankings ------------------------------------------------------------------

def top_products(df: DataFrame, n: int = 8, catalog: DataFrame | None = None) -> DataFrame:
    """The ``n`` most viewed products: ``rank, product_id, product_name, view_count``."""
    keys = ["product_id"] + (["product_name"] if "product_name" in df.columns else [])
    totals = df.groupBy(*keys).agg(F.sum("view_count").cast("long").alias("view_count"))
    top = rank_top_rows(totals, by_views_then_id(), n)
    return _named(top, catalog).select("rank", "product_id", "product_name", "view_count")


def leading_product(df: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """The single most viewed product with its total; no row when empty."""
    return top_products(df, 1, catalog).select("product_id", "product_name", "view_count")


def top_products_per_window(df: DataFrame, n: int = 8,
                            catalog: DataFrame | None = None) -> DataFrame:
    """The ``n`` most viewed products in every window, ranked in one pass."""
    ranked = rank_within(df, ["window_start"], by_views_then_id(), n)
    return _named(ranked, catalog).select(
        "window_start", "rank", "product_id", "product_name", "view_count")


def top_names(enriched: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` display names with the most views: ``rank, product_name, view_count``."""
    totals = enriched.groupBy("product_name").agg(F.sum("view_count").cast("long").alias("view_count"))
    return rank_top_rows(totals, by_views_then_name(), n).select("rank", "product_name", "view_count")


def view_share(df: DataFrame, n: int = 8, catalog: DataFrame | None = None) -> DataFrame:
    """Each name's share of the views of the top ``n`` products.

    Equal names among the top ``n`` merge into one slice. The denominator is
    the top ``n`` total, not all views; a zero total gives a null share.
    """
    top = top_products(df, n, catalog)
    slices = top.groupBy("product_name").agg(F.sum("view_count").cast("long").alias("view_count"))
    # At most n slices, so one window partition over all of them stays small.
    total = F.sum("view_count").over(Window.partitionBy())
    return slices.select(
        "product_name", "view_count",
        F.try_divide(F.col("view_count").cast("double"), total.cast("double")).alias("share"))


def trend_series(enriched: DataFrame, n: int = 8, names: list[str] | None = None) -> DataFrame:
    """Every enriched row of the chosen names, in window order.

    The choice defaults to the top ``n`` names; ``names`` picks them instead
    (byte-exact, an empty list keeps nothing). The chosen names (at most ``n``
    rows, or the given list) are broadcast into a semi join.
    """
    if names is not None:
        rows = keep_names(_labelled(enriched), names)
    else:
        chosen = top_names(enriched, n).select("product_name")
        rows = _labelled(enriched).join(F.broadcast(chosen), "product_name", "left_semi")
    return (rows.select("window_start", "window_label", "product_id", "product_name", "view_count")
            .orderBy("window_start", "product_id"))


# --- lists, profiles and matrices ----------------------------------------------

def window_list(df: DataFrame) -> DataFrame:
    """Distinct windows in time order with their labels and a position."""
    windows = _labelled(df).select("window_start", "window_label").distinct()
    return global_row_number(windows, [F.asc("window_start")]).select(
        "window_start", "window_label", "position")


def product_name_list(enriched: DataFrame) -> DataFrame:
    """Distinct display names, numbered in UTF-8 byte order."""
    names = enriched.select("product_name").distinct()
    return global_row_number(names, [F.asc("product_name")]).select("product_name", "position")


def detail_order(enriched: DataFrame) -> DataFrame:
    """Every enriched row with its detail-table position.

    Window ascending, views descending, id ascending; computed with a
    distributed range sort, not a single-partition window.
    """
    rows = _labelled(enriched).select(
        "window_start", "window_label", "product_id", "product_name", "view_count")
    return global_row_number(rows, detail_order_keys()).select(
        "position", "window_start", "window_label", "product_id", "product_name", "view_count")


def hour_of_day_profile(df: DataFrame) -> DataFrame:
    """Views per clock label across days, with the windows and products behind them."""
    return _labelled(df).groupBy("window_label").agg(
        F.sum("view_count").cast("long").alias("view_count"),
        F.count_distinct("window_start").cast("long").alias("num_windows"),
        F.count_distinct("product_id").cast("long").alias("num_products"))


def heat_matrix(enriched: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Views by display name (rows) and clock label (columns), zero-filled.

    Columns follow the time order of the first window carrying each label. When
    ``labels`` is not given they are found first with a small aggregate; a
    label is an 'HH:mm - HH:mm' pair, so there are at most 1,440 of them.
    """
    labelled = _labelled(enriched)
    if labels is None:
        firsts = (labelled.groupBy("window_label").agg(F.min("window_start").alias("first"))
                  .orderBy("first", "window_label").collect())
        labels = [row["window_label"] for row in firsts]
    matrix = labelled.groupBy("product_name").pivot("window_label", labels).agg(
        F.sum("view_count").cast("long"))
    return matrix.na.fill(0, subset=labels) if labels else matrix


def report_rows(enriched: DataFrame) -> DataFrame:
    """The detail report: label, id, name and count in detail order, with ``rank``."""
    ranked = detail_order(enriched)
    return ranked.select("window_label", "product_id", "product_name", "view_count",
                         F.col("position").alias("rank"))
