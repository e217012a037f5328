"""Headline figures for any span of hours, from stored summaries instead of the snapshot's rows.

``span_summaries`` keeps the views of each product by hour, by quarter of a day
and by day. A span is covered by as many whole days and quarters as fit in and
single hours at its ends, so the last 24 hours take at most 13 blocks and a month
about 40, not one for each hour. Blocks never overlap, so sums and distinct counts
are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.operators.enrich import name_products

BLOCK_HOURS = (24, 6, 1)
_SECONDS = 3600
ROWS_AT_ONCE = 50_000


def _hour(ts: str) -> Column:
    """Hours since the epoch of a timestamp on the hour."""
    return F.expr(f"unix_seconds({ts}) div {_SECONDS}")


def span_summaries(snapshot: DataFrame) -> DataFrame:
    """Views per block of hours and product: ``hours, block, product_id, views, num_windows``.

    A block of ``hours`` starts ``block * hours`` hours after the epoch. For each
    block, one more row without a product holds the number of stored windows.
    """
    rows = snapshot.where("window_start is not null").select(_hour("window_start").alias("hour"), "product_id", "view_count")
    blocks = F.explode(F.array(*[
        F.struct(F.lit(size).alias("hours"), F.expr(f"hour div {size}").alias("block")) for size in BLOCK_HOURS]))
    views = (rows.select(blocks.alias("b"), "product_id", "view_count").groupBy("b.hours", "b.block", "product_id")
             .agg(F.sum("view_count").alias("views")).withColumn("num_windows", F.lit(None).cast("long")))
    windows = (rows.select("hour").distinct().select(blocks.alias("b")).groupBy("b.hours", "b.block")
               .agg(F.count(F.lit(1)).alias("num_windows")))
    return views.unionByName(windows.select(
        "hours", "block", F.lit(None).cast("string").alias("product_id"), F.lit(None).cast("long").alias("views"), "num_windows"))


def _cover(spans: DataFrame) -> DataFrame:
    """The blocks of every span: each hour belongs to the largest block around it that lies within the span."""
    hours = spans.select("*", F.explode(F.sequence(_hour("span_start"), _hour("span_end") - 1)).alias("_hour"))
    block = None
    for size in reversed(BLOCK_HOURS):
        number = F.expr(f"_hour div {size}")
        found = F.struct(F.lit(size).alias("hours"), number.alias("block"))
        inside = (number * size >= _hour("span_start")) & ((number + 1) * size <= _hour("span_end"))
        block = found if block is None else F.when(inside, found).otherwise(block)
    return hours.select("span_start", "span_end", block.alias("b")).distinct().select("span_start", "span_end", "b.*")


def span_kpis(summaries: DataFrame, spans: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Headline figures of every span that holds a stored window.

    ``spans`` has ``span_start`` (inclusive) and ``span_end`` (exclusive), both on
    the hour and at least an hour apart. Returns both with ``total_views``,
    ``num_products``, ``num_windows`` and the leading product: the one with the
    largest total, a tie going to the smaller id as text.

    Every summary belongs to many spans, so the products are dealt to tasks of
    about ``ROWS_AT_ONCE`` summaries first; the blocks of all spans go to each.
    """
    span = ["span_start", "span_end"]
    dealt = summaries.repartition(1 + summaries.count() // ROWS_AT_ONCE, "product_id")
    found = dealt.join(F.broadcast(_cover(spans)), ["hours", "block"])
    totals = found.groupBy(*span, "product_id").agg(F.sum("views").alias("views"), F.sum("num_windows").alias("num_windows"))
    leader = F.min(F.when(F.col("product_id").isNotNull(), F.struct((-F.col("views")).alias("views"), "product_id")))
    figures = totals.groupBy(*span).agg(
        F.sum("views").alias("total_views"), F.count("product_id").alias("num_products"),
        F.max("num_windows").alias("num_windows"), leader.alias("leader"))
    return name_products(figures.withColumn("product_id", F.col("leader.product_id")), catalog).select(
        *span, "total_views", "num_products", "num_windows", F.col("product_name").alias("top_product"),
        (-F.col("leader.views")).alias("top_product_views"))


def trailing_spans(summaries: DataFrame, hours: int) -> DataFrame:
    """The ``hours`` up to the end of every stored window."""
    end = (F.col("block") + 1) * _SECONDS
    return summaries.where("hours = 1 and num_windows is not null").select(
        F.timestamp_seconds(end - hours * _SECONDS).alias("span_start"), F.timestamp_seconds(end).alias("span_end"))
