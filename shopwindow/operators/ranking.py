"""Positions over a whole table without funnelling it through one task.

``row_number()`` over a window with no partition moves every row into a single
partition. ``global_row_number`` instead range-partitions the rows on the sort
key, sorts each range in parallel, tags every row with
``monotonically_increasing_id`` (partition index in the upper 31 bits, position
within the partition in the lower 33, as that function documents) and writes
the result to the shared work folder. The per-range row counts (one row per
range, so their number is bounded by the partition count) are turned into
offsets and broadcast back. Writing the tagged rows fixes each row's range
once, so the offsets and the rows always agree, even if a task is retried.

Ranks over the first N rows only (top-N reports) do not need this: a
``limit(n)`` plans a ``TakeOrderedAndProject`` and ``rank_top_rows`` numbers
those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.session import job_description, scratch_path

_ROW_ID = "_row_id"
_PART = "_range"
_LOCAL = "_local"
_OFFSET = "_offset"


def count_ranking_order() -> list[Column]:
    """Order of a ranking of hourly counts: count descending, then earlier window,
    then product id ascending as text with a null id last."""
    return [F.desc("view_count"), F.asc("window_start"), F.asc_nulls_last("product_id")]


def global_row_number(df: DataFrame, order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` numbering its rows 1, 2, 3 ... in ``order``.

    ``order`` must be a total order (end it with a key) for the numbering to be
    deterministic. Runs one job that writes the sorted, tagged rows to the
    work folder; the returned DataFrame reads them back.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ranked")
    # Without an explicit count, adaptive execution sizes the ranges from the data
    # (merging neighbouring ranges keeps the order).
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    with job_description(spark, f"shopwindow: sort and tag rows for {name}"):
        (ranged
           .sortWithinPartitions(*order)
           .withColumn(_ROW_ID, F.monotonically_increasing_id())
           .write.parquet(path))
    tagged = spark.read.parquet(path)
    tagged = (tagged.withColumn(_PART, F.shiftright(F.col(_ROW_ID), 33))
              .withColumn(_LOCAL, F.col(_ROW_ID) - F.shiftleft(F.col(_PART), 33)))
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long"))
            .drop(_ROW_ID, _PART, _LOCAL, _OFFSET))


def rank_top_rows(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``name`` = 1..n.

    ``limit`` after ``orderBy`` plans a distributed top-k
    (``TakeOrderedAndProject``); only those ``n`` rows are then numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_within(df: DataFrame, partition: list[str], order: list[Column], n: int,
                name: str = "rank") -> DataFrame:
    """The first ``n`` rows of every ``partition`` group, ranked 1..n.

    The ``rank <= n`` filter lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a group with millions of rows ships at most ``n``
    rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("long"))
            .where(F.col(name) <= n))
