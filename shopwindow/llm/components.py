"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(least, "a")
    return least.select("a", F.col("low").alias("b")).union(
        joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest number it is connected with, for all linked numbers but roots.

    ``links`` has two number columns. Each turn hangs the neighbours of every
    number on the smallest of them, first the larger ones, then the smaller; the
    number of turns grows with the logarithm of the longest chain. Links from a
    number to itself and nulls count for nothing.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = stored(links, "components")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
        links = _small_star(_large_star(links))
