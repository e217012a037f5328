"""How products move: changes from one hour to the next, and surges above their usual views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.operators.enrich import name_products
from shopwindow.operators.ranking import rank_within

USUAL_DAYS = 7
_DAY_SECONDS = 86_400


def hourly_changes(snapshot: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Each product's views in an hour, in the hour before, and the change between the two.

    A row exists for every product and hour with a stored count in that hour or
    the one before, up to the latest stored hour; a missing count is 0. So a
    product that stops selling falls to 0 once, and a gap is never bridged.

    Every stored row counts once as itself and once as "an hour ago" of the next
    hour. Both go into one aggregation, where a join of the table with itself
    would shuffle it twice.
    """
    counts = snapshot.where("window_start is not null").select("window_start", "product_id", "view_count")
    latest = counts.agg(F.max("window_start")).scalar()
    none = F.lit(0).cast("long")
    roles = F.explode(F.array(
        F.struct(F.col("window_start"), F.col("view_count").alias("now"), none.alias("before")),
        F.struct(F.expr("window_start + interval 1 hour").alias("window_start"), none.alias("now"),
                 F.col("view_count").alias("before"))))
    changes = (counts.select("product_id", roles.alias("r")).groupBy("r.window_start", "product_id")
               .agg(F.sum("r.now").alias("view_count"), F.sum("r.before").alias("previous_count"))
               .where(F.col("window_start") <= latest))
    return name_products(changes, catalog).select(
        "window_start", "product_id", "product_name", "view_count", "previous_count",
        (F.col("view_count") - F.col("previous_count")).alias("change"))


def surging_products(snapshot: DataFrame, n: int = 8, catalog: DataFrame | None = None) -> DataFrame:
    """For every hour, the ``n`` products furthest above their usual views at that time of day.

    Usual is the mean of the same hour on the seven days before, a day without a
    stored count being 0. ``earlier_views`` is their sum; the surplus is compared
    in sevenths, so nothing is rounded. Only products with a surplus are ranked, ties
    going to the smaller id as text. The first seven days serve as history alone.
    """
    counts = snapshot.where("window_start is not null").select("window_start", "product_id", "view_count")
    earliest = counts.agg(F.unix_seconds(F.min("window_start"))).scalar()
    start = F.unix_seconds("window_start")
    days_before = (Window.partitionBy("product_id", F.pmod(start, F.lit(_DAY_SECONDS))).orderBy(start)
                   .rangeBetween(-USUAL_DAYS * _DAY_SECONDS, -1))
    surplus = USUAL_DAYS * F.col("view_count") - F.col("earlier_views")
    rising = (counts.withColumn("earlier_views", F.coalesce(F.sum("view_count").over(days_before), F.lit(0)))
              .where((start >= earliest + USUAL_DAYS * _DAY_SECONDS) & (surplus > 0)))
    ranked = rank_within(rising, ["window_start"], [surplus.desc(), F.asc("product_id")], n)
    return name_products(ranked, catalog).select(
        "window_start", "rank", "product_id", "product_name", "view_count", "earlier_views")
