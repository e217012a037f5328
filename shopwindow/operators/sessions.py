"""What shopping sessions do with a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEWED, IN_CART, BOUGHT = 1, 2, 4
_KINDS = {"view": VIEWED, "cart": IN_CART, "purchase": BOUGHT}


def product_funnel(events: DataFrame) -> DataFrame:
    """Of the sessions that viewed a product, how many also put it in the cart and how many bought it.

    Returns ``product_id``, ``view_sessions``, ``cart_sessions`` and
    ``purchase_sessions`` for every product with a view. Event types match
    exactly; times play no part. The kinds of events of a product in a session are
    gathered as bits of one number, so repeated events change nothing, a busy
    session shrinks to one row in each task, and no distinct count is needed.
    """
    kind = F.coalesce(*[F.when(F.col("event_type") == name, bit) for name, bit in _KINDS.items()])
    steps = (events.where(F.col("event_type").isin(list(_KINDS)) & F.col("product_id").isNotNull()
                          & F.col("user_session").isNotNull())
             .groupBy("product_id", "user_session").agg(F.bit_or(kind).alias("steps")))
    took = lambda bit: F.count_if(F.col("steps").bitwiseAND(bit) > 0)
    return (steps.where(F.col("steps").bitwiseAND(VIEWED) > 0).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("view_sessions"), took(IN_CART).alias("cart_sessions"),
                 took(BOUGHT).alias("purchase_sessions")))
