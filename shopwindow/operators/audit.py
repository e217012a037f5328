"""Hold a stored snapshot against a fresh count of its source, and find records that no snapshot can use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.functions import decode_event, parse_event_time, payload_text
from shopwindow.operators.events import VIEW

MISSING, EXTRA, MATCH, DIFFERS = "missing", "extra", "match", "differs"


def reconcile(snapshot: DataFrame, counts: DataFrame) -> DataFrame:
    """Every window and product of either side with both counts and a ``status``.

    ``missing``: counted but not stored; ``extra``: stored but not counted;
    ``match`` or ``differs``: on both sides. A count is null only where its side
    lacks the row, so a stored 0 is told from no row. Both sides have one row per
    window and product, so the full join can't multiply rows.
    """
    keys = ["window_start", "product_id"]
    stored = snapshot.select(*keys, F.col("view_count").alias("stored_views"), F.lit(True).alias("_stored"))
    counted = counts.select(*keys, F.col("view_count").alias("counted_views"), F.lit(True).alias("_counted"))
    status = (F.when(F.col("_stored").isNull(), MISSING).when(F.col("_counted").isNull(), EXTRA)
              .when(F.col("stored_views") == F.col("counted_views"), MATCH).otherwise(DIFFERS))
    return stored.join(counted, keys, "full").select(*keys, "stored_views", "counted_views", status.alias("status"))


def audit_summary(reconciled: DataFrame) -> DataFrame:
    """Rows and views by status: whether a snapshot needs repair, and by how much."""
    return reconciled.groupBy("status").agg(
        F.count(F.lit(1)).alias("num_rows"), F.coalesce(F.sum("stored_views"), F.lit(0)).alias("stored_views"),
        F.coalesce(F.sum("counted_views"), F.lit(0)).alias("counted_views"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Broker records that should count as views but can't, each with its ``reason``.

    ``payload``: not one complete JSON object; ``event_time``: a view without a
    readable time; ``product_id``: a view without a product. The first that applies
    is given. Objects of any other event type are no views and not rejected. The
    payload is kept byte for byte, so that it can be repaired and sent again.
    """
    # An explode keeps the filter above the parse, which would run twice otherwise.
    decoded = records.select("topic", "partition", "offset", "value",
                             F.explode(F.array(decode_event(payload_text("value")))).alias("event"))
    is_view = F.col("event.event_type") == VIEW
    reason = (F.when(F.col("event").isNull(), "payload")
              .when(is_view & parse_event_time(F.col("event.event_time")).isNull(), "event_time")
              .when(is_view & F.col("event.product_id").isNull(), "product_id"))
    return decoded.select("topic", "partition", "offset", reason.alias("reason"), "value").where("reason is not null")
