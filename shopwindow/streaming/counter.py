"""The streaming hourly counter: decode, filter, watermark, window, count.

The transforms are the batch ones (``operators``); this module only adds the
event-time watermark, which must be declared on the parsed time before the
aggregation.

Output modes:

* ``complete``  every batch re-emits all counters. Late records always revise
  their window, but state and output grow with the number of (window,
  product) pairs forever. This matches the classic dashboard feed.
* ``update``    every batch emits only the counters it changed; records behind
  the watermark are dropped and closed windows' state is evicted. Apply the
  batches with a keyed upsert.
* ``append``    each window is emitted once, after the watermark passes its
  end; state stays bounded by the open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwindow.operators.events import counted_log_views, counted_message_views
from shopwindow.operators.windows import HOUR, count_views

WATERMARK = "10 minutes"


def hourly_counts_from_records(records: DataFrame, watermark: str | None = WATERMARK,
                               size: str = HOUR) -> DataFrame:
    """Hourly view counts of a stream (or batch) of broker records."""
    views = counted_message_views(records)
    if watermark:
        views = views.withWatermark("event_ts", watermark)
    return count_views(views, size=size)


def hourly_counts_from_events(events: DataFrame, watermark: str | None = WATERMARK,
                              size: str = HOUR) -> DataFrame:
    """Hourly view counts of a stream (or batch) of raw event-log rows."""
    views = counted_log_views(events)
    if watermark:
        views = views.withWatermark("event_ts", watermark)
    return count_views(views, size=size)
