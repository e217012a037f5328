"""Event-level transforms: the view filter, wire encoding and message decoding.

All are narrow (no shuffle) and shared by batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.functions import decode_fields, encode_event, parse_event_time, payload_text
from shopwindow.schemas import DECODED_FIELDS, WIRE_COLUMNS

VIEW = "view"


def keep_event_type(df: DataFrame, kind: str = VIEW) -> DataFrame:
    """Rows whose ``event_type`` equals ``kind`` exactly (case and spaces matter).

    The equality is pushed down to a Parquet scan as a row-group filter.
    """
    return df.where(F.col("event_type") == F.lit(kind))


def timed_events(events: DataFrame) -> DataFrame:
    """Event-log rows whose time parses, with ``event_ts`` added."""
    return (events.withColumn("event_ts", parse_event_time("event_time"))
            .where(F.col("event_ts").isNotNull()))


def counted_log_views(events: DataFrame, kind: str = VIEW,
                      parse_time: Callable[[str], Column] = parse_event_time) -> DataFrame:
    """The views the counter counts from the raw log: ``event_ts`` and id text.

    A counted view has ``event_type`` exactly ``kind`` and an event time that
    ``parse_time`` reads, by default of the form 'yyyy-MM-dd HH:mm:ss UTC';
    copies count each time.
    """
    return (keep_event_type(events, kind)
            .select(parse_time("event_time").alias("event_ts"),
                    F.col("product_id").cast("string").alias("product_id"))
            .where(F.col("event_ts").isNotNull()))


def to_wire_messages(events: DataFrame) -> DataFrame:
    """One keyless JSON message per row, plus the fields it carries.

    Columns: ``key`` (always null), ``value`` (UTF-8 JSON bytes) and the five
    wire fields. Null fields are left out of the JSON object.
    """
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        encode_event(*WIRE_COLUMNS).alias("value"),
        *WIRE_COLUMNS)


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each record's JSON payload into the four text fields.

    ``keep`` names record columns (such as ``partition`` and ``offset``) to
    carry along. Each payload is parsed exactly once per record: the decoder is
    a generator, so filters on the decoded fields stay above it instead of
    re-parsing the payload.
    """
    return records.select(*keep, decode_fields(payload_text("value")).alias(*DECODED_FIELDS))


def counted_message_views(records: DataFrame, kind: str = VIEW) -> DataFrame:
    """The views the counter counts from broker records: ``event_ts`` and id text."""
    decoded = decode_messages(records)
    return (keep_event_type(decoded, kind)
            .select(parse_event_time("event_time").alias("event_ts"), "product_id")
            .where(F.col("event_ts").isNotNull()))
