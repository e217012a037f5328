"""Column-level functions: time parsing and formatting, counts, names, wire codec."""

from shopwindow.functions.numbers import lenient_count, thousands
from shopwindow.functions.timefmt import (
    parse_any_event_time,
    parse_event_time,
    parse_window_text,
    parse_wrapped_time,
    utc_clock,
    utc_date,
    utc_iso_stamp,
    utc_text,
    window_label,
)
from shopwindow.functions.wire import decode_event, decode_fields, encode_event, payload_text

__all__ = [
    "decode_event", "decode_fields", "encode_event", "lenient_count", "parse_any_event_time",
    "parse_event_time", "parse_window_text", "parse_wrapped_time", "payload_text",
    "thousands", "utc_clock", "utc_date", "utc_iso_stamp", "utc_text", "window_label",
]
