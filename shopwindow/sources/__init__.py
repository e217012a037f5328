"""Readers: batch tables and streaming sources."""

from shopwindow.sources.csv_logs import csv_layouts
from shopwindow.sources.streams import (
    broker_record_stream,
    event_file_stream,
    kafka_batch,
    kafka_stream,
)
from shopwindow.sources.tables import (
    empty_stored_snapshot,
    read_broker_records,
    read_catalog,
    read_catalog_changes,
    read_closed_windows,
    read_event_csv,
    read_event_log,
    read_optional_catalog,
    read_stored_snapshot,
    table_path,
)

__all__ = [
    "broker_record_stream", "csv_layouts", "empty_stored_snapshot", "event_file_stream", "kafka_batch",
    "kafka_stream", "read_broker_records", "read_catalog", "read_catalog_changes", "read_closed_windows",
    "read_event_csv", "read_event_log", "read_optional_catalog", "read_stored_snapshot", "table_path",
]
