"""Writers: the atomic snapshot store, plain tables and CSV reports."""

from shopwindow.sinks.files import write_csv_report, write_table, write_to_kafka
from shopwindow.sinks.snapshot import (
    SnapshotStore,
    batch_stamp,
    init_snapshot_table,
    read_snapshot_table,
    to_stored_rows,
)
from shopwindow.sinks.versioned import VersionedTable

__all__ = [
    "SnapshotStore", "VersionedTable", "batch_stamp", "init_snapshot_table",
    "read_snapshot_table", "to_stored_rows", "write_csv_report", "write_table", "write_to_kafka",
]
