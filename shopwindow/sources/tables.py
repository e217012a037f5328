"""Batch readers for the event log, broker records, catalog and stored snapshot.

Every reader passes a declared schema, so the scan reads only the columns a
query keeps (Parquet column pruning) and filters reach the reader as pushed
predicates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow import schemas
from shopwindow.sources.csv_logs import read_event_csv
from shopwindow.sources.paths import is_missing_path, table_path

__all__ = [
    "empty_stored_snapshot", "is_missing_path", "read_broker_records", "read_catalog", "read_catalog_changes",
    "read_closed_windows", "read_event_csv", "read_event_log", "read_optional_catalog", "read_stored_snapshot",
    "table_path",
]


def read_event_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw clickstream with its nine declared columns.

    ``fmt`` is ``parquet`` or ``csv`` (a headed CSV export). A missing input
    raises an error instead of giving an empty result.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.EVENT_LOG).parquet(path)
    if fmt == "csv":
        return read_event_csv(spark, path)
    raise ValueError(f"unknown event log format {fmt!r}")


def read_broker_records(spark: SparkSession, path: str) -> DataFrame:
    """Broker records dumped to Parquet, in the Kafka source's shape."""
    return spark.read.schema(schemas.BROKER_RECORD).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Product names keyed by id text (``product_id`` is unique); no rows if there is no catalog.

    Without a row in the catalog a product shows its id.
    """
    found = read_optional_catalog(spark, path)
    return spark.createDataFrame([], _nullable(schemas.CATALOG)) if found is None else found


def read_optional_catalog(spark: SparkSession, path: str) -> DataFrame | None:
    """The catalog if one exists at ``path``, else None (names then fall back to ids)."""
    try:
        return spark.read.schema(schemas.CATALOG).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise


def read_catalog_changes(spark: SparkSession, path: str) -> DataFrame:
    """Pending catalog name changes."""
    return spark.read.schema(schemas.CATALOG_CHANGES).parquet(path)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def empty_stored_snapshot(spark: SparkSession) -> DataFrame:
    """Zero rows with the stored snapshot's five text columns."""
    return spark.createDataFrame([], _nullable(schemas.STORED_SNAPSHOT))


def read_stored_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot table with all columns as text.

    A location that does not exist gives zero rows with the five columns; a
    location that exists but cannot be read raises.
    """
    try:
        return spark.read.schema(_nullable(schemas.STORED_SNAPSHOT)).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return empty_stored_snapshot(spark)
        raise


def read_closed_windows(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Hourly counts of closed windows from the date-partitioned append table.

    ``first_day`` and ``last_day`` (dates or 'yyyy-MM-dd' text, inclusive)
    select whole ``window_date`` folders, so other days are never listed or
    read.
    """
    rows = spark.read.schema(_closed_window_schema()).parquet(path)
    if first_day is not None:
        rows = rows.where(F.col("window_date") >= F.lit(str(first_day)).cast("date"))
    if last_day is not None:
        rows = rows.where(F.col("window_date") <= F.lit(str(last_day)).cast("date"))
    return rows.select("window_start", "window_end", "product_id", "view_count")


def _closed_window_schema() -> T.StructType:
    return T.StructType(list(schemas.HOURLY_COUNTS.fields) + [T.StructField("window_date", T.DateType())])
