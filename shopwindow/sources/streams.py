"""Streaming sources: the broker topic, and file folders that stand in for it.

The counter only needs a DataFrame with a binary ``value`` column, so the same
transforms run over Kafka in production and over Parquet record dumps or a
landing folder of event files in backfills and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow import schemas
from shopwindow.sources.csv_logs import csv_layouts

KAFKA_FORMAT = "kafka"


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic. Needs the spark-sql-kafka connector on the classpath."""
    reader = (spark.readStream.format(KAFKA_FORMAT)
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Read a range of a topic as a batch (for backfills)."""
    return (spark.read.format(KAFKA_FORMAT)
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
            .load())


def _table_pattern(folder: str, name: str | None) -> str:
    """A path pattern for the table ``name`` in ``folder``, be it one file or a folder of part files.

    A stream reads a fixed path as a folder only; as a pattern it may be either.
    """
    if not name:
        return str(folder)
    pattern = name if any(c in name for c in "*?[{") else f"{name[:-1]}[{name[-1]}]"
    return f"{str(folder).rstrip('/')}/{pattern}"


def _file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_table_pattern(folder, file_glob))


def broker_record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records arriving as Parquet files in ``folder`` (Kafka's shape)."""
    return _file_stream(spark, folder, schemas.BROKER_RECORD, file_glob, max_files_per_trigger)


def event_file_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw event-log files dropped into a landing folder (Parquet or headed CSV).

    CSV files may hold the columns in any order, but all in the same: that of the
    files present at the start, else the declared one. A file with another header
    stops the stream with an error instead of mixing up columns.
    """
    if fmt == "parquet":
        return _file_stream(spark, folder, schemas.EVENT_LOG, file_glob, max_files_per_trigger)
    if fmt != "csv":
        raise ValueError(f"unknown event file format {fmt!r}")
    path = _table_pattern(folder, file_glob)
    try:
        layouts = list(csv_layouts(spark, path))
    except FileNotFoundError:
        layouts = []
    if len(layouts) > 1:
        raise ValueError(f"the files at {path} differ in their columns; read them with read_event_csv")
    types = {f.name: f.dataType for f in schemas.EVENT_LOG.fields}
    names = layouts[0] if layouts else tuple(types)
    reader = (spark.readStream.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
              .option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE").option("escape", '"'))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path).select(*[
        (F.col(n).try_cast(t) if n in names else F.lit(None).cast(t)).alias(n) for n, t in types.items()])
