"""File outputs: the CSV detail report, plain tables and broker-record dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"  # UTF-8 byte-order mark, so spreadsheet tools detect the encoding

# Display headers of the detail report, in column order.
REPORT_HEADERS = {
    "window_label": "Window",
    "product_id": "Product ID",
    "product_name": "Product name",
    "view_count": "Views",
}


def write_csv_report(report: DataFrame, path: str, order_by: str = "rank",
                     headers: dict[str, str] | None = None, single_file: bool = True) -> None:
    """Write the report as headed UTF-8 CSV that starts with a byte-order mark.

    Rows are written in ``order_by`` order, without that column (no index
    column). ``single_file=True`` gives the one downloadable file a user
    expects: one task sorts (spilling to disk as needed) and writes every row. For reports too large for one
    writer pass ``single_file=False``: the ordered parts are then sorted and
    written in parallel, each with its own header row.
    """
    headers = headers or REPORT_HEADERS
    names = list(headers)
    display = [F.col(c).alias(h) for c, h in headers.items()]
    display[0] = F.col(names[0]).alias(BOM + headers[names[0]])
    ordered = report.repartition(1).sortWithinPartitions(order_by) if single_file else report.orderBy(order_by)
    # Quotes inside cells are doubled. The CSV writer trims cell whitespace by default; names are kept byte for byte.
    (ordered.select(*display).write.option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists").csv(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a plain Parquet table."""
    df.write.mode(mode).parquet(path)


def write_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic (needs the Kafka connector)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself; it stays where Spark has no JVM gateway (Spark Connect)."""
    try:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    except Exception:
        return
