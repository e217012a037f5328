"""The batch jobs: ingest to the wire, snapshot backfill and the dashboard refresh."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow import schemas
from shopwindow.functions import parse_any_event_time, payload_text
from shopwindow.operators import reports
from shopwindow.operators.enrich import enrich, typed_snapshot
from shopwindow.operators.events import counted_log_views, keep_event_type, to_wire_messages
from shopwindow.operators.windows import count_views
from shopwindow.session import job_description, scratch_path
from shopwindow.sinks.files import write_csv_report, write_to_kafka
from shopwindow.sinks.snapshot import SnapshotStore, read_snapshot_table
from shopwindow.sources.tables import (
    read_broker_records,
    read_event_csv,
    read_event_log,
    read_optional_catalog,
    table_path,
)

TOPIC = "storefront-activity"  # default topic the streaming job subscribes to


def publish_messages(messages: DataFrame, topic: str = TOPIC,
                     bootstrap_servers: str | None = None, folder: str | None = None) -> dict:
    """Publish wire messages to Kafka, or to a Parquet record folder, and count them.

    With ``bootstrap_servers`` the messages go to the topic (needs the Kafka
    connector); otherwise they are written to ``folder`` in the broker-record
    shape, which the file-stream source reads back. Returns the number sent.
    """
    sent = Observation(f"messages_sent_{uuid.uuid4().hex[:8]}")
    counted = messages.observe(sent, F.count(F.lit(1)).alias("views_sent"))
    if bootstrap_servers:
        write_to_kafka(counted, bootstrap_servers, topic)
    elif folder:
        (counted.select("key", "value", F.lit(topic).alias("topic"),
                        F.spark_partition_id().alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp"),
                        F.lit(0).alias("timestamp_type"))
         .write.parquet(folder))
    else:
        raise ValueError("give bootstrap_servers or folder")
    return {"views_sent": int(sent.get.get("views_sent", 0) or 0)}


def _publish_views(events: DataFrame, topic: str, bootstrap_servers: str | None) -> DataFrame:
    """Publish the views among ``events`` and return the messages with the fields they carry.

    Messages published to a record folder are read back from it, so the log is
    read and encoded once.
    """
    messages = to_wire_messages(keep_event_type(events))
    if bootstrap_servers:
        publish_messages(messages, topic, bootstrap_servers)
        return messages
    spark = events.sparkSession
    folder = scratch_path(spark, "published_records")
    publish_messages(messages, topic, folder=folder)
    carried = T.StructType([schemas.EVENT_LOG[name] for name in schemas.WIRE_COLUMNS])
    return read_broker_records(spark, folder).select(
        "key", "value", F.from_json(payload_text("value"), carried).alias("m")).select("key", "value", "m.*")


def ingest_views_to_wire(spark: SparkSession, tables_dir: str, topic: str = TOPIC,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """Read the raw log, keep views and publish each as one keyless JSON message.

    A missing input stops the job with an error. Returns the published
    messages with the fields they carry.
    """
    path = table_path(tables_dir, "shop_events")
    try:
        events = read_event_log(spark, path)
    except AnalysisException as err:
        raise FileNotFoundError(f"event log not found at {path}; nothing was sent") from err
    return _publish_views(events, topic, bootstrap_servers)


def ingest_csv_views(spark: SparkSession, path: str | list[str], topic: str = TOPIC,
                     bootstrap_servers: str | None = None, wrapped: bool = False, multiline: bool = False) -> DataFrame:
    """Publish the views of CSV event logs, whatever order and number of columns each file has.

    A missing file, or one without a column that messages carry, stops the job
    with an error before anything is sent. Returns the published messages with the
    fields they carry.
    """
    return _publish_views(read_event_csv(spark, path, wrapped, multiline), topic, bootstrap_servers)


def backfill_snapshot_from_files(spark: SparkSession, tables_dir: str,
                                 store_root: str | None = None) -> DataFrame:
    """Rebuild the hourly snapshot from the raw event files in one batch.

    Replaces the whole table atomically; views without a product id are left
    out and counted in the store's ``last_metrics``.
    """
    events = read_event_log(spark, table_path(tables_dir, "shop_events"))
    store = SnapshotStore(spark, store_root or scratch_path(spark, "snapshot_backfill"))
    store.replace(count_views(counted_log_views(events)))
    return store.read()


def backfill_snapshot_from_export(spark: SparkSession, path: str | list[str],
                                  store_root: str | None = None) -> DataFrame:
    """Rebuild the hourly snapshot from wrapped CSV exports, replacing the table as a whole.

    Every record of such an export is one quoted field (``read_event_csv`` tells
    more), and its times may have the wrapped form. Cells may span lines, so each
    file is read by one task: split large exports into several files.
    """
    events = read_event_csv(spark, path, wrapped=True, multiline=True)
    store = SnapshotStore(spark, store_root or scratch_path(spark, "snapshot_backfill"))
    store.replace(count_views(counted_log_views(events, parse_time=parse_any_event_time)))
    return store.read()


def dashboard_outputs(enriched: DataFrame, n: int = 8, label: str | None = None,
                      window_start=None, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Every dashboard output over one enriched snapshot, as lazy DataFrames.

    ``label`` scopes the KPIs, ranking, share and detail table to one clock
    hour across days; ``window_start`` to one exact window. Trend, heat
    matrix, lists and freshness always cover all windows; ``names`` picks the
    trend's products (default: the top ``n`` names).
    """
    scoped = enriched
    if label:
        scoped = reports.scope_to_label(scoped, label)
    if window_start is not None:
        scoped = reports.scope_to_window(scoped, window_start)
    return {
        "kpis": reports.kpi_display(reports.kpis(scoped)),
        "top_products": reports.top_products(scoped, n),
        "view_share": reports.view_share(scoped, n),
        "trend_series": reports.trend_series(enriched, n, names),
        "heat_matrix": reports.heat_matrix(enriched),
        "detail_report": reports.report_rows(scoped),
        "freshness": reports.freshness(enriched),
        "window_list": reports.window_list(enriched),
        "product_names": reports.product_name_list(enriched),
    }


def dashboard_entries(snapshot: DataFrame, catalog: DataFrame | None = None, n: int = 8) -> DataFrame:
    """The main dashboard as one table: ``section, position, window_start, product_name, value``.

    ``kpi`` holds total views, products, windows and the leader's views, ``top``
    the ``n`` leading products, ``detail`` every row of the snapshot. Without a
    catalog products show their ids.
    """
    enriched = enrich(snapshot, catalog)
    entry = lambda value, name=None: F.struct(F.lit(None).cast("timestamp").alias("window_start"),
                                              (F.col(name) if name else F.lit(None).cast("string")).alias("product_name"),
                                              F.col(value).alias("value"))
    figures = F.posexplode(F.array(entry("total_views"), entry("num_products"), entry("num_windows"),
                                   entry("top_product_views", "top_product")))
    kpis = reports.kpis(enriched).select(figures.alias("at", "e")).select(
        F.lit("kpi").alias("section"), (F.col("at") + 1).cast("long").alias("position"), "e.*")
    top = reports.top_products(enriched, n).select(
        F.lit("top"), F.col("rank").cast("long"), F.lit(None).cast("timestamp"), "product_name", "view_count")
    detail = reports.detail_order(enriched).select(
        F.lit("detail"), "position", "window_start", "product_name", "view_count")
    return kpis.union(top).union(detail)


def dashboard_refresh(spark: SparkSession, tables_dir: str | None, out_root: str | None = None,
                      n: int = 8, label: str | None = None, window_start=None,
                      names: list[str] | None = None, snapshot_root: str | None = None) -> DataFrame:
    """Produce every dashboard output from the snapshot and optional catalog, and save them.

    The snapshot is ``view_snapshot`` in ``tables_dir`` or, with ``snapshot_root``,
    the table that the live stream keeps there.

    The enriched snapshot is joined once and written under ``out_root``; every
    output is then derived from that table and written next to it (the detail
    report also as CSV). Returns one row per output with its row count and
    location.
    """
    root = out_root or scratch_path(spark, "dashboard")
    snapshot = typed_snapshot(read_snapshot_table(spark, snapshot_root or table_path(tables_dir, "view_snapshot")))
    catalog = read_optional_catalog(spark, table_path(tables_dir, "product_catalog")) if tables_dir else None
    enrich(snapshot, catalog).write.parquet(f"{root}/enriched")
    enriched = spark.read.parquet(f"{root}/enriched")
    manifest = []
    for name, df in dashboard_outputs(enriched, n, label, window_start, names).items():
        path = f"{root}/{name}"
        with job_description(spark, f"shopwindow: dashboard output {name}"):
            df.write.parquet(path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    detail = spark.read.parquet(f"{root}/detail_report")
    write_csv_report(detail, f"{root}/detail_report_csv")
    rows = dict((m[0], m[1]) for m in manifest)["detail_report"]
    manifest.append(("detail_report_csv", rows, f"{root}/detail_report_csv"))
    return spark.createDataFrame(manifest, "output string, row_count long, path string")
