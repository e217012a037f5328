"""Command line for the jobs: ``python -m shopwindow <job> ...``.

Under ``spark-submit``, ship the package with ``--py-files`` and run
``shopwindow/__main__.py <job> ...``.

Jobs:

* ``ingest``     publish the event log's views as JSON messages (Kafka or a record folder)
* ``backfill``   rebuild the snapshot table from the event log in one batch
* ``stream``     run the live snapshot job from Kafka or a record folder
* ``ranking``    print the most viewed products and hours of the live stream, batch by batch
* ``dashboard``  write every dashboard output (and the CSV report) under a folder
* ``catalog``    apply pending catalog changes and write the updated catalog
* ``hourly``     print the hourly view counts of the event log
"""

from __future__ import annotations

import argparse
import json
import sys

from shopwindow.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shopwindow", description="Run a shopwindow job.")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--shuffle-partitions", type=int, default=None)
    sub = p.add_subparsers(dest="job", required=True)

    ingest = sub.add_parser("ingest", help="publish views as wire messages")
    log = ingest.add_mutually_exclusive_group(required=True)
    log.add_argument("--tables", help="folder holding shop_events.parquet")
    log.add_argument("--csv", nargs="+", help="headed CSV exports of the event log instead: files or folders")
    ingest.add_argument("--wrapped", action="store_true", help="each record of the exports is one quoted field")
    ingest.add_argument("--topic", default="storefront-activity")
    ingest.add_argument("--brokers", default=None, help="Kafka bootstrap servers")
    ingest.add_argument("--out", default=None, help="record folder when not using Kafka")

    backfill = sub.add_parser("backfill", help="rebuild the snapshot from the event log")
    source = backfill.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding shop_events.parquet")
    source.add_argument("--export", nargs="+", help="wrapped CSV exports instead: each record is one quoted field")
    backfill.add_argument("--snapshot", required=True, help="snapshot table root")

    live = argparse.ArgumentParser(add_help=False)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--brokers", default=None, help="Kafka bootstrap servers")
    live.add_argument("--topic", default="storefront-activity")
    live.add_argument("--records", default=None, help="record folder instead of Kafka")
    live.add_argument("--starting-offsets", default="latest")
    live.add_argument("--available-now", action="store_true", help="stop when caught up")

    ranking = sub.add_parser("ranking", parents=[live], help="print the live ranking")
    ranking.add_argument("--rows", type=int, default=20)

    stream = sub.add_parser("stream", parents=[live], help="run the live snapshot job")
    stream.add_argument("--snapshot", required=True, help="snapshot table root")
    stream.add_argument("--partition-by-date", action="store_true",
                        help="store each snapshot version in one folder per UTC day")

    dash = sub.add_parser("dashboard", help="write every dashboard output")
    dash.add_argument("--tables", help="folder holding view_snapshot.parquet and, if there is one, the catalog")
    dash.add_argument("--snapshot", help="table root that `stream` or `backfill` writes, instead of view_snapshot")
    dash.add_argument("--out", required=True, help="folder for the outputs and the CSV report")
    dash.add_argument("--top", type=int, default=8, help="length of the rankings (default 8)")
    dash.add_argument("--label", default=None, help="clock-hour scope, e.g. '20:00 - 21:00'")
    dash.add_argument("--window", default=None,
                      help="exact window scope: its UTC start, 'yyyy-MM-dd HH:mm:ss'")
    dash.add_argument("--name", action="append", default=None, dest="names",
                      help="a product name for the trend view (repeatable; default: top names)")

    catalog = sub.add_parser("catalog", help="apply pending catalog changes")
    catalog.add_argument("--tables", required=True,
                         help="folder holding product_catalog and catalog_changes")
    catalog.add_argument("--out", required=True, help="where to write the updated catalog")

    hourly = sub.add_parser("hourly", help="print hourly view counts")
    hourly.add_argument("--tables", required=True, help="folder holding shop_events.parquet")
    hourly.add_argument("--rows", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"shopwindow-{args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    if args.job == "ingest":
        from shopwindow.operators.events import keep_event_type, to_wire_messages
        from shopwindow.plans.jobs import publish_messages
        from shopwindow.sources.tables import read_event_csv, read_event_log, table_path

        if not args.brokers and not args.out:
            raise SystemExit("give --brokers or --out")
        events = (read_event_csv(spark, args.csv, args.wrapped, multiline=args.wrapped) if args.csv
                  else read_event_log(spark, table_path(args.tables, "shop_events")))
        sent = publish_messages(to_wire_messages(keep_event_type(events)), args.topic,
                                args.brokers, args.out)
        print(json.dumps(sent))
    elif args.job == "backfill":
        from shopwindow.plans.jobs import backfill_snapshot_from_export, backfill_snapshot_from_files

        if args.export:
            backfill_snapshot_from_export(spark, args.export, args.snapshot)
        else:
            backfill_snapshot_from_files(spark, args.tables, args.snapshot)
    elif args.job in ("stream", "ranking"):
        from shopwindow.plans.streams import record_counts
        from shopwindow.sinks.snapshot import SnapshotStore
        from shopwindow.sources.streams import kafka_stream
        from shopwindow.streaming.counter import hourly_counts_from_records
        from shopwindow.streaming.jobs import run_to_end, start_console_ranking, start_snapshot_stream

        if args.records:
            counts = record_counts(spark, args.records, file_glob=None)
        elif args.brokers:
            counts = hourly_counts_from_records(
                kafka_stream(spark, args.brokers, args.topic, args.starting_offsets))
        else:
            raise SystemExit("give --brokers or --records")
        trigger = "available_now" if args.available_now else None
        if args.job == "ranking":
            run_to_end(start_console_ranking(counts, args.checkpoint, args.rows, trigger=trigger))
        else:
            store = SnapshotStore(spark, args.snapshot, keep_versions=3,
                                  partition_by_date=args.partition_by_date)
            run_to_end(start_snapshot_stream(counts, store, args.checkpoint, trigger=trigger))
    elif args.job == "dashboard":
        from shopwindow.plans.jobs import dashboard_refresh

        if not args.tables and not args.snapshot:
            raise SystemExit("give --tables or --snapshot")
        dashboard_refresh(spark, args.tables, args.out, args.top, args.label,
                          args.window, args.names, args.snapshot).show(truncate=False)
    elif args.job == "catalog":
        from shopwindow.plans.catalog import catalog_upsert_job

        catalog_upsert_job(spark, args.tables, args.out)
    elif args.job == "hourly":
        from shopwindow.plans.event_log import hourly_views

        hourly_views(spark, args.tables).orderBy("window_start", "product_id").show(
            args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
