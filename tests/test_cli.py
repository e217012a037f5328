"""The command line runs the batch jobs end to end."""

from __future__ import annotations

from pathlib import Path

from shopwindow.cli import main
from shopwindow.sinks.snapshot import SnapshotStore


def test_backfill_dashboard_and_catalog_jobs(spark, sf_small, scratch):
    assert main(["backfill", "--tables", sf_small, "--snapshot", f"{scratch}/snap"]) == 0
    assert SnapshotStore(spark, f"{scratch}/snap").read().count() > 0
    assert main(["dashboard", "--tables", sf_small, "--out", f"{scratch}/dash", "--top", "3"]) == 0
    assert (Path(scratch) / "dash" / "detail_report_csv").exists()
    assert main(["dashboard", "--tables", sf_small, "--out", f"{scratch}/dash_w",
                 "--window", "2026-03-14 20:00:00", "--name", "no such product"]) == 0
    assert spark.read.parquet(f"{scratch}/dash_w/trend_series").count() == 0
    kpis = spark.read.parquet(f"{scratch}/dash_w/kpis").first()
    assert kpis.num_windows in (0, 1)
    assert main(["catalog", "--tables", sf_small, "--out", f"{scratch}/catalog"]) == 0
    assert spark.read.parquet(f"{scratch}/catalog").count() > 0


def test_ingest_then_stream(spark, sf_small, scratch):
    assert main(["ingest", "--tables", sf_small, "--out", f"{scratch}/topic"]) == 0
    assert main(["stream", "--records", f"{scratch}/topic", "--snapshot", f"{scratch}/snap",
                 "--checkpoint", f"{scratch}/cp", "--available-now"]) == 0
    rows = SnapshotStore(spark, f"{scratch}/snap").read().count()
    assert main(["dashboard", "--snapshot", f"{scratch}/snap", "--out", f"{scratch}/dash"]) == 0  # the live table, no catalog
    detail = spark.read.parquet(f"{scratch}/dash/detail_report")
    assert rows == detail.count() > 0
    assert detail.where("product_name <> product_id").isEmpty()


def test_ingest_from_csv_then_ranking(spark, scratch, capsys):
    Path(scratch, "log.csv").write_text(  # made-up events
        "product_id,event_type,event_time,user_id,category_id\n"
        "7,view,2026-03-14 20:01:00 UTC,1,5\n"
        "7,view,2026-03-14 20:02:00 UTC,2,5\n"
        "8,cart,2026-03-14 20:03:00 UTC,2,5\n")
    assert main(["ingest", "--csv", f"{scratch}/log.csv", "--out", f"{scratch}/topic"]) == 0
    assert '"views_sent": 2' in capsys.readouterr().out
    assert main(["ranking", "--records", f"{scratch}/topic", "--checkpoint", f"{scratch}/cp",
                 "--available-now"]) == 0
    shown = [line.split("|")[3:5] for line in capsys.readouterr().out.splitlines() if line.startswith("|2026")]
    assert [[cell.strip() for cell in cells] for cells in shown] == [["7", "2"]]
