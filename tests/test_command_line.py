"""The command line runs reports and the backfill job."""

from __future__ import annotations

import tempfile

from ordermill.__main__ import main, reports


def test_reports_cover_the_jobs():
    names = reports()
    for name in ["order_totals_backfill", "store_day_order_totals", "access_log_typed",
                 "sink_reconcile", "log_template_mining", "store_revenue_anomalies"]:
        assert name in names


def test_report_and_backfill_commands(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-")
    base = f"{data_dir}/sf0.001"
    main(["report", "store_day_order_totals", "--tables", base, "--out", f"{out}/report"])
    assert spark.read.parquet(f"{out}/report").count() > 0
    main(["backfill", "--tables", base, "--target", f"{out}/totals", "--quarantine", f"{out}/q"])
    assert spark.read.parquet(f"{out}/totals").count() > 0
