"""Production entry points end to end: backfill with upsert, and the live job on record files."""

from __future__ import annotations

import tempfile

from ordermill.plans import event_jobs, gateway_jobs, sink_jobs
from ordermill.sinks.upsert import create_totals_table, read_totals
from ordermill.sources.messages import read_record_files_stream
from ordermill.sources.tables import read_table
from ordermill.streaming.order_totals import start_order_totals
from ordermill.streaming.runner import run_available

KEYS = ["store_id", "order_type", "order_date"]


def _values(df):
    return {tuple(r[k] for k in KEYS): (r.order_count, r.order_amount) for r in df.collect()}


def _target(spark, base):
    path = tempfile.mkdtemp(prefix="target-") + "/totals"
    create_totals_table(read_table(spark, base, "store_day_totals"), path)
    return path


def test_backfill_job_upserts_and_quarantines(spark, data_dir):
    base = f"{data_dir}/odd"
    target, quarantine = _target(spark, base), tempfile.mkdtemp(prefix="q-") + "/q"
    before = _values(read_table(spark, base, "store_day_totals"))
    fresh = _values(sink_jobs.backfill_totals(spark, base, target, quarantine))
    table = _values(read_totals(spark, target))
    assert all(table[k] == v for k, v in fresh.items())
    assert all(table[k] == v for k, v in before.items() if k not in fresh)
    assert spark.read.parquet(quarantine).count() == gateway_jobs.order_rejects(spark, base).count()
    sink_jobs.backfill_totals(spark, base, target, quarantine)
    assert _values(read_totals(spark, target)) == table


def test_live_job_on_record_files(spark, data_dir):
    base = f"{data_dir}/odd"
    target, quarantine = _target(spark, base), tempfile.mkdtemp(prefix="q-") + "/q"
    records = read_record_files_stream(spark, base, glob="gateway_records.parquet")
    for query in start_order_totals(records, target, tempfile.mkdtemp(prefix="ck-"),
                                    quarantine_path=quarantine, idle_timeout_ms=None,
                                    clock_col="timestamp", available_now=True):
        run_available(query)
    fresh = _values(gateway_jobs.order_totals_backfill(spark, base))
    table = _values(read_totals(spark, target))
    assert all(table[k] == v for k, v in fresh.items())
    assert spark.read.parquet(quarantine).count() == gateway_jobs.order_rejects(spark, base).count()


def test_channel_reconcile(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    g = _values(gateway_jobs.order_totals_backfill(spark, base))
    e = _values(event_jobs.store_day_order_totals(spark, base))
    want = {}
    for k in set(g) | set(e):
        status = "only_events" if k not in g else "only_gateway" if k not in e else \
            "differs" if g[k] != e[k] else None
        if status:
            want[k] = status
    got = {tuple(r[c] for c in KEYS): r.status
           for r in sink_jobs.channel_reconcile(spark, base).collect()}
    assert got == want


def test_no_python_before_the_ledger(spark, data_dir):
    plan = gateway_jobs.order_totals_backfill(spark, f"{data_dir}/odd")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
