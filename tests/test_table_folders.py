"""Live jobs over tables that are folders of several files."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from ordermill.sources.tables import GATEWAY_RECORDS, ORDER_EVENTS, SERVER_LOGS
from ordermill.streaming import jobs as stream_jobs

T0 = datetime(2024, 1, 5, 4, 0, tzinfo=timezone.utc)          # noon in the time zone of the log lines


@pytest.fixture(scope="module")
def folders(spark):
    """Made-up rows, each table a folder of three files."""
    base = tempfile.mkdtemp(prefix="folders-")
    access = '192.0.2.1 - - [05/Jan/2024:12:00:00 +0800] "GET /a HTTP/1.1" {} 10'
    logs = [(i, "web-1", "/var/log/a", access.format(500 if i == 5 else 200), T0) for i in range(6)]
    line = ("[2024-01-05 12:00:01.250] [INFO] [demo.Gateway] [handle] [w-1] [x] [0] [1] "
            "[1] [192.0.2.1] [198.51.100.7] [3] [false] [] [id-1] [gw] [ping] [api] []")
    records = [(b"s1", line.encode(), "gateway-log", 0, i, T0, 0) for i in range(5)] + [(b"s1", b"no such layout", "gateway-log", 0, 9, T0, 0)]
    events = [(f"s{i % 2}", 1, "20240105", f"o{i}", Decimal(i), i, T0 + timedelta(minutes=i)) for i in range(6)]
    for name, rows, schema in [("server_logs", logs, SERVER_LOGS), ("gateway_records", records, GATEWAY_RECORDS),
                               ("order_events", events, ORDER_EVENTS)]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def test_access_status(spark, folders):
    got = sorted(map(tuple, stream_jobs.access_status_stream(spark, folders, max_files_per_trigger=1).collect()))
    assert got == [("web-1", 200, 5, 50), ("web-1", 500, 1, 10)]


def test_sliding_counts(spark, folders):
    got = sorted((r.window_start, r.action_name, r.lines) for r in stream_jobs.action_sliding_counts_stream(spark, folders).collect())
    assert got == [(datetime(2024, 1, 5, 11, 56) + timedelta(minutes=m), "ping", 5) for m in range(5)]


def test_minute_counts(spark, folders):
    got = stream_jobs.action_minute_counts_stream(spark, folders, max_files_per_trigger=1).collect()
    assert [tuple(r) for r in got] == [(datetime(2024, 1, 5, 12, 0), datetime(2024, 1, 5, 12, 1), "ping", 5)]


def test_late_event_drop(spark, folders):
    got = stream_jobs.late_event_drop_stream(spark, folders, max_files_per_trigger=1).collect()
    assert [(r.action_name, r.lines) for r in got] == [("ping", 5)]


def test_reject_reasons(spark, folders):
    got = stream_jobs.reject_reason_stream(spark, folders, max_files_per_trigger=1).collect()
    assert sum(r.messages for r in got) == 6 and len(got) == 2


def test_store_hours(spark, folders):
    got = sorted((r.store_id, r.events, r.amount) for r in stream_jobs.store_hourly_orders_stream(spark, folders).collect())
    assert got == [("s0", 3, Decimal(6)), ("s1", 3, Decimal(9))]


def test_idle_expiry(spark, folders):
    got = sorted((r.store_id, r.order_count, r.order_amount, r.expired) for r in stream_jobs.idle_expiry_stream(spark, folders).collect())
    assert got == [("s0", 3, Decimal(6), True), ("s1", 3, Decimal(9), True)]
