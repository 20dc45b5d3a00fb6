"""Silences of stores: any order of arrival gives the same result, and alerts come while they last."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest

from ordermill.sources.tables import GATEWAY_RECORDS, read_table, read_table_stream
from ordermill.streaming import jobs as stream_jobs
from ordermill.streaming.runner import read_batches, start_to_batches, wait_until, with_rocksdb
from ordermill.streaming.silence import DAY_SCHEMA, store_silences


def add_file(spark, folder: str, number: int, calls: list[tuple]) -> None:
    """Made-up messages ``(store, time)`` as the next file of a message table."""
    rows = [(store and store.encode(), b"x", "gateway-log", 0, number * 1000 + i, at, 0) for i, (store, at) in enumerate(calls)]
    staging = tempfile.mkdtemp(prefix="calls-")
    spark.createDataFrame(rows, GATEWAY_RECORDS).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
    os.rename(os.path.join(staging, part), os.path.join(folder, f"gateway_records-{number:03d}.parquet"))


def plain_silences(calls: list[tuple], shortest_s: int) -> set[tuple]:
    east, found = timezone(timedelta(hours=8)), set()
    for store in {s for s, _ in calls if s is not None}:
        times = sorted({at for s, at in calls if s == store})
        found |= {(store, a, b) for a, b in zip(times, times[1:])
                  if a.astimezone(east).date() == b.astimezone(east).date() and (b - a).total_seconds() >= shortest_s}
    return found


def utc(row) -> tuple:
    return row.store_id, row.silent_from.astimezone(timezone.utc), row.resumed_at.astimezone(timezone.utc)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_late_messages_correct_earlier_silences(spark, order):
    at = lambda hour, minute=0: datetime(2026, 3, 2, hour, minute, 0, 7, tzinfo=timezone.utc)
    parts = [[("a", at(1)), ("a", at(9)), ("b_1", at(1)), ("b_1", at(3)), (None, at(1)), ("c", at(15)), ("c", at(23))],
             [("a", at(4)), ("a", at(9)), ("a", at(9, 30)), ("b_1", at(2)), ("c", at(16, 30))],
             [("a", at(4)), ("a", at(6)), ("c", at(20))]]
    folder = tempfile.mkdtemp(prefix="in-")
    for number, part in enumerate(order):
        add_file(spark, folder, number, parts[part])
    got = [utc(r) for r in stream_jobs.silent_stores_stream(spark, folder, max_files_per_trigger=1).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_silences(sum(parts, []), 7200)


def test_silences_of_the_message_table(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = read_table(spark, base, "gateway_records").select("key", "timestamp").collect()
    calls = [(r.key and bytes(r.key).decode("utf-8", "replace"), r.timestamp.astimezone(timezone.utc)) for r in rows if r.timestamp]
    got = {utc(r) for r in stream_jobs.silent_stores_stream(spark, base).collect()}
    assert got == plain_silences(calls, 7200) and got


def test_alert_is_raised_before_the_store_returns(spark):
    folder, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("in-", "out-", "ckpt-"))
    called = datetime.now(timezone.utc)
    zone = f"{(12 - called.hour) % 24 - 12:+03d}:00"                     # where it is about noon
    add_file(spark, folder, 0, [("a", called)])
    records = read_table_stream(spark, folder, "gateway_records")
    query = start_to_batches(with_rocksdb(store_silences(records, 20, zone)), out, ckpt, "append", trigger="500 milliseconds")
    try:
        def emitted() -> list:
            return sorted(read_batches(spark, out, DAY_SCHEMA).collect(), key=lambda r: r.batch_id) if os.listdir(out) else []
        is_open = lambda rows: bool(rows) and bool(rows[-1].silences) and rows[-1].silences[-1].resumed_at is None
        assert wait_until(lambda: is_open(emitted()), 120)
        assert time.time() - called.timestamp() >= 20
        back = datetime.now(timezone.utc)
        add_file(spark, folder, 1, [("a", back)])
        assert wait_until(lambda: not is_open(emitted()), 120)
        last = emitted()[-1].silences
        assert [(s.silent_from.astimezone(timezone.utc), s.resumed_at.astimezone(timezone.utc)) for s in last] == [(called, back)]
    finally:
        query.stop()
