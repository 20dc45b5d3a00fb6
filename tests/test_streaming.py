"""Running totals across micro-batches: ledger rules, stream equals batch, idle expiry."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import rows_of
from ordermill.operators.totals import store_day_order_totals
from ordermill.sources.tables import ORDER_EVENTS, read_table, read_table_stream
import pytest

from ordermill.streaming.ledger import apply_batch, event_versions, ledger_totals
from ordermill.streaming.runner import (last_per_key, read_batches, run_available,
                                        start_to_batches, wait_until)

OUT = "store_id string, order_type int, order_date string, order_count bigint, " \
      "order_amount decimal(28,2), expired boolean"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcde"), st.integers(0, 50), st.integers(0, 10**6)),
                min_size=1, max_size=40), st.lists(st.integers(1, 40), max_size=5))
def test_ledger_is_split_independent(events, cuts):
    def newest(evts):
        best = {}
        for oid, seq, cents in evts:
            if oid not in best or (seq, 0, 0) > best[oid][0]:
                best[oid] = ((seq, 0, 0), cents)
        return best

    # Versions with equal seq are copies of one event, so make them equal.
    by_seq = {}
    events = [(oid, seq, by_seq.setdefault((oid, seq), cents)) for oid, seq, cents in events]
    ledger = {}
    bounds = sorted({0, len(events), *[c for c in cuts if c < len(events)]})
    for lo, hi in zip(bounds, bounds[1:]):
        part = events[lo:hi]
        apply_batch(ledger, pd.DataFrame({"order_id": [e[0] for e in part],
                                          "v1": [e[1] for e in part], "v2": 0, "v3": 0,
                                          "cents": [e[2] for e in part]}))
    assert ledger == newest(events)


def _write_batches(spark, batches, folder):
    """One Parquet file per batch, named so the stream reads them in order."""
    for i, rows in enumerate(batches):
        staging = tempfile.mkdtemp(prefix="batch-")
        spark.createDataFrame(rows, ORDER_EVENTS).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
        os.rename(os.path.join(staging, part), os.path.join(folder, f"order_events-{i:03d}.parquet"))


def _ev(oid, amount, seq):
    return ("S1", 1, "20240105", oid, Decimal(amount), seq, None)


LEDGERS = ["days", "arrays"]


@pytest.mark.parametrize("ledger", LEDGERS)
def test_state_sequence(spark, ledger):
    # Made-up order versions of one group, in the order they arrive.
    batches = [[_ev("A", 10, 1), _ev("B", 5, 2), _ev("A", 12, 3)],
               [_ev("A", 15, 4), _ev("A", 20, 5), _ev("C", 1, 6)],
               [_ev("B", 2, 7)],
               [_ev("B", 2, 7)]]
    folder, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("in-", "out-", "ckpt-"))
    _write_batches(spark, batches, folder)
    stream = read_table_stream(spark, folder, "order_events", max_files_per_trigger=1)
    run_available(start_to_batches(ledger_totals(event_versions(stream), None, ledger), out, ckpt,
                                   "append", available_now=True))
    got = sorted((r.batch_id, r.order_count, r.order_amount, r.expired)
                 for r in read_batches(spark, out, OUT).collect())
    assert got == [(0, 2, Decimal("17.00"), False), (1, 3, Decimal("26.00"), False),
                   (2, 3, Decimal("23.00"), False), (3, 3, Decimal("23.00"), False)]


@pytest.mark.parametrize("ledger", LEDGERS)
def test_stream_equals_batch(spark, data_dir, ledger):
    base = f"{data_dir}/sf0.01"
    events = read_table(spark, base, "order_events")
    parts = [events.where(f"seq % 3 = {i}").collect() for i in range(3)]
    folder, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("in-", "out-", "ckpt-"))
    _write_batches(spark, parts, folder)
    stream = read_table_stream(spark, folder, "order_events", max_files_per_trigger=1)
    run_available(start_to_batches(ledger_totals(event_versions(stream), None, ledger), out, ckpt,
                                   "append", available_now=True))
    emitted = read_batches(spark, out, OUT)
    assert emitted.select("batch_id").distinct().count() == 3
    final = last_per_key(emitted, ["store_id", "order_type", "order_date"]).drop("expired")
    assert rows_of(final) == rows_of(store_day_order_totals(events), final.columns)


@pytest.mark.parametrize("ledger", LEDGERS)
def test_idle_expiry_emits_once_and_drops_state(spark, ledger):
    folder, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("in-", "out-", "ckpt-"))
    # Made-up events of two groups.
    _write_batches(spark, [[_ev("A", 10, 1), _ev("B", 5, 2),
                            ("S2", 2, "20240105", "X", Decimal(7), 3, None)]], folder)
    stream = read_table_stream(spark, folder, "order_events")
    query = start_to_batches(ledger_totals(event_versions(stream), 1000, ledger, buckets=1), out, ckpt,
                             "append", trigger="500 milliseconds")
    try:
        def expired():
            try:
                return read_batches(spark, out, OUT).where("expired").count() >= 2
            except Exception:
                return False
        assert wait_until(expired, 120)
        staging = tempfile.mkdtemp(prefix="late-")
        spark.createDataFrame([_ev("Z", 4, 9)], ORDER_EVENTS).coalesce(1).write.mode(
            "overwrite").parquet(staging)
        part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
        os.rename(os.path.join(staging, part), os.path.join(folder, "order_events-late.parquet"))

        def restarted():
            rows = read_batches(spark, out, OUT).where("store_id = 'S1' AND NOT expired")
            return rows.where("order_count = 1 AND order_amount = 4").count() >= 1
        assert wait_until(restarted, 120)
    finally:
        query.stop()
    rows = [(r.store_id, r.order_count, r.order_amount)
            for r in read_batches(spark, out, OUT).where("expired").collect()]
    assert rows.count(("S1", 2, Decimal("15.00"))) == 1
    assert rows.count(("S2", 1, Decimal("7.00"))) == 1
    assert all(r in {("S1", 2, Decimal("15.00")), ("S2", 1, Decimal("7.00")),
                     ("S1", 1, Decimal("4.00"))} for r in rows)


def test_orders_of_one_store_are_spread_over_state_groups(spark):
    # Made-up orders of a single store and day.
    folder, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("in-", "out-", "ckpt-"))
    _write_batches(spark, [[_ev(f"O{i}", 1, i) for i in range(200)]], folder)
    versions = event_versions(read_table_stream(spark, folder, "order_events"))
    run_available(start_to_batches(ledger_totals(versions, buckets=16), out, ckpt, "append", available_now=True, partitions=4))
    assert [(r.order_count, r.order_amount) for r in read_batches(spark, out, OUT).collect()] == [(200, Decimal("200.00"))]
    operators = [r.operatorId for r in spark.read.format("state-metadata").load(ckpt).collect()]
    state = spark.read.format("statestore").option("stateVarName", "orders").option("operatorId", max(operators)).load(ckpt)
    held = [len(r[0]) for r in state.select("value.order_id").collect()]
    assert sum(held) == 200 and len(held) == 16 and max(held) < 40


def test_starting_state_continues_as_if_never_stopped(spark):
    # Made-up versions seen before the start; some orders come again, one of them in an older version.
    seen = event_versions(spark.createDataFrame(
        [_ev("A", 10, 1), _ev("A", 12, 5), _ev("B", 5, 2), ("S2", 2, "20240105", "X", Decimal(7), 3, None)], ORDER_EVENTS))
    folder, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("in-", "out-", "ckpt-"))
    _write_batches(spark, [[_ev("A", 99, 4), _ev("B", 6, 6)], [_ev("C", 1, 7), ("S2", 2, "20240105", "X", Decimal(7), 3, None)]], folder)
    stream = event_versions(read_table_stream(spark, folder, "order_events", max_files_per_trigger=1))
    run_available(start_to_batches(ledger_totals(stream, seed=seen), out, ckpt, "append", available_now=True, partitions=3))
    got = sorted((r.batch_id, r.store_id, r.order_count, r.order_amount) for r in read_batches(spark, out, OUT).collect())
    assert got == [(0, "S1", 2, Decimal("18.00")), (1, "S1", 3, Decimal("19.00")), (1, "S2", 1, Decimal("7.00"))]


def test_groups_that_expire_within_a_day_are_not_spread(spark, data_dir):
    versions = event_versions(read_table_stream(spark, f"{data_dir}/sf0.001", "order_events"))
    with pytest.raises(ValueError, match="buckets=1"):
        ledger_totals(versions, 1000)
