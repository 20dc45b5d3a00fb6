"""Settlement, history and payment checks of gateway orders against plain-Python versions."""

from __future__ import annotations

import collections
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import gateway_brute as brute
import pyarrow.parquet as pq
import pytest

from ordermill.operators.totals import order_totals_history
from ordermill.plans import gateway_jobs

TABLES = ["odd", "sf0.001"]


def _orders(data_dir, table):
    """(version, reason, order, body) of every message that names an order."""
    for r in pq.read_table(f"{data_dir}/{table}/gateway_records.parquet").to_pylist():
        ts = brute.utc(r["timestamp"])
        reason, order, fields = brute.classify(r["value"], ts)
        if order:
            yield (ts, r["partition"], r["offset"]), reason, order, fields["body"]


def _key(order):
    return order["store_id"], order["order_type"], order["order_date"], order["order_id"]


def _latest(orders):
    latest = {}
    for version, _, order, body in orders:
        if _key(order) not in latest or version > latest[_key(order)][0]:
            latest[_key(order)] = version, order["amount"], body
    return latest


def _totals(latest):
    out = collections.defaultdict(lambda: [0, Decimal(0)])
    for (*group, _), (_, amount, _) in latest.items():
        out[tuple(group)][0] += 1
        out[tuple(group)][1] += amount
    return out


@pytest.mark.parametrize("table", TABLES)
def test_settlement_holds_live_and_late_orders(spark, data_dir, table):
    orders = list(_orders(data_dir, table))
    final, live = _totals(_latest(orders)), _totals(_latest(o for o in orders if o[1] is None))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in gateway_jobs.order_day_settlement(spark, f"{data_dir}/{table}").collect()}
    assert got == {k: (*live.get(k, (0, 0)), *v) for k, v in final.items()}
    assert any(r[0] < r[2] for r in got.values())


@pytest.mark.parametrize("table", TABLES)
def test_payments_are_held_against_the_latest_amount(spark, data_dir, table):
    def cents(payment):
        money = payment.get("money") if isinstance(payment, dict) else None
        number = isinstance(money, (int, Decimal)) and not isinstance(money, bool)
        return Decimal(money).quantize(Decimal("0.01"), ROUND_HALF_UP) if number else Decimal(0)

    want = {}
    for (store, kind, day, order), (_, amount, body) in _latest(o for o in _orders(data_dir, table) if o[1] is None).items():
        payments = body["data"].get("paymentDetails")
        paid = sum(map(cents, payments)) if isinstance(payments, list) else 0
        if kind == 1 and paid != amount:
            want[store, day, order] = (amount, paid, paid - amount)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in gateway_jobs.payment_discrepancies(spark, f"{data_dir}/{table}").collect()}
    assert got == want and want


def _history(messages):
    """Periods of every group, by computing its totals anew at each instant."""
    groups = collections.defaultdict(list)
    for version, key, amount in messages:
        groups[key[:3]].append((version, key[3], amount))
    out = set()
    for group, rows in groups.items():
        rows.sort()
        latest, periods = {}, []
        for i, (version, order, amount) in enumerate(rows):
            latest[order] = amount
            if i + 1 < len(rows) and rows[i + 1][0][0] == version[0]:
                continue
            now = len(latest), sum(latest.values())
            if not periods or periods[-1][1] != now:
                periods.append((version[0], now))
        ends = [start for start, _ in periods[1:]] + [None]
        out |= {(*group, start, end, *now) for (start, now), end in zip(periods, ends)}
    return out


def _periods(df):
    return {tuple(brute.utc(v) if isinstance(v, datetime) else v for v in r) for r in df.collect()}


@pytest.mark.parametrize("table", TABLES)
def test_history_holds_every_state_of_the_totals(spark, data_dir, table):
    history = gateway_jobs.order_totals_history(spark, f"{data_dir}/{table}")
    assert _periods(history) == _history((v, _key(o), o["amount"]) for v, reason, o, _ in _orders(data_dir, table) if reason is None)
    last = {tuple(r) for r in history.where("valid_to is null").drop("valid_from", "valid_to").collect()}
    assert last == {tuple(r) for r in gateway_jobs.order_totals_backfill(spark, f"{data_dir}/{table}").collect()}


def test_history_with_revisions_across_slots(spark):
    start = datetime(2026, 3, 2, 1, tzinfo=timezone.utc)
    # Made-up versions: (minute, order, amount); some of one instant, some without effect, one total that returns.
    made = [(0, "a", 5), (0, "b", 5), (3, "a", 5), (9, "a", 7), (25, "b", 3), (25, "a", 7), (26, "c", 0), (60, "a", 5), (60, "b", 5), (200, "a", 6)]
    rows = [("s", 1, "20260302", order, Decimal(amount), start + timedelta(minutes=minute), 0, i)
            for i, (minute, order, amount) in enumerate(made)]
    accepted = spark.createDataFrame(rows + rows[:3], "store_id string, order_type int, order_date string, order_id string, "
                                     "amount decimal(18,2), ts timestamp, partition int, offset bigint")
    want = _history(((r[5], r[6], r[7]), r[:4], r[4]) for r in rows)
    assert len(want) == 5
    for slot in (60, 600, 86400):
        assert _periods(order_totals_history(accepted, slot)) == want
    assert order_totals_history(accepted.limit(0)).count() == 0
