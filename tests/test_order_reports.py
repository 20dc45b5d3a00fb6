"""Gateway order reports against plain-Python versions built on ``gateway_brute``."""

from __future__ import annotations

import collections
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import gateway_brute as brute
from ordermill.plans import gateway_jobs


@pytest.fixture(scope="module")
def messages(data_dir):
    """Distinct messages of the odd table with their outcome, order and parsed body."""
    out, seen = [], set()
    for r in pq.read_table(f"{data_dir}/odd/gateway_records.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        ts = brute.utc(r["timestamp"])
        reason, order, fields = brute.classify(r["value"], ts)
        out.append(dict(pos=pos, ts=ts, reason=reason, order=order,
                        body=(fields or {}).get("body")))
    return out


def _latest(messages):
    best = {}
    for m in messages:
        if m["reason"] is None:
            o = m["order"]
            key = (o["store_id"], o["order_type"], o["order_date"], o["order_id"])
            ver = (m["ts"], m["pos"][1], m["pos"][2])
            if key not in best or ver > best[key][0]:
                best[key] = (ver, m)
    return {k: v[1] for k, v in best.items()}


def _is_num(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def test_late_order_report(spark, data_dir, messages):
    want = collections.defaultdict(lambda: [0, 0, set()])
    for m in messages:
        if m["reason"] == "wrong_day":
            o = m["order"]
            clock = (m["ts"] + timedelta(hours=8)).strftime("%Y%m%d")
            row = want[(o["store_id"], clock)]
            if o["order_date"] < clock:
                row[0] += 1
                row[2].add(o["order_id"])
            else:
                row[1] += 1
    got = {(r.store_id, r.clock_date): (r.late_messages, r.early_messages, r.late_orders)
           for r in gateway_jobs.late_order_report(spark, f"{data_dir}/odd").collect()}
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in want.items()}


def test_order_hourly_counts(spark, data_dir, messages):
    acc = [m for m in messages if m["reason"] is None]

    def hour(m):
        local = m["ts"] + timedelta(hours=8)
        return local.replace(minute=0, second=0, microsecond=0, tzinfo=None)

    per = collections.defaultdict(lambda: [0, set(), 0])
    first = {}
    for m in acc:
        o = m["order"]
        per[(o["order_type"], hour(m))][0] += 1
        per[(o["order_type"], hour(m))][1].add((o["store_id"], o["order_id"]))
        key = (o["order_type"], o["store_id"], o["order_id"])
        ver = (m["ts"], m["pos"][1], m["pos"][2])
        if key not in first or ver < first[key][0]:
            first[key] = (ver, hour(m))
    for (otype, _, _), (_, h) in first.items():
        per[(otype, h)][2] += 1
    got = {(r.order_type, r.hour_start): (r.messages, r.distinct_orders, r.new_orders)
           for r in gateway_jobs.order_hourly_counts(spark, f"{data_dir}/odd").collect()}
    assert got == {k: (a, len(b), c) for k, (a, b, c) in per.items()}


def test_order_status_breakdown(spark, data_dir, messages):
    want = collections.defaultdict(lambda: [0, Decimal(0)])
    for (store, otype, day, _), m in _latest(messages).items():
        status = m["body"]["data"].get("orderStatus")
        status = int(status) if _is_num(status) else None
        want[(day, otype, status)][0] += 1
        want[(day, otype, status)][1] += m["order"]["amount"]
    got = {(r.order_date, r.order_type, r.order_status): (r.orders, r.amount)
           for r in gateway_jobs.order_status_breakdown(spark, f"{data_dir}/odd").collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_order_payment_mix(spark, data_dir, messages):
    want = collections.defaultdict(lambda: [0, Decimal(0)])
    for (store, otype, day, _), m in _latest(messages).items():
        pays = m["body"]["data"].get("paymentDetails")
        if otype != 1 or not isinstance(pays, list):
            continue
        for p in pays:
            p = p if isinstance(p, dict) else {}
            name = p.get("typeName") if isinstance(p.get("typeName"), str) else None
            money = p.get("money")
            cents = Decimal(str(money)).quantize(Decimal("0.01"), ROUND_HALF_UP) \
                if _is_num(money) else Decimal(0)
            want[(day, name)][0] += 1
            want[(day, name)][1] += cents
    got = {(r.order_date, r.pay_type_name): (r.payments, r.money)
           for r in gateway_jobs.order_payment_mix(spark, f"{data_dir}/odd").collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_product_daily_sales(spark, data_dir, messages):
    want = collections.defaultdict(lambda: [0.0, 0.0, set()])
    for (store, otype, day, oid), m in _latest(messages).items():
        items = m["body"]["data"].get("products")
        if otype != 1 or not isinstance(items, list):
            continue
        for p in items:
            if not isinstance(p, dict) or not isinstance(p.get("extId"), str):
                continue
            num = float(p["num"]) if _is_num(p.get("num")) else 0.0
            price = float(p["price"]) if _is_num(p.get("price")) else 0.0
            row = want[(day, p["extId"])]
            row[0] += num
            row[1] += num * price
            row[2].add(oid)
    got = {(r.order_date, r.product_id): (round(r.quantity, 6), round(r.revenue, 6), r.orders)
           for r in gateway_jobs.product_daily_sales(spark, f"{data_dir}/odd").collect()}
    assert got == {k: (round(a, 6), round(b, 6), len(c)) for k, (a, b, c) in want.items()}


def test_product_pairs(spark, data_dir, messages):
    orders = []
    for (_, kind, _, _), m in _latest(messages).items():
        products = m["body"]["data"].get("products")
        if kind == 1 and isinstance(products, list):
            orders.append({p["extId"] for p in products if isinstance(p, dict) and isinstance(p.get("extId"), str)})
    alone = collections.Counter(p for o in orders for p in o)
    pairs = collections.Counter((a, b) for o in orders for a in o for b in o if a < b)
    total = sum(1 for o in orders if o)
    got = {(r.product_a, r.product_b): r for r in gateway_jobs.product_pairs(spark, f"{data_dir}/odd").collect()}
    assert {k: (r.orders, r.orders_a, r.orders_b) for k, r in got.items()} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r.orders * total / (r.orders_a * r.orders_b)) for r in got.values()) and got


def test_order_status_transitions(spark, data_dir, messages, tmp_path):
    history = collections.defaultdict(list)
    for m in messages:
        if m["reason"] is None:
            o, status = m["order"], m["body"]["data"].get("orderStatus")
            history[o["store_id"], o["order_type"], o["order_date"], o["order_id"]].append(
                (m["ts"], *m["pos"][1:], int(status) if _is_num(status) else None))
    statuses = {k: [v[3] for v in sorted(vs, key=lambda v: v[:3]) if v[3] is not None] for k, vs in history.items()}
    for paid, cancelled in ((100, -1), (2, 2)):
        want = collections.defaultdict(lambda: [0, 0])
        for (_, kind, day, _), own in statuses.items():
            want[day, kind][0] += 1
            want[day, kind][1] += any(s == paid and cancelled in own[i + 1:] for i, s in enumerate(own))
        path = f"{tmp_path}/{paid}"
        got = gateway_jobs.order_status_transitions(spark, f"{data_dir}/odd", path, paid, cancelled).collect()
        assert {(r.order_date, r.order_type): [r.orders, r.paid_then_cancelled] for r in got} == want
    written = spark.read.schema("store_id string, order_type int, order_id string, statuses array<bigint>, order_date string").parquet(path)
    assert {(r.store_id, r.order_type, r.order_date, r.order_id): r.statuses for r in written.collect()} == statuses


def test_store_hourly_latency(spark, data_dir):
    costs, seen = collections.defaultdict(list), set()
    for r in pq.read_table(f"{data_dir}/odd/gateway_records.parquet").to_pylist():
        fields = brute.parse_line(r["value"].decode("utf-8", "replace")) if r["value"] is not None else None
        pos = r["topic"], r["partition"], r["offset"]
        if pos in seen or not fields or r["key"] is None or brute.to_int(fields["flag"]) != 1 or brute.to_int(fields["cost_time"]) is None:
            continue
        seen.add(pos)
        costs[r["key"].decode("utf-8", "replace"), fields["create_time"][:13].replace("T", " ")].append(brute.to_int(fields["cost_time"]))
    got = gateway_jobs.store_hourly_latency(spark, f"{data_dir}/odd").collect()
    assert {(r.store_id, r.hour.strftime("%Y-%m-%d %H")): r.n for r in got} == {k: len(v) for k, v in costs.items()}
    for r in got:
        values = sorted(costs[r.store_id, r.hour.strftime("%Y-%m-%d %H")])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
            assert low <= q * r.n + 0.01 * r.n + 1 and high >= q * r.n - 0.01 * r.n - 1
