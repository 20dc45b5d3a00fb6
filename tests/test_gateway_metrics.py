"""Gateway operations reports and reconciliation against plain-Python versions."""

from __future__ import annotations

import collections
from datetime import datetime

import pyarrow.parquet as pq
import pytest

import gateway_brute as brute
from ordermill.plans import gateway_jobs, sink_jobs


@pytest.fixture(scope="module")
def lines(data_dir):
    """Matched lines of the odd table, one per message position, with typed fields."""
    out, seen = [], set()
    for r in pq.read_table(f"{data_dir}/odd/gateway_records.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        text = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        f = brute.parse_line(text)
        if f is None:
            continue
        t = f["create_time"]
        try:
            when = datetime.strptime(t[:10] + " " + t[11:19], "%Y-%m-%d %H:%M:%S").replace(
                microsecond=int(t[20:23]) * 1000)
        except ValueError:
            when = None
        out.append(dict(f, pos=pos, when=when, day=when.strftime("%Y%m%d") if when else None,
                        flag_i=brute.to_int(f["flag"]), cost=brute.to_int(f["cost_time"]),
                        client=brute.to_int(f["client_type"]),
                        err=f["is_err"].strip().lower() == "true"))
    return out


def test_error_rate(spark, data_dir, lines):
    want = collections.defaultdict(lambda: [0, 0, 0, []])
    for m in lines:
        row = want[(m["day"], m["sys_name"], m["action_name"])]
        row[0] += 1
        row[1] += m["flag_i"] == 1
        row[2] += m["err"]
        if m["cost"] is not None:
            row[3].append(m["cost"])
    got = {(r.log_date, r.sys_name, r.action_name):
           (r.lines, r.requests, r.errors, round(r.error_rate, 9),
            None if r.avg_cost_ms is None else round(r.avg_cost_ms, 6))
           for r in gateway_jobs.gateway_error_rate(spark, f"{data_dir}/odd").collect()}
    assert got == {k: (a, b, c, round(c / a, 9), round(sum(d) / len(d), 6) if d else None)
                   for k, (a, b, c, d) in want.items()}


def test_client_mix_and_error_names(spark, data_dir, lines):
    mix = collections.defaultdict(lambda: [0, set()])
    errs = collections.defaultdict(list)
    for m in lines:
        if m["flag_i"] == 1:
            row = mix[(m["day"], m["client"], m["sys_name"])]
            row[0] += 1
            if m["client_ip"]:
                row[1].add(m["client_ip"])
        if m["err"]:
            errs[(m["day"], m["sys_name"], m["err_name"])].append(m["when"])
    got = {(r.log_date, r.client_type, r.sys_name): (r.requests, r.clients)
           for r in gateway_jobs.gateway_client_mix(spark, f"{data_dir}/odd").collect()}
    assert got == {k: (a, len(b)) for k, (a, b) in mix.items()}
    got = {(r.log_date, r.sys_name, r.err_name): (r.errors, r.first_at, r.last_at)
           for r in gateway_jobs.error_name_counts(spark, f"{data_dir}/odd").collect()}
    want = {}
    for k, times in errs.items():
        known = [t for t in times if t is not None]
        want[k] = (len(times), min(known) if known else None, max(known) if known else None)
    assert got == want


def test_latency_and_distinct_clients(spark, data_dir, lines):
    groups = collections.defaultdict(list)
    clients = collections.defaultdict(set)
    per_day = collections.Counter()
    for m in lines:
        per_day[m["day"]] += 1
        if m["client_ip"]:
            clients[m["day"]].add(m["client_ip"])
        if m["flag_i"] == 1 and m["cost"] is not None:
            groups[(m["day"], m["action_name"])].append(m["cost"])
    for r in gateway_jobs.gateway_latency_percentiles(spark, f"{data_dir}/odd").collect():
        values = sorted(groups[(r.log_date, r.action_name)])
        n = len(values)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    for r in gateway_jobs.gateway_distinct_clients_approx(spark, f"{data_dir}/odd").collect():
        exact = len(clients[r.log_date])
        assert abs(r.approx_clients - exact) <= 0.05 * exact
        assert r.exact_lines == per_day[r.log_date]


def test_sink_reconcile(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{base}/gateway_records.parquet").to_pylist()
    fresh = brute.order_totals([(r["value"], r["topic"], r["partition"], r["offset"],
                                 r["timestamp"]) for r in rows])
    sink = {(r["store_id"], r["order_type"], r["order_date"]): (r["order_count"], r["order_amount"])
            for r in pq.read_table(f"{base}/store_day_totals.parquet").to_pylist()}
    days = {k[2] for k in fresh}
    want = {}
    for key in set(fresh) | {k for k in sink if k[2] in days}:
        a, b = sink.get(key), fresh.get(key)
        status = "missing_in_sink" if a is None else "missing_in_fresh" if b is None else \
            "differs" if a != b else None
        if status:
            want[key] = (status, *(a or (None, None)), *(b or (None, None)))
    got = {(r.store_id, r.order_type, r.order_date):
           (r.status, r.sink_count, r.sink_amount, r.fresh_count, r.fresh_amount)
           for r in sink_jobs.sink_reconcile(spark, base).collect()}
    assert got == want
