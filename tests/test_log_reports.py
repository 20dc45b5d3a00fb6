"""Access-log, syslog and level reports against plain-Python versions."""

from __future__ import annotations

import collections
from datetime import datetime, timedelta, timezone

import pytest

import gateway_brute as brute
from ordermill.plans import gateway_jobs, log_jobs
from test_server_logs import SYSLOG, _lines, _tokens, access_fields, request_parts


@pytest.fixture(scope="module")
def typed(data_dir):
    rows = []
    for seq, r in _lines(data_dir, "sf0.01").items():
        fields = access_fields(r["line"])
        if not fields:
            continue
        c, _, _, t, req, s, b = fields
        parts = request_parts(req)
        try:
            ts = datetime.strptime(t, "%d/%b/%Y:%H:%M:%S %z").astimezone(timezone.utc)
        except ValueError:
            ts = None
        try:
            status = int(s)
        except ValueError:
            status = None
        rows.append(dict(seq=seq, host=r["host"], client=c, ts=ts,
                         request=parts[1] if parts else None, response=status,
                         bytes=None if b == "-" else int(float(b)) if "." in b else int(b)))
    return rows


def _naive(ts):
    return ts.replace(tzinfo=None) if ts else None


def test_status_by_hour(spark, data_dir, typed):
    want = collections.defaultdict(lambda: [0, 0])
    for r in typed:
        if r["ts"] is None:
            continue
        key = (r["host"], _naive(r["ts"]).replace(minute=0, second=0, microsecond=0),
               str(r["response"])[0] + "xx")
        want[key][0] += 1
        want[key][1] += r["bytes"] or 0
    got = {(r.host, _naive(r.hour.astimezone(timezone.utc)) if r.hour.tzinfo else r.hour,
            r.status_class): (r.requests, r.bytes)
           for r in log_jobs.access_status_by_hour(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_top_paths_clients_and_errors(spark, data_dir, typed):
    base = f"{data_dir}/sf0.01"
    counts = collections.Counter()
    for r in typed:
        if r["ts"] is not None and r["request"] is not None:
            day = (r["ts"] + timedelta(hours=8)).strftime("%Y%m%d")
            counts[(day, r["request"].split("?", 1)[0])] += 1
    per_day = collections.defaultdict(list)
    for (day, path), n in counts.items():
        per_day[day].append((-n, path.encode(), path, n))
    want = {(day, i + 1): (path, n) for day, items in per_day.items()
            for i, (_, _, path, n) in enumerate(sorted(items)[:10])}
    got = {(r.day, r.rank): (r.path, r.requests) for r in log_jobs.access_top_paths(spark, base).collect()}
    assert got == want

    clients = collections.defaultdict(lambda: [0, 0, set(), []])
    errors = collections.defaultdict(lambda: [0, set(), []])
    for r in typed:
        row = clients[r["client"]]
        row[0] += 1
        row[1] += r["bytes"] or 0
        if r["request"] is not None:
            row[2].add(r["request"].split("?", 1)[0])
        if r["ts"] is not None:
            row[3].append(r["ts"])
        if r["response"] is not None and 500 <= r["response"] <= 599 and r["request"] is not None:
            e = errors[(r["request"].split("?", 1)[0], r["response"])]
            e[0] += 1
            e[1].add(r["client"])
            if r["ts"] is not None:
                e[2].append(r["ts"])
    got = {r.clientip: (r.requests, r.bytes, r.distinct_paths, r.first_seen, r.last_seen)
           for r in log_jobs.access_bytes_per_client(spark, base).collect()}
    norm = (lambda t: t.astimezone(timezone.utc) if t else None)
    assert {k: (a, b, c, norm(d), norm(e)) for k, (a, b, c, d, e) in got.items()} == {
        k: (a, b, len(c), min(d) if d else None, max(d) if d else None)
        for k, (a, b, c, d) in clients.items()}
    got = {(r.path, r.response): (r.requests, r.clients, norm(r.first_seen), norm(r.last_seen))
           for r in log_jobs.access_error_paths(spark, base).collect()}
    assert got == {k: (a, len(b), min(c) if c else None, max(c) if c else None)
                   for k, (a, b, c) in errors.items()}


def test_syslog_and_level_counts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    progs = collections.defaultdict(lambda: [0, 0, set()])
    levels = collections.defaultdict(lambda: [0, set()])
    for seq, r in _lines(data_dir, "sf0.01").items():
        m = SYSLOG.search(r["line"])
        if m:
            row = progs[(m.group(4), m.group(5))]
            row[0] += 1
            if m.group(6) is not None:
                row[1] += 1
                row[2].add(int(m.group(6)))
        for kind, _, token in _tokens(r["line"]):
            if kind == "level":
                levels[(r["host"], token.upper())][0] += 1
                levels[(r["host"], token.upper())][1].add(seq)
    got = {(r.logsource, r.program): (r.messages, r.with_pid, r.distinct_pids)
           for r in log_jobs.syslog_program_counts(spark, base).collect()}
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in progs.items()}
    got = {(r.host, r.level): (r.occurrences, r.lines)
           for r in log_jobs.log_level_counts(spark, base).collect()}
    assert got == {k: (a, len(b)) for k, (a, b) in levels.items()}


def test_distinct_orders_approx_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = {(r.store_id, r.order_type, r.order_date): r.order_count
             for r in gateway_jobs.order_totals_backfill(spark, base).collect()}
    approx = {(r.store_id, r.order_type, r.order_date): r.approx_orders
              for r in gateway_jobs.distinct_orders_approx(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())
    assert brute.ACTIONS == ("shop.order.postOrder", "shop.order.pushOrder")
