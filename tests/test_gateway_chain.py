"""The gateway chain against the plain-Python statement of its rules (``gateway_brute``)."""

from __future__ import annotations

import collections
import json
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import gateway_brute as brute
from ordermill.operators.gateway_log import decode_records, gateway_log_json, parse_gateway_logs
from ordermill.operators.orders import classify_messages
from ordermill.plans import gateway_jobs
from ordermill.sources.tables import GATEWAY_RECORDS


def _records(data_dir, scale):
    return pq.read_table(f"{data_dir}/{scale}/gateway_records.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reject_reasons_match(spark, data_dir, scale):
    rows = _records(data_dir, scale)
    want = collections.Counter(
        (r["partition"], r["offset"], brute.classify(r["value"], brute.utc(r["timestamp"]))[0]
         or "accepted") for r in rows)
    got = gateway_jobs.reject_reason_counts(spark, f"{data_dir}/{scale}")
    outcome_counts = collections.Counter()
    for (_, _, reason), n in want.items():
        outcome_counts[reason] += n
    assert {r.outcome: r.messages for r in got.collect()} == dict(outcome_counts)
    per_message = gateway_jobs.order_rejects(spark, f"{data_dir}/{scale}").collect()
    rejected = collections.Counter((r.partition, r.offset, r.reject_reason) for r in per_message)
    assert rejected == collections.Counter({k: n for k, n in want.items() if k[2] != "accepted"})


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_backfill_totals_match(spark, data_dir, scale):
    rows = _records(data_dir, scale)
    want = brute.order_totals([(r["value"], r["topic"], r["partition"], r["offset"],
                                r["timestamp"]) for r in rows])
    got = gateway_jobs.order_totals_backfill(spark, f"{data_dir}/{scale}").collect()
    assert {(r.store_id, r.order_type, r.order_date): (r.order_count, r.order_amount)
            for r in got} == want


def test_normalized_orders_match(spark, data_dir):
    rows = _records(data_dir, "odd")
    want = collections.Counter()
    for r in rows:
        reason, order, _ = brute.classify(r["value"], brute.utc(r["timestamp"]))
        if order is not None:
            want[(r["offset"], r["partition"], order["store_id"], order["order_type"],
                  order["order_date"], order["order_id"], order["amount"])] += 1
    got = gateway_jobs.normalized_orders(spark, f"{data_dir}/odd").collect()
    assert collections.Counter((r.offset, r.partition, r.store_id, r.order_type, r.order_date,
                                r.order_id, r.amount) for r in got) == want


def test_log_fields_match(spark, data_dir):
    rows = _records(data_dir, "odd")
    got = {(r.partition, r.offset): r for r in gateway_jobs.gateway_log_table(
        spark, f"{data_dir}/odd").collect()}
    for r in rows:
        line = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        fields = brute.parse_line(line)
        row = got[(r["partition"], r["offset"])]
        assert row.matched == (fields is not None)
        if fields is None:
            assert row.msg is None and row.flag is None
            continue
        for name in ["level", "msg", "thread", "ip", "client_ip", "is_err", "action_name",
                     "platform_key"]:
            assert row[name] == fields[name]
        assert row.flag == brute.to_int(fields["flag"])
        assert row.cost_time == brute.to_int(fields["cost_time"])
        assert row.create_time == datetime.strptime(
            fields["create_time"][:19].replace("\t", " "), "%Y-%m-%d %H:%M:%S").replace(
            microsecond=int(fields["create_time"][20:23]) * 1000)


# Invented gateway lines for edge cases (made up for the test).
BODY_POST = {"actionName": "shop.order.postOrder",
             "data": {"extStoreId": "5001", "extId": "A77", "merchantPrice": 18.5,
                      "createTime": "20240105115900", "products": [{"extId": "p1", "price": 3.0}]}}


def _line(msg, flag="1", action="shop.order.postOrder", prefix=""):
    return (f"{prefix}[2024-01-05 12:00:01.250] [INFO] [demo.Gateway] [handle] [w-1] [{msg}] [0] [1] "
            f"[{flag}] [192.0.2.1] [198.51.100.7] [3] [false] [] [id-1] [gw] [{action}] [api] []")


def _url(body):
    return "https://api.example.com/a?data=" + json.dumps(body, ensure_ascii=False)


def _with(**data):
    body = json.loads(json.dumps(BODY_POST))
    for key, value in data.items():
        if value is _DROP:
            body["data"].pop(key)
        else:
            body["data"][key] = value
    return body


_DROP = object()
PUSH = {"actionName": "shop.order.pushOrder",
        "data": {"extStoreId": "50_01", "orderId": 7.9, "price": "1.5",
                 "orderDate": "2024-01-05 11:58:00"}}

EDGE_CASES = [
    (None, "blank", None),
    (" \t ", "blank", None),
    ("not a log line", "no_match", None),
    (_line(_url(BODY_POST), prefix="garbage\n"), None, ("1A77", Decimal("18.50"), 1)),
    (_line(_url(BODY_POST), flag="4"), "flag", None),
    (_line(_url(BODY_POST), action="Shop.Order.PostOrder"), "action", None),
    (_line(json.dumps(BODY_POST)), "bad_json", None),
    (_line(_url(BODY_POST)[:60]), "bad_json", None),
    (_line(_url(BODY_POST) + "}"), "bad_json", None),
    (_line(_url({"actionName": "shop.order.postOrder", "data": [1]})), "no_data", None),
    (_line(_url({"actionName": "shop.order.cancel", "data": {}})), "unknown_shape", None),
    (_line(_url(_with(merchantPrice="abc"))), "bad_field", None),
    (_line(_url(_with(merchantPrice=True))), "bad_field", None),
    (_line(_url(_with(extId=_DROP))), "bad_field", None),
    (_line(_url(_with(createTime="2024"))), "bad_field", None),
    (_line(_url(_with(extStoreId=_DROP))), "bad_field", None),
    (_line(_url(_with(merchantPrice=_DROP))), None, ("1A77", Decimal("0.00"), 1)),
    (_line(_url(_with(merchantPrice=12.345))), None, ("1A77", Decimal("12.35"), 1)),
    (_line(_url(_with(createTime="20240104235959"))), "wrong_day", None),
    (_line(_url(PUSH)), None, ("27", Decimal("1.50"), 2)),
    (_line(_url(dict(PUSH, data=dict(PUSH["data"], orderId=3000000000)))), None,
     ("23000000000", Decimal("1.50"), 2)),
    (_line(_url(PUSH), action="shop.order.postOrder"), None, ("27", Decimal("1.50"), 2)),
]


def test_edge_cases(spark):
    clock = datetime(2024, 1, 5, 4, 0, 1, tzinfo=timezone.utc)   # 12:00:01 at UTC+08:00
    rows = [(None if line is None else line.encode("utf-8"), "t", 0, i, clock, 0)
            for i, (line, _, _) in enumerate(EDGE_CASES)]
    df = spark.createDataFrame([(None, *r) for r in rows], GATEWAY_RECORDS)
    got = {r.offset: r for r in classify_messages(df).collect()}
    for i, (line, reason, order) in enumerate(EDGE_CASES):
        row = got[i]
        assert row.reject_reason == reason, (i, line)
        assert reason == brute.classify(rows[i][0], clock)[0], i
        if order is not None:
            assert (row.order_id, row.amount, row.order_type) == order, i
    assert got[19].store_id == "50_01"


def test_gateway_log_json(spark):
    line = _line(_url(BODY_POST))
    df = spark.createDataFrame([("t", 0, 1, line.encode("utf-8")), ("t", 0, 2, b"junk")],
                               "topic string, partition int, offset bigint, value binary")
    lines = decode_records(df.withColumn("timestamp", F.current_timestamp()))
    got = {r.seq: r.log_json for r in gateway_log_json(lines).collect()}
    assert got[2] is None
    parsed = json.loads(got[1])
    assert parsed["createTime"] == "2024-01-05 12:00:01.250"
    assert parsed["flag"] == 1 and parsed["costTime"] == 3 and parsed["errName"] == ""
    assert json.loads("{" + parsed["msg"].split("data={", 1)[1]) == BODY_POST


def test_regex_runs_once_per_line(spark, data_dir):
    """Filters on parsed fields must not copy the line regex into the plan."""
    lines = decode_records(spark.read.parquet(f"{data_dir}/odd/gateway_records.parquet"))
    parsed = parse_gateway_logs(lines).where("matched AND flag = 1").select("msg")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(line") == 1


def test_client_sessions_match(spark, data_dir):
    rows = _records(data_dir, "odd")
    seen, per_client = set(), collections.defaultdict(list)
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        line = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        f = brute.parse_line(line)
        if not f or brute.to_int(f["flag"]) != 1 or not f["client_ip"]:
            continue
        t = f["create_time"]
        try:
            ts = datetime.strptime(t[:19], "%Y-%m-%d" + t[10] + "%H:%M:%S").replace(
                microsecond=int(t[20:23]) * 1000)
        except ValueError:
            continue
        per_client[f["client_ip"]].append((ts, f["action_name"]))
    want = set()
    for ip, events in per_client.items():
        events.sort()
        start, last, actions, n = None, None, set(), 0
        for ts, action in events:
            if last is not None and (ts - last).total_seconds() >= 1800:
                want.add((ip, start, last, n, len(actions)))
                start, actions, n = None, set(), 0
            start = start or ts
            last, n = ts, n + 1
            actions.add(action)
        want.add((ip, start, last, n, len(actions)))
    got = {tuple(r) for r in gateway_jobs.client_sessions(spark, f"{data_dir}/odd").collect()}
    assert got == want


def test_gateway_log_json_matches(spark, data_dir):
    names = ["createTime", "level", "className", "methodName", "thread", "msg", "clientType", "step",
             "flag", "ip", "clientIp", "costTime", "isErr", "errName", "logId", "sysName",
             "actionName", "apiName", "platformKey"]
    numbers = {"clientType", "step", "flag", "costTime"}
    got = collections.Counter()
    for r in gateway_jobs.gateway_log_json(spark, f"{data_dir}/odd").collect():
        parsed = json.loads(r.log_json) if r.log_json is not None else None
        got[(r.partition, r.offset, None if parsed is None else json.dumps(
            {k: (float(v) if k in numbers else v) for k, v in parsed.items()}, sort_keys=True))] += 1
    want = collections.Counter()
    for r in _records(data_dir, "odd"):
        line = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        f = brute.parse_line(line)
        value = None
        if f is not None:
            value = json.dumps({n: (float(f[k]) if n in numbers else f[k])
                                for n, k in zip(names, brute.NAMES)}, sort_keys=True)
        want[(r["partition"], r["offset"], value)] += 1
    assert got == want


def test_composable_steps_agree_with_the_chain(spark, data_dir):
    from ordermill.operators.orders import extract_payload, keep_same_day, with_ingest_time

    base = f"{data_dir}/odd"
    normalized = gateway_jobs.normalized_orders(spark, base)
    kept = keep_same_day(normalized).select("partition", "offset").collect()
    accepted = gateway_jobs.same_day_orders(spark, base).select("partition", "offset").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter(map(tuple, accepted))
    requests = gateway_jobs.action_allow_list(spark, base)
    parsed = extract_payload(requests).select("partition", "offset",
                                              F.col("payload").isNotNull().alias("valid"))
    assert collections.Counter(map(tuple, parsed.collect())) == collections.Counter(
        map(tuple, gateway_jobs.order_payloads(spark, base).select("partition", "offset", "valid")
            .collect()))
    assert "ingest_ts" in with_ingest_time(requests).columns
