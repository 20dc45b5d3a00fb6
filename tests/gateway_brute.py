"""A plain-Python, one-message-at-a-time statement of the gateway order rules.

Tests compare the Spark jobs with it.  It is deliberately simple and slow; it shares no code with
the package.
"""

from __future__ import annotations

import json
import re
from datetime import timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ACTIONS = ("shop.order.postOrder", "shop.order.pushOrder")
_T = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ \t\x0b\f\r][0-9]{2}:[0-9]{2}:[0-9]{2}[^\n][0-9]{3}"
_N = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
_S = r"[^\n]*?"
_KINDS = ["t", "s", "s", "s", "s", "g", "n", "n", "n", "s", "s", "n", "s", "s", "s", "s", "s", "s", "s"]
RECORD = re.compile(" ".join(
    r"\[(" + {"t": _T, "s": _S, "g": r"[^\n]*", "n": _N}[k] + r")\]" for k in _KINDS))
NAMES = ["create_time", "level", "class_name", "method_name", "thread", "msg", "client_type", "step",
         "flag", "ip", "client_ip", "cost_time", "is_err", "err_name", "log_id", "sys_name",
         "action_name", "api_name", "platform_key"]
_WS = " \t\n\r\f\x0b"


def blank(text):
    return text is None or all(ch in _WS for ch in text)


def to_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def parse_line(line):
    """The 19 fields as written, or None."""
    if line is None:
        return None
    m = RECORD.search(line)
    return dict(zip(NAMES, m.groups())) if m else None


def _cents(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, float):
        d = Decimal(repr(v))
    elif isinstance(v, str) and re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", v):
        d = Decimal(v)
    else:
        return None
    try:
        return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def classify(value, ts, tz_hours=8):
    """(reason or None, order dict or None, fields) for one message."""
    line = value.decode("utf-8", "replace") if value is not None else None
    f = parse_line(line)
    if blank(line) or (f is not None and (blank(f["msg"]) or blank(f["action_name"]))):
        return "blank", None, f
    if f is None:
        return "no_match", None, f
    if to_int(f["flag"]) != 1:
        return "flag", None, f
    if f["action_name"] not in ACTIONS:
        return "action", None, f
    msg = re.sub(r'https?://[^"]*=\{', "", f["msg"], count=1)
    try:
        body = json.loads("{" + msg, parse_float=Decimal)
    except ValueError:
        return "bad_json", None, f
    f = dict(f, body=body)
    data = body.get("data") if isinstance(body, dict) else None
    if not isinstance(data, dict):
        return "no_data", None, f
    action = body.get("actionName")
    if action not in ACTIONS:
        return "unknown_shape", None, f
    store = data.get("extStoreId")
    if action == ACTIONS[0]:
        amount = data.get("merchantPrice")
        ext, ct = data.get("extId"), data.get("createTime")
        ok = isinstance(ext, str) and isinstance(ct, str) and len(ct) >= 8
        order = dict(order_type=1, order_id="1" + ext if ok else None, order_date=ct[:8] if ok else None)
    else:
        amount = data.get("price")
        oid, od = data.get("orderId"), data.get("orderDate")
        ok = (isinstance(oid, (int, float, Decimal)) and not isinstance(oid, bool)
              and isinstance(od, str) and len(od) >= 10)
        order = dict(order_type=2, order_id="2" + str(int(oid)) if ok else None,
                     order_date=od[:10].replace("-", "") if ok else None)
    cents = Decimal("0.00") if amount is None else _cents(amount)
    if not ok or cents is None or not isinstance(store, str):
        return "bad_field", None, f
    order.update(store_id=store, amount=cents)
    clock = (ts.astimezone(timezone.utc) + timedelta(hours=tz_hours)).strftime("%Y%m%d")
    if order["order_date"] != clock:
        return "wrong_day", order, f
    return None, order, f


def utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def order_totals(rows):
    """Daily totals from (value, topic, partition, offset, ts) rows: latest by (ts, partition, offset)."""
    latest = {}
    for value, topic, partition, offset, ts in rows:
        reason, order, _ = classify(value, utc(ts))
        if reason is not None:
            continue
        key = (order["store_id"], order["order_type"], order["order_date"], order["order_id"])
        ver = (utc(ts), partition, offset)
        if key not in latest or ver > latest[key][0]:
            latest[key] = (ver, order["amount"])
    out = {}
    for (store, otype, day, _), (_, amount) in latest.items():
        c, s = out.get((store, otype, day), (0, Decimal("0")))
        out[(store, otype, day)] = (c + 1, s + amount)
    return out


