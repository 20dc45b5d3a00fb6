"""Server-log parsers against per-line Python statements of the formats."""

from __future__ import annotations

import ipaddress
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ordermill.plans import log_jobs

ACCESS = re.compile(r'(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+)')


def is_number(text: str) -> bool:
    return not set(text) - set("+-.0123456789") and text[-1:].isdigit() and bool(Decimal(text).is_finite())


def is_client(text: str) -> bool:
    """An IP address or a host name."""
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return all(label.isascii() and label.replace("-", "").isalnum() and label[0] != "-" for label in text.split("."))


def access_fields(line: str) -> tuple | None:
    """Client, ident, user, time, request, status and size of the first access record in a line."""
    for m in ACCESS.finditer(line):
        dated = re.fullmatch(r"\d\d/[A-Za-z]{3}/\d{4}(:\d\d){3} [+-]\d{4}", m[4], re.ASCII)
        if dated and is_client(m[1]) and is_number(m[6]) and (m[7] == "-" or is_number(m[7])):
            return m.groups()
    return None


def request_parts(request: str) -> tuple | None:
    """Verb, target and HTTP version (or None) of a well-formed request."""
    parts = request.split(" ")
    if not (2 <= len(parts) <= 3 and all(parts) and parts[0].isascii() and parts[0].isalnum()):
        return None
    if len(parts) == 2:
        return (*parts, None)
    protocol, _, version = parts[2].partition("/")
    return (*parts[:2], version) if protocol == "HTTP" and is_number(version) else None


SYSLOG = re.compile(r"((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2} "
                    r"[0-9]{2}:[0-9]{2}:[0-9]{2})(?: <([0-9]+)\.([0-9]+)>)? (\S+) ([^ \[\]:]+)"
                    r"(?:\[([0-9]+)\])?: ([^\n]*)", re.ASCII)
LEVELS = ["trace", "debug", "info", "notice", "warn", "warning", "error", "err", "crit",
          "critical", "fatal", "severe", "alert", "emerg", "emergency"]


def _lines(data_dir, scale):
    seen = {}
    for r in pq.read_table(f"{data_dir}/{scale}/server_logs.parquet").to_pylist():
        if r["line"] is not None:
            seen[r["seq"]] = r
    return seen


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_access_log_table(spark, data_dir, scale):
    want = {}
    for seq, r in _lines(data_dir, scale).items():
        fields = access_fields(r["line"])
        if not fields:
            continue
        c, i, a, t, req, s, b = fields
        parts = request_parts(req)
        want[seq] = (r["host"], c, i, a, t, *(parts or (None, None, None)), None if parts else req, s, b)
    got = {r.seq: (r.host, r.clientip, r.ident, r.auth, r.timestamp, r.verb, r.request,
                   r.httpversion, r.rawrequest, r.response, r.bytes)
           for r in log_jobs.access_log_table(spark, f"{data_dir}/{scale}").collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_syslog_table(spark, data_dir, scale):
    want = {}
    for seq, r in _lines(data_dir, scale).items():
        m = SYSLOG.search(r["line"])
        if m:
            ts, fac, pri, host, prog, pid, msg = m.groups()
            as_int = (lambda x: int(x) if x is not None and int(x) < 2**31 else None)
            want[seq] = (ts, as_int(fac), as_int(pri), host, prog, as_int(pid), msg)
    got = {r.seq: (r.timestamp, r.facility, r.priority, r.logsource, r.program, r.pid, r.message)
           for r in log_jobs.syslog_table(spark, f"{data_dir}/{scale}").collect()}
    assert got == want


def _tokens(line):
    """Runs of the characters a token may hold, kept if they are one by the rules of its kind."""
    def parts_of(text, sign, count):
        parts = text.split(sign)
        return parts if len(parts) == count else []

    out = []
    for m in re.finditer(r"[0-9]+(?:\.[0-9]+)*", line):                   # addresses inside longer dotted runs count too
        numbers, at = m[0].split("."), m.start()
        while len(numbers) >= 4:
            if all(len(n) <= 3 and int(n) <= 255 for n in numbers[:4]):
                text = ".".join(numbers[:4])
                out.append(("ipv4", at + 1, text))
                at, numbers = at + len(text) + 1, numbers[4:]
            else:
                at, numbers = at + len(numbers[0]) + 1, numbers[1:]
    for m in re.finditer(r"[0-9A-Fa-f-]+", line):
        if [len(p) for p in parts_of(m[0], "-", 5)] == [8, 4, 4, 4, 12]:
            out.append(("uuid", m.start() + 1, m[0]))
    for m in re.finditer(r"[0-9A-Fa-f:]+", line):
        if [len(p) for p in parts_of(m[0], ":", 6)] == [2] * 6:
            out.append(("mac", m.start() + 1, m[0]))
    out += [("level", m.start() + 1, m[0]) for m in re.finditer(r"[^\W_]+", line) if m[0].lower() in LEVELS]
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_log_tokens(spark, data_dir, scale):
    want = sorted((seq, *t) for seq, r in _lines(data_dir, scale).items() for t in _tokens(r["line"]))
    got = sorted((r.seq, r.kind, r.pos, r.token)
                 for r in log_jobs.log_tokens(spark, f"{data_dir}/{scale}").collect())
    assert got == want


def test_access_typed_and_reports(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    typed = log_jobs.access_log_typed(spark, base)
    table = log_jobs.access_log_table(spark, base)
    assert typed.count() == table.count()
    combined = {r.seq: (r.referrer, r.agent)
                for r in log_jobs.combined_access_log_table(spark, base).collect()}
    for r in typed.collect():
        assert (r.referrer, r.agent) == combined.get(r.seq, (None, None))
    top = log_jobs.access_top_paths(spark, base).collect()
    per_day = {}
    for r in top:
        per_day.setdefault(r.day, []).append(r)
    for rows in per_day.values():
        ranks = sorted(r.rank for r in rows)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        ordered = sorted(rows, key=lambda r: r.rank)
        assert [(-r.requests, r.path.encode()) for r in ordered] == sorted(
            (-r.requests, r.path.encode()) for r in ordered)
