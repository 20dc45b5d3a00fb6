"""Shipped host logs: web access logs, BSD syslog lines and tokens found in free text.

Each parser makes one regex pass per line into NUL-joined captures (see
``ordermill.functions.text.materialize``) and falls back to one extraction per field only for lines
that already contain a NUL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.patterns import ADDRESS_6, DECIMAL, HOST_NAME
from ordermill.functions.text import materialize
from ordermill.operators.orders import local_day, local_time
from ordermill.operators.totals import top_per_group

_SEP = "\u0000"

CLIENT = f"(?:{ADDRESS_6}|{HOST_NAME})"            # an IPv4 address is spelt like a host name
NUMBER = DECIMAL
HTTP_DATE = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"

# Common log format: client ident auth [time] "request" status bytes.
COMMON_LOG_REGEX = (r"(" + CLIENT + r") (\S+) (\S+) \[(" + HTTP_DATE + r")\] \"([^\"]*)\" ("
                    + NUMBER + r") (" + NUMBER + r"|-)")
# Combined format: the common record followed by "referrer" "agent".
COMBINED_LOG_REGEX = COMMON_LOG_REGEX + r" \"([^\"]*)\" \"([^\"]*)\""
# Text every access record contains; lines without it skip the full pattern (linear pre-check).
ACCESS_ANCHOR_REGEX = r"\[" + HTTP_DATE + r"\] \""
# A request is ``VERB target`` optionally followed by `` HTTP/version``.
REQUEST_REGEX = r"^([A-Za-z0-9]+) (\S+)(?: HTTP/(" + NUMBER + r"))?$"

COMMON_FIELDS = ["clientip", "ident", "auth", "timestamp", "_request", "response", "bytes"]
COMBINED_FIELDS = COMMON_FIELDS + ["referrer", "agent"]

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# BSD syslog: Mmm d hh:mm:ss [<facility.priority>] host program[pid]: message
SYSLOG_REGEX = (r"((?:" + MONTHS + r") +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
                r"(?: <([0-9]+)\.([0-9]+)>)? (\S+) ([^ \[\]:]+)(?:\[([0-9]+)\])?: ([^\n]*)")
SYSLOG_FIELDS = ["timestamp", "facility", "priority", "logsource", "program", "pid", "message"]


def captures(df: DataFrame, text_col: str, regex: str, n: int, out: str,
             anchor: str | None = None) -> DataFrame:
    """Add ``out``: the ``n`` groups of the leftmost match of ``regex`` as an array (null if none).

    The regex runs once per line: it rewrites the line into its groups, a NUL before each, computed
    through a generator so later filters cannot copy it.  Lines holding a NUL use per-group
    extraction.  ``anchor`` is a cheap pattern every match contains; lines without it are skipped.
    """
    text = F.col(text_col)
    has_sep = F.instr(text, _SEP) > 0
    if anchor:
        has_sep = has_sep | ~text.rlike(anchor)
    packed = F.when(~has_sep, F.regexp_replace(
        text, F.lit(r"^[\s\S]*?" + regex + r"[\s\S]*$"),
        F.lit("".join(f"{_SEP}${i}" for i in range(1, n + 1)))))
    slow = F.when((F.instr(text, _SEP) > 0) & text.rlike(regex), F.array(*[F.regexp_extract(text, regex, i)
                                                         for i in range(1, n + 1)]))
    staged = materialize(df, _packed=packed, _slow=slow)
    # Each capture follows a NUL, so even a lone capture equal to its line shows that it matched.
    fast = F.when(F.instr("_packed", _SEP) > 0, F.slice(F.split(F.col("_packed"), _SEP, -1), 2, n))
    return staged.withColumn(out, F.coalesce(F.col("_slow"), fast)).drop("_packed", "_slow")


def distinct_lines(logs: DataFrame) -> DataFrame:
    """Non-null lines, one copy per seq (copies are equal)."""
    return logs.where(F.col("line").isNotNull()).dropDuplicates(["seq"])


def one_per_line(parsed: DataFrame) -> DataFrame:
    """One record per seq.  Copies of a line are equal, so they are dropped after parsing, when only
    matching lines and their fields are left to shuffle."""
    return parsed.dropDuplicates(["seq"])


def _optional(text: Column) -> Column:
    """Empty capture of an optional group -> null."""
    return F.when(F.length(text) > 0, text)


def _access_rows(lines: DataFrame, regex: str, fields: list[str]) -> DataFrame:
    staged = captures(lines, "line", regex, len(fields), "_caps", ACCESS_ANCHOR_REGEX)
    got = staged.where(F.col("_caps").isNotNull())
    cols = [F.get(F.col("_caps"), i).alias(name) for i, name in enumerate(fields)]
    parsed = got.select("seq", "host", *cols)
    req = F.col("_request")
    is_req = req.rlike(REQUEST_REGEX)
    return parsed.select(
        "seq", "host", "clientip", "ident", "auth", "timestamp",
        F.when(is_req, F.regexp_extract(req, REQUEST_REGEX, 1)).alias("verb"),
        F.when(is_req, F.regexp_extract(req, REQUEST_REGEX, 2)).alias("request"),
        F.when(is_req, _optional(F.regexp_extract(req, REQUEST_REGEX, 3))).alias("httpversion"),
        F.when(~is_req, req).alias("rawrequest"),
        "response", "bytes", *[f for f in fields if f not in COMMON_FIELDS])


def access_log_table(logs: DataFrame) -> DataFrame:
    """Common-format access log records: the fields as written, one row per matching line."""
    return one_per_line(_access_rows(logs, COMMON_LOG_REGEX, COMMON_FIELDS))


def combined_access_log_table(logs: DataFrame) -> DataFrame:
    """Combined-format records (common plus referrer and agent), fields as written."""
    return one_per_line(_access_rows(logs, COMBINED_LOG_REGEX, COMBINED_FIELDS))


def access_log_typed(logs: DataFrame) -> DataFrame:
    """Access records with typed time, HTTP version, status and bytes; referrer and agent when the
    line is also in combined format."""
    staged = captures(logs, "line", COMMON_LOG_REGEX, len(COMMON_FIELDS), "_common",
                      ACCESS_ANCHOR_REGEX)
    # The combined pattern is only tried on lines that hold a common record.
    got = captures(staged.where(F.col("_common").isNotNull()), "line", COMBINED_LOG_REGEX,
                   len(COMBINED_FIELDS), "_combined")
    parsed = got.select("seq", "host", *[F.get(F.col("_common"), i).alias(n)
                                         for i, n in enumerate(COMMON_FIELDS)],
                        F.get(F.col("_combined"), 7).alias("referrer"),
                        F.get(F.col("_combined"), 8).alias("agent"))
    req = F.col("_request")
    is_req = req.rlike(REQUEST_REGEX)
    return one_per_line(parsed).select(
        "seq", "host", "clientip", "ident", "auth",
        F.try_to_timestamp(F.col("timestamp"), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("ts"),
        F.when(is_req, F.regexp_extract(req, REQUEST_REGEX, 1)).alias("verb"),
        F.when(is_req, F.regexp_extract(req, REQUEST_REGEX, 2)).alias("request"),
        F.when(is_req, _optional(F.regexp_extract(req, REQUEST_REGEX, 3)))
        .try_cast("double").alias("httpversion"),
        F.when(~is_req, req).alias("rawrequest"),
        F.col("response").try_cast("int").alias("response"),
        F.when(F.col("bytes") != "-", F.col("bytes")).try_cast("bigint").alias("bytes"),
        "referrer", "agent")


def request_path(request: Column) -> Column:
    """The request target up to, not including, the first ``?``."""
    return F.substring_index(request, "?", 1)


def access_status_by_hour(typed: DataFrame) -> DataFrame:
    """Requests and bytes per host, UTC hour and status class (``2xx``, ``5xx``, ...)."""
    rows = typed.where(F.col("ts").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    status = F.concat(F.substring(F.col("response").cast("string"), 1, 1), F.lit("xx"))
    return rows.groupBy("host", hour.alias("hour"), status.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))


def access_top_paths(typed: DataFrame, k: int = 10, tz: str = "+08:00") -> DataFrame:
    """The ``k`` most requested paths per local day (ties by path, binary order)."""
    rows = typed.where(F.col("ts").isNotNull() & F.col("request").isNotNull())
    counts = rows.groupBy(local_day(F.col("ts"), tz).alias("day"),
                          request_path(F.col("request")).alias("path")) \
        .agg(F.count(F.lit(1)).alias("requests"))
    top = top_per_group(counts, ["day"], [F.col("requests").desc(), F.col("path").asc()], k)
    return top.select("day", "rank", "path", "requests")


def access_bytes_per_client(typed: DataFrame) -> DataFrame:
    """Per client address: requests, bytes, distinct paths, first and last seen."""
    return typed.groupBy("clientip").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.count_distinct(request_path(F.col("request"))).alias("distinct_paths"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def access_error_paths(typed: DataFrame) -> DataFrame:
    """Paths answered with a server error (5xx): requests, distinct clients, first and last seen."""
    rows = typed.where(F.col("response").between(500, 599) & F.col("request").isNotNull())
    return rows.groupBy(request_path(F.col("request")).alias("path"), "response").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("clientip").alias("clients"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def syslog_table(logs: DataFrame) -> DataFrame:
    """BSD syslog records: time text, facility, priority, host, program, pid and message."""
    staged = captures(logs, "line", SYSLOG_REGEX, len(SYSLOG_FIELDS), "_caps")
    got = staged.where(F.col("_caps").isNotNull())
    cap = {n: F.get(F.col("_caps"), i) for i, n in enumerate(SYSLOG_FIELDS)}
    return one_per_line(got.select(
        "seq", cap["timestamp"].alias("timestamp"),
        _optional(cap["facility"]).try_cast("int").alias("facility"),
        _optional(cap["priority"]).try_cast("int").alias("priority"),
        cap["logsource"].alias("logsource"), cap["program"].alias("program"),
        _optional(cap["pid"]).try_cast("int").alias("pid"), cap["message"].alias("message")))


def syslog_program_counts(syslog: DataFrame) -> DataFrame:
    """Messages per host and program, with how many carry a pid and how many distinct pids."""
    return syslog.groupBy("logsource", "program").agg(
        F.count(F.lit(1)).alias("messages"), F.count("pid").alias("with_pid"),
        F.count_distinct("pid").alias("distinct_pids"))


#: A date and time with offset, as ISO 8601 writes them.
ISO_TIME_REGEX = r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6})[0-9]*)?(Z|[+-][0-9]{2}:[0-9]{2})"


def _instant(local: Column, tz: str) -> Column:
    """A wall-clock time in zone ``tz`` as an instant, whatever the session's zone."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    return F.timestamp_seconds(F.unix_date(utc.cast("date")).cast("bigint") * 86400 + F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc))


def nearest_year(text: Column, seen: Column, tz: str) -> Column:
    """The instant of a syslog time, which has no year: of the year in which the line was ``seen`` and its
    neighbours, the one that brings it closest and in which the date exists; null if there is none."""
    part = lambda group: F.regexp_extract(text, r"^(\w+) +([0-9]+) ([0-9]+):([0-9]+):([0-9]+)", group)
    month = F.array_position(F.lit(MONTHS.split("|")), part(1)).cast("int")
    def of_year(ahead: int) -> Column:
        local = F.try_make_timestamp_ntz(F.year(local_time(seen, tz)) + ahead, month, *[part(i).try_cast("int") for i in (2, 3, 4)],
                                         part(5).try_cast("decimal(8,6)"))
        at = _instant(local, tz)
        return F.when(at.isNotNull(), F.struct(F.abs(F.unix_micros(at) - F.unix_micros(seen)).alias("apart"), at.alias("at")))
    return F.array_min(F.array_compact(F.array(of_year(-1), of_year(0), of_year(1))))["at"]


def server_log_timeline(logs: DataFrame, tz: str = "+08:00") -> DataFrame:
    """Every line with its ``format`` (``access``, ``syslog``, ``iso`` or ``none``) and true ``event_time``.

    A line is tried in that order.  Times with an offset keep it; syslog times are local to ``tz``.  Dates
    and times that don't exist give null.
    """
    staged = captures(logs.where(F.col("line").isNotNull()), "line", COMMON_LOG_REGEX, len(COMMON_FIELDS), "_access", ACCESS_ANCHOR_REGEX)
    staged = captures(staged, "line", SYSLOG_REGEX, len(SYSLOG_FIELDS), "_syslog", f"(?:{MONTHS}) +[0-9]")
    staged = captures(staged, "line", ISO_TIME_REGEX, 3, "_iso", "[0-9]T[0-9]")
    date, fraction, offset = (F.get("_iso", i) for i in range(3))
    iso = F.concat(date, F.lit("."), F.rpad(fraction, 6, "0"), offset).try_cast("timestamp")
    access, syslog = F.col("_access").isNotNull(), F.col("_syslog").isNotNull()
    return one_per_line(staged.select(
        "seq", "host",
        F.when(access, "access").when(syslog, "syslog").when(F.col("_iso").isNotNull(), "iso").otherwise("none").alias("format"),
        F.when(access, F.try_to_timestamp(F.get("_access", 3), F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
        .when(syslog, nearest_year(F.get("_syslog", 0), F.col("ingest_ts"), tz)).otherwise(iso).alias("event_time"), "line"))
