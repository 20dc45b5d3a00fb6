"""Layout structuring, template mining and revenue anomalies."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

from ordermill.functions.patterns import PATTERNS, compile_layout
from ordermill.operators.anomalies import revenue_anomalies
from ordermill.operators.structure import structure_logs
from ordermill.operators.templates import mine_templates
from ordermill.plans import log_jobs

# Invented log lines (made up for the test): one positive and one negative case per pattern.
CASES = {
    "INT": ("-42", "x"), "BASE10NUM": ("3.25", "."), "NUMBER": ("+7", "-"),
    "BASE16NUM": ("0x1F", "0xZZ"), "POSINT": ("17", "0"), "NONNEGINT": ("0", "-1"),
    "USERNAME": ("a.b-c_d", " "), "WORD": ("hello", " "), "NOTSPACE": ("a/b", " "),
    "QUOTEDSTRING": ('"a \\"b\\""', '"open'), "UUID": ("123e4567-e89b-12d3-a456-426614174000", "123e4567"),
    "COMMONMAC": ("00:1a:2B:3c:4d:5e", "00:1a:2b"), "CISCOMAC": ("001a.2b3c.4d5e", "001a.2b3c"),
    "WINDOWSMAC": ("00-1A-2B-3C-4D-5E", "00-1A"), "IPV4": ("192.0.2.8", "999.1.1.1"),
    "IPV6": ("2001:db8::1", "2001"), "HOSTNAME": ("web-01.example.com", "-"),
    "UNIXPATH": ("/var/log/app.log", "var"), "WINPATH": ("C:\\logs\\a.txt", "logs"),
    "URI": ("https://example.com:8080/a/b?x=1", "example.com"),
    "MONTH": ("Mar", "Mxr"), "DAY": ("Tuesday", "Tues1"), "TIME": ("12:00:01", "1200"),
    "TIMESTAMP_ISO8601": ("2024-01-05T12:00:01Z", "2024/01/05"),
    "DATE_US": ("01/05/2024", "13/45/2024"), "DATE_EU": ("05.01.2024", "05-13"),
    "HTTPDATE": ("05/Jan/2024:12:00:01 +0000", "05/Jan/2024"),
    "SYSLOGTIMESTAMP": ("Jan  5 12:00:01", "Jan 5"), "LOGLEVEL": ("WARNING", "quiet"),
    "DATESTAMP_EVENTLOG": ("20240105120001", "2024"),
    "BASE16FLOAT": ("-0x1F.8", "."), "USER": ("root", "a b"), "SPACE": ("  ", "x"), "DATA": ("any thing", None),
    "GREEDYDATA": ("", None), "QS": ("'it\\'s'", "'"), "MAC": ("001a.2b3c.4d5e", "00:1a"), "IP": ("::ffff:192.0.2.8", "1::2::3"),
    "HOST": ("a.b.", "a b"), "IPORHOST": ("192.0.2.8", "[]"), "HOSTPORT": ("db-1:5432", "db-1"), "PATH": ("\\\\srv\\a", "a"),
    "TTY": ("/dev/pts/3", "/dev/null"), "URIPROTO": ("git+ssh", "1a"), "URIHOST": ("x:80", ":80"),
    "URIPATH": ("/a%20b/c;v=1", "/a b"), "URIPARAM": ("?a=1&b[]=/", "a=1"), "URIPATHPARAM": ("/a?b", "?b"),
    "MONTHNUM": ("9", "13"), "MONTHNUM2": ("09", "9"), "MONTHDAY": ("31", "32"), "YEAR": ("2024", "204"), "HOUR": ("23", "24"),
    "MINUTE": ("05", "5"), "SECOND": ("60.250", "61"), "ISO8601_TIMEZONE": ("+0530", "0530"), "ISO8601_SECOND": ("7", "x"),
    "TZ": ("UTC", "utc"), "DATE": ("31/12/2024", "2024"), "DATESTAMP": ("12/31/24 23:59", "12/31/24"),
    "DATESTAMP_RFC822": ("Tue Mar 5 2024 12:00:01 GMT", "Mar 5 2024"), "DATESTAMP_OTHER": ("Tue Mar 5 12:00:01 GMT 2024", "Tue"),
    "DATESTAMP_RFC2822": ("Tue, 05 Mar 2024 12:00:01 +0800", "Tue 05 Mar 2024 12:00:01 +0800"),
    "PROG": ("shop/api", "a:b"), "SYSLOGPROG": ("cron[12]", "cron[]"), "SYSLOGHOST": ("web-01", "-"), "SYSLOGFACILITY": ("<4.6>", "<4>"),
    "SYSLOGBASE": ("Mar  5 12:00:01 web-01 cron[12]:", "Mar  5 web-01 cron:"), "MESSAGESLOG": ("Mar 15 12:00:01 h p: text", "h p: text"),
    "COMMONAPACHELOG": ('192.0.2.8 - - [05/Jan/2024:12:00:01 +0000] "GET /a HTTP/1.1" 200 -', '192.0.2.8 - - "GET /a" 200 1'),
    "COMBINEDAPACHELOG": ('h - me [05/Jan/2024:12:00:01 +0000] "-" 400 12 "-" "curl"', 'h - me [05/Jan/2024:12:00:01 +0000] "-" 400 12'),
    "COMMONAPACHELOG_DATATYPED": ('::1 - - [05/Jan/2024:12:00:01 +0000] "GET /a" 200 7', "::1 - -"),
}


def test_catalogue_cases(spark):
    assert set(CASES) == set(PATTERNS)
    rows, expect = [], []
    for name, (good, bad) in CASES.items():
        for text, ok in [(good, True), *([(bad, False)] if bad else [])]:
            rows.append((name, text))
            expect.append(ok)
    df = spark.createDataFrame(rows, "name string, line string")
    got = []
    for (name, text), ok in zip(rows, expect):
        regex, _ = compile_layout("^%{" + name + "}$")
        got.append(bool(spark.sql("SELECT ? RLIKE ?", args=[text, regex]).first()[0]))
    assert got == expect, [r for r, g, e in zip(rows, got, expect) if g != e]
    assert df.count() == len(rows)


def test_structure_logs_types_and_nesting(spark):
    # Made-up syslog lines.
    df = spark.createDataFrame([("Mar  5 12:00:01 <4.6> host8 shop/api[412]: view done",),
                                ("Mar 15 01:02:03 web-01 cron: job ok",), ("junk",), (None,)],
                               "line string")
    got = structure_logs(df, "line", "%{MESSAGESLOG}").collect()
    assert [r.matched for r in got] == [True, True, False, False]
    assert (got[0].facility, got[0].priority, got[0].pid, got[0].program) == (4, 6, 412, "shop/api")
    assert (got[1].pid, got[1].message, got[1].logsource) == (None, "job ok", "web-01")
    custom = structure_logs(df, "line", r"(?<when>%{MONTH} +%{MONTHDAY}) %{TIME:UNWANTED} %{WORD:w}")
    assert custom.columns == ["line", "matched", "when", "w"]
    rows = custom.collect()
    assert not rows[0].matched   # "<4.6>" is not a word
    assert (rows[1].when, rows[1].w) == ("Mar 15", "web")


def test_structure_layout_job_agrees_with_syslog(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    structured = log_jobs.structure_logs_layout(spark, base).where("matched")
    syslog = log_jobs.syslog_table(spark, base)
    assert structured.count() > 0
    other = syslog.select("seq", syslog.program.alias("p2"), syslog.message.alias("m2"),
                          syslog.logsource.alias("h2"))
    joined = structured.join(other, "seq")
    assert joined.count() == structured.count()
    assert joined.where("program != p2 OR message != m2 OR logsource != h2").count() == 0


def test_templates_cover_every_line(spark):
    # Made-up application lines.
    lines = [(i, f"user {i} logged in from 10.0.0.{i % 250}") for i in range(40)] + \
            [(100 + i, f"job {i} failed after {i * 3} retries") for i in range(10)] + [(999, "boot")]
    df = spark.createDataFrame([("app", i, t) for i, t in lines], "source string, seq bigint, line string")
    out = {r.template: r.lines for r in mine_templates(df).collect()}
    assert sum(out.values()) == len(lines)
    assert out["user <NUM> logged in from <IP>"] == 40
    assert out["job <NUM> failed after <NUM> retries"] == 10
    assert out["boot"] == 1


def test_templates_mask_each_line_once(spark):
    # Made-up lines; the masks are costly, so what follows them must not run them again.
    df = spark.createDataFrame([("app", i, f"user {i} is {'abcdefg'[i % 7]}x") for i in range(20)], "source string, seq bigint, line string")
    mined = mine_templates(df)
    assert [tuple(r) for r in mined.collect()] == [("app", "user <NUM> is <*>", 20, "user 0 is ax")]
    assert "regexp_replace" not in mined._jdf.queryExecution().optimizedPlan().toString()


def test_revenue_anomalies_match_pandas(spark):
    # Made-up daily revenue: a store with a steady Monday level and one outlier Monday.
    days = ["20240101", "20240108", "20240115", "20240122", "20240129", "20240102"]
    revenue = [100, 102, 98, 101, 500, 50]
    daily = spark.createDataFrame([("s1", d, Decimal(r)) for d, r in zip(days, revenue)],
                                  "store_id string, order_date string, revenue decimal(28,2)")
    got = {r.order_date for r in revenue_anomalies(daily).collect()}
    pdf = pd.DataFrame({"d": days, "r": revenue})
    pdf["wd"] = pd.to_datetime(pdf.d).dt.dayofweek
    flagged = set()
    for i, row in pdf.iterrows():
        others = pdf[(pdf.wd == row.wd) & (pdf.index != i)].r
        if len(others) >= 3 and others.std(ddof=0) > 0 and \
                abs(row.r - others.mean()) / others.std(ddof=0) >= 3:
            flagged.add(row.d)
    assert got == flagged == {"20240129"}


def test_typed_dates_in_layouts(spark):
    # Made-up access line.
    df = spark.createDataFrame([('192.0.2.8 - u8 [05/Jan/2024:12:00:01 +0000] "GET / HTTP/1.1" 200 5',)],
                               "line string")
    out = structure_logs(df, "line", r"\[%{HTTPDATE:when;timestamp;dd/MMM/yyyy:HH:mm:ss Z}\] "
                                     r"\"%{WORD:verb} %{NOTSPACE:path}")
    row = out.first()
    assert row.matched and row.verb == "GET" and row.path == "/"
    assert out.schema["when"].dataType.simpleString() == "timestamp"
    assert row.when is not None


def test_layout_of_one_field_may_capture_the_whole_line(spark):
    df = spark.createDataFrame([("same text",), ("",), (None,)], "line string")
    assert [(r.matched, r.x) for r in structure_logs(df, "line", "%{GREEDYDATA:x}").collect()] == [
        (True, "same text"), (True, None), (False, None)]     # an empty capture is null


def test_tokens_by_catalogue_name(spark):
    from ordermill.operators.tokens import extract_tokens
    logs = spark.createDataFrame([(1, "GET https://a.example/x?y=1 took 12.5")], "seq bigint, line string")
    assert [(r.pos, r.token) for r in extract_tokens(logs, ["URI"]).collect()] == [(5, "https://a.example/x?y=1")]


def test_partly_delivered_day_keeps_other_stores(spark):
    from ordermill.operators.anomalies import daily_store_revenue
    old = spark.createDataFrame([("a", 1, "20240101", 5), ("b", 1, "20240101", 7)], "store_id string, order_type int, order_date string, x int")
    old = old.selectExpr("store_id", "order_type", "order_date", "cast(x as decimal(28,2)) order_amount")
    fresh = old.where("store_id = 'a'").selectExpr("store_id", "order_type", "order_date", "cast(9 as decimal(28,2)) order_amount")
    assert {(r.store_id, int(r.revenue)) for r in daily_store_revenue(old, fresh).collect()} == {("a", 9), ("b", 7)}
