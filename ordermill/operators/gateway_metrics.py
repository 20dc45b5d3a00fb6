"""Operational reports over structured gateway logs (one row per distinct message).

Input of every function here: the output of ``parse_gateway_logs`` restricted to matched lines
and deduplicated by message position (see :func:`matched_messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import utf8_text
from ordermill.operators.gateway_log import is_error, log_date
from ordermill.operators.totals import top_per_group

POSITION = ["topic", "partition", "offset"]


def matched_messages(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Matched lines, only ``columns`` (plus position), one copy per message position."""
    cols = list(dict.fromkeys(POSITION + columns))
    return parsed.where(F.col("matched")).select(*cols).dropDuplicates(POSITION)


def gateway_error_rate(msgs: DataFrame) -> DataFrame:
    """Per day, system and action: lines, requests, errors, error rate and mean latency."""
    out = msgs.groupBy(log_date().alias("log_date"), "sys_name", "action_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("flag") == 1, True)).alias("requests"),
        F.count(F.when(is_error(), True)).alias("errors"),
        F.avg("cost_time").alias("avg_cost_ms"))
    return out.select("log_date", "sys_name", "action_name", "lines", "requests", "errors",
                      (F.col("errors") / F.col("lines")).alias("error_rate"), "avg_cost_ms")


def gateway_latency_percentiles(msgs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of request latency per day and action."""
    req = msgs.where((F.col("flag") == 1) & F.col("cost_time").isNotNull())
    q = F.percentile_approx("cost_time", [0.5, 0.95, 0.99], accuracy)
    out = req.groupBy(log_date().alias("log_date"), "action_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("log_date", "action_name", "n",
                      *[F.get(F.col("_q"), i).cast("int").alias(n)
                        for i, n in enumerate(["p50", "p95", "p99"])])


def store_hourly_latency(msgs: DataFrame, sketch_size: int = 1000) -> DataFrame:
    """Median, 95th and 99th percentile of request latency per store and hour.

    ``msgs`` also has the message ``key``, which names the store.  Every task folds its requests into one
    sketch per store and hour, so a busy store ships no more rows than a quiet one.  Ranks are within
    one percent of the requests; up to ``sketch_size`` requests are exact.
    """
    at = F.col("create_time")
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.lit(0), F.lit(0))
    req = msgs.where((F.col("flag") == 1) & F.col("cost_time").isNotNull() & F.col("key").isNotNull())
    sketches = req.groupBy(utf8_text(F.col("key")).alias("store_id"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("cost_time").cast("bigint"), sketch_size).alias("sketch"))
    return sketches.select("store_id", "hour", "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name) for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))])


def gateway_distinct_clients_approx(msgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per day, with the exact number of matched lines."""
    client = F.when(F.length("client_ip") > 0, F.col("client_ip"))
    out = msgs.groupBy(log_date().alias("log_date")).agg(
        F.approx_count_distinct(client, rsd).cast("double").alias("approx_clients"),
        F.count(F.lit(1)).alias("exact_lines"))
    return out


def gateway_slow_requests(msgs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` slowest inbound requests per day (ties by partition, then offset)."""
    req = msgs.where((F.col("flag") == 1) & F.col("cost_time").isNotNull()) \
        .withColumn("log_date", log_date())
    top = top_per_group(req, ["log_date"], [F.col("cost_time").desc(), F.col("partition").asc(),
                                            F.col("offset").asc()], k)
    return top.select("log_date", "rank", "partition", "offset", "action_name", "cost_time", "log_id")


def error_name_counts(msgs: DataFrame) -> DataFrame:
    """Error lines per day, system and error name, with first and last occurrence."""
    errs = msgs.where(is_error())
    return errs.groupBy(log_date().alias("log_date"), "sys_name", "err_name").agg(
        F.count(F.lit(1)).alias("errors"), F.min("create_time").alias("first_at"),
        F.max("create_time").alias("last_at"))


def gateway_client_mix(msgs: DataFrame) -> DataFrame:
    """Inbound requests per day, client type and calling system, with distinct client addresses."""
    req = msgs.where(F.col("flag") == 1)
    client = F.when(F.length("client_ip") > 0, F.col("client_ip"))
    return req.groupBy(log_date().alias("log_date"), "client_type", "sys_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(client).alias("clients"))


def client_sessions(msgs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each client address: a request ``gap_seconds`` or more after the previous one
    starts a new session.

    Requests are first reduced to one row per client and slot of ``gap_seconds``.  Two requests in
    one slot are always less than the gap apart, so sessions stay exact, and a very busy client
    weighs no more than the slots it was active in.
    """
    req = msgs.where((F.col("flag") == 1) & (F.length("client_ip") > 0)
                     & F.col("create_time").isNotNull())
    slots = req.groupBy("client_ip", F.window("create_time", f"{gap_seconds} seconds").alias("slot")).agg(
        F.min("create_time").alias("first"), F.max("create_time").alias("last"),
        F.count(F.lit(1)).alias("n"), F.collect_set("action_name").alias("names"))
    by_time = Window.partitionBy("client_ip").orderBy("slot.start")
    silence = F.col("first") - F.lag("last").over(by_time)
    numbered = slots.withColumn("opens", F.coalesce(silence >= F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True)).cast("int")) \
        .withColumn("session", F.sum("opens").over(by_time))
    return numbered.groupBy("client_ip", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last_request"), F.sum("n").alias("requests"),
        F.size(F.array_distinct(F.flatten(F.collect_list("names")))).cast("bigint").alias("actions")).drop("session")
