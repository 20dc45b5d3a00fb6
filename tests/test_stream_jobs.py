"""Streaming jobs against batch computations of the same result, and rerun idempotence."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from ordermill.operators.server_logs import access_log_typed
from ordermill.plans import gateway_jobs, log_jobs, sink_jobs
from ordermill.plans.common import parsed_gateway_lines
from ordermill.sources.tables import read_table
from ordermill.streaming import jobs as stream_jobs


def test_minute_and_sliding_counts(spark, data_dir):
    base = f"{data_dir}/odd"
    lines = parsed_gateway_lines(spark, base).where("matched AND create_time IS NOT NULL")
    minute = lines.groupBy(F.window("create_time", "1 minute").alias("w"), "action_name").agg(
        F.count(F.lit(1)).alias("lines")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "action_name", "lines")
    assert rows_of(stream_jobs.action_minute_counts_stream(spark, base)) == rows_of(minute)
    sliding = lines.groupBy(F.window("create_time", "5 minutes", "1 minute").alias("w"), "action_name").agg(
        F.count(F.lit(1)).alias("lines")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action_name", "lines")
    assert rows_of(stream_jobs.action_sliding_counts_stream(spark, base)) == rows_of(sliding)


def test_store_hourly_and_access_status(spark, data_dir):
    base = f"{data_dir}/odd"
    events = read_table(spark, base, "order_events").where("store_id IS NOT NULL") \
        .dropDuplicates(["seq"])
    hourly = events.groupBy("store_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(28,2)").alias("amount")).select(
        "store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "events", "amount")
    assert rows_of(stream_jobs.store_hourly_orders_stream(spark, base)) == rows_of(hourly)
    typed = access_log_typed(read_table(spark, base, "server_logs"))
    status = typed.groupBy("host", "response").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    assert rows_of(stream_jobs.access_status_stream(spark, base)) == rows_of(status)


def test_reject_counts_dedup_and_raw_landing(spark, data_dir):
    base = f"{data_dir}/odd"
    batch = {r.outcome: r.messages for r in gateway_jobs.reject_reason_counts(spark, base).collect()}
    live = {r.outcome: r.messages for r in stream_jobs.reject_reason_stream(spark, base).collect()}
    assert live == batch
    events = read_table(spark, base, "order_events")
    deduped = stream_jobs.order_events_stream_dedup(spark, base)
    assert deduped.count() == events.select("seq").distinct().count() == \
        deduped.select("seq").distinct().count()
    landed = stream_jobs.raw_log_landing(spark, base)
    records = read_table(spark, base, "gateway_records")
    assert landed.count() == records.select("topic", "partition", "offset").distinct().count()


def test_landing_rerun_adds_nothing(spark, data_dir):
    base = f"{data_dir}/odd"
    out, quarantine = tempfile.mkdtemp() + "/landed", tempfile.mkdtemp() + "/q"
    first = rows_of(sink_jobs.order_events_landing(spark, base, out, quarantine))
    again = rows_of(sink_jobs.order_events_landing(spark, base, out, quarantine))
    assert first == again
    assert len(first) == len({(r[5], r[6]) for r in first})          # one row per (partition, seq)
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == gateway_jobs.order_rejects(spark, base).count()


def test_log_reports_count_every_record_of_the_odd_rows(spark, data_dir):
    base = f"{data_dir}/odd"
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    typed = log_jobs.access_log_typed(spark, base)
    assert total(log_jobs.access_status_by_hour(spark, base), "requests") == typed.where("ts IS NOT NULL").count() > 0
    assert total(log_jobs.access_bytes_per_client(spark, base), "requests") == typed.count()
    assert total(log_jobs.access_error_paths(spark, base), "requests") == \
        typed.where("response BETWEEN 500 AND 599 AND request IS NOT NULL").count() > 0
    assert total(log_jobs.syslog_program_counts(spark, base), "messages") == log_jobs.syslog_table(spark, base).count() > 0
    words = log_jobs.log_tokens(spark, base).where("kind = 'level'")
    assert total(log_jobs.log_level_counts(spark, base), "occurrences") == words.count() > 0


def test_late_drop_with_generous_limit_keeps_everything(spark, data_dir):
    base = f"{data_dir}/odd"
    lines = parsed_gateway_lines(spark, base).where("matched AND create_time IS NOT NULL")
    exact = lines.withColumn("t", F.col("create_time").cast("timestamp")).groupBy(
        F.window("t", "5 minutes").alias("w"), "action_name").agg(
        F.count(F.lit(1)).alias("lines")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "action_name", "lines")
    got = stream_jobs.late_event_drop_stream(spark, base, lateness="100000 days")
    assert rows_of(got) == rows_of(exact)


def test_late_drop_never_overcounts(spark, data_dir):
    base = f"{data_dir}/odd"
    tight = {(r.window_start, r.action_name): r.lines
             for r in stream_jobs.late_event_drop_stream(spark, base, lateness="0 seconds").collect()}
    loose = {(r.window_start, r.action_name): r.lines
             for r in stream_jobs.late_event_drop_stream(spark, base).collect()}
    assert all(n <= loose.get(k, 0) for k, n in tight.items())
    assert sum(tight.values()) <= sum(loose.values())


def test_late_line_is_dropped_after_its_window_closed(spark):
    import os
    from datetime import datetime

    from ordermill.sources.tables import GATEWAY_RECORDS

    def line(ts):
        # Made-up gateway line.
        return (f"[{ts}] [INFO] [c] [m] [t] [hello] [0] [1] [1] [10.0.0.1] [192.0.2.1] [5] [false] "
                f"[] [id] [gw] [shop.store.query] [api] []").encode()

    folder = tempfile.mkdtemp(prefix="late-")
    # Spark filters late lines with the watermark of the batch before, so the late line comes in
    # the third batch, after the watermark (12:21) has been in force for a whole batch.
    batches = [["2024-01-05 12:30:00.000", "2024-01-05 12:31:00.000"],
               ["2024-01-05 12:32:00.000"],
               ["2024-01-05 12:00:00.000", "2024-01-05 12:33:00.000"]]
    for i, times in enumerate(batches):
        rows = [(None, line(t), "gateway-log", 0, i * 10 + j, datetime(2024, 1, 5, 4), 0)
                for j, t in enumerate(times)]
        staging = tempfile.mkdtemp(prefix="stage-")
        spark.createDataFrame(rows, GATEWAY_RECORDS).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
        os.rename(os.path.join(staging, part), os.path.join(folder, f"gateway_records-{i}.parquet"))
    got = {r.window_start: r.lines for r in stream_jobs.late_event_drop_stream(
        spark, folder, lateness="10 minutes", max_files_per_trigger=1).collect()}
    assert got == {datetime(2024, 1, 5, 12, 30): 4}
