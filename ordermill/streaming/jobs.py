"""Streaming jobs over a folder of tables, each run to completion on what is there.

Every job reads its table as a stream (new files are picked up as they arrive), keeps its state in
a checkpoint below the session's checkpoint folder, and returns the table its sink ended with.
``max_files_per_trigger`` bounds micro-batches; the result does not depend on the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import utf8_text
from ordermill.operators.gateway_log import decode_records, parse_gateway_logs
from ordermill.operators.orders import DEFAULT_TZ, classify_messages, local_day
from ordermill.operators.server_logs import access_log_typed
from ordermill.session import fresh_dir
from ordermill.sources.tables import read_table_stream
from ordermill.streaming.ledger import OUTPUT_SCHEMA, event_versions, ledger_totals
from ordermill.streaming.runner import (last_per_key, read_batches, run_available, start_to_batches,
                                        state_partitions, wait_until, with_rocksdb)
from ordermill.streaming.silence import DAY_KEYS, DAY_SCHEMA, finished_silences, store_silences

GROUP_KEYS = ["store_id", "order_type", "order_date"]


def _run(spark: SparkSession, stream: DataFrame, name: str, output_mode: str = "update") -> DataFrame:
    out, ckpt = fresh_dir(spark, f"{name}-out"), fresh_dir(spark, f"{name}-ckpt")
    run_available(start_to_batches(stream, out, ckpt, output_mode, available_now=True))
    return read_batches(spark, out, stream.schema)


def _gateway_lines(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    records = read_table_stream(spark, base_dir, "gateway_records", max_files)
    lines = decode_records(records).withColumnRenamed("seq", "offset")
    return parse_gateway_logs(lines, "line")


# --- order ledgers -----------------------------------------------------------------------------

def update_emissions_stream(spark: SparkSession, base_dir: str,
                            max_files_per_trigger: int | None = None,
                            ledger: str = "days") -> DataFrame:
    """Every update row the running totals emitted, with the micro-batch that emitted it."""
    events = read_table_stream(spark, base_dir, "order_events", max_files_per_trigger)
    return _run(spark, ledger_totals(event_versions(events), None, ledger), "update-emissions", "append")


def running_order_totals_stream(spark: SparkSession, base_dir: str,
                                max_files_per_trigger: int | None = None,
                                ledger: str = "days") -> DataFrame:
    """Exact running daily totals per store and type: the last row each group emitted."""
    emitted = update_emissions_stream(spark, base_dir, max_files_per_trigger, ledger)
    return last_per_key(emitted, GROUP_KEYS)


def idle_expiry_stream(spark: SparkSession, base_dir: str, timeout_ms: int = 3000,
                       trigger: str = "1 second", wait_s: float = 3600,
                       ledger: str = "days") -> DataFrame:
    """Run the running totals with an idle timeout until every group expired; return the expiry rows.

    Each group emits its final totals exactly once with ``expired = true`` and its state is
    removed.  The query runs on a processing-time trigger (timeouts need empty batches) and is
    stopped once every group has expired; a TimeoutError says if that takes over ``wait_s`` seconds.
    """
    events = read_table_stream(spark, base_dir, "order_events")
    out, ckpt = fresh_dir(spark, "idle-expiry-out"), fresh_dir(spark, "idle-expiry-ckpt")
    query = start_to_batches(ledger_totals(event_versions(events), timeout_ms, ledger, buckets=1), out, ckpt,
                             "append", trigger=trigger)
    try:
        def all_expired() -> bool:
            if query.exception():
                raise query.exception()
            progress = query.recentProgress
            if not progress or not any(p["numInputRows"] > 0 for p in progress):
                return False
            try:
                emitted = read_batches(spark, out, OUTPUT_SCHEMA)
            except Exception:
                return False
            groups = emitted.select(*GROUP_KEYS).distinct().count()
            expired = emitted.where("expired").count()
            return groups > 0 and expired >= groups
        if not wait_until(all_expired, wait_s, poll_s=1.0):
            raise TimeoutError(f"groups were still open after {wait_s} seconds")
    finally:
        query.stop()
    return read_batches(spark, out, OUTPUT_SCHEMA).where("expired").drop("batch_id")


def silent_stores_stream(spark: SparkSession, base_dir: str, shortest_s: int = 2 * 3600, tz: str = DEFAULT_TZ,
                         max_files_per_trigger: int | None = None, wait_s: float = 3600) -> DataFrame:
    """Silences of each store during the day: the time of its last call and when it came back.

    Run live, the query behind it reports a silence while it lasts; the table holds those that ended.
    """
    records = read_table_stream(spark, base_dir, "gateway_records", max_files_per_trigger)
    out, ckpt = fresh_dir(spark, "silent-stores-out"), fresh_dir(spark, "silent-stores-ckpt")
    query = start_to_batches(with_rocksdb(store_silences(records, shortest_s, tz)), out, ckpt, "append", trigger="0 seconds")
    try:                                # a query with timers goes on for ever, so it is stopped when its input ends
        if not wait_until(lambda: query.exception() or (query.lastProgress or {}).get("numInputRows") == 0, wait_s):
            raise TimeoutError(f"messages were still being read after {wait_s} seconds")
        if query.exception():
            raise query.exception()
    finally:
        query.stop()
    return finished_silences(last_per_key(read_batches(spark, out, DAY_SCHEMA), DAY_KEYS))


# --- windowed counts ---------------------------------------------------------------------------

def _window_counts(spark: SparkSession, base_dir: str, length: str, slide: str | None,
                   name: str, max_files: int | None) -> DataFrame:
    lines = _gateway_lines(spark, base_dir, max_files).where("matched")
    win = F.window("create_time", length, slide) if slide else F.window("create_time", length)
    counts = lines.groupBy(win.alias("w"), "action_name").agg(F.count(F.lit(1)).alias("lines"))
    shaped = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "action_name", "lines")
    last = last_per_key(_run(spark, shaped, name), ["window_start", "action_name"])
    return last.select("window_start", "window_end", "action_name", "lines")


def action_minute_counts_stream(spark: SparkSession, base_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Live per-minute line counts per gateway action (local time, no lateness limit)."""
    return _window_counts(spark, base_dir, "1 minute", None, "action-minute", max_files_per_trigger)


def action_sliding_counts_stream(spark: SparkSession, base_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Live five-minute line counts per gateway action, sliding every minute."""
    return _window_counts(spark, base_dir, "5 minutes", "1 minute", "action-sliding",
                          max_files_per_trigger)


def late_event_drop_stream(spark: SparkSession, base_dir: str, lateness: str = "10 minutes",
                           length: str = "5 minutes",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Windowed line counts per action that close windows ``lateness`` after the newest log time.

    The watermark trails the newest ``create_time`` seen by ``lateness``; a line arriving for a
    window that already closed is dropped, and closed windows leave the state.  Spark filters late
    lines with the watermark reached one micro-batch earlier, so a line is dropped once its window
    closed before the previous batch.  Counts update as
    lines arrive (update mode); the result is the last count of every window.
    """
    lines = _gateway_lines(spark, base_dir, max_files_per_trigger).where(
        F.col("matched") & F.col("create_time").isNotNull())
    stamped = lines.withColumn("event_time", F.col("create_time").cast("timestamp"))
    counts = (stamped.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", length).alias("w"), "action_name")
              .agg(F.count(F.lit(1)).alias("lines")))
    shaped = counts.select(F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "action_name", "lines")
    last = last_per_key(_run(spark, shaped, "late-drop"), ["window_start", "action_name"])
    return last.select("window_start", "window_end", "action_name", "lines")


def store_hourly_orders_stream(spark: SparkSession, base_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Live hourly event counts and amounts per store (UTC hours, every version counted once)."""
    events = read_table_stream(spark, base_dir, "order_events", max_files_per_trigger)
    valid = (events.where(F.col("store_id").isNotNull()).dropDuplicates(["seq"])
             .withColumn("amount", F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))))
    counts = valid.groupBy("store_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    shaped = counts.select("store_id", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "events", "amount")
    return last_per_key(_run(spark, shaped, "store-hourly"), ["store_id", "window_start"])


def access_status_stream(spark: SparkSession, base_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Live request counts and bytes per host and HTTP status from shipped access logs."""
    logs = read_table_stream(spark, base_dir, "server_logs", max_files_per_trigger)
    typed = access_log_typed(logs.select("seq", "host", "line"))
    counts = typed.groupBy("host", "response").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    return last_per_key(_run(spark, counts, "access-status"), ["host", "response"])


def reject_reason_stream(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Live message counts per outcome (``accepted`` or reject reason); rejects are quarantined.

    The message timestamp is the clock.  A second query appends rejected messages with their
    reason to a quarantine table partitioned by processing day.
    """
    records = read_table_stream(spark, base_dir, "gateway_records", max_files_per_trigger)
    classified = classify_messages(records, tz=tz)
    counts = classified.groupBy(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("messages"))
    quarantine, qckpt = fresh_dir(spark, "reject-quarantine"), fresh_dir(spark, "reject-q-ckpt")
    rejects = classified.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "reject_reason", "line",
        local_day(F.col("timestamp"), tz).alias("log_date"))
    with state_partitions(spark, None):
        qquery = (rejects.writeStream.outputMode("append").format("parquet")
                  .option("path", quarantine).option("checkpointLocation", qckpt)
                  .partitionBy("log_date").trigger(availableNow=True).start())
    result = last_per_key(_run(spark, counts, "reject-counts"), ["outcome"])
    run_available(qquery)
    return result


# --- landings ----------------------------------------------------------------------------------

def order_events_stream_dedup(spark: SparkSession, base_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct event (by seq) once to a table; a restart adds no duplicate."""
    events = read_table_stream(spark, base_dir, "order_events", max_files_per_trigger)
    out, ckpt = fresh_dir(spark, "events-dedup"), fresh_dir(spark, "events-dedup-ckpt")
    with state_partitions(spark, None):
        query = (events.dropDuplicates(["seq"]).writeStream.format("parquet").outputMode("append")
                 .option("path", out).option("checkpointLocation", ckpt)
                 .trigger(availableNow=True).start())
    run_available(query)
    return spark.read.schema(events.schema).parquet(out)


def raw_log_landing(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy the message stream, one row per position, into Parquet files partitioned by local day.

    The file sink commits each batch exactly once with the checkpoint, so a restart neither loses
    nor repeats messages; redelivered copies are dropped by position.
    """
    records = read_table_stream(spark, base_dir, "gateway_records", max_files_per_trigger)
    rows = records.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", utf8_text(F.col("key")).alias("msg_key"),
        utf8_text(F.col("value")).alias("line"), F.col("timestamp").alias("ts"),
        local_day(F.col("timestamp"), tz).alias("log_date"))
    out, ckpt = fresh_dir(spark, "raw-landing"), fresh_dir(spark, "raw-landing-ckpt")
    with state_partitions(spark, None):
        query = (rows.writeStream.format("parquet").outputMode("append").partitionBy("log_date")
                 .option("path", out).option("checkpointLocation", ckpt)
                 .trigger(availableNow=True).start())
    run_available(query)
    return spark.read.schema(rows.schema).parquet(out).select(
        "topic", "partition", "offset", "msg_key", "line", "ts", "log_date")
