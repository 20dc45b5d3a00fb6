"""The live order-totals job: gateway messages in, exact daily totals upserted into the result table.

Two streaming queries share the source:

* totals -- extraction chain -> accepted orders -> ledger of order versions ->
  each batch's updated groups merged into the totals table by key;
* quarantine -- every message that yields no accepted order, with its reason, appended to a
  Parquet table partitioned by the processing day.

Both checkpoint their offsets (and the ledgers), so a restart on the same checkpoints continues
without losing or double counting an order; a replayed batch re-merges the same totals, which
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.orders import DEFAULT_TZ, accepted_orders, classify_messages, local_day
from ordermill.session import fresh_dir, remove_dir
from ordermill.sources.messages import read_log_stream
from ordermill.sinks.upsert import merge_totals
from ordermill.streaming.ledger import DAY_MS, event_versions, gateway_versions, ledger_totals
from ordermill.streaming.runner import state_partitions


def _upserter(target: str | Callable[[DataFrame], None]):
    merge = target if callable(target) else lambda rows: merge_totals(rows, target)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The merge reads its input twice; storing the emitted rows (one per touched group) runs
        # the micro-batch, and its stateful ledger, exactly once.
        spark = batch.sparkSession
        folder = fresh_dir(spark, "live-totals")
        try:
            emitted = batch.select("store_id", "order_type", "order_date", "order_count", "order_amount")
            emitted.write.parquet(f"{folder}/rows")
            rows = spark.read.schema(emitted.schema).parquet(f"{folder}/rows")
            if not rows.isEmpty():
                merge(rows)
        finally:
            remove_dir(spark, folder)
    return upsert


def _writer(stream: DataFrame, checkpoint: str, name: str, trigger: str | None,
            available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or "5 seconds")


def start_order_totals(records: DataFrame, target: str | Callable[[DataFrame], None], checkpoint: str,
                       quarantine_path: str | None = None, trigger: str = "5 seconds",
                       idle_timeout_ms: int | None = DAY_MS, tz: str = DEFAULT_TZ,
                       clock_col: str | None = None, available_now: bool = False,
                       name: str = "order_totals", ledger: str = "days",
                       partitions: int | None = None, buckets: int = 64,
                       landed: DataFrame | None = None) -> list[StreamingQuery]:
    """Start the live totals job on a stream of message records (Kafka columns).

    ``target`` is the folder of a totals table, or a function that merges a batch's rows elsewhere,
    such as :func:`ordermill.sinks.upsert.merge_totals_jdbc` with its connection filled in.
    ``clock_col`` names the column used as processing clock by the same-day gate; by default each
    micro-batch's own time is used.  ``idle_timeout_ms`` expires groups without input for that long
    (their final totals are emitted once with ``expired = true``); pass None for bounded replays.
    ``ledger`` chooses the state layout (see :func:`ordermill.streaming.ledger.ledger_totals`) and
    ``partitions`` the number of state partitions (fixed at first start).  ``buckets`` is the number of
    state values a day's orders are dealt over; a timeout of less than a day needs ``buckets=1``.

    ``landed`` moves the job to a new checkpoint without replaying the topic: the order events landed so
    far (see :func:`ordermill.plans.sink_jobs.order_events_landing`) become its starting state, and
    ``records`` must go on where they end.  It only matters at the first start on a checkpoint.
    Returns the totals query and, when ``quarantine_path`` is given, the quarantine query.
    """
    if clock_col is None:
        records = records.withColumn("_clock", F.current_timestamp())
        clock_col = "_clock"
    classified = classify_messages(records, tz=tz, clock_col=clock_col)
    versions = gateway_versions(accepted_orders(classified))
    seed = None if landed is None else gateway_versions(
        landed.withColumnsRenamed({"event_time": "ts", "seq": "offset"}))
    totals = ledger_totals(versions, idle_timeout_ms, ledger, buckets, seed)
    with state_partitions(records.sparkSession, partitions):
        queries = [_writer(totals, f"{checkpoint}/totals", name, trigger, available_now)
                   .outputMode("append").foreachBatch(_upserter(target)).start()]
    if quarantine_path:
        rejects = classified.where(F.col("reject_reason").isNotNull()).select(
            "topic", "partition", "offset", "reject_reason", "line",
            local_day(F.col(clock_col), tz).alias("log_date"))
        queries.append(_writer(rejects, f"{checkpoint}/quarantine", f"{name}_quarantine", trigger,
                               available_now).outputMode("append").format("parquet")
                       .option("path", quarantine_path).partitionBy("log_date").start())
    return queries


def start_event_totals(events: DataFrame, target: str | Callable[[DataFrame], None], checkpoint: str,
                       trigger: str = "5 seconds", idle_timeout_ms: int | None = None,
                       available_now: bool = False, name: str = "event_totals",
                       ledger: str = "days", partitions: int | None = None, buckets: int = 64) -> StreamingQuery:
    """Live totals from the structured order-event channel, merged into the totals table.

    Events of this channel may revise an order days later.  A group that expired would then start
    again from that one order and replace its day's total, so groups are kept unless
    ``idle_timeout_ms`` is given.
    """
    totals = ledger_totals(event_versions(events), idle_timeout_ms, ledger, buckets)
    with state_partitions(events.sparkSession, partitions):
        return (_writer(totals, f"{checkpoint}/totals", name, trigger, available_now)
                .outputMode("append").foreachBatch(_upserter(target)).start())


def run_order_totals(spark: SparkSession, topic: str, bootstrap_servers: str, checkpoint: str,
                     target: str | Callable[[DataFrame], None],
                     quarantine_path: str | None = None, trigger: str = "5 seconds",
                     idle_timeout_ms: int | None = DAY_MS, tz: str = DEFAULT_TZ,
                     starting_offsets: str = "latest",
                     max_offsets_per_trigger: int = 1_000_000, buckets: int = 64) -> list[StreamingQuery]:
    """The live job from a Kafka topic: subscribe, extract, keep ledgers, upsert every trigger.

    ``max_offsets_per_trigger`` bounds a micro-batch, so a backlog after an outage is worked off in
    several.  The processing clock is each micro-batch's own time.  Returns the running queries (totals and,
    with ``quarantine_path``, quarantine); the caller waits on them.
    """
    records = read_log_stream(spark, topic, bootstrap_servers, starting_offsets,
                              max_offsets_per_trigger)
    return start_order_totals(records, target, checkpoint, quarantine_path, trigger,
                              idle_timeout_ms, tz, buckets=buckets)
