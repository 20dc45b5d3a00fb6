"""Jobs that write tables: backfill with upsert, landings with quarantine, reconciliation."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.text import has_content
from ordermill.operators import records
from ordermill.operators.gateway_log import log_date
from ordermill.operators.masking import mask_gateway_log
from ordermill.operators.orders import DEFAULT_TZ, ORDER_COLUMNS, accepted_orders, classify_messages, local_day
from ordermill.operators.totals import AMOUNT_TYPE, gateway_order_totals, store_day_order_totals
from ordermill.plans.common import classified, gateway_records, parsed_gateway_lines
from ordermill.plans.gateway_jobs import GATEWAY_FIELDS
from ordermill.session import checkpoint_root, fresh_dir
from ordermill.sinks.landing import write_partitioned, write_table
from ordermill.sinks.journal import finish_replacing, read_days, replace_days
from ordermill.sinks.upsert import merge_totals, read_totals
from ordermill.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]
QUARANTINE = (T.StructType().add("topic", T.StringType()).add("partition", T.IntegerType()).add("offset", T.LongType())
              .add("reject_reason", T.StringType()).add("line", T.StringType()).add("log_date", T.StringType()))
RECOVERED = "recovered"                       # in place of a reason: the message was replayed with success


def write_quarantine(rejected: DataFrame, path: str, tz: str = DEFAULT_TZ) -> None:
    """Rejected messages with their reason, partitioned by the processing day of the message."""
    rows = rejected.withColumn("log_date", local_day(F.col("timestamp"), tz))
    write_partitioned(rows.select(*POSITION, "reject_reason", "line", "log_date"), path, "log_date")


def _classified_once(spark: SparkSession, base_dir: str, tz: str) -> DataFrame:
    """Every message classified and stored, so that several outputs read one parse; only rejected
    messages keep their text."""
    checkpoint_root(spark)
    return classified(spark, base_dir, tz).select(
        *POSITION, "timestamp", F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line"),
        "reject_reason", "store_id", "order_type", "order_date", "order_id", "amount").checkpoint()


def backfill_totals(spark: SparkSession, base_dir: str, target_path: str, quarantine_path: str,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Recompute daily totals from stored messages, quarantine rejects and upsert into the target.

    Returns the recomputed totals.
    """
    c = _classified_once(spark, base_dir, tz)
    write_quarantine(c.where(F.col("reject_reason").isNotNull()), quarantine_path, tz)
    totals = gateway_order_totals(accepted_orders(c)).checkpoint(eager=True)
    merge_totals(totals, target_path)
    return totals


def quarantine_rejects(spark: SparkSession, base_dir: str, quarantine_path: str | None = None,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Write every message that yields no accepted order to a quarantine table, with the first
    reason it fails, and return the table."""
    quarantine_path = quarantine_path or fresh_dir(spark, "order-quarantine")
    rejected = classified(spark, base_dir, tz).where(F.col("reject_reason").isNotNull())
    write_quarantine(rejected, quarantine_path, tz)
    return spark.read.parquet(quarantine_path).select(*POSITION, "reject_reason", "line")


def replay_quarantine(spark: SparkSession, base_dir: str, target_path: str, quarantine_path: str,
                      reasons: tuple[str, ...] = ("bad_json",), tz: str = DEFAULT_TZ) -> DataFrame:
    """Run quarantined messages of the given ``reasons`` through the chain that repairs request bodies, and
    merge the totals of every group that gains an order.  Returns the totals table.

    The totals count accepted and recovered orders together, so an older version that is recovered never
    replaces a newer one.  In the quarantine, recovered messages get the reason ``recovered`` and the others
    the one they fail for now; a second replay changes nothing.
    """
    checkpoint_root(spark)
    finish_replacing(spark, quarantine_path, QUARANTINE, "log_date")
    quarantine = read_days(spark, quarantine_path, QUARANTINE, "log_date")
    chosen = quarantine.where(F.col("reject_reason").isin(*reasons, RECOVERED)).select(*POSITION).distinct()
    again = classify_messages(gateway_records(spark, base_dir).join(chosen, POSITION, "left_semi"), tz=tz, repair=True).select(
        *POSITION, "timestamp", "reject_reason", *ORDER_COLUMNS).dropDuplicates(POSITION).checkpoint()
    recovered = accepted_orders(again)
    keys = ["store_id", "order_type", "order_date"]
    known = accepted_orders(classified(spark, base_dir, tz)).join(recovered.select(*keys).distinct(), keys, "left_semi")
    merge_totals(gateway_order_totals(known.select(recovered.columns).unionByName(recovered)).checkpoint(), target_path)

    now = again.select(*POSITION, F.coalesce("reject_reason", F.lit(RECOVERED)).alias("now"))
    marked = quarantine.join(now, POSITION, "left")
    changed = marked.where(F.col("now") != F.col("reject_reason")).select("log_date").distinct()
    if not changed.isEmpty():
        rows = marked.join(changed, "log_date", "left_semi").withColumn("reject_reason", F.coalesce("now", "reject_reason"))
        replace_days(rows, quarantine_path, QUARANTINE, "log_date")
    return read_totals(spark, target_path)


def sink_reconcile(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Result-table rows that disagree with a fresh recomputation from the gateway messages.

    Compared keys: those in the fresh totals, and table keys on a day the fresh totals cover.
    """
    keys = ["store_id", "order_type", "order_date"]
    checkpoint_root(spark)
    fresh = gateway_order_totals(accepted_orders(classified(spark, base_dir, tz))).select(
        *keys, F.col("order_count").alias("fresh_count"), F.col("order_amount").alias("fresh_amount")).checkpoint()
    days = fresh.select("order_date").distinct()
    sink = read_table(spark, base_dir, "store_day_totals").join(days, "order_date", "left_semi") \
        .select(*keys, F.col("order_count").alias("sink_count"),
                F.col("order_amount").cast(AMOUNT_TYPE).alias("sink_amount"))
    both = sink.join(fresh, keys, "full_outer")
    status = (F.when(F.col("sink_count").isNull(), "missing_in_sink")
              .when(F.col("fresh_count").isNull(), "missing_in_fresh")
              .when((F.col("sink_count") != F.col("fresh_count"))
                    | (F.col("sink_amount") != F.col("fresh_amount")), "differs"))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "status", "sink_count", "sink_amount", "fresh_count", "fresh_amount")


def order_events_landing(spark: SparkSession, base_dir: str, out_path: str | None = None,
                         quarantine_path: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Land accepted order events (one row per message position) partitioned by order day, and
    quarantine the rejected messages.  Rerunning replaces the partitions it wrote."""
    out_path = out_path or fresh_dir(spark, "order-events-landing")
    quarantine_path = quarantine_path or fresh_dir(spark, "order-events-quarantine")
    c = _classified_once(spark, base_dir, tz)
    accepted = accepted_orders(c).dropDuplicates(POSITION).select(
        "store_id", "order_type", "order_date", "order_id", "amount", "partition",
        F.col("offset").alias("seq"), F.col("ts").alias("event_time"))
    write_partitioned(accepted, out_path, "order_date")
    write_quarantine(c.where(F.col("reject_reason").isNotNull()).select(
        *POSITION, "timestamp", "reject_reason", "line"), quarantine_path, tz)
    # The schema names the partition column as text, so day folders are not read as numbers.
    return spark.read.schema(accepted.schema).parquet(out_path).select(
        "store_id", "order_type", "order_date", "order_id", "amount", "partition", "seq",
        "event_time")


def _structured(parsed: DataFrame) -> DataFrame:
    """Matching gateway lines, one per message position, with their log day."""
    return parsed.where("matched").select(
        *POSITION, F.col("ingest_ts").alias("ts"), log_date().alias("log_date"),
        *GATEWAY_FIELDS).dropDuplicates(POSITION)


def gateway_log_masked(spark: SparkSession, base_dir: str, secret: str | None = None,
                       names: list[str] | None = None) -> DataFrame:
    """The structured gateway log without credentials, personal data or client addresses.

    Clients get the same alias in every run with the same ``secret``; without one, a new secret is drawn.
    """
    return mask_gateway_log(_structured(parsed_gateway_lines(spark, base_dir)), secret or token_hex(32), names)


def gateway_log_landing(spark: SparkSession, base_dir: str, out_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Land the structured gateway log by log day (one row per position); non-blank lines that do
    not match the layout go to a quarantine table."""
    out_path = out_path or fresh_dir(spark, "gateway-log-landing")
    quarantine_path = quarantine_path or fresh_dir(spark, "gateway-log-quarantine")
    checkpoint_root(spark)
    parsed = parsed_gateway_lines(spark, base_dir).select(
        *POSITION, "ingest_ts", "matched", F.when(~F.col("matched"), F.col("line")).alias("line"), *GATEWAY_FIELDS).checkpoint()
    matched = _structured(parsed)
    write_partitioned(matched, out_path, "log_date")
    unmatched = parsed.where(~F.col("matched") & has_content(F.col("line"))).select(
        *POSITION, "line", F.col("ingest_ts").alias("ts"))
    write_table(unmatched, quarantine_path)
    return spark.read.schema(matched.schema).parquet(out_path).select(
        *POSITION, "ts", "log_date", *GATEWAY_FIELDS)


def kafka_redelivery_dedup(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one row per (topic, partition, offset) to a table and return it."""
    out_path = out_path or fresh_dir(spark, "records-dedup")
    write_table(records.dedup_redeliveries(gateway_records(spark, base_dir)), out_path)
    return spark.read.parquet(out_path)


def channel_reconcile(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily totals of the gateway channel against those of the structured order-event channel.

    Both channels carry the same orders; a key where they disagree points at lost, late or
    malformed messages in one of them.  One row per (store, type, day) present in either channel
    where they differ: ``status`` is ``only_gateway``, ``only_events`` or ``differs``.
    """
    keys = ["store_id", "order_type", "order_date"]
    gateway = gateway_order_totals(accepted_orders(classified(spark, base_dir, tz))).select(
        *keys, F.col("order_count").alias("gateway_count"),
        F.col("order_amount").alias("gateway_amount"))
    events = store_day_order_totals(read_table(spark, base_dir, "order_events")).select(
        *keys, F.col("order_count").alias("events_count"),
        F.col("order_amount").alias("events_amount"))
    both = gateway.join(events, keys, "full_outer")
    status = (F.when(F.col("events_count").isNull(), "only_gateway")
              .when(F.col("gateway_count").isNull(), "only_events")
              .when((F.col("gateway_count") != F.col("events_count"))
                    | (F.col("gateway_amount") != F.col("events_amount")), "differs"))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "status", "gateway_count", "gateway_amount", "events_count", "events_amount")
