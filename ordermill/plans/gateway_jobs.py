"""Jobs over the gateway message table: structuring, order extraction, totals and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import utf8_text
from ordermill.operators import gateway_log, gateway_metrics, order_reports, orders, records, totals
from ordermill.operators.orders import DEFAULT_TZ, ORDER_ACTIONS, ORDER_COLUMNS
from ordermill.operators.totals import gateway_order_totals
from ordermill.plans.common import classified, gateway_records, parsed_gateway_lines
from ordermill.session import checkpoint_root, fresh_dir
from ordermill.sinks.landing import write_partitioned

GATEWAY_FIELDS = [name for name, _ in gateway_log.LOG_FIELDS]


# --- records and lines -------------------------------------------------------------------------

def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message records as text lines with arrival order (offset) and ingest time."""
    return gateway_log.decode_records(gateway_records(spark, base_dir))


def drop_blank_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose text holds something other than ASCII white space."""
    lines = gateway_log.decode_records(gateway_records(spark, base_dir))
    kept = gateway_log.drop_blank_lines(lines)
    return kept.select("topic", "partition", F.col("seq").alias("offset"), "line")


def partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, message and distinct-offset counts, time range."""
    return records.partition_offsets(gateway_records(spark, base_dir, "topic", "partition",
                                                     "offset", "timestamp"))


def key_partition_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store key: messages, distinct partitions and offset range."""
    return records.key_partition_consistency(
        gateway_records(spark, base_dir, "key", "topic", "partition", "offset"))


def hot_store_keys(spark: SparkSession, base_dir: str, min_share: float = 0.05) -> DataFrame:
    """Store keys carrying at least ``min_share`` of all distinct messages."""
    return records.hot_store_keys(
        gateway_records(spark, base_dir, "key", "topic", "partition", "offset"), min_share)


# --- the 19-field layout -----------------------------------------------------------------------

def gateway_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with ``matched`` and the 19 typed fields (copies kept)."""
    return parsed_gateway_lines(spark, base_dir).select(
        "topic", "partition", "offset", "matched", *GATEWAY_FIELDS)


def gateway_log_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with its matched line rendered as one JSON object (null if unmatched)."""
    recs = gateway_records(spark, base_dir, "topic", "partition", "offset", "value", "timestamp")
    lines = gateway_log.decode_records(recs).withColumnRenamed("seq", "offset")
    return gateway_log.gateway_log_json(lines.drop("ingest_ts"), "line")


def require_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched lines with a flag and non-blank message and action name."""
    kept = gateway_log.require_log_fields(parsed_gateway_lines(spark, base_dir))
    return kept.select("topic", "partition", "offset", "flag", "action_name", "msg")


def request_flag_filter(spark: SparkSession, base_dir: str, flag: int = 1) -> DataFrame:
    """Inbound requests: lines of ``require_log_fields`` whose flag equals ``flag``."""
    kept = gateway_log.select_requests(
        gateway_log.require_log_fields(parsed_gateway_lines(spark, base_dir)), flag=flag)
    return kept.select("topic", "partition", "offset", "action_name", "msg")


def action_allow_list(spark: SparkSession, base_dir: str, flag: int = 1,
                      actions: list[str] | None = None) -> DataFrame:
    """Request lines whose logged action is one of ``actions`` (exact match)."""
    kept = gateway_log.select_requests(
        gateway_log.require_log_fields(parsed_gateway_lines(spark, base_dir)), flag=flag,
        actions=actions if actions is not None else ORDER_ACTIONS)
    return kept.select("topic", "partition", "offset", "action_name", "msg")


# --- order extraction --------------------------------------------------------------------------

def order_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order requests with their embedded JSON body (``valid`` and the body as JSON text)."""
    return orders.order_payloads(classified(spark, base_dir))


def payload_object_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid order bodies whose ``data`` is an object, with logged and body action."""
    return orders.payload_object_check(classified(spark, base_dir))


def normalized_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events of both request shapes: store, type, day, order id and amount."""
    return orders.normalized_orders(classified(spark, base_dir))


def postorder_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events of the first shape (body action postOrder), whatever the logged action."""
    return orders.normalized_orders(classified(spark, base_dir)).where(F.col("order_type") == 1)


def pushorder_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events of the second shape (body action pushOrder), whatever the logged action."""
    return orders.normalized_orders(classified(spark, base_dir)).where(F.col("order_type") == 2)


def same_day_orders(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Order events dated on the processing day of their message (zone ``tz``)."""
    return orders.accepted_orders(classified(spark, base_dir, tz))


def order_rejects(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every message that yields no accepted order, with the first reason it fails."""
    return orders.rejected_messages(classified(spark, base_dir, tz))


def reject_reason_counts(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Messages per outcome (``accepted`` or the reject reason), copies counted and not."""
    c = classified(spark, base_dir, tz)
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return c.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("topic", "partition", "offset").alias("distinct_messages"))


# --- totals and order reports ------------------------------------------------------------------

def order_totals_backfill(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily distinct order count and revenue per store and type from stored gateway messages."""
    return gateway_order_totals(orders.accepted_orders(classified(spark, base_dir, tz)))


def order_day_settlement(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Closing totals per store, type and day, late messages included, beside the live totals."""
    dated = classified(spark, base_dir, tz).where(F.col("order_id").isNotNull())
    return totals.order_day_settlement(dated.select(
        F.col("timestamp").alias("ts"), "partition", "offset", *ORDER_COLUMNS, F.col("reject_reason").isNull().alias("same_day")))


def order_totals_history(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """What the daily totals of each store and type were at any moment, as periods."""
    return totals.order_totals_history(orders.accepted_orders(classified(spark, base_dir, tz)))


def payment_discrepancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose recorded payments do not add up to the order amount."""
    return order_reports.payment_discrepancies(classified(spark, base_dir))


def distinct_orders_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct orders per store, type and day."""
    return order_reports.distinct_orders_approx(classified(spark, base_dir))


def order_hourly_counts(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted order messages, distinct orders and new orders per type and local hour."""
    return order_reports.order_hourly_counts(classified(spark, base_dir, tz), tz)


def late_order_report(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per store and processing day: order messages dropped as late or early."""
    return order_reports.late_order_report(classified(spark, base_dir, tz), tz)


def order_status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders and revenue by the order status of each order's latest version."""
    return order_reports.order_status_breakdown(classified(spark, base_dir))


def order_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily payments of type-1 orders by payment method name."""
    return order_reports.order_payment_mix(classified(spark, base_dir))


def product_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily quantity, value and distinct orders per product of type-1 orders."""
    return order_reports.product_daily_sales(classified(spark, base_dir))


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together in one order, with the lift over chance."""
    return order_reports.product_pairs(classified(spark, base_dir))


def order_status_transitions(spark: SparkSession, base_dir: str, sequences_path: str | None = None,
                             paid: int = 100, cancelled: int = -1) -> DataFrame:
    """Orders per day and type, and those paid and later cancelled; writes each order's sequence of
    statuses to a table."""
    checkpoint_root(spark)
    statuses = order_reports.order_statuses(classified(spark, base_dir)).checkpoint()
    write_partitioned(order_reports.status_sequences(statuses), sequences_path or fresh_dir(spark, "status-sequences"), "order_date")
    return order_reports.order_status_transitions(statuses, paid, cancelled)


# --- gateway operations reports ----------------------------------------------------------------

def _messages(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return gateway_metrics.matched_messages(parsed_gateway_lines(spark, base_dir), list(cols))


def store_hourly_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request latency percentiles per store and hour."""
    records = gateway_records(spark, base_dir, "key", "topic", "partition", "offset", "value")
    parsed = gateway_log.parse_gateway_logs(records.withColumn("line", utf8_text(F.col("value"))).drop("value"))
    return gateway_metrics.store_hourly_latency(gateway_metrics.matched_messages(parsed, ["key", "create_time", "flag", "cost_time"]))


def gateway_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, system and action: lines, requests, errors, error rate, mean latency."""
    return gateway_metrics.gateway_error_rate(_messages(
        spark, base_dir, "create_time", "sys_name", "action_name", "flag", "is_err", "cost_time"))


def gateway_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 request latency per day and action."""
    return gateway_metrics.gateway_latency_percentiles(_messages(
        spark, base_dir, "create_time", "action_name", "flag", "cost_time"))


def gateway_distinct_clients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct client addresses per day, with exact line counts."""
    return gateway_metrics.gateway_distinct_clients_approx(_messages(
        spark, base_dir, "create_time", "client_ip"))


def gateway_slow_requests(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` slowest inbound requests per day."""
    return gateway_metrics.gateway_slow_requests(_messages(
        spark, base_dir, "create_time", "flag", "cost_time", "action_name", "log_id"), k)


def error_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error lines per day, system and error name, with first and last occurrence."""
    return gateway_metrics.error_name_counts(_messages(
        spark, base_dir, "create_time", "sys_name", "err_name", "is_err"))


def gateway_client_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbound requests per day, client type and system, with distinct clients."""
    return gateway_metrics.gateway_client_mix(_messages(
        spark, base_dir, "create_time", "flag", "client_type", "sys_name", "client_ip"))


def client_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each client address, split by ``gap_seconds`` of silence."""
    return gateway_metrics.client_sessions(_messages(
        spark, base_dir, "create_time", "flag", "client_ip", "action_name"), gap_seconds)
