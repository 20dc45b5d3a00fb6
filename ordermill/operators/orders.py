"""From gateway messages to order events, with a reason for every message that yields none.

The chain is: decode -> 19-field layout -> request filters -> embedded JSON body -> one of two
order shapes -> same-day gate.  :func:`classify_messages` runs the whole chain in one pass and tags
each message with ``reject_reason`` (null for an accepted order), so accepted events and the
quarantine come from the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.payload import (accept_repeated_keys, body_text, is_number, is_object, member, money,
                                         parse_wrapped_json, repaired_body, single_value, string_member)
from ordermill.functions.text import has_content, materialize, utf8_text
from ordermill.operators.gateway_log import parse_gateway_logs

# The two order actions of the gateway: type 1 (dine-in style) and type 2.
POST_ORDER = "shop.order.postOrder"
PUSH_ORDER = "shop.order.pushOrder"
ORDER_ACTIONS = [POST_ORDER, PUSH_ORDER]

# Default zone of stores and of the processing clock.
DEFAULT_TZ = "+08:00"

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["blank", "no_match", "flag", "action", "bad_json", "no_data", "unknown_shape",
                  "bad_field", "wrong_day"]

ORDER_COLUMNS = ["store_id", "order_type", "order_date", "order_id", "amount"]


def local_time(ts: Column, tz: str) -> Column:
    """An instant as local wall-clock time (TIMESTAMP_NTZ) in zone ``tz``.

    Computed from the instant itself, so the session's zone and its daylight saving play no part.
    """
    seconds = (F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_day(ts: Column, tz: str) -> Column:
    """The ``yyyyMMdd`` calendar date of an instant in zone ``tz``."""
    return F.date_format(local_time(ts, tz), "yyyyMMdd")


def _normalized(payload: Column, body_action: Column, post_action: str, push_action: str):
    """Order columns for both shapes plus an ``ok`` flag, read from the body's ``data`` members.

    Members are addressed by absolute path so each lookup copies only that member.
    """
    store = string_member(payload, "$.data.extStoreId")
    is_post = body_action == F.lit(post_action)

    post_amount, post_amount_ok = money(payload, "$.data.merchantPrice")
    ext_id = string_member(payload, "$.data.extId")
    create_time = string_member(payload, "$.data.createTime")
    post_ok = post_amount_ok & ext_id.isNotNull() & (F.length(create_time) >= 8)

    push_amount, push_amount_ok = money(payload, "$.data.price")
    raw_id = member(payload, "$.data.orderId")
    push_id = F.when(is_number(raw_id), F.try_variant_get(raw_id, "$", "bigint"))
    order_date_text = string_member(payload, "$.data.orderDate")
    push_ok = push_amount_ok & push_id.isNotNull() & (F.length(order_date_text) >= 10)

    order_type = F.when(is_post, F.lit(1)).otherwise(F.lit(2))
    order_id = F.when(is_post, F.concat(F.lit("1"), ext_id)).otherwise(
        F.concat(F.lit("2"), push_id.cast("string")))
    order_date = F.when(is_post, F.substring(create_time, 1, 8)).otherwise(
        F.replace(F.substring(order_date_text, 1, 10), F.lit("-"), F.lit("")))
    amount = F.when(is_post, post_amount).otherwise(push_amount)
    ok = store.isNotNull() & F.when(is_post, post_ok).otherwise(push_ok)
    return store, order_type, order_date, order_id, amount, F.coalesce(ok, F.lit(False))


def classify_messages(records: DataFrame, tz: str = DEFAULT_TZ, actions: list[str] | None = None,
                      post_action: str = POST_ORDER, push_action: str = PUSH_ORDER,
                      clock_col: str = "timestamp", repair: bool = False) -> DataFrame:
    """Run the whole extraction chain on message records, one row out per row in.

    Input: the message-topic columns (``value``, ``topic``, ``partition``, ``offset``,
    ``timestamp``, ...).  Output adds ``line``, the 19 log fields, ``matched``, ``payload``
    (VARIANT), ``body_action``, the order columns and ``reject_reason``.  ``clock_col`` is the
    processing clock of the same-day gate: the message timestamp for backfills, or a column stamped
    with the micro-batch time for live runs.  ``repair`` also accepts bodies that stand alone or are
    percent-encoded.
    """
    actions = list(actions) if actions is not None else [post_action, push_action]
    lines = accept_repeated_keys(records).withColumn("line", utf8_text(F.col("value")))
    parsed = parse_gateway_logs(lines, "line")

    blank = (~has_content(F.col("line"))) | (F.col("matched") & (
        ~has_content(F.col("msg")) | ~has_content(F.col("action_name"))))
    request = (~blank) & F.col("matched") & F.coalesce(F.col("flag") == 1, F.lit(False)) \
        & F.col("action_name").isin(actions)
    wrapped = materialize(parsed, _wrapped=F.when(request, parse_wrapped_json(body_text(F.col("msg")))))
    staged = wrapped.withColumn("payload", single_value(F.col("_wrapped"))).drop("_wrapped")
    if repair:
        lost = request & F.col("payload").isNull()
        again = materialize(staged, _wrapped=F.when(lost, parse_wrapped_json(repaired_body(F.col("msg")))))
        staged = again.withColumn("payload", F.coalesce("payload", single_value(F.col("_wrapped")))).drop("_wrapped")

    payload = F.col("payload")
    body_action = string_member(payload, "$.actionName")
    has_data = is_object(member(payload, "$.data"))
    known_shape = body_action.isin(post_action, push_action)
    store, order_type, order_date, order_id, amount, ok = _normalized(
        payload, body_action, post_action, push_action)

    order_ok = F.coalesce(has_data & known_shape & ok, F.lit(False))
    # Computed once per row through a generator, so filters on the reason do not repeat the
    # JSON member lookups.
    with_orders = materialize(
        staged,
        body_action=body_action,
        _has_data=has_data,
        _known_shape=F.coalesce(known_shape, F.lit(False)),
        _order_ok=order_ok,
        store_id=F.when(order_ok, store),
        order_type=F.when(order_ok, order_type),
        order_date=F.when(order_ok, order_date),
        order_id=F.when(order_ok, order_id),
        amount=F.when(order_ok, amount),
    )
    flag_ok = F.coalesce(F.col("flag") == 1, F.lit(False))
    reason = (F.when(blank, "blank")
              .when(~F.col("matched"), "no_match")
              .when(~flag_ok, "flag")
              .when(~F.col("action_name").isin(actions), "action")
              .when(F.col("payload").isNull(), "bad_json")
              .when(~F.col("_has_data"), "no_data")
              .when(~F.col("_known_shape"), "unknown_shape")
              .when(~F.col("_order_ok"), "bad_field")
              .when(F.col("order_date") != local_day(F.col(clock_col), tz), "wrong_day"))
    return (with_orders.withColumn("reject_reason", reason)
            .drop("_has_data", "_known_shape", "_order_ok"))


def accepted_orders(classified: DataFrame) -> DataFrame:
    """Order events that passed every check (the same-day orders)."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), *ORDER_COLUMNS)


def normalized_orders(classified: DataFrame) -> DataFrame:
    """Order events of both shapes before the same-day gate."""
    return classified.where(F.col("order_id").isNotNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), *ORDER_COLUMNS)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Every message that yields no accepted order, with the first reason it fails."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "reject_reason", "line")


def order_payloads(classified: DataFrame, actions: list[str] | None = None) -> DataFrame:
    """Parsed request bodies of allowed order requests: ``valid`` and the body as JSON text."""
    actions = list(actions) if actions is not None else ORDER_ACTIONS
    requests = classified.where(
        F.col("matched") & F.col("flag").isNotNull() & has_content(F.col("msg"))
        & has_content(F.col("action_name")) & (F.col("flag") == 1)
        & F.col("action_name").isin(actions))
    return requests.select("topic", "partition", "offset",
                           F.col("payload").isNotNull().alias("valid"),
                           F.to_json(F.col("payload")).alias("payload"))


def payload_object_check(classified: DataFrame) -> DataFrame:
    """Valid order bodies whose ``data`` member is a JSON object, with both action names."""
    kept = classified.where(F.col("payload").isNotNull() & is_object(member(F.col("payload"), "$.data")))
    return kept.select("topic", "partition", "offset", "action_name", "body_action")


def with_ingest_time(df: DataFrame, clock: Column | None = None, out: str = "ingest_ts") -> DataFrame:
    """Stamp every row with the processing clock: the micro-batch time by default, or a given
    column for backfills and tests."""
    return df.withColumn(out, clock if clock is not None else F.current_timestamp())


def extract_payload(df: DataFrame, msg_col: str = "msg", out: str = "payload") -> DataFrame:
    """Parse the JSON body embedded in a request message into a VARIANT column (null if the body
    is not exactly one valid JSON value).  The parse runs once per row."""
    wrapped = materialize(accept_repeated_keys(df), _wrapped=parse_wrapped_json(body_text(F.col(msg_col))))
    return wrapped.withColumn(out, single_value(F.col("_wrapped"))).drop("_wrapped")


def keep_same_day(df: DataFrame, date_col: str = "order_date", clock_col: str = "ts",
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Keep rows whose ``yyyyMMdd`` date equals the calendar day of the clock in zone ``tz``.

    Late and early rows are dropped alike, with no grace at midnight; the comparison is on text.
    """
    return df.where(F.col(date_col) == local_day(F.col(clock_col), tz))
