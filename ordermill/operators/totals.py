"""Exact order totals: the latest version of each order, then counts and sums per group.

Both steps aggregate with partial (map-side) aggregation, so a hot store or day never lands in a
single task with all its raw rows: the order-level step shuffles on the order key (a handful of
versions per order), the group step shuffles one partial row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import checkpoint_root

GROUP_KEYS = ["store_id", "order_type", "order_date"]
ORDER_KEYS = GROUP_KEYS + ["order_id"]
AMOUNT_TYPE = "decimal(28,2)"


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key with ``values`` taken from the row with the greatest ``order_by``.

    With one value and one ordering column the aggregate keeps fixed-width buffers and runs as a
    hash aggregate; composite values or orderings go through structs (sort-based aggregate).
    """
    if len(values) == 1 and len(order_by) == 1:
        return df.groupBy(*keys).agg(F.max_by(values[0], order_by[0]).alias(values[0]))
    order = F.struct(*[F.col(c) for c in order_by])
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def order_totals(latest: DataFrame, keys: list[str] | None = None,
                 amount_col: str = "amount") -> DataFrame:
    """Distinct order count and revenue per group, from one row per order."""
    keys = keys or GROUP_KEYS
    return latest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col(amount_col)).cast(AMOUNT_TYPE).alias("order_amount"))


def gateway_order_totals(accepted: DataFrame) -> DataFrame:
    """Daily totals from accepted gateway orders; the latest version is by (ts, partition, offset).

    Redelivered copies of a message are equal, so they never change the latest version.
    """
    latest = latest_per_key(accepted, ORDER_KEYS, ["ts", "partition", "offset"], ["amount"])
    return order_totals(latest)


def order_day_settlement(dated: DataFrame) -> DataFrame:
    """Final totals of every group, late and early messages included, beside those of the same-day rule.

    ``dated`` holds orders of any day with ``same_day``, which tells whether the live totals count the
    message.  One pass finds both versions of each order.
    """
    version = F.struct("ts", "partition", "offset")
    orders = dated.groupBy(*ORDER_KEYS).agg(
        F.max_by("amount", version).alias("final"), F.max_by("amount", F.when(F.col("same_day"), version)).alias("live"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT_TYPE)
    return orders.groupBy(*GROUP_KEYS).agg(
        F.count("live").alias("live_count"), total("live").alias("live_amount"),
        F.count("final").alias("final_count"), total("final").alias("final_amount"))


def order_totals_history(accepted: DataFrame, slot_seconds: int = 600) -> DataFrame:
    """Every value the totals of a group have had, with the period in which it held.

    Messages of one instant take effect together.  Running totals are kept per slot of time first and then
    inside each slot, so a store with very many orders a day is spread over many tasks.
    """
    by_order = Window.partitionBy(*ORDER_KEYS).orderBy("ts")
    before = F.lag("amount").over(by_order)
    versions = accepted.repartition(*ORDER_KEYS).groupBy(*ORDER_KEYS, "ts").agg(
        F.max_by("amount", F.struct("partition", "offset")).alias("amount"))
    steps = versions.select(*GROUP_KEYS, "ts", before.isNull().cast("bigint").alias("orders"),
                            (F.col("amount") - F.coalesce(before, F.lit(0))).cast(AMOUNT_TYPE).alias("change"))
    checkpoint_root(accepted.sparkSession)
    changes = steps.groupBy(*GROUP_KEYS, "ts").agg(
        F.sum("orders").alias("orders"), F.sum("change").cast(AMOUNT_TYPE).alias("change")).where(
        "orders != 0 or change != 0").withColumn("slot", F.floor(F.unix_seconds("ts") / slot_seconds)).checkpoint()

    slots = Window.partitionBy(*GROUP_KEYS).orderBy("slot")
    earlier = slots.rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy(*GROUP_KEYS, "slot").agg(
        F.sum("orders").alias("orders"), F.sum("change").alias("change"), F.min("ts").alias("start")).select(
        *GROUP_KEYS, "slot", F.coalesce(F.sum("orders").over(earlier), F.lit(0)).alias("orders_before"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("amount_before"), F.lead("start").over(slots).alias("next_start"))
    inside = Window.partitionBy(*GROUP_KEYS, "slot").orderBy("ts")
    return changes.join(carried, [*GROUP_KEYS, "slot"]).select(
        *GROUP_KEYS, F.col("ts").alias("valid_from"), F.coalesce(F.lead("ts").over(inside), "next_start").alias("valid_to"),
        (F.col("orders_before") + F.sum("orders").over(inside)).alias("order_count"),
        (F.col("amount_before") + F.sum("change").over(inside)).cast(AMOUNT_TYPE).alias("order_amount"))


def valid_order_events(events: DataFrame) -> DataFrame:
    """Order events with a store; a missing amount counts as 0."""
    return (events.where(F.col("store_id").isNotNull())
            .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))))


def latest_order_versions(events: DataFrame) -> DataFrame:
    """One row per order: latest amount and seq, and the number of distinct versions."""
    valid = valid_order_events(events)
    return valid.groupBy(*ORDER_KEYS).agg(
        F.max_by("amount", "seq").alias("amount"),
        F.max("seq").alias("seq"),
        F.count_distinct("seq").alias("versions"))


def store_day_order_totals(events: DataFrame) -> DataFrame:
    """Daily distinct order count and revenue per store and type from order events."""
    latest = latest_per_key(valid_order_events(events), ORDER_KEYS, ["seq"], ["amount"])
    return order_totals(latest)


def distinct_versions(events: DataFrame) -> DataFrame:
    """Valid events, one copy per seq, clustered by order so that order windows need no shuffle."""
    valid = valid_order_events(events).repartition(*[F.col(c) for c in ORDER_KEYS])
    return valid.dropDuplicates(ORDER_KEYS + ["seq"])


def order_revision_deltas(events: DataFrame) -> DataFrame:
    """Each event's effect on the daily totals: first versions add 1 and their amount, later ones
    add 0 and the change from the previous version (versions ordered by seq)."""
    w = Window.partitionBy(*ORDER_KEYS).orderBy("seq")
    prev = F.lag("amount").over(w)
    return distinct_versions(events).select(
        *ORDER_KEYS, "seq",
        F.when(prev.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("count_delta"),
        F.when(prev.isNull(), F.col("amount")).otherwise(F.col("amount") - prev)
        .cast(AMOUNT_TYPE).alias("amount_delta"))


def order_revision_stats(events: DataFrame) -> DataFrame:
    """Per store and day: orders, resent orders, revised orders and total absolute change."""
    w = Window.partitionBy(*ORDER_KEYS).orderBy("seq")
    prev = F.lag("amount").over(w)
    versions = distinct_versions(events).select(
        *ORDER_KEYS, "seq", "amount",
        F.when(prev.isNotNull(), F.abs(F.col("amount") - prev)).alias("change"))
    per_order = versions.groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("amount", "seq").alias("first_amount"),
        F.max_by("amount", "seq").alias("last_amount"),
        F.coalesce(F.sum("change"), F.lit(0)).alias("abs_change"))
    return per_order.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("versions") >= 2, True)).alias("resent_orders"),
        F.count(F.when(F.col("first_amount") != F.col("last_amount"), True)).alias("revised_orders"),
        F.sum("abs_change").cast(AMOUNT_TYPE).alias("abs_change"))


def order_resend_latency(events: DataFrame) -> DataFrame:
    """Per order type and day: resent orders and the mean and largest first-to-last gap (seconds)."""
    per_order = valid_order_events(events).groupBy(*ORDER_KEYS).agg(
        F.count_distinct("seq").alias("versions"),
        ((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / 1e6)
        .alias("gap"))
    resent = per_order.where(F.col("versions") >= 2)
    return resent.groupBy("order_type", "order_date").agg(
        F.count(F.lit(1)).alias("resent_orders"),
        F.avg("gap").alias("avg_gap_seconds"),
        F.max("gap").cast("double").alias("max_gap_seconds"))


def order_totals_rollup(events: DataFrame) -> DataFrame:
    """Totals per (day, type, store), per (day, type), per day and overall, in one result."""
    latest = latest_per_key(valid_order_events(events), ORDER_KEYS, ["seq"], ["amount"])
    rolled = latest.rollup("order_date", "order_type", "store_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("order_amount"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("grouping_level"), "order_date", "order_type",
                         "store_id", "order_count", "order_amount")


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ties must be broken by ``order``).

    ``row_number() <= k`` lets Spark insert a partial per-partition limit before the shuffle, so
    each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def top_stores_by_revenue(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest revenue per day (ties by store id)."""
    latest = latest_per_key(valid_order_events(events), ORDER_KEYS, ["seq"], ["amount"])
    per_store = latest.groupBy("order_date", "store_id").agg(
        F.sum("amount").cast(AMOUNT_TYPE).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    top = top_per_group(per_store, ["order_date"],
                        [F.col("revenue").desc(), F.col("store_id").asc()], k)
    return top.select("order_date", "rank", "store_id", "revenue", "orders")


def order_amount_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of latest order amounts per order type."""
    latest = latest_per_key(valid_order_events(events), ORDER_KEYS, ["seq"], ["amount"])
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = latest.groupBy("order_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("order_type", "n", *[F.get(F.col("_q"), i).cast("decimal(18,2)").alias(name)
                                            for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def store_month_totals(totals: DataFrame) -> DataFrame:
    """Monthly count and revenue per store and type from the daily result table."""
    return (totals.withColumn("month", F.substring("order_date", 1, 6))
            .groupBy("store_id", "order_type", "month")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("order_count").cast("bigint").alias("order_count"),
                 F.sum("order_amount").cast("decimal(38,2)").alias("order_amount")))


# --- check SQL (DuckDB) for the order-event queries, over a view named ``order_events`` ------

_LATEST_SQL = """
  SELECT store_id, order_type, order_date, order_id,
         arg_max(coalesce(amount, 0), seq) AS amount
  FROM order_events WHERE store_id IS NOT NULL
  GROUP BY store_id, order_type, order_date, order_id"""

_VERSIONS_SQL = """
  SELECT DISTINCT store_id, order_type, order_date, order_id, seq, coalesce(amount, 0) AS amount
  FROM order_events WHERE store_id IS NOT NULL"""

_PREV_SQL = """
  SELECT *, lag(amount) OVER (PARTITION BY store_id, order_type, order_date, order_id
                              ORDER BY seq) AS prev
  FROM versions"""

LATEST_ORDER_VERSIONS_SQL = """
SELECT store_id, order_type, order_date, order_id,
       arg_max(coalesce(amount, 0), seq) AS amount, max(seq) AS seq,
       count(DISTINCT seq) AS versions
FROM order_events WHERE store_id IS NOT NULL
GROUP BY store_id, order_type, order_date, order_id
"""

STORE_DAY_ORDER_TOTALS_SQL = f"""
WITH latest AS ({_LATEST_SQL})
SELECT store_id, order_type, order_date, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS order_amount
FROM latest GROUP BY store_id, order_type, order_date
"""

ORDER_REVISION_DELTAS_SQL = f"""
WITH versions AS ({_VERSIONS_SQL}), d AS ({_PREV_SQL})
SELECT store_id, order_type, order_date, order_id, seq,
       CAST(CASE WHEN prev IS NULL THEN 1 ELSE 0 END AS BIGINT) AS count_delta,
       CAST(CASE WHEN prev IS NULL THEN amount ELSE amount - prev END AS DECIMAL(28, 2))
         AS amount_delta
FROM d
"""

ORDER_REVISION_STATS_SQL = f"""
WITH versions AS ({_VERSIONS_SQL}), d AS ({_PREV_SQL}),
o AS (
  SELECT store_id, order_type, order_date, order_id, count(*) AS versions,
         arg_min(amount, seq) AS first_amount, arg_max(amount, seq) AS last_amount,
         coalesce(sum(abs(amount - prev)), 0) AS abs_change
  FROM d GROUP BY store_id, order_type, order_date, order_id)
SELECT store_id, order_date, count(*) AS orders,
       count(*) FILTER (WHERE versions >= 2) AS resent_orders,
       count(*) FILTER (WHERE first_amount <> last_amount) AS revised_orders,
       CAST(sum(abs_change) AS DECIMAL(28, 2)) AS abs_change
FROM o GROUP BY store_id, order_date
"""

ORDER_RESEND_LATENCY_SQL = """
WITH o AS (
  SELECT order_type, order_date, count(DISTINCT seq) AS versions,
         epoch(max(event_time)) - epoch(min(event_time)) AS gap
  FROM order_events WHERE store_id IS NOT NULL
  GROUP BY store_id, order_type, order_date, order_id)
SELECT order_type, order_date, count(*) AS resent_orders, avg(gap) AS avg_gap_seconds,
       max(gap) AS max_gap_seconds
FROM o WHERE versions >= 2 GROUP BY order_type, order_date
"""

ORDER_TOTALS_ROLLUP_SQL = f"""
WITH latest AS ({_LATEST_SQL})
SELECT CAST(CASE grouping(order_date, order_type, store_id)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       order_date, order_type, store_id, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS order_amount
FROM latest GROUP BY ROLLUP (order_date, order_type, store_id)
"""

TOP_STORES_BY_REVENUE_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
per_store AS (
  SELECT order_date, store_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue, count(*) AS orders
  FROM latest GROUP BY order_date, store_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY revenue DESC, store_id) AS rnk
  FROM per_store)
SELECT order_date, CAST(rnk AS INTEGER) AS rank, store_id, revenue, orders
FROM ranked WHERE rnk <= 10
"""

STORE_MONTH_TOTALS_SQL = """
SELECT store_id, order_type, substr(order_date, 1, 6) AS month, count(*) AS days,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_amount
FROM store_day_totals GROUP BY store_id, order_type, substr(order_date, 1, 6)
"""
