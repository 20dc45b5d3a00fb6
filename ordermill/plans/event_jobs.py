"""Jobs over the structured order-event channel and the daily result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import keys, totals
from ordermill.operators.anomalies import daily_store_revenue, revenue_anomalies
from ordermill.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def latest_order_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: latest amount and seq, and the number of versions."""
    return totals.latest_order_versions(_events(spark, base_dir))


def store_day_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct order count and revenue per store and type."""
    return totals.store_day_order_totals(_events(spark, base_dir))


def order_revision_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's effect on the daily totals (count and amount deltas)."""
    return totals.order_revision_deltas(_events(spark, base_dir))


def order_revision_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and day: orders, resent orders, revised orders, absolute change."""
    return totals.order_revision_stats(_events(spark, base_dir))


def order_resend_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type and day: resent orders and first-to-last gaps in seconds."""
    return totals.order_resend_latency(_events(spark, base_dir))


def order_totals_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per (day, type, store), per (day, type), per day and overall."""
    return totals.order_totals_rollup(_events(spark, base_dir))


def top_stores_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest revenue per day."""
    return totals.top_stores_by_revenue(_events(spark, base_dir), k)


def order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of latest order amounts per type."""
    return totals.order_amount_quantiles(_events(spark, base_dir))


def store_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly count and revenue per store and type from the daily result table."""
    return totals.store_month_totals(read_table(spark, base_dir, "store_day_totals"))


def group_key_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result-table rows with store, type and day packed into one ``_``-joined key."""
    t = read_table(spark, base_dir, "store_day_totals").select(
        "store_id", "order_type", "order_date", "order_count", "order_amount")
    return keys.pack_group_key(t).select("group_key", "order_count", "order_amount")


def group_key_unpack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed keys split back into store, type and day pieces (shift kept as is)."""
    return keys.unpack_group_key(group_key_pack(spark, base_dir)).select(
        "group_key", "store_part", "type_part", "date_part", "order_count", "order_amount")


def store_revenue_anomalies(spark: SparkSession, base_dir: str, z: float = 3.0,
                            min_days: int = 3) -> DataFrame:
    """Store-days whose revenue departs from the store's usual level for that weekday.

    History comes from the result table; the days covered by the order events are recomputed.
    """
    fresh = totals.store_day_order_totals(_events(spark, base_dir))
    history = read_table(spark, base_dir, "store_day_totals")
    return revenue_anomalies(daily_store_revenue(history, fresh), z, min_days)
