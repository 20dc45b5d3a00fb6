"""Checks and clean-up at the level of message-topic records (before any log parsing)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import utf8_text

POSITION = ["topic", "partition", "offset"]


def dedup_redeliveries(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are equal, so any copy will do.

    Positions are uniformly spread, so the shuffle has no hot key; project the needed columns first
    so only they are shuffled.
    """
    return records.dropDuplicates(POSITION)


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, message and distinct-offset counts, redeliveries, time range."""
    out = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.count_distinct("offset").alias("distinct_offsets"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return out.select("topic", "partition", "min_offset", "max_offset", "messages",
                      "distinct_offsets", (F.col("messages") - F.col("distinct_offsets"))
                      .alias("redelivered"), "first_ts", "last_ts")


def key_partition_consistency(records: DataFrame) -> DataFrame:
    """Per store key: messages, distinct partitions and offset range (more than one partition breaks
    per-partition ordering of that store's messages)."""
    keyed = dedup_redeliveries(records.where(F.col("key").isNotNull())
                               .select(*POSITION, "key"))
    return keyed.groupBy(utf8_text(F.col("key")).alias("store_key")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").alias("partitions"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))


def hot_store_keys(records: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Keys whose share of all distinct messages (null keys in the total) is at least ``min_share``.

    Messages are counted per key once (the null key is a group too); the total is a scalar
    subquery over those counts, so both read the same aggregate.
    """
    distinct = dedup_redeliveries(records.select(*POSITION, "key"))
    per_key = distinct.groupBy(utf8_text(F.col("key")).alias("store_key")).agg(
        F.count(F.lit(1)).alias("messages"))
    total = per_key.select(F.sum("messages")).scalar()
    shared = per_key.where(F.col("store_key").isNotNull()).withColumn(
        "share", F.col("messages").cast("double") / total)
    return shared.where(F.col("share") >= F.lit(min_share))


# Check SQL (DuckDB) over a view named ``gateway_records``.
PARTITION_OFFSETS_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS redelivered,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM gateway_records GROUP BY topic, partition
"""

KEY_PARTITION_CONSISTENCY_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", key FROM gateway_records
           WHERE key IS NOT NULL)
SELECT decode(key) AS store_key, count(*) AS messages, count(DISTINCT partition) AS partitions,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM d GROUP BY decode(key)
"""

HOT_STORE_KEYS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", key FROM gateway_records),
total AS (SELECT count(*) AS n FROM d)
SELECT decode(key) AS store_key, count(*) AS messages, count(*) / any_value(total.n) AS share
FROM d, total WHERE key IS NOT NULL
GROUP BY decode(key) HAVING count(*) / any_value(total.n) >= 0.05
"""
