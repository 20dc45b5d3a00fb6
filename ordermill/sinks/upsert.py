"""Keyed upsert of daily totals into a Parquet table partitioned by ``order_date``, or into MySQL.

A merge touches only the partitions (days) present in the new rows: those partitions are read,
merged with the new rows by key, and written back with dynamic partition overwrite; other days are
never read or rewritten.  New values replace old ones (they are totals, not increments), so
applying the same rows twice leaves the table unchanged, which makes a replayed micro-batch
harmless.  ``updated_at`` changes only for rows whose values changed or that were inserted.

A merge that breaks off loses no row: see :mod:`ordermill.sinks.journal`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sinks.journal import exists, finish_replacing, read_days, replace_days
from ordermill.sources.tables import STORE_DAY_TOTALS

KEYS = ["store_id", "order_type", "order_date"]
VALUES = ["order_count", "order_amount"]
COLUMNS = [f.name for f in STORE_DAY_TOTALS.fields]


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals table at ``path`` in its declared column order."""
    return read_days(spark, path, STORE_DAY_TOTALS, "order_date")


def create_totals_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` (the result-table columns) as a new totals table partitioned by day."""
    (rows.select(*COLUMNS).hint("rebalance", "order_date").write.mode("errorifexists")
     .partitionBy("order_date").parquet(path))


def merge_totals(updates: DataFrame, path: str) -> None:
    """Merge ``updates`` (keys, ``order_count``, ``order_amount``) into the table at ``path``.

    Existing keys take the new values, new keys are inserted, other rows keep theirs, nothing is
    deleted.  ``updates`` must hold at most one row per key.
    """
    spark = updates.sparkSession
    now = F.current_timestamp()
    new = updates.select(*KEYS, F.col("order_count").cast("bigint").alias("_count"),
                         F.col("order_amount").cast("decimal(28,2)").alias("_amount"))
    if not exists(spark, path):
        create_totals_table(new.select(*KEYS, F.col("_count").alias("order_count"),
                                       F.col("_amount").alias("order_amount"),
                                       now.alias("updated_at")), path)
        return
    finish_replacing(spark, path, STORE_DAY_TOTALS, "order_date")
    # The distinct days of the new rows (a few values per batch) become a literal filter, so only
    # those partitions of the table are listed and read, however large the table grows.
    days = [r[0] for r in new.select("order_date").distinct().collect()]
    day = F.col("order_date")
    keep = day.isin([d for d in days if d is not None])
    if None in days:
        keep = keep | day.isNull()
    old = read_totals(spark, path).where(keep)
    joined = old.join(new, KEYS, "full_outer")
    changed = (F.col("order_count").isNull() | (F.col("order_count") != F.col("_count"))
               | (F.col("order_amount") != F.col("_amount")))
    merged = joined.select(
        *KEYS,
        F.coalesce("_count", "order_count").alias("order_count"),
        F.coalesce("_amount", "order_amount").alias("order_amount"),
        F.when(F.col("_count").isNotNull() & changed, now)
        .otherwise(F.col("updated_at")).alias("updated_at"))
    replace_days(merged, path, STORE_DAY_TOTALS, "order_date")


def mysql_upsert(table: str, staging: str) -> str:
    """SQL that moves all rows of ``staging`` into ``table``, replacing the values of known keys."""
    def q(name: str) -> str:
        return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))

    columns = KEYS + VALUES
    return (f"INSERT INTO {q(table)} ({', '.join(map(q, columns + ['updated_at']))}) "
            f"SELECT {', '.join('s.' + q(c) for c in columns)}, CURRENT_TIMESTAMP FROM {q(staging)} s "
            f"ON DUPLICATE KEY UPDATE {', '.join(f'{q(v)} = s.{q(v)}' for v in VALUES)}, "
            f"{q('updated_at')} = CURRENT_TIMESTAMP")


def merge_totals_jdbc(updates: DataFrame, url: str, table: str, properties: dict) -> None:
    """Merge ``updates`` into the MySQL table ``table`` (or ``schema.table``).

    Rows go in one batched write to ``<table>_staging``, then a single statement applies them;
    values replace old ones, so a replay is harmless.  The target needs a unique key on (store_id,
    order_type, order_date), none of them null.
    """
    staging = f"{table}_staging"
    updates.select(*KEYS, *VALUES).write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = updates.sparkSession._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().executeUpdate(mysql_upsert(table, staging))
    finally:
        conn.close()
