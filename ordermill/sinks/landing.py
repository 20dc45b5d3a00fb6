"""Partitioned table writes that can be rerun: a rerun replaces the partitions it produces."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``; rerunning replaces only those partitions.

    Rows are clustered by the partition column so that each task writes few folders; a rebalance,
    unlike a plain repartition, splits a large day over several tasks and files.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a whole table, replacing a previous run's output."""
    df.write.mode("overwrite").parquet(path)
