"""Replacing whole days of a Parquet table so that a run may break off at any point.

The new days are first written whole to a journal inside the table's folder and only then over the
old ones.  If a run breaks off in between, readers take those days from the journal, and the next
write finishes the job, so every day is always either the old or the new one.  A table has one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.session import remove_dir

JOURNAL = "_merges"                           # Spark skips folders with a leading underscore


def _folder(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    folder, fs = _folder(spark, path)
    return fs.exists(folder)


def _mark(spark: SparkSession, path: str) -> None:
    folder, fs = _folder(spark, path)
    fs.create(folder).close()


def _unfinished(spark: SparkSession, path: str) -> str | None:
    """The journal entry that is written whole but not yet applied to the table, if any."""
    if not exists(spark, f"{path}/{JOURNAL}"):
        return None
    folder, fs = _folder(spark, f"{path}/{JOURNAL}")
    entries = [f"{path}/{JOURNAL}/{status.getPath().getName()}" for status in fs.listStatus(folder)]
    return next((e for e in entries if exists(spark, f"{e}/written") and not exists(spark, f"{e}/applied")), None)


def _apply(spark: SparkSession, entry: str, path: str, schema: StructType, day: str,
           lay_out: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the table's days by those of a journal entry; doing so twice changes nothing."""
    rows = spark.read.schema(schema).parquet(f"{entry}/rows")
    (lay_out(rows) if lay_out else rows.hint("rebalance", day)).select(schema.names).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
    _mark(spark, f"{entry}/applied")


def finish_replacing(spark: SparkSession, path: str, schema: StructType, day: str) -> None:
    """Complete what an earlier run left half done, if anything."""
    entry = _unfinished(spark, path)
    if entry:
        _apply(spark, entry, path, schema, day)


def read_days(spark: SparkSession, path: str, schema: StructType, day: str) -> DataFrame:
    """The table at ``path``, partitioned by ``day``, with every day complete."""
    table = spark.read.schema(schema).parquet(path).select(schema.names)
    entry = _unfinished(spark, path)
    if entry is None:
        return table
    new = spark.read.schema(schema).parquet(f"{entry}/rows").select(schema.names)
    days = new.select(F.col(day).alias("_day")).distinct()
    return table.join(days, table[day].eqNullSafe(days["_day"]), "left_anti").unionByName(new)


def replace_days(rows: DataFrame, path: str, schema: StructType, day: str,
                 lay_out: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace each day in ``rows`` by its rows there, which may come from the table itself.

    ``lay_out`` distributes the rows over the tasks that write a file per day each."""
    spark = rows.sparkSession
    entry = f"{path}/{JOURNAL}/{uuid.uuid4().hex}"
    rows.select(schema.names).write.parquet(f"{entry}/rows")
    _mark(spark, f"{entry}/written")
    _apply(spark, entry, path, schema, day, lay_out)
    for made in (f"{entry}/rows", entry):     # the marks go last
        remove_dir(spark, made)
