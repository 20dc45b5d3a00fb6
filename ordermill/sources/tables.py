"""Declared schemas of the input tables and batch/stream readers for them.

Tables are read with their declared schema (no inference), so a scan reads only the columns a job
uses and a streaming query sees the same columns as a batch one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GATEWAY_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("order_type", T.IntegerType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
])

SERVER_LOGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

STORE_DAY_TOTALS = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("order_type", T.IntegerType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("order_amount", T.DecimalType(28, 2)),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "gateway_records": GATEWAY_RECORDS,
    "order_events": ORDER_EVENTS,
    "server_logs": SERVER_LOGS,
    "store_day_totals": STORE_DAY_TOTALS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables (one ``<name>.parquet`` each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the files of one table, with its declared schema.

    New files named ``<name>.parquet`` or ``<name>*.parquet`` in ``base_dir``, and files in folders of
    such names, are picked up as they arrive.  ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
