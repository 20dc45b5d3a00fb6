"""Order events landed by micro-batches, and merging the small files that this leaves.

The table is partitioned by ``order_date``.  Each row carries the micro-batch that landed it, so a
batch replayed after a failure adds only the rows it had not written, even when the others have been
moved to larger files since.  Landing and compaction share one writer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.orders import DEFAULT_TZ, accepted_orders, classify_messages
from ordermill.session import checkpoint_root
from ordermill.sinks.journal import exists, finish_replacing, read_days, replace_days
from ordermill.sources.tables import ORDER_EVENTS
from ordermill.streaming.runner import state_partitions

LANDED = T.StructType([*(f for f in ORDER_EVENTS.fields if f.name not in ("seq", "event_time")),
                       T.StructField("partition", T.IntegerType()), *ORDER_EVENTS.fields[-2:], T.StructField("batch", T.LongType())])
DAY = "order_date"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landed order events, one row per message position."""
    return read_days(spark, path, LANDED, DAY).drop("batch")


def land_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch; rows of it that are there already are left out."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    new = rows.withColumn("batch", F.lit(batch_id).cast("bigint")).select(LANDED.names).checkpoint()
    if exists(spark, path):
        finish_replacing(spark, path, LANDED, DAY)
        days = [r[0] for r in new.select(DAY).distinct().collect()]
        before = spark.read.schema(LANDED).parquet(path).where(F.col(DAY).isin(days) & (F.col("batch") == batch_id))
        new = new.join(before.select("partition", "seq"), ["partition", "seq"], "left_anti").select(LANDED.names)
    new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(path)


def start_order_landing(records: DataFrame, path: str, checkpoint: str, tz: str = DEFAULT_TZ, clock_col: str = "timestamp",
                        trigger: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Land accepted orders from a stream of message records, one row per message position."""
    accepted = accepted_orders(classify_messages(records, tz=tz, clock_col=clock_col)).dropDuplicates(["topic", "partition", "offset"])
    rows = accepted.withColumnsRenamed({"offset": "seq", "ts": "event_time"})
    writer = rows.writeStream.option("checkpointLocation", checkpoint).queryName("order_landing")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    with state_partitions(records.sparkSession, None):
        return writer.foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, path)).start()


def compact_landing(spark: SparkSession, path: str, file_bytes: int = 128 << 20) -> list[str]:
    """Rewrite days that hold at least twice as many files as files of ``file_bytes`` would be; returns them.

    Other days aren't touched, so a second run does nothing.  A run that breaks off leaves every day
    complete, and the next landing or compaction finishes it.
    """
    finish_replacing(spark, path, LANDED, DAY)
    table = spark.read.schema(LANDED).parquet(path)
    files = table.groupBy(DAY, "_metadata.file_path", "_metadata.file_size").count()
    days = files.groupBy(DAY).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")).orderBy(DAY).collect()
    wanted = {d[DAY]: math.ceil(d.bytes / file_bytes) for d in days if d.files >= 2 * math.ceil(d.bytes / file_bytes)}
    if not wanted:
        return []
    first, plan = 0, []
    for day, count in wanted.items():
        plan.append((day, first, count))
        first += count
    plan = F.broadcast(spark.createDataFrame(plan, f"{DAY} string, first int, files int"))           # a row per day

    def one_task_per_file(rows: DataFrame) -> DataFrame:
        task = F.col("first") + F.pmod(F.xxhash64("partition", "seq"), F.col("files")).cast("int")
        return rows.join(plan, DAY).repartitionById(first, task)
    replace_days(table.where(F.col(DAY).isin(list(wanted))), path, LANDED, DAY, one_task_per_file)
    return list(wanted)
