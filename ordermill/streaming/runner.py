"""Running streaming queries into tables whose content does not depend on how input was split.

Each micro-batch's output goes to its own ``batch_id=<n>`` folder, written with overwrite, so a
batch replayed after a failure replaces its own earlier attempt instead of adding rows twice.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


#: State partitions of a new stateful query on any machine, unless the session setting
#: ``spark.ordermill.statePartitions`` names another number.
STATE_PARTITIONS = 32


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_rocksdb(stream: DataFrame) -> DataFrame:
    """``stream``, whose stateful steps need the RocksDB state store, in a session that uses it."""
    if stream.sparkSession.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return stream


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions (default: ``STATE_PARTITIONS``).

    A stateful query keeps the number it started with, which is stored in its checkpoint, so choose
    it for the largest cluster the query will ever run on.  The session setting only matters while
    ``start()`` runs and is put back after.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.conf.get("spark.ordermill.statePartitions", str(STATE_PARTITIONS))))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def batch_writer(out_path: str):
    """A ``foreachBatch`` function writing each batch to ``out_path/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def start_to_batches(stream: DataFrame, out_path: str, checkpoint: str, output_mode: str = "update",
                     trigger: str | None = None, available_now: bool = False,
                     query_name: str | None = None,
                     partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` writing every emitted batch under ``out_path``.

    ``partitions`` is the number of state partitions (default: ``STATE_PARTITIONS``).
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(out_path)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def read_batches(spark: SparkSession, out_path: str, schema: str | StructType) -> DataFrame:
    """All emitted rows, which have the columns of ``schema``, with their ``batch_id``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(out_path)


def last_per_key(emitted: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row per key (highest ``batch_id``): the result of an update-mode stream."""
    values = [c for c in emitted.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_last")
    return emitted.groupBy(*keys).agg(last).select(*keys, "_last.*")


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, failing loudly on error or, if one is set, timeout."""
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    if query.exception():
        raise query.exception()


def wait_until(condition, timeout_s: float, poll_s: float = 0.5) -> bool:
    """Poll ``condition()`` until it is true or ``timeout_s`` passes."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if condition():
            return True
        time.sleep(poll_s)
    return condition()


