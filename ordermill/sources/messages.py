"""Message-topic sources: a live Kafka subscription or files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.tables import GATEWAY_RECORDS


def read_log_stream(spark: SparkSession, topic: str, bootstrap_servers: str,
                    starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                    **options: str) -> DataFrame:
    """Subscribe to one Kafka topic of gateway log lines.

    Returns the Kafka source columns (key, value, topic, partition, offset, timestamp,
    timestampType), the same columns as the ``gateway_records`` table, so every downstream operator
    works on both.  Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_record_files_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored message records (Parquet files with the Kafka columns) as a stream."""
    reader = spark.readStream.schema(GATEWAY_RECORDS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
