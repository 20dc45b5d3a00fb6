"""Shared inputs of the jobs: scans sized for the cluster and the classified gateway messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.gateway_log import decode_records, parse_gateway_logs
from ordermill.operators.orders import DEFAULT_TZ, classify_messages
from ordermill.sources.tables import read_table


SCAN_PARTITIONS = "spark.ordermill.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many partitions as the session setting ``spark.ordermill.scanPartitions``
    names, for tables known to sit in too few row groups; unset, the scan stays as it is."""
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def gateway_records(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    records = read_table(spark, base_dir, "gateway_records")
    if columns:
        records = records.select(*columns)
    return spread(records)


def classified(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every gateway message through the extraction chain, tagged with its reject reason."""
    return classify_messages(gateway_records(spark, base_dir), tz=tz)


def parsed_gateway_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded gateway lines with the 19 layout fields (one row per message, copies kept)."""
    records = gateway_records(spark, base_dir, "topic", "partition", "offset", "value", "timestamp")
    lines = decode_records(records).withColumnRenamed("seq", "offset")
    return parse_gateway_logs(lines, "line")
