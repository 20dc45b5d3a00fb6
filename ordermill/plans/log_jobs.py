"""Jobs over shipped host logs: access logs, syslog and free-text tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ordermill.functions.text import utf8_text
from ordermill.operators import server_logs, tokens
from ordermill.operators.structure import structure_logs
from ordermill.operators.templates import mine_templates
from ordermill.plans.common import gateway_records, spread
from ordermill.sources.tables import read_table


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "server_logs").select("seq", "host", "line"))


def access_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common-format access log records, fields as written."""
    return server_logs.access_log_table(_logs(spark, base_dir))


def combined_access_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combined-format access log records (adds referrer and agent)."""
    return server_logs.combined_access_log_table(_logs(spark, base_dir))


def access_log_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access records with typed time, HTTP version, status and bytes."""
    return server_logs.access_log_typed(_logs(spark, base_dir))


def access_status_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and bytes per host, UTC hour and status class."""
    return server_logs.access_status_by_hour(access_log_typed(spark, base_dir))


def access_top_paths(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths per local day."""
    return server_logs.access_top_paths(access_log_typed(spark, base_dir), k)


def access_bytes_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client address: requests, bytes, distinct paths, first and last seen."""
    return server_logs.access_bytes_per_client(access_log_typed(spark, base_dir))


def access_error_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths answered with 5xx: requests, distinct clients, first and last seen."""
    return server_logs.access_error_paths(access_log_typed(spark, base_dir))


def syslog_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """BSD syslog records: time text, facility, priority, host, program, pid, message."""
    return server_logs.syslog_table(_logs(spark, base_dir))


def server_log_timeline(spark: SparkSession, base_dir: str, tz: str = "+08:00") -> DataFrame:
    """All shipped lines on one timeline of true event times."""
    return server_logs.server_log_timeline(spread(read_table(spark, base_dir, "server_logs")), tz)


def syslog_program_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Syslog messages per host and program, with pid counts."""
    return server_logs.syslog_program_counts(syslog_table(spark, base_dir))


def log_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every IPv4 address, UUID, MAC address and log-level word, with its position."""
    return tokens.extract_tokens(_logs(spark, base_dir))


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-level words per host: occurrences and distinct lines."""
    return tokens.log_level_counts(_logs(spark, base_dir))


SYSLOG_LAYOUT = "%{MESSAGESLOG}"


def structure_logs_layout(spark: SparkSession, base_dir: str, layout: str = SYSLOG_LAYOUT,
                          patterns: dict[str, str] | None = None) -> DataFrame:
    """Shipped lines (one per seq) structured by a user layout; ``matched`` plus typed fields.

    The raw line stays in its table, where ``seq`` finds it, so only fields are shuffled.
    """
    lines = _logs(spark, base_dir).where(F.col("line").isNotNull())
    return server_logs.one_per_line(structure_logs(lines, "line", layout, patterns).drop("line"))


def log_value_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which URLs, paths, timestamps and numbers log lines mention, how often, on how many hosts and when."""
    return tokens.log_value_index(spread(read_table(spark, base_dir, "server_logs").select("seq", "host", "line", "ingest_ts")))


def log_template_mining(spark: SparkSession, base_dir: str, min_distinct: int = 5) -> DataFrame:
    """Templates of shipped host lines and gateway lines, with line counts and an example."""
    hosts = server_logs.distinct_lines(_logs(spark, base_dir)).select(
        F.lit("server_logs").alias("source"), "seq", "line")
    gateway = (gateway_records(spark, base_dir, "topic", "partition", "offset", "value")
               .dropDuplicates(["topic", "partition", "offset"])
               .select(F.lit("gateway_records").alias("source"),
                       (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset"))
                       .alias("seq"), utf8_text(F.col("value")).alias("line")))
    return mine_templates(hosts.unionByName(gateway), min_distinct=min_distinct)
