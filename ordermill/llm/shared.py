"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import checkpoint_root


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    Lost executors then cost no recomputation, and a join on the result reads it straight from its
    shuffle, which lets adaptive execution split skewed keys.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 200_000, text_bytes: int = 64 << 20) -> DataFrame:
    """Broadcast a pinned table of at most ``rows`` rows and ``text_bytes`` written out; leave a larger one
    to a shuffled join."""
    written = F.octet_length(F.concat_ws(",", *[F.col(c).cast("string") for c in df.columns]))
    count, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(written), F.lit(0))).first()
    return F.broadcast(df) if count <= rows and size <= text_bytes else df


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder with one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
