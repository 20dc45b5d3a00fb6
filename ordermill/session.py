"""Session set-up and working folders.

Jobs that cut lineage or write intermediate tables put them under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS, S3, ...).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on.  ``allowDuplicateKeys`` makes the JSON parser accept
# objects that repeat a key (valid JSON; the last value wins) instead of rejecting the whole body.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ordermill", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables (also set as the context's
    checkpoint folder, which ``DataFrame.checkpoint`` uses).

    That is ``spark.checkpoint.dir`` or the context's checkpoint folder.  Where neither is set, a
    folder beside the session's warehouse is used, which every executor can reach as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate-{uuid.uuid4().hex[:12]}"
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return re.sub("^file:/(?!/)", "file:///", root.rstrip("/"))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root, for one run of one job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
