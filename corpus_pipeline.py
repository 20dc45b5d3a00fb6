"""Cleaning pipeline for a training corpus: each stage reads what the one before it wrote.

    run(spark, folder)    # applies STAGES to folder/documents.parquet

Every stage takes a table read from files and tells its rows apart by their place in them, so rows
with a null or repeated ``doc_id`` are judged one by one.  Of equal or near-equal documents the one
with the smallest ``doc_id`` stays (null counts as smallest).  Null texts count as empty, and an
empty table stays empty.  Further columns are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import decontamination, exact_dedup, language_id, simhash_dedup, source_mixing
from ordermill.llm.shared import broadcast_if_small, pin, table
from ordermill.session import fresh_dir, remove_dir


def _free_name(name: str, taken: list[str]) -> str:
    """``name``, prefixed until no column has it."""
    while name.lower() in {c.lower() for c in taken}:
        name = f"input_{name}"
    return name


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row that is the same whenever the table is read, and its name."""
    key, place = _free_name("row_key", docs.columns), docs.metadataColumn("_metadata")
    return docs.withColumn(key, F.struct("doc_id", F.xxhash64(place["file_path"]).alias("file"),
                                         place["row_index"].alias("row"))), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped (id)``; texts move only if many are."""
    dropped = broadcast_if_small(pin(dropped.select(F.col("id").alias(key))))
    return docs.join(dropped, key, "left_anti").drop(key)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages; all of them if none has a label."""
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs
    rows, key = _with_key(docs)
    found = language_id.identify(rows, profiles, key, F.col("text"), F.col("lang"), F.col("source"), F.lit(None))
    return _without(rows, key, found.where("not accepted"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows, key = _with_key(docs)
    return _without(rows, key, exact_dedup.exact_copies(rows, key).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows, key = _with_key(docs)
    found = simhash_dedup.near_duplicates(rows, key, shingle_words=4, max_bits=4)
    return _without(rows, key, found.where("id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark text makes up 5% of the words or more."""
    rows, key = _with_key(docs)
    found = decontamination.contamination(rows, table(spark, sf_dir, "benchmark"), key)
    return _without(rows, key, found.where("n_hit > 0 and 20 * n_hit >= n_words"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``weight`` of each document's source, how often (``uses``) and where in the run
    (``slots``) it is read.  A column that already has such a name is kept as ``input_<name>``."""
    added = ["weight", "uses", "slots"]
    rows, key = _with_key(docs)
    plan = source_mixing.mix_sources(rows, key).select(F.col("id").alias(key), *added)
    for name in [c for c in docs.columns if c.lower() in added]:
        rows = rows.withColumnRenamed(name, _free_name(name, rows.columns))
    return rows.join(plan, key).drop(key)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``.  Each stage's result is written to the
    shared checkpoint folder and removed once the next one stands."""
    docs, written = table(spark, sf_dir, "documents"), None
    folder = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            remove_dir(spark, written)
        written = path
    return docs
