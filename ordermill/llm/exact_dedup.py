"""Exact de-duplication by 128-bit content hash.

Texts are grouped by their MD5 and, inside a hash, by their bytes, so two texts that merely share
a hash stay apart.  Both groupings combine on the map side: of a text repeated a billion times each
task ships one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import pin


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest", content_hash=F.md5) -> DataFrame:
    """One row per input row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    keep: which id of a group of equal texts stays, ``"smallest"`` or ``"largest"``.
    content_hash: column function from the text to its 128-bit hash.

    Null texts count as empty, and all empty texts are copies of each other.  A null id stays only
    if its whole group has no other.  Rows repeated with the kept id are all marked as kept.  Other
    columns are ignored; an empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text: Column = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"), content_hash(text).alias("hash"))
    texts = pin(rows.groupBy("hash", "body").agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
                .select("hash", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")))
    collided = pin(texts.groupBy("hash").count().where("count > 1").select("hash"))
    if collided.isEmpty():
        found = rows.drop("body").join(texts, "hash")
    else:                                # tell texts of one hash apart by a digest of their bytes
        found = (rows.withColumn("text_sha256", F.sha2("body", 256)).drop("body")
                 .join(texts, ["hash", "text_sha256"]))
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")
