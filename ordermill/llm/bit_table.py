"""Broadcast bit tables: a compact "may be in the set" for a set of hashes that Spark holds as a table."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 32_768                       # of Spark's bitmap functions: 4 KB a row


def bit_table(hashes: DataFrame, index_bits: int) -> Broadcast:
    """Broadcast bit table of a column of hashes: bit ``hash mod index_bits`` is set for each."""
    slot = F.col(hashes.columns[0]).bitwiseAND(F.lit(index_bits - 1))
    segments = (hashes.select(F.shiftright(slot, 15).alias("segment"), slot.bitwiseAND(F.lit(SEGMENT_BITS - 1)).alias("bit"))
                .repartition("segment").groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bits")))
    table = np.zeros(index_bits // 8, dtype=np.uint8)
    for segment, bits in segments.toLocalIterator():
        table[segment * SEGMENT_BITS // 8:][:SEGMENT_BITS // 8] = np.frombuffer(bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table)


def entered(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be in the table's set; false answers are certain."""
    slot = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
