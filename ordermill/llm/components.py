"""Connected components of a large link table, without gathering links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import pin


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (``large``) or smaller neighbours on the least node it touches."""
    if large:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pin(near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
    joined = near.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return pin(moved.where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a bigint, b bigint)`` but the roots themselves;
    the root is the smallest node of the component.

    Alternates large-star and small-star steps until nothing moves, a number of rounds that grows
    with the logarithm of the component size.  Every step is a minimum per node (combined on the
    map side) and a join whose hot keys adaptive execution can split.
    """
    links = pin(links.where("a <> b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = _star(_star(links, large=True), large=False)
