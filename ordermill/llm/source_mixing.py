"""Temperature mixing: how often each document is read so that sources meet target weights.

A source with share p of all tokens gets a weight proportional to p ** exponent; 1 keeps the shares
as they are, 0 makes all sources equal.  The exponent is found by repeated section of [0, 1].  The
weights are then realised as passes over each source, every pass in a new random order; the last
one stops when the source's budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.shared import broadcast_if_small, pin

SECTIONS, ROUNDS = 16, 6                      # 16 ** -6: the exponent's precision


def _place(run: Column, seed: int) -> Column:
    """A row's random place in [0, 1) in pass ``run`` over its source."""
    return (F.shiftrightunsigned(F.xxhash64("id", run, F.lit(seed)), 11) / F.lit(float(1 << 53)))


def mixing_exponent(totals: DataFrame, target_entropy: float | None, max_repeats: float,
                    budget_tokens: int | None) -> float:
    """Largest exponent whose weights have at least ``target_entropy`` (a share of the highest
    possible one), raised as far as needed to read no source more than ``max_repeats`` times.

    totals: ``(source, tokens)``; every round is one aggregate over it, however many sources it has.
    """
    shares = totals.where("tokens > 0").select((F.col("tokens") / F.sum("tokens").over(Window.partitionBy())).alias("p"),
                                               F.sum("tokens").over(Window.partitionBy()).alias("all"))
    shares = pin(shares)

    def search(holds) -> float:
        """The end of [0, 1] next to the last exponent, counted upwards, for which ``holds``."""
        low, high = 0.0, 1.0
        for _ in range(ROUNDS):
            grid = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
            e, p = F.col("exponent"), F.col("p")
            rows = (shares.select("p", "all", F.explode(F.lit(grid)).alias("exponent")).groupBy("exponent").agg(
                F.sum(F.pow(p, e)).alias("s"), F.sum(F.pow(p, e) * F.ln(p)).alias("a"), F.count("*").alias("n"),
                F.max(F.pow(p, e - 1)).alias("most"), F.min(F.pow(p, e - 1)).alias("least"), F.max("all").alias("all"))
                .select("exponent", (F.ln("s") - e * F.col("a") / F.col("s")).alias("entropy"), F.ln("n").alias("highest"),
                        (F.col("most") / (F.col("least") if budget_tokens is None else F.col("s") * F.col("all") / budget_tokens)).alias("repeats"))
                .orderBy("exponent").collect())                                     # one row per section
            good = [i for i, r in enumerate(rows) if holds(r)]
            if not rows or len(good) == len(rows):
                return high
            at = good[-1] if good else 0
            low, high = grid[at], grid[min(at + 1, SECTIONS)]
        return low

    even = search(lambda r: r.entropy >= (target_entropy or 0) * r.highest - 1e-12)
    exceeded = search(lambda r: r.repeats > max_repeats * (1 + 1e-9))
    return max(even, exceeded)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                target_entropy: float | None = 0.95, max_repeats: float = 4.0, budget_tokens: int | None = None,
                block_docs: int = 2_000, seed: int = 0) -> DataFrame:
    """Per document: ``id``, ``source``, ``n_tokens`` (words), the source's ``weight``, ``uses`` (how
    often it is read) and ``slots``, its places in [0, 1] of the run; reading by slot mixes the
    sources by weight throughout.

    budget_tokens: length of the run; by default long enough to read every document at least once.
    A source gets its budget to within one document.  ``block_docs``: documents per block; running
    totals are taken over blocks, then inside the one block a task has at hand, so a source of any
    size is spread over many tasks.

    A null source counts as "".  Texts without words weigh nothing and are read in every whole pass.
    Rows that repeat an id are dealt alike.  Other columns are ignored; an empty table gives an
    empty result.
    """
    tokens = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"[\x09-\x0D\x20]+"), ""))
    sized = pin(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                            tokens.cast("bigint").alias("n_tokens")))
    totals = pin(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    if budget_tokens is not None and budget_tokens > max_repeats * everything:
        raise ValueError(f"{budget_tokens} tokens need more than {max_repeats} passes over {everything}")
    exponent = mixing_exponent(totals, target_entropy, max_repeats, budget_tokens)
    raw = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(max(everything, 1))), F.lit(exponent))).otherwise(0.0)
    scale = totals.select(raw.alias("raw"), "tokens").agg(
        F.sum("raw").alias("sum"), F.max(F.when(F.col("raw") > 0, F.col("tokens") / F.col("raw"))).alias("longest")).first()
    budget = float(budget_tokens) if budget_tokens is not None else (scale["longest"] or 0.0) * (scale["sum"] or 0.0)
    passes = F.when(F.col("tokens") > 0, F.lit(budget) * F.col("weight") / F.col("tokens")).otherwise(1.0)
    plan = pin(totals.withColumn("weight", raw / F.lit(scale["sum"] or 1.0)).withColumn("passes", F.round(passes, 9))
               .withColumn("whole", F.floor("passes").cast("int"))
               .select("source", "weight", "passes", "whole", ((F.col("passes") - F.col("whole")) * F.col("tokens")).alias("rest"),
                       F.ceil(F.col("docs") / block_docs).cast("int").alias("blocks")))

    last = sized.join(broadcast_if_small(plan), "source").withColumn("place", _place(F.col("whole"), seed))
    last = last.withColumn("block", F.floor(F.col("place") * F.col("blocks")).cast("int")).repartition("source", "block")
    blocks = last.groupBy("source", "block").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source", "block", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "block").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    read = F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    uses = F.col("whole") + F.when(read < F.col("rest"), 1).otherwise(0)
    dealt = last.join(pin(blocks), ["source", "block"]).withColumn("uses", uses)
    slots = F.when(F.col("uses") > 0, F.transform(F.sequence(F.lit(0), F.col("uses") - 1), lambda run: F.least(
        (run + _place(run, seed)) / F.greatest("passes", F.lit(1e-9)), F.lit(1.0)))).otherwise(F.lit([]).cast("array<double>"))
    return dealt.select("id", "source", "n_tokens", "weight", "uses", slots.alias("slots"))
