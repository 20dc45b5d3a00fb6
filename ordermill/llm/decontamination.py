"""Benchmark decontamination by winnowing.

Every run of ``gram`` words is hashed, and of each ``window`` words' worth of hashes only the least
is kept as a fingerprint.  Two texts that share a whole window therefore share a fingerprint,
whatever surrounds it.  Training and benchmark fingerprints are joined, and each hit is extended to
the windows around it, which are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import broadcast_if_small, pin

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Between words: all of ASCII but digits and letters.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text, in the case they are written in; none for null."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), NO_WORD), "")


def _ascii_lower(text: Column) -> Column:
    """A-Z in lower case; ``lower`` does the same to a text that is all ASCII, much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _with_words(rows: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """``keep`` and ``words``; the generator keeps the optimizer from splitting the text once more
    for each use of the words."""
    return rows.select(*keep, F.explode(F.array(words_of(_ascii_lower(F.col(text_col).cast("string"))))).alias("words"))


def _bind(value: Column, make) -> Column:
    """``make(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), make), 1)


def _runs(values: Column, length: int, combine) -> Column:
    """Every run of ``length`` consecutive values combined into one, by doubling: runs of 2, 4, 8
    and so on, then two overlapping ones."""
    def pairs(values, apart):
        return _bind(values, lambda a: F.zip_with(F.slice(a, 1, F.greatest(F.size(a) - apart, F.lit(0))),
                                                  F.slice(a, apart + 1, F.size(a)), combine))
    reach = 1
    while reach * 2 <= length:
        values, reach = pairs(values, reach), reach * 2
    return pairs(values, length - reach) if length > reach else values


def _grams(size: int, gram: int) -> Column:
    """Hash of every run of ``gram`` words; ``size``, the window's length, keeps kinds apart."""
    return _runs(F.transform("words", lambda w: F.xxhash64(F.lit(size), w)), gram, lambda a, b: F.xxhash64(a, b))


def _texts(size: int) -> Column:
    """The text of every run of ``size`` words."""
    last = F.size("words") - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice("words", i, size), " ")))


def _fingerprints(rows: DataFrame, sizes: dict[int, int], *keep: str) -> DataFrame:
    """Distinct fingerprints per row; ``sizes`` maps a window's length to that of its hashed runs."""
    kept = [F.array_distinct(_runs(_grams(size, gram), size - gram + 1, lambda a, b: F.least(a, b)))
            for size, gram in sizes.items()]
    return rows.select(*keep, F.explode(F.concat(*kept)).alias("fingerprint"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13, gram: int = 6) -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (sorted text ids of the benchmark items whose windows occur).

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.  Null
    texts have no words, and items without words are never found.  Hits of an item without id count,
    but it isn't listed.  Document ids should be unique: rows that repeat one share their hits.
    Other columns are ignored; empty tables give no rows or no hits.
    """
    items = _with_words(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body")), "body", "item")
    size = F.least(F.size("words"), F.lit(window))
    sizes = {n: gram if n == window else n for (n,) in items.where("size(words) > 0").select(size).distinct().collect()}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    counted = rows.select("id", F.size(words_of(F.col("body"))).cast("bigint").alias("n_words"))
    if not sizes:
        return counted.select("id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.lit([]).cast("array<string>").alias("items"))

    windows = None
    for n in sizes:
        own = items.where(size == n).select("item", F.lit(n).alias("size"), F.explode(_texts(n)).alias("window"))
        windows = own if windows is None else windows.union(own)
    windows = pin(windows.distinct())
    known = None
    for n, g in sizes.items():
        own = _fingerprints(items.where(size == n), {n: g})
        known = own if known is None else known.union(own)
    known = broadcast_if_small(pin(known.distinct()))

    hits = _fingerprints(_with_words(rows, "body", "id"), sizes, "id").join(known, "fingerprint")
    suspects = broadcast_if_small(pin(hits.select("id").distinct()))
    near = _with_words(pin(rows.join(suspects, "id")), "body", "id")
    spans = None
    for n, g in sizes.items():                 # windows that hold a known run: up to n - g words before it
        runs = near.select("id", F.posexplode(_grams(n, g)).alias("at", "fingerprint")).join(known, "fingerprint")
        marks = runs.groupBy("id").agg(F.collect_set("at").alias("marks"))
        starts = F.array_distinct(F.flatten(F.transform(
            "marks", lambda i: F.sequence(F.greatest(i + 1 - (n - g), F.lit(1)), i + 1))))
        own = (near.join(marks, "id").select("id", "words", F.explode(F.array(starts)).alias("starts"))
               .select("id", F.lit(n).alias("size"), F.explode(F.transform("starts", lambda i: F.struct(
                   i.alias("start"), F.array_join(F.slice("words", i, n), " ").alias("window")))).alias("at"))
               .select("id", "size", "at.start", "at.window"))
        spans = own if spans is None else spans.union(own)
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "size")),
                                    lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    found = pin(spans.join(broadcast_if_small(windows), ["size", "window"]).groupBy("id").agg(
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")))
    return counted.join(found, "id", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.lit([]).cast("array<string>")).alias("items"))
