"""SimHash near-duplicates found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``max_bits`` bits have a common neighbour halfway between
them.  So every distinct fingerprint emits all its variants within half the radius, a shuffle
brings equal variants together, and colliding pairs are verified and counted once.  A whole 64-bit
ball of radius 2 has 2,081 variants; cutting the fingerprint into two halves first (one of them
holds at most half of the differing bits) needs 66 for the same pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import components
from ordermill.llm.shared import pin

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space, which is how ``bytes`` does both."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    set_bits = np.zeros(BITS, dtype=np.int64)
    bounds = list(zip(starts.tolist(), (last - 1).tolist()))
    for at in range(0, len(bounds), 100_000):          # a very long text needs no more memory
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in bounds[at:at + 100_000]], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(bounds)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint bigint)`` per row; the 64 bits are stored as a signed number."""
    def run(stream):
        for batch in stream:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _ball(nodes: DataFrame, width: int, radius: int) -> DataFrame:
    """``(key, fp)``: each block of ``width`` bits with up to ``radius`` of its bits turned over."""
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    signed = np.array(flips, dtype=np.uint64).view(np.int64).tolist()
    if width == BITS:
        return nodes.select("fp", F.explode(F.lit(signed)).alias("flip")).select(
            F.col("fp").bitwiseXOR(F.col("flip")).alias("key"), "fp")
    blocks = F.array(*[F.shiftrightunsigned("fp", width * b).bitwiseAND(F.lit((1 << width) - 1))
                       .bitwiseOR(F.lit(b << width)) for b in range(BITS // width)])
    return (nodes.select("fp", F.explode(blocks).alias("block"))
            .select("fp", "block", F.explode(F.lit(signed)).alias("flip"))
            .select(F.col("block").bitwiseXOR(F.col("flip")).alias("key"), "fp"))


def _joining(fps: np.ndarray, max_bits: int):
    """Links between unsigned fingerprints that make one group of all those within ``max_bits`` bits
    of each other, directly or by steps; fewer links than fingerprints, however many pairs are near."""
    left, reached = fps, []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = np.bitwise_count(left ^ at) <= max_bits
        yield np.full(near.sum(), at), left[near]
        reached.extend(left[near])
        left = left[~near]


def _colliding(max_bits: int, crowd: int):
    """Reads (key, fp) sorted by key; yields the links that join near fingerprints of a key, and
    (fp, null) for every member of a key that holds more than ``crowd`` fingerprints."""
    def links(keys, fps):
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])[:len(keys) + 1])
        size = np.diff(bounds)
        yield fps[np.repeat(size > crowd, size)], None
        bits = fps.view(np.uint64)                     # signed numbers would count the wrong bits
        two = bounds[:-1][size == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits]
        found = [(bits[two], bits[two + 1])]
        for at in np.flatnonzero((size > 2) & (size <= crowd)):
            found += _joining(bits[bounds[at]:bounds[at + 1]], max_bits)
        yield tuple(np.concatenate(side).view(np.int64) for side in zip(*found))

    def run(stream):
        keys, fps, spilling = np.empty(0, np.int64), np.empty(0, np.int64), None
        def out(found):
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)], ["a", "b"])
        for batch in stream:
            new_keys, new_fps = (batch.column(i).to_numpy() for i in (0, 1))
            if spilling is not None:                 # the rest of a key already known as crowded
                same = new_keys == spilling
                yield from out([(new_fps[same], None)])
                new_keys, new_fps = new_keys[~same], new_fps[~same]
            keys, fps = np.concatenate([keys, new_keys]), np.concatenate([fps, new_fps])
            if not len(keys):
                continue
            spilling = None if keys[-1] != spilling else spilling
            last = int(np.searchsorted(keys, keys[-1]))
            if len(keys) - last > crowd:
                spilling, last = keys[-1], len(keys)
            yield from out(links(keys[:last], fps[:last]))
            keys, fps = keys[last:], fps[last:]
        yield from out(links(keys, fps))

    return run


def similar_links(nodes: DataFrame, max_bits: int = 4, blocks: int = 2, crowd: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that connect every two of the distinct fingerprints ``nodes (fp)`` which
    differ in at most ``max_bits`` bits, directly or through others.

    blocks: parts the fingerprint is cut into before its balls are built; 1 builds the whole ball.
    crowd: a variant shared by more fingerprints than this isn't compared pair by pair.  Its members
    emit their whole balls instead; sharing a variant there proves the distance, so one link from
    each member to the least is enough and nothing is lost.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: whole balls of half the radius must not reach beyond it")
    within = max_bits // blocks
    keys = _ball(nodes, BITS // blocks, within - within // 2)
    found = pin(keys.repartition("key").sortWithinPartitions("key")
                .mapInArrow(_colliding(max_bits, crowd), "a bigint, b bigint").distinct())
    links = found.where("b is not null")
    crowded = found.where("b is null").select(F.col("a").alias("fp"))
    if crowded.isEmpty():
        return links
    ball = _ball(crowded, BITS, max_bits // 2)
    least = pin(ball.groupBy("key").agg(F.min("fp").alias("low"), F.count("*").alias("n")).where("n > 1"))
    return links.union(ball.join(least, "key").where("fp <> low").select("fp", "low").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, blocks: int = 2, crowd: int = 2000) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: documents whose fingerprints are linked by steps
    of at most ``max_bits`` bits share the smallest id among them as ``component_id``.

    Null and blank texts have fingerprint 0 and are linked like any other; rows with equal ids or
    texts are kept apart.  Other columns are ignored; an empty table gives an empty result.
    """
    prints = pin(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = pin(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first_id")))
    roots = components(similar_links(nodes.select("fp"), max_bits, blocks, crowd))
    grouped = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = pin(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")))   # stored, so that the join can split a hot group
    named = pin(grouped.join(least, "root").select(F.col("fp").alias("fingerprint"), "component_id"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")
