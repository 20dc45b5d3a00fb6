"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Counts are quantised on a log scale: a count of level q enters the filter as the q pairs
(n-gram, 1) .. (n-gram, q).  A reader probes levels upwards until one is missing, so a rare n-gram,
which most are, costs one entry.  The filter is cut into segments by n-gram hash; each is built by
the task that counted its n-grams, and only finished bits travel to the workers.

Tokens are words with A-Z as a-z; other letters keep their case.  The score interpolates bigrams
with smoothed single tokens:
P(w | v) = weight * c(v w) / c(v) + (1 - weight) * (c(w) + 0.1) / (N + 0.1 (V + 1)).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import pin
from ordermill.llm.word_arrays import batches, hash_words, mix, split_words

CHUNK_BYTES = 4_000_000
SEGMENTS = 1024
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)      # tokens no word hashes to by design
SMOOTHING = 0.1
LEVEL_BASE = 1.5                                                # counts 1, 2, 3 have levels of their own
HASHES = 7                                                      # bits set per entry
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)      # A-Z never occur inside a UTF-8 character


@dataclass
class Model:
    """What every worker gets: filter bits and segment sizes, the mean count of each level per
    n-gram length, exact totals, and the exact counts of single tokens (sorted by hash)."""

    bits: np.ndarray
    offsets: np.ndarray
    level_means: np.ndarray
    tokens: int
    types: int
    hashes: np.ndarray
    counts: np.ndarray


def _ngrams(texts: pa.Array):
    """Per batch: tokens (each text's words, then one end), the bigram that ends at each token, and
    the number of tokens per text."""
    words = split_words(texts)
    words.data = _LOWER[words.data]
    sizes = words.counts() + 1
    tokens = np.full(int(sizes.sum()), END, dtype=np.uint64)
    tokens[np.arange(len(words.starts)) + words.text_of_word()] = hash_words(words)
    before = np.concatenate([[START], tokens[:-1]])
    before[np.cumsum(sizes)[:-1]] = START
    return tokens, before, mix(before * np.uint64(3) + tokens), sizes


def _tally(hashes, counts=None):
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
    return hashes[new], np.add.reduceat(np.ones(len(order), np.int64) if counts is None else counts[order], new) if len(new) else new


def _count_batches(stream):
    """Counts of one batch, packed into one row per segment: hashes sort and travel as plain bytes."""
    for batch in batches(stream, CHUNK_BYTES, "text"):
        tokens, _, pairs, _ = _ngrams(batch.column("text"))
        rows = {"segment": [], "hashes": [], "counts": [], "size": []}
        for size, grams in ((1, tokens), (2, pairs)):
            hashes, counts = _tally(grams)
            cuts = np.searchsorted(hashes >> np.uint64(54), np.arange(SEGMENTS + 1, dtype=np.uint64))
            for s in np.flatnonzero(np.diff(cuts)):
                rows["segment"].append(int(s))
                rows["size"].append(size)
                rows["hashes"].append(hashes[cuts[s]:cuts[s + 1]].tobytes())
                rows["counts"].append(counts[cuts[s]:cuts[s + 1]].astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_pydict(
            {"segment": pa.array(rows["segment"], pa.int32()), "size": pa.array(rows["size"], pa.int32()),
             "hashes": pa.array(rows["hashes"], pa.binary()), "counts": pa.array(rows["counts"], pa.binary())})


def _positions(hashes, level, segment_bits):
    """The bits of (n-gram, level) in a segment of ``segment_bits`` bits, one row per hash function."""
    a = mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    b = mix(a) | np.uint64(1)
    for i in range(HASHES):
        yield (a + np.uint64(i) * b) % segment_bits


def _level(counts):
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _build_segments(bits_per_entry: float):
    def segment(number, parts):
        entries, merged = 0, {}
        for size, found in parts.items():
            hashes, counts = _tally(np.concatenate([h for h, _ in found]), np.concatenate([c for _, c in found]))
            merged[size] = hashes, counts, _level(counts)
            entries += int(merged[size][2].sum())
        width = max(64, -(-int(entries * bits_per_entry) // 64) * 64)
        flags = np.zeros(width, dtype=bool)
        sums = np.zeros((2, 2, 128))
        for size, (hashes, counts, levels) in merged.items():
            np.add.at(sums[size - 1, 0], levels, counts)
            np.add.at(sums[size - 1, 1], levels, 1)
            for level in range(1, int(levels.max()) + 1):
                for at in _positions(hashes[levels >= level], level, np.uint64(width)):
                    flags[at] = True
        hashes, counts, _ = merged.get(1, (np.empty(0, np.uint64), np.empty(0, np.int64), None))
        return {"segment": number, "bits": np.packbits(flags, bitorder="little").tobytes(), "sums": sums.tobytes(),
                "hashes": hashes.tobytes(), "counts": counts.tobytes()}

    def run(stream):
        current, parts = None, {}
        kinds = pa.schema([("segment", pa.int32()), ("bits", pa.binary()), ("sums", pa.binary()),
                           ("hashes", pa.binary()), ("counts", pa.binary())])
        for batch in stream:
            for row in batch.to_pylist():
                if row["segment"] != current and parts:
                    yield pa.RecordBatch.from_pylist([segment(current, parts)], schema=kinds)
                    parts = {}
                current = row["segment"]
                parts.setdefault(row["size"], []).append(
                    (np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["counts"], np.uint32).astype(np.int64)))
        if parts:
            yield pa.RecordBatch.from_pylist([segment(current, parts)], schema=kinds)
    return run


def train(docs: DataFrame, text_col: str = "text", bits_per_entry: float = 10.0, max_model_mb: int = 2048) -> Model:
    """Count all tokens and bigrams of ``docs`` and build the filter.

    The model grows with the number of distinct n-grams, about ``bits_per_entry`` bits each and 16
    bytes per distinct token.  Its size is known before anything is sent: beyond ``max_model_mb``,
    what a worker may hold, a ValueError says how much it needs.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    packed = texts.mapInArrow(_count_batches, "segment int, size int, hashes binary, counts binary")
    segments = pin(packed.repartition("segment").sortWithinPartitions("segment").mapInArrow(
        _build_segments(bits_per_entry), "segment int, bits binary, sums binary, hashes binary, counts binary"))
    need = segments.select(F.sum(F.octet_length("bits") + F.octet_length("hashes") * 2)).first()[0] or 0
    if need > max_model_mb * 1e6:
        raise ValueError(f"the model needs {need / 1e6:.0f} MB on every worker; max_model_mb is {max_model_mb}")
    rows = {r["segment"]: r for r in segments.toLocalIterator()}
    parts = [rows.get(s) for s in range(SEGMENTS)]
    join = lambda name, kind: np.frombuffer(b"".join(bytes(r[name]) for r in parts if r), kind)
    widths = [len(r["bits"]) if r else 0 for r in parts]
    sums = join("sums", np.float64).reshape(-1, 2, 2, 128).sum(axis=0)
    counts = join("counts", np.int64)
    return Model(join("bits", np.uint8), np.concatenate([[0], np.cumsum(widths)]), sums[:, 0] / np.maximum(sums[:, 1], 1),
                 int(counts.sum()), len(counts), join("hashes", np.uint64), counts)


def filter_counts(model: Model, hashes: np.ndarray, size: int) -> np.ndarray:
    """Approximate counts of n-grams of ``size`` tokens: the mean count of the highest level found."""
    segment = (hashes >> np.uint64(54)).astype(np.int64)
    start, width = model.offsets[segment] * 8, (model.offsets[segment + 1] - model.offsets[segment]) * 8
    level = np.zeros(len(hashes), dtype=np.int64)
    todo = np.flatnonzero(width)
    while len(todo):
        there = np.ones(len(todo), dtype=bool)
        for at in _positions(hashes[todo], int(level[todo[0]]) + 1, width[todo].astype(np.uint64)):
            at = at.astype(np.int64) + start[todo]
            there &= (model.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        todo = todo[there]
        level[todo] += 1
        todo = todo[level[todo] < 127]
    return np.where(level > 0, model.level_means[size - 1][level], 0.0)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                weight: float = 0.3) -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` per row: tokens including the end, those seen
    in training, and log10 probabilities of the text by single tokens (exact counts) and by the
    interpolated filter model.

    A null or blank text is one end token.  Rows with equal ids are scored one by one; other columns
    are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(stream):
        m = shared.value
        whole = m.tokens + SMOOTHING * (m.types + 1)
        for batch in batches(stream, CHUNK_BYTES, "text"):
            tokens, before, pairs, sizes = _ngrams(batch.column("text"))
            first = np.cumsum(sizes) - sizes
            kinds, back = np.unique(np.concatenate([tokens, before]), return_inverse=True)
            at = np.minimum(np.searchsorted(m.hashes, kinds), max(len(m.hashes) - 1, 0))
            exact = np.where(m.hashes[at] == kinds, m.counts[at], 0) if len(m.hashes) else np.zeros(len(kinds))
            rough = filter_counts(m, kinds, 1)
            rough[kinds == START] = rough[kinds == END].max(initial=0.0)   # texts start as often as they end
            here, there = back[:len(tokens)], back[len(tokens):]
            grams, pair = np.unique(pairs, return_inverse=True)
            both = np.minimum(filter_counts(m, grams, 2)[pair], np.minimum(rough[here], rough[there]))
            single = (rough[here] + SMOOTHING) / whole
            history = rough[there]
            mixed = np.where(history > 0, weight * both / np.maximum(history, 1) + (1 - weight) * single, single)
            add = lambda x: pa.array(np.add.reduceat(x, first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes.astype(np.int64)), add((exact[here] > 0).astype(np.int64)),
                 add(np.log10((exact[here] + SMOOTHING) / whole)), add(np.log10(mixed))],
                ["id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, "
                                "base_score double, score double")
