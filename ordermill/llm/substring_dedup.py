"""Repeated passages found through phrases that several documents hold.

The corpus is too large for any one task, so it is indexed by phrases of half a passage's length,
picked by content: every passage contains a picked phrase, and equal passages contain the same one.

1. Index: each document's picked phrases; those that a second document holds as well are entered
   in a bit table of fixed size, which every task gets.
2. Select: passages whose picked phrase isn't in the table occur once and go no further.
3. Check: every other passage is looked up by its hash and the smallest document that holds it.

A false entry in the bit table only sends more positions to the exact check.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.bit_table import bit_table, entered
from ordermill.llm.shared import pin
from ordermill.llm.word_arrays import batches, hash_phrases, hash_words, split_words
from ordermill.session import fresh_dir

CHUNK_BYTES = 4_000_000


def _least(h: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` consecutive values, by doubling."""
    reach, low = 1, h
    while reach * 2 <= span:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    rest = span - reach
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def _passages(texts: pa.Array, passage_words: int):
    """For each position where a passage starts: its text's row, its word number there, the hash of
    its picked phrase and the positions' index into all words; and the words' hashes."""
    words = split_words(texts)
    hashes = hash_words(words)
    phrase = (passage_words + 1) // 2
    if len(hashes) < passage_words:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64), hashes)
    picked = _least(hash_phrases(hashes, phrase), passage_words - phrase + 1)
    row = words.text_of_word()[:len(picked)]
    at = np.flatnonzero(np.arange(len(picked)) + passage_words <= words.first[row + 1])
    return row[at], at - words.first[row[at]], picked[at], at, hashes


def _phrases(passage_words: int):
    def run(stream):
        for batch in batches(stream, CHUNK_BYTES, "text"):
            row, _, picked, _, _ = _passages(batch.column("text"), passage_words)
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (picked[1:] != picked[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[new])), pa.array(picked[new].view(np.int64))], ["id", "phrase"])
    return run


def _candidates(passage_words: int, index):
    def run(stream):
        bits = index.value
        for batch in batches(stream, CHUNK_BYTES, "text"):
            row, start, picked, at, hashes = _passages(batch.column("text"), passage_words)
            known = entered(bits, picked)
            passage = hash_phrases(hashes, passage_words)[at[known]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[known])), pa.array(start[known].astype(np.int32)),
                 pa.array(passage.view(np.int64))], ["id", "start", "passage"])
    return run


def _cut(passage_words: int):
    def run(stream):
        for batch in batches(stream, CHUNK_BYTES, "text"):
            total, removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    begin = np.unique(starts.values.to_numpy())
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + passage_words, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "text"])
    return run


def _touched(index, wanted: bool):
    """Rows whose hashed id is, or isn't, in the bit table."""
    def run(stream):
        for batch in stream:
            ids = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(entered(index.value, ids) == wanted)).select(["id", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             passage_words: int = 50, index_bits: int = 1 << 27) -> DataFrame:
    """``(id, n_words, n_removed, text)`` per row: the text without every word that lies in a run of
    ``passage_words`` words which also stands in a document with a smaller id.

    Words end at ASCII white space and are compared unchanged; the kept ones are joined by single
    spaces.  ``index_bits`` (a power of two) fixes the size of the broadcast bit table, whatever the
    size of the corpus.  Ids should be unique integers: rows that repeat an id are treated alike and
    never count as copies of each other, and a row without id loses nothing.  A null text has no
    words.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    holders = lambda df, key: df.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    phrases = rows.mapInArrow(_phrases(passage_words), f"id {kind}, phrase bigint")
    index = bit_table(holders(phrases, "phrase").select("phrase"), index_bits)
    passages = rows.mapInArrow(_candidates(passage_words, index), f"id {kind}, start int, passage bigint")
    # The largest intermediate table: Parquet compresses it, a checkpoint would not.
    stored = f"{fresh_dir(docs.sparkSession, 'passages')}/first"
    holders(passages, "passage").select("passage", "first").write.parquet(stored)
    first = docs.sparkSession.read.parquet(stored)
    starts = pin(passages.join(first, "passage").where("id > first")
                 .groupBy("id").agg(F.collect_list("start").alias("starts")))

    # Only texts that lose words are shuffled to meet their positions; the others are read in place.
    touched = bit_table(starts.select(F.xxhash64("id")), index_bits)
    keyed, plain = rows.withColumn("key", F.xxhash64("id")), f"id {kind}, text string"
    cut = keyed.mapInArrow(_touched(touched, True), plain).join(starts, "id", "left")
    whole = keyed.mapInArrow(_touched(touched, False), plain).withColumn("starts", F.lit(None).cast("array<int>"))
    return cut.unionByName(whole).mapInArrow(_cut(passage_words), f"id {kind}, n_words bigint, n_removed bigint, text string")
