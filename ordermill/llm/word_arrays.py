"""Words of a batch of texts as NumPy arrays, for operators that hash every word of a corpus.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D) of the UTF-8 text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b" \t\n\x0b\x0c\r"
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# An odd multiplier has an inverse modulo 2**64, which turns prefix sums into rolling hashes.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Word boundaries of a batch.  ``data`` is the joined UTF-8 of all texts; word i is
    ``data[starts[i]:ends[i]]``; the words of text d are ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def split_words(texts: pa.Array, between: bytes = SPACE, lower: bool = False) -> Words:
    """Find the words of each text, which end at the characters ``between`` (ASCII); a null text has
    none.  ``lower`` turns A-Z into a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= ord("A")) & (data <= ord("Z")), data | np.uint8(32), data)
    ends_word = np.zeros(256, dtype=bool)
    ends_word[list(between)] = True
    inside = ~ends_word[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        before[edges] = False                       # a text never continues the word before it
        after[edges - 1] = False
        after[-1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded, (len(words.data) + 1, 8), (1, 1))
    length = words.ends - words.starts
    h = length.astype(np.uint64) * np.uint64(_BASE) + np.uint64(seed)
    left, at, todo = length, words.starts, np.arange(len(length))
    while len(todo):
        chunk = eights[at].copy().view("<u8").ravel()
        unused = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
        h[todo] = mix(h[todo] ^ ((chunk << unused) >> unused))
        more = left > 8
        left, at, todo = left[more] - 8, at[more] + 8, todo[more]
    return h


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    if n:
        powers[0] = 1
    return np.multiply.accumulate(powers)


def hash_phrases(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words (position i: words i to
    i + length - 1), by a rolling polynomial; equal runs hash alike wherever they stand."""
    n = len(word_hashes)
    if n < length:
        return np.empty(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(word_hashes * _powers(_BASE_INVERSE, n), dtype=np.uint64)])
        return mix((sums[length:] - sums[:-length]) * _powers(_BASE, n)[:n - length + 1])


def batches(stream, max_bytes: int, text: str):
    """Cut Arrow batches into runs of rows with about ``max_bytes`` of text each (one row at
    least), so that a task's memory doesn't depend on how rows were batched."""
    for batch in stream:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
