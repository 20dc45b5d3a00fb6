"""Phrases of a corpus that occur more often than their parts suggest, mined by SETM.

SETM mines frequent groups with joins alone.  It keeps a relation of occurrences, sorted by place:

1. The first relation holds every frequent word with its place in its piece of text.
2. Merge-joining a relation with itself at adjacent places gives the phrases one word longer; they
   are counted by group.
3. Occurrences of phrases that aren't frequent leave the relation (a semi-join) before it is
   extended again.

Each relation is stored as Parquet: one row holds the sorted occurrences of a run of documents, so
both sides of every merge-join lie in one task.  Only counts are shuffled, added up beforehand.  The
semi-join looks phrases up in a broadcast bit table of bounded size.  A false entry there keeps some
occurrences too many; as counts are always exact, results don't change.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.bit_table import bit_table, entered
from ordermill.llm.shared import pin
from ordermill.llm.word_arrays import batches, hash_words, mix, split_words
from ordermill.session import fresh_dir, remove_dir

BETWEEN_WORDS, BETWEEN_PIECES = b" \t", b".,;:!?\n\x0b\x0c\r"
CHUNK_BYTES, ROW_BYTES = 2_000_000, 200_000                # text counted at once, and in a row of a relation
BUFFERED = 1_000_000                                       # occurrences counted at once in a task
RELATION = "step array<int>, words array<bigint>"          # places as steps from the one before


def _occurrences(batch: pa.RecordBatch, seed: int):
    """Of every word in ``batch (lang, text)``: a hash of language and word, its place, its language;
    and the word boundaries.  Places grow by one from word to word, and by two at a new piece."""
    words = split_words(batch.column("text"), BETWEEN_WORDS + BETWEEN_PIECES, lower=True)
    ends_piece = np.isin(words.data, np.frombuffer(BETWEEN_PIECES, np.uint8))
    text, piece = words.text_of_word(), np.cumsum(ends_piece, dtype=np.int32)[words.starts]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    names = batch.column("lang").dictionary_encode()
    salt = np.array([xxhash.xxh64_intdigest(name.as_py(), seed) for name in names.dictionary], dtype=np.uint64)
    lang = names.indices.to_numpy()[text]
    return mix(hash_words(words, seed) ^ salt[lang]), np.arange(len(text)) + np.cumsum(new), names.dictionary.take(pa.array(lang)), words


def _word_counts(seed: int):
    def run(stream):
        for batch in batches(stream, CHUNK_BYTES, "text"):
            hashes, _, lang, words = _occurrences(batch, seed)
            word, first, n = np.unique(hashes, return_index=True, return_counts=True)
            data = words.data.tobytes()
            texts = [data[i:j] for i, j in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(first)), pa.array(word.view(np.int64)),
                                              pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "word", "text", "n"])
    return run


def _relation_row(place: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.diff(place, prepend=0).astype(np.int32)], pa.list_(pa.int32())),
                                       pa.array([words.ravel().view(np.int64)], pa.list_(pa.int64()))], ["step", "words"])


def _frequent_words(seed: int, frequent):
    """The first relation, from texts."""
    def run(stream):
        for batch in batches(stream, ROW_BYTES, "text"):
            hashes, place, *_ = _occurrences(batch, seed)
            keep = entered(frequent.value, _phrase_hash(hashes[:, None]))
            yield _relation_row(place[keep], hashes[keep])
    return run


def _store(relation: DataFrame, path: str) -> None:
    """A relation repeats few distinct words, which a large dictionary stores in two or three bytes
    each; small row groups bound what a task reads at once."""
    relation.write.option("parquet.dictionary.page.size", 16 << 20).option("parquet.block.size", 8 << 20).parquet(path)


def _phrase_hash(words: np.ndarray) -> np.ndarray:
    h = np.zeros(len(words), np.uint64)
    for column in words.T:
        h = mix(h ^ column)
    return h


def _extended(stream, length: int):
    """Merge-join each row of a relation of ``length`` words with itself at adjacent places."""
    for batch in stream:
        for step, words in zip(batch.column("step"), batch.column("words")):
            place, words = np.cumsum(step.values.to_numpy()), words.values.to_numpy().view(np.uint64).reshape(-1, length)
            at = np.flatnonzero(place[1:] == place[:-1] + 1)
            yield place[at], np.hstack([words[at], words[at + 1, -1:]])


def _longer_counts(length: int):
    """Counts of the phrases one word longer than those of a relation."""
    names = [f"w{i}" for i in range(length + 1)] + ["n"]

    def counted(parts):
        words = np.concatenate(parts)
        bits = 64 // words.shape[1]                        # in the order of their first bits, equal words lie together
        words = words[np.argsort(sum((words[:, i] >> np.uint64(64 - bits)) << np.uint64(64 - bits * (i + 1)) for i in range(words.shape[1])))]
        first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]).any(axis=1)])[:len(words)])
        n = np.diff(np.append(first, len(words)))
        return pa.RecordBatch.from_arrays([*(pa.array(column.view(np.int64)) for column in words[first].T.copy()), pa.array(n)], names)

    def run(stream):
        parts, held = [], 0
        for _, words in _extended(stream, length):
            parts.append(words)
            held += len(words)
            if held > BUFFERED:
                yield counted(parts)
                parts, held = [], 0
        if parts:
            yield counted(parts)
    return run


def _longer_relation(length: int, frequent):
    """The next relation: occurrences one word longer, semi-joined with the frequent phrases."""
    def run(stream):
        for place, words in _extended(stream, length):
            keep = entered(frequent.value, _phrase_hash(words))
            yield _relation_row(place[keep], words[keep])
    return run


def _table_of(groups: DataFrame, columns: list[str], most_bits: int):
    """Bit table of frequent phrases, with 16 bits or more for each as far as ``most_bits`` allow."""
    def run(stream):
        for batch in stream:
            words = np.array([batch.column(c).to_numpy() for c in columns]).T.view(np.uint64) if batch.num_rows else np.empty((0, 1), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hash(words).view(np.int64))], ["hash"])
    bits = 1 << max(16, (16 * groups.count()).bit_length())
    return bit_table(groups.select(*columns).mapInArrow(run, "hash bigint"), min(bits, most_bits))


def _count_words(docs: DataFrame) -> tuple[int, DataFrame]:
    """A seed under which no two words share a hash, and ``(lang, word, text, n)`` per word."""
    seed = 0
    while True:
        words = pin(docs.mapInArrow(_word_counts(seed), "lang string, word bigint, text string, n bigint")
                    .groupBy("lang", "word", "text").agg(F.sum("n").alias("n")))
        if words.groupBy("word").count().where("count > 1").isEmpty():
            return seed, words
        seed += 1


def _scored(phrases: dict[int, DataFrame], length: int) -> DataFrame:
    """Phrases of ``length`` words with the counts of both parts at their weakest cut and the score there."""
    found, cuts = phrases[length], []
    for cut in range(1, length):
        head = phrases[cut].select(*[F.col(f"w{i}") for i in range(cut)], F.col("n").alias(f"l{cut}"))
        tail = phrases[length - cut].select(*[F.col(f"w{i}").alias(f"w{i + cut}") for i in range(length - cut)], F.col("n").alias(f"r{cut}"))
        found = found.join(head, [f"w{i}" for i in range(cut)]).join(tail, [f"w{i}" for i in range(cut, length)])
        score = F.expr(f"(1000000 * cast(n as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l{cut} as decimal(16,0)) * cast(r{cut} as decimal(16,0)))")
        cuts.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    return found.select(*[f"w{i}" for i in range(length)], F.col("n").alias("a"), F.array_min(F.array(*cuts)).alias("weakest"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 inside_percent: int = 50, top: int = 2000, most_bits: int = 1 << 30) -> DataFrame:
    """Per language the ``top`` phrases of 2 to ``max_words`` words that hold together best: ``lang``,
    ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its parts at the weakest
    cut), ``n`` (all words of the language) and ``score``, a million times ``a * a / (l * r)``.

    Phrases lie within a piece of text, occur ``min_count`` times or more, and are left out if a
    longer such phrase around them has ``inside_percent`` of their occurrences.  A-Z count as a-z.

    most_bits: bound on the broadcast bit tables; smaller ones only let more occurrences pass.

    Null texts count as empty and a null language as ``und``.  Repeated rows count again, ties are
    broken by count and then by phrase, other columns are ignored, and a table without frequent
    phrases gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    seed, words = _count_words(rows)
    phrases = {1: words.where(F.col("n") >= min_count).select(F.col("word").alias("w0"), "n")}
    folder = fresh_dir(spark, "phrases")
    _store(rows.mapInArrow(_frequent_words(seed, _table_of(phrases[1], ["w0"], most_bits)), RELATION), f"{folder}/1")
    for length in range(2, max_words + 1):
        relation, names = spark.read.parquet(f"{folder}/{length - 1}"), [f"w{i}" for i in range(length)]
        schema = ", ".join(f"{name} bigint" for name in [*names, "n"])
        # Tasks have added up what they can; shuffling first saves them a second, much larger table of counts.
        phrases[length] = pin(relation.mapInArrow(_longer_counts(length - 1), schema).repartition(*names).groupBy(*names)
                              .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        if length < max_words:
            frequent = _table_of(phrases[length], names, most_bits)
            _store(relation.mapInArrow(_longer_relation(length - 1, frequent), RELATION), f"{folder}/{length}")
    remove_dir(spark, folder)

    found = None
    for length in range(2, max_words + 1):
        names = [f"w{i}" for i in range(length)]
        around = None                                           # the same words inside longer phrases
        for longer in range(length + 1, max_words + 1):
            for at in range(longer - length + 1):
                inside = phrases[longer].select(*[F.col(f"w{at + i}").alias(name) for i, name in enumerate(names)], F.col("n").alias("most"))
                around = inside if around is None else around.union(inside)
        own = _scored(phrases, length)
        if around is not None:
            own = (own.join(around.groupBy(*names).agg(F.max("most").alias("most")), names, "left")
                   .where(F.coalesce(100 * F.col("most") < inside_percent * F.col("a"), F.lit(True))))
        own = own.select(F.array(*names).alias("words"), "a", "weakest.l", "weakest.r", "weakest.score")
        found = own if found is None else found.union(own)

    spoken = words.select("word", "lang", "text")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = pin(found.withColumn("word", F.element_at("words", 1)).join(spoken.drop("text"), "word").drop("word")
                  .withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
                  .withColumn("id", F.monotonically_increasing_id()))
    texts = (leading.select("id", F.posexplode("words").alias("at", "word")).join(spoken.drop("lang"), "word")
             .groupBy("id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (leading.drop("rank").join(texts, "id").withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
