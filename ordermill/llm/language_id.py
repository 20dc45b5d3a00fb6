"""Language identification by Bayesian evidence fusion.

Four kinds of evidence about a page are multiplied: the likelihood of its text under byte-trigram
profiles, the language that its markup declares, and a prior of its host, which is smoothed towards
that of the host's address suffix and that towards the whole corpus.  Priors and the reliability of
declarations are counted over all pages by grouped aggregation, from the texts alone.

The languages compete with "none of these": a text whose trigrams are rare in every profile, such as
one in another language or random letters, is not accepted, whichever profile it resembles most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import pin
from ordermill.llm.word_arrays import batches

BUCKETS = 1 << 16
CHUNK_BYTES = 4_000_000
#: Letters (A-Z as a-z) and all bytes of non-ASCII characters keep their value, the rest is 0.
_LETTER = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint32)


@dataclass
class Profiles:
    """Log probability of each hashed trigram per language, and by how much each speaks for a known
    language (above 0) or against all of them; the last row of both, for no trigram, is 0."""

    languages: list[str]
    log_probability: np.ndarray
    familiarity: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte (BUCKETS where a text ends or no letter is left), offsets."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    code = _LETTER[np.frombuffer(b"".join(texts.to_pylist()) + b"  ", np.uint8)]
    a, b, c = code[:-2], code[1:-1], code[2:]
    bucket = ((a * np.uint32(65_599) + b) * np.uint32(65_599) + c) * np.uint32(2_654_435_761) >> np.uint32(16)
    bucket[(a == 0) & (b == 0) | (b == 0) & (c == 0)] = BUCKETS
    for back in (1, 2):
        bucket[np.maximum(offsets[1:] - back, 0)[sizes >= back]] = BUCKETS
    return bucket, offsets


def _familiarity(counts: np.ndarray) -> np.ndarray:
    """Log probability of each trigram in the language where it is most frequent, above a floor.

    The floor lies halfway between what labelled text reaches on average, with each trigram judged
    without its own occurrence, and evenly spread trigrams; at least 1 below the former.
    """
    whole = counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS
    best = np.log(((counts + 0.5) / whole).max(axis=0, initial=1e-12))
    others = np.log((np.maximum(counts - 1, 0) + 0.5) / (whole - 1))
    reached = (counts * others).sum() / max(counts.sum(), 1)
    floor = reached - max(1.0, (reached + np.log(BUCKETS)) / 2)
    return np.append(best - floor, 0).astype(np.float32)


def learn_profiles(labelled: DataFrame, text_col: str = "text", language_col: str = "lang", id_col: str = "doc_id",
                   sample_rows: int = 20_000) -> Profiles:
    """Fit trigram profiles on about ``sample_rows`` labelled rows, picked by a hash of their id."""
    rows = labelled.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, sample_rows / max(rows.count(), 1))
    rows = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(stream):
        totals: dict[str, np.ndarray] = {}
        for batch in batches(stream, CHUNK_BYTES, "text"):
            bucket, offsets = _trigrams(batch.column("text"))
            for i, language in enumerate(batch.column("language").to_pylist()):
                counts = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                np.add.at(counts, bucket[offsets[i]:offsets[i + 1]], 1)
        yield pa.RecordBatch.from_pydict({"language": pa.array(totals, pa.string()),
                                          "counts": pa.array([c.tobytes() for c in totals.values()], pa.binary())})

    counted: dict[str, np.ndarray] = {}
    for language, counts in rows.select(F.col(language_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text")) \
            .mapInArrow(run, "language string, counts binary").toLocalIterator():
        counted[language] = counted.get(language, 0) + np.frombuffer(counts, np.int64)
    languages = sorted(counted)
    counts = np.array([counted[x] for x in languages], np.float64).reshape(-1, BUCKETS + 1)
    table = counts.T + 0.5
    table = np.log(table / table[:-1].sum(axis=0)).astype(np.float32)
    table[-1] = 0
    return Profiles(languages, table, _familiarity(counts[:, :-1]))


def visible_text(html: Column) -> Column:
    """Markup, scripts, styles, comments and escaped punctuation removed."""
    return F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|&(?:amp|lt|gt|quot|apos|nbsp);", " ")


def declared_language(html: Column) -> Column:
    """Primary subtag of the ``lang`` attribute of the ``html`` element, or an empty text."""
    return F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _text_evidence(profiles: Profiles, damping: float):
    def run(stream):
        table, n = profiles.log_probability, len(profiles.languages)
        for batch in batches(stream, max(100_000, CHUNK_BYTES * 4 // max(n, 4)), "text"):
            bucket, offsets = _trigrams(batch.column("text"))
            sums = np.array([np.add.reduceat(np.append(table[bucket, i], np.float32(0)), offsets[:-1], dtype=np.float64)
                             for i in range(n)]).reshape(n, -1).T * damping
            familiar = np.add.reduceat(np.append(profiles.familiarity[bucket], np.float32(0)), offsets[:-1], dtype=np.float64) * damping
            seen = np.add.reduceat(np.append(bucket < BUCKETS, False), offsets[:-1], dtype=np.int64)
            empty = offsets[1:] == offsets[:-1]
            sums[empty], seen[empty], familiar[empty] = 0, 0, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in ("id", "declared", "host", "suffix")]
                + [pa.array(seen), pa.array(familiar), pa.array(list(sums), pa.list_(pa.float64()))],
                ["id", "declared", "host", "suffix", "trigrams", "familiar", "evidence"])
    return run


def identify(pages: DataFrame, profiles: Profiles, id_col: str, text: Column, declared: Column, host: Column, suffix: Column,
             damping: float = 0.2, strength: float = 10.0, min_confidence: float = 0.5, foreign_share: float = 0.01) -> DataFrame:
    """Per row: ``id``, ``language``, ``confidence``, ``text_language`` (by text alone), ``declared``
    and ``accepted``.

    text, declared, host, suffix: column expressions over ``pages``; null counts as unknown.
    damping: weight of a trigram's log probability, below 1 because neighbours overlap.
    strength: pages that a smoother level is worth in the prior below it.
    foreign_share: share of texts expected in none of the languages, which decides on very short ones.

    A row is accepted if its text has letters and the best language reaches ``min_confidence``.
    Without letters ``text_language`` is null and the prior decides.  Rows with equal ids are judged
    one by one; an empty table gives an empty result.  Profiles without languages, learned from a table
    without labels, tell nothing: languages are null, confidence is 0 and no row is accepted.
    """
    names = profiles.languages
    known = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), known(declared).alias("declared"), known(host).alias("host"),
                        known(suffix).alias("suffix"), known(text).alias("text"))
    if not names:
        nothing = F.lit(None).cast("string")
        return rows.select("id", nothing.alias("language"), F.lit(0.0).alias("confidence"), nothing.alias("text_language"),
                           F.nullif("declared", F.lit("")).alias("declared"), F.lit(False).alias("accepted"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = pin(rows.mapInArrow(_text_evidence(profiles, damping), f"id {kind}, declared string, host string, suffix string, "
                                                                    "trigrams bigint, familiar double, evidence array<double>")
                 .withColumn("best", F.when(F.col("trigrams") > 0, F.array_position("evidence", F.array_max("evidence")).cast("int"))))

    votes = [F.count(F.when(F.col("best") == i + 1, 1)).alias(f"n{i}") for i in range(len(names))]
    summed = [F.sum(f"n{i}").alias(f"s{i}") for i in range(len(names))]
    hosts = pin(scored.groupBy("suffix", "host").agg(*votes))
    whole = np.array([x or 0 for x in hosts.agg(*summed).first()], float)
    corpus = (whole + 1) / (whole + 1).sum()

    def smoothed(counts: list[Column], above: list[Column]) -> list[Column]:
        total = sum(counts[1:], counts[0]) + strength
        return [(n + strength * p) / total for n, p in zip(counts, above)]

    suffixes = hosts.groupBy("suffix").agg(*summed)
    by_suffix = smoothed([F.col(f"s{i}") for i in range(len(names))], [F.lit(float(p)) for p in corpus])
    by_host = smoothed([F.col(f"n{i}") for i in range(len(names))], [F.col(f"p{i}") for i in range(len(names))])
    priors = pin(hosts.join(suffixes.select("suffix", *[p.alias(f"p{i}") for i, p in enumerate(by_suffix)]), "suffix")
                 .select("suffix", "host", F.array(*[F.ln(p) for p in by_host]).alias("prior")))

    said = np.ones((len(names), len(names)))             # rows: declared, columns: language of the text
    for declared_name, best, n in scored.where(F.col("declared").isin(names) & F.col("best").isNotNull()) \
            .groupBy("declared", "best").count().collect():                       # languages squared at most
        said[names.index(declared_name), best - 1] += n
    said = np.log(said / said.sum(axis=0))
    said = [[0.0] * len(names), *said.tolist()]          # first: declared nothing known
    declaration = F.element_at(F.lit(said), (F.array_position("languages", "declared") + 1).cast("int"))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = (scored.join(priors, ["suffix", "host"]).withColumn("languages", F.lit(names))
             .withColumn("fused", add(add("evidence", "prior"), declaration)).withColumn("top", F.array_max("fused")))
    odds = F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    foreign = F.exp(-F.col("familiar")) * (foreign_share / (1 - foreign_share))          # odds against all languages
    return (fused.withColumn("confidence", 1 / odds / (1 + foreign))
            .select("id", F.element_at("languages", F.array_position("fused", F.col("top")).cast("int")).alias("language"), "confidence",
                    F.when(F.col("trigrams") > 0, F.element_at("languages", F.coalesce("best", F.lit(1)))).alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"),
                    ((F.col("trigrams") > 0) & (F.col("confidence") >= min_confidence)).alias("accepted")))
