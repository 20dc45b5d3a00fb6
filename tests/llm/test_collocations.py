"""Phrases against a plain count of every run of words, on texts made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pyarrow as pa
import pytest

from ordermill.llm import collocations as mining


def made_up_docs() -> list[tuple]:
    pick = random.Random(6)
    words = ["New", "york", "the", "a", "of", "été", "İx", "city", "state", "x" * 30, "don't", "\xa0"]
    weights = [5, 5, 30, 20, 15, 3, 3, 8, 4, 1, 2, 1]
    def text(n):
        out = []
        for word in pick.choices(words, weights, k=n):
            out += [word, pick.choice(["york", "York"]) if word == "New" else "", pick.choice([" ", " ", " ", "\t", ", ", ".", "\n", "\r\n", " ; "])]
        return " ".join(out)
    rows = [(i, text(pick.randint(0, 60)), pick.choice(["en", "en", "fr", None, "und"]), 1, "x") for i in range(200)]
    return rows + [(None, None, "en", 1, "x"), (1, "", None, 1, "x"), (2, "the a " * 4000, "en", 1, "x"), (3, "once only", "zz", 1, "x")]


def slow_phrases(rows, max_words, min_count, top) -> list[tuple]:
    f, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if a >= min_count and len(p) > 1}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("options", [{}, {"top": 7, "min_count": 3}, {"max_words": 4, "most_bits": 1 << 15}])
def test_phrases_match_a_plain_count(spark, options):
    rows = made_up_docs()
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string, n int, word string").repartition(3)
    got = sorted(tuple(r) for r in mining.collocations(table, **options).collect())
    assert got == slow_phrases(rows, options.get("max_words", 3), options.get("min_count", 10), options.get("top", 2000))
    assert any("new york" in r[2] for r in got)


def test_words_that_share_a_hash_get_another_seed(spark, monkeypatch):
    whole = mining._word_counts
    def clashing(seed):
        def run(stream):
            for batch in whole(seed)(stream):
                yield batch if seed else batch.set_column(1, "word", pa.array([1] * batch.num_rows, pa.int64()))
        return run
    monkeypatch.setattr(mining, "_word_counts", clashing)
    seed, words = mining._count_words(spark.createDataFrame([("en", "b a"), ("fr", "a b a")], "lang string, text string"))
    assert seed == 1 and {(r.lang, r.text, r.n) for r in words.collect()} == {("en", "a", 1), ("en", "b", 1), ("fr", "a", 2), ("fr", "b", 1)}


def test_nothing_frequent(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert mining.collocations(empty).count() == 0
    assert mining.collocations(spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")).count() == 0
