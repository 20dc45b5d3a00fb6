"""The whole corpus pipeline on a few rows with odd ids and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

ENGLISH = "the people of this town have been walking to the market with their children every morning when it was open"
FRENCH = "les gens de cette ville sont allés au marché avec leurs enfants tous les matins quand il était ouvert"


def test_every_row_is_judged_by_itself(spark, tmp_path):
    pick = random.Random(2)
    def text(words, n=60):
        return " ".join(pick.choices(words.split(), k=n))
    passage = text(ENGLISH, 40)
    texts = [text(ENGLISH) for _ in range(12)] + [text(FRENCH) for _ in range(12)]
    rows = [(i, t, "en" if i < 12 else "fr", "a" if i % 3 else "b") for i, t in enumerate(texts)]
    rows += [(None, text(ENGLISH), "en", "a"), (None, text(ENGLISH), None, None),      # no ids
             (5, text(ENGLISH), "en", "a"), (5, text(ENGLISH), "en", "b"),             # one id, three texts
             (90, texts[0], "en", "a"), (None, texts[1], "en", "a"),                   # copies
             (91, passage + " " + text(ENGLISH, 9), "en", "a")]                        # benchmark text
    clashing = [(*r, 1.5, "used", "key", None, r[0]) for r in rows]
    spark.createDataFrame(clashing, "doc_id bigint, text string, lang string, source string, weight double, uses string, "
                                    "row_key string, slots string, id bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    want = [r for i, r in enumerate(rows) if i not in (1, 28, 30)]                     # a null id stays before 1
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted([(r.doc_id, r.text, r.lang, r.source) for r in got], key=key) == sorted(want, key=key)
    assert all((r.input_weight, r.input_uses, r.row_key, r.input_slots, r["id"]) == (1.5, "used", "key", None, r.doc_id) for r in got)
    assert all(r.uses == len(r.slots) >= 1 and 0 < r.weight <= 1 for r in got)


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
