"""Language, contamination, scores, licences, chat, archives and mixing on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.llm import (chat_format, decontamination, language_id, license_scan, ngram_filter, source_mixing,
                           warc_archive)
from ordermill.session import fresh_dir


def prose(pick: random.Random, n: int) -> str:
    return " ".join(pick.choice(["Tree", "sun", "élan", "École", "river,", "a", "of", "stone."]) for _ in range(n))


def test_contamination_matches_a_word_by_word_search(spark):
    pick = random.Random(5)
    items = [(i, prose(pick, n)) for i, n in enumerate([30, 13, 14, 9, 3, 20])] + [(6, None), (7, "..."), (None, "sun sun sun a"), (0, "a a a a")]
    docs = [(i, prose(pick, pick.randint(0, 40)) + " " + (items[i % 6][1] if i % 3 else ""), "x") for i in range(40)] + [(40, None, "x"), (41, "", None)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(w[at:at + 13], item) for item, text in items if (w := words(text)) for at in range(max(1, len(w) - 12))]
    want = {}
    for i, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for window, item in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item)} - {"None"}
        want[i] = len(own), len(hit), sorted(found)
    table = spark.createDataFrame(docs, "doc_id bigint, text string, words string")
    got = decontamination.contamination(table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r["id"]: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    nothing = decontamination.contamination(table, spark.createDataFrame([], "item_id bigint, text string"))
    assert nothing.agg(F.sum("n_hit")).first()[0] == 0 and nothing.count() == len(docs)


def test_scores_beat_single_tokens_on_held_out_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", lower(r.text)) + [None] for r in rows}
    model = ngram_filter.train(docs.where("doc_id % 10 <> 0"))
    counts = collections.Counter(t for i, own in tokens.items() if i % 10 for t in own)
    total = sum(counts.values())
    assert (model.tokens, model.types) == (total, len(counts))
    got = {r["id"]: r for r in ngram_filter.score_texts(docs, model).collect()}
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(t in counts for t in own)
    assert sum(got[i].score for i in tokens if i % 10 == 0) > sum(got[i].base_score for i in tokens if i % 10 == 0)
    with pytest.raises(ValueError, match="MB on every worker"):
        ngram_filter.train(docs, max_model_mb=0)


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, " \n"), (2, "z" * 50_000), (3, "a b a b")], "doc_id int, text string")
    for model in (ngram_filter.train(docs), ngram_filter.train(docs.limit(0))):
        got = ngram_filter.score_texts(docs, model)
        assert sorted(r.n_tokens for r in got.collect()) == [1, 1, 2, 5] and got.where("isnan(score)").count() == 0


def test_scores_ignore_the_case_of_ascii_letters_only(spark):
    docs = spark.createDataFrame([(1, "The tree THE École"), (2, "the Tree the École"), (3, "the tree the école")], "doc_id int, text string")
    model = ngram_filter.train(docs.where("doc_id = 1"))
    got = {r["id"]: r for r in ngram_filter.score_texts(docs, model).collect()}
    assert model.types == 4 and [got[i].n_known for i in (1, 2, 3)] == [5, 5, 4]
    assert got[1].score == got[2].score > got[3].score


def test_languages_from_all_evidence(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    profiles = language_id.learn_profiles(docs.where("doc_id % 2 = 0"))
    judge = lambda rows, declared: language_id.identify(rows, profiles, "doc_id", F.col("text"), declared, F.col("source"), F.lit(None))
    held_out = docs.where("doc_id % 2 = 1")
    right = judge(held_out, F.lit(None)).join(held_out, F.col("id") == F.col("doc_id")).where("accepted and language = lang").count()
    assert right >= 0.97 * held_out.count()
    pages = spark.createDataFrame([(1, None, "h"), (2, "12 !", None), (3, "", "h")], "doc_id int, text string, source string")
    assert judge(pages, F.lit("fr")).where("accepted or text_language is not null").count() == 0
    assert judge(pages.limit(0), F.lit("fr")).count() == 0


def test_text_in_no_known_language_is_not_accepted(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    profiles = language_id.learn_profiles(docs.where("doc_id % 2 = 0"))
    pick = random.Random(3)
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах.", "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心。",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))]
    judge = lambda rows: language_id.identify(rows, profiles, "doc_id", F.col("text"), F.lit(None), F.lit(None), F.lit(None))
    assert judge(spark.createDataFrame(list(enumerate(foreign)), "doc_id int, text string")).where("accepted").count() == 0
    known = docs.where("doc_id % 2 = 1 and length(text) > 20")
    assert judge(known).where("accepted").count() >= 0.99 * known.count()


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s"), (2, None, None, None)], "doc_id int, text string, lang string, source string")
    for table in (docs, docs.limit(0)):
        profiles = language_id.learn_profiles(table)
        got = language_id.identify(docs, profiles, "doc_id", F.col("text"), F.lit("fr"), F.col("source"), F.lit(None)).collect()
        assert sorted(tuple(r) for r in got) == [(i, None, 0.0, None, "fr", False) for i in (1, 2)]
        assert corpus_pipeline.identify_language(spark, table, "").count() == table.count()


def test_markup_and_addresses(spark):
    html = "<!-- a --><HTML class=x LANG='de-AT'><script>var t='</p>';</script><p>Wort</p>"
    row = spark.createDataFrame([(html, "https://me@Www.Example.org:80/x?y")], "h string, u string").select(
        language_id.declared_language(F.col("h")), F.trim(language_id.visible_text(F.col("h"))), language_id.host_of(F.col("u"))).first()
    assert tuple(row) == ("de", "Wort", "www.example.org")


def test_licences_match_every_template_by_brute_force(spark):
    notice = license_scan.TEMPLATES["MIT"][2]
    texts = ["Released under  the MIT licence!\nReleased under the MIT License", notice.upper(), notice[: len(notice) // 2], None, "",
             "Prose.\n\n" + notice.replace(", ", ",\n") + "\n\nMore prose.", "MIT", "word " * 20_000]
    got = {r["id"]: {x.license: round(x.dice, 6) for x in r.licenses} for r in license_scan.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    grams = lambda t: license_scan.bigrams(license_scan.words_of(t))
    for i, text in enumerate(texts):
        want: dict = {}
        for passage in [*(text or "").split("\n"), *(text or "").split("\n\n"), text or ""]:
            for name, notices in license_scan.TEMPLATES.items():
                for a, b in ((grams(passage), grams(n)) for n in notices):
                    if a and (dice := 2 * len(a & b) / (len(a) + len(b))) >= 0.8:
                        want[name] = max(want.get(name, 0), round(dice, 6))
        assert got[i] == want
    assert "MIT" in got[0] and "MIT" in got[1] and "MIT" in got[5] and not got[2]


def test_licences_inside_other_text(spark):
    name = lambda key, at: license_scan.TEMPLATES[key][at]
    commented = lambda notice, mark: f"{mark} Copyright 2020 Some One\n{mark}\n" + "\n".join(
        f"{mark} {line}" for line in textwrap.wrap(notice, 60)) + f"\n{mark}\n{mark} This module reads tables and writes them.\nimport os\n"
    cases = {
        "Copyright 2020 Some One. Released under the MIT License.": ["MIT"],
        commented(name("MIT", 2), "#") + "x = 1\n" * 200: ["MIT"],
        commented(name("GPL-3.0-or-later", 0), " *"): ["GPL-3.0-or-later"],
        commented(name("GPL-2.0-or-later", 0), "//"): ["GPL-2.0-or-later"],
        name("BSD-3-Clause", 1).replace("the copyright holder", "Some One"): ["BSD-3-Clause"],
        name("BSD-2-Clause", 1): ["BSD-2-Clause"],
        name("CC-BY-NC-4.0", 1): ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "Use it under the Apache License, Version 2.0. Parts are released under the MIT License.": ["Apache-2.0", "MIT"],
        "Licensed under the Apache License, Version 1.1.": [],
        "This work is licensed under terms that the public may read, free of charge.": [],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    got = {r["id"]: r.licenses for r in license_scan.scan_licenses(rows).collect()}
    assert [[x.license for x in got[i]] for i in range(len(cases))] == list(cases.values())
    assert got[0][0].passage == "Released under the MIT License."


@given(st.text(alphabet="<|>\\turnexd ", max_size=40))
def test_escaping_is_reversible(text):
    template = chat_format.Template()
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(mark in escaped for mark in (template.turn, template.body, template.end))


def test_conversations_survive_formatting(spark):
    marks = "<|end|>\\<|turn|><"                                    # made up: control strings inside texts
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None), (2, 1, "assistant", "b"), (2, 0, "system", "é"),
             (3, None, None, "x"), (3, 0, "us<|text|>er", ""), (3, 0, "us<|text|>er", ""), *((4, i, ("user", "assistant")[i % 2], "t") for i in range(3000))]
    segments = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat_format.read_back(segments).collect()}
    assert {k: r.in_order for k, r in got.items()} == {1: True, 2: False, 3: False, 4: True}
    for conv in got:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        digest = hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own).encode()).hexdigest()
        loss = "".join(t for _, _, r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars) == (len(own), digest, len(loss))
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    with pytest.raises(ValueError):
        chat_format.Template(turn="<<a")


def test_archive_round_trip(spark):
    big = "ü" * 200
    pages = [(5, "http://a/ b\r\n", big), (3, None, big), (9, "http://c", big), (4, "http://d", "short"), (6, "http://d", "short"),
             (7, "u", None), (None, "u", big), *((100 + i, "u", f"{i} " * 500) for i in range(60))]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    seen = []
    for _ in range(2):                                              # a second run writes the same bytes
        folder = fresh_dir(spark, "warc-test")
        manifest = warc_archive.write_archive(table, folder, shard_bytes=20_000, file_bytes=1_000)
        names = sorted(r.file for r in manifest.collect())
        assert names == sorted(f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".gz"))
        seen.append([open(f"{folder.removeprefix('file:')}/{n}", "rb").read() for n in names])
    assert seen[0] == seen[1] and len(names) > 5
    got = warc_archive.read_archive(spark, folder).collect()
    assert len(got) == len(pages)
    for page, _, html in pages:
        row, = (r for r in got if r["id"] == page)
        raw, revisit = (html or "").encode(), html == big and page in (5, 9)
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == raw
    folder = fresh_dir(spark, "warc-test")
    assert warc_archive.write_archive(table.limit(0), folder).count() == warc_archive.read_archive(spark, folder).count() == 0


@pytest.mark.parametrize("ids", [lambda i: i, lambda i: 3 ** (i // 10) * 10 + i % 10, lambda i: -i if i else 1 << 62])
def test_archive_shards_are_even_however_ids_are_spaced(spark, ids):
    table = spark.createDataFrame([(ids(i), "u", f"{i:04d}" * 250) for i in range(300)], "page_id bigint, url string, html string")
    manifest = warc_archive.write_archive(table, fresh_dir(spark, "warc-test"), shard_bytes=30_000)
    files = sorted(manifest.collect(), key=lambda r: r.file)
    assert [r.records for r in files] == [30] * 10
    assert all(a.last_id < b.first_id for a, b in zip(files, files[1:]))


def test_documents_full_of_benchmark_text(spark):
    pick = random.Random(8)
    items = [(i, prose(pick, 40)) for i in range(50)]
    whole = " ".join(text for _, text in items)
    docs = [(1, " ".join([whole] * 20)), (1, "a repeated id"), (2, "x " + items[7][1]), (3, "nothing")]
    got = decontamination.contamination(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    rows = {(r["id"], r.n_words): (r.n_hit, len(r["items"])) for r in got.collect()}
    assert rows[1, 40_000] == (40_000, 50) and rows[2, 41][0] == 40 and rows[3, 1] == (0, 0)


@pytest.mark.parametrize("options", [{"target_entropy": 0.9, "max_repeats": 50}, {"target_entropy": None, "max_repeats": 3},
                                     {"budget_tokens": 20_000, "max_repeats": 2.5, "target_entropy": 1.0}])
def test_mixing_meets_its_targets(spark, options):
    rows = [(i, "w " * 20, "hot" if i % 3 else f"s{i % 7}") for i in range(1500)] + [(-1, None, None), (-2, "", "blank")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("weight", F.lit("clash"))
    got = source_mixing.mix_sources(table, block_docs=50, **options).collect()
    assert len(got) == len(rows) and all(len(r.slots) == r.uses and all(0 <= s <= 1 for s in r.slots) for r in got)
    read, held = collections.Counter(), collections.Counter()
    for r in got:
        read[r.source] += r.uses * r.n_tokens
        held[r.source] += r.n_tokens
    sources, total = [s for s in held if held[s]], sum(read.values())
    weights = {r.source: r.weight for r in got}
    assert all(abs(read[s] - weights[s] * total) <= 0.02 * total for s in sources)
    assert max(read[s] / held[s] for s in sources) <= options["max_repeats"] + 20 / min(held[s] for s in sources)
    if "budget_tokens" in options:
        assert abs(total - options["budget_tokens"]) <= 20 * len(sources)
    else:
        assert all(r.uses >= 1 for r in got)
    if options["target_entropy"] == 0.9:
        entropy = -sum(w * math.log(w) for s in sources if (w := weights[s])) / math.log(len(sources))
        assert entropy == pytest.approx(0.9, abs=0.01) or entropy > 0.9
    assert source_mixing.mix_sources(table.limit(0)).count() == 0
