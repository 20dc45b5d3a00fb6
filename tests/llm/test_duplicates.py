"""Exact, near and passage duplicates against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from ordermill.llm.exact_dedup import exact_copies
from ordermill.llm.components import components
from ordermill.llm.simhash_dedup import fingerprint, near_duplicates, similar_links
from ordermill.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, id string, kept string, hash string"


def made_up_docs(seed: int = 1) -> list[tuple]:
    """Texts with copies, near copies, shared passages, blanks, nulls and one very long text."""
    pick = random.Random(seed)
    prose = lambda n: " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 12))) for _ in range(n))
    shared, texts = prose(30), ["", None, " \n\t", "word", prose(8_000), "x" * 30_000]
    for _ in range(12):
        base = prose(60)
        texts += [base, base, base.replace(" ", "\n", 3), base + " " + prose(1), f"{prose(5)} {shared} {prose(3)}", base.upper()]
    return [(i, t, "clash", None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


@pytest.mark.parametrize("content_hash", [F.md5, F.length])       # lengths collide all the time
@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, content_hash, keep, pick):
    groups: dict = {}
    for i, text, *_ in made_up_docs():
        groups.setdefault(text or "", []).append(i)
    want = {i: (pick(ids), len(ids), i == pick(ids)) for ids in groups.values() for i in ids}
    got = exact_copies(docs, keep=keep, content_hash=content_hash).collect()
    assert {r["id"]: (r.keep_id, r.group_size, r.kept) for r in got} == want
    assert len(got) == len(want)


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits():
    for _, text, *_ in made_up_docs():
        assert fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("options", [{}, {"crowd": 2}, {"blocks": 1}])
def test_near_duplicates(docs, options):
    prints = {i: slow_fingerprint(text) for i, text, *_ in made_up_docs()}
    group = {i: i for i in prints}
    for i in prints:                                               # ids ascend: merge into the smaller group
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates(docs, **options).collect()
    assert {r["id"]: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def groups_within(values: list[int], max_bits: int) -> set[frozenset]:
    """Groups of more than one value, linked by steps of at most ``max_bits`` differing bits."""
    group = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits and group[a] is not group[b]:
                group[a] |= group[b]
                group |= dict.fromkeys(group[b], group[a])
    return {frozenset(g) for g in group.values() if len(g) > 1}


@pytest.mark.parametrize("crowd", [2000, 5])
def test_links_join_exactly_the_near_fingerprints(spark, crowd):
    pick = random.Random(4)
    values = {0, 1 << 63, 3 << 62, 2**64 - 1, 2**63 - 1}               # the first bit is a number's sign
    for size in (1, 2, 2, 3, 30):                                      # the last: a crowd of near fingerprints
        base = pick.getrandbits(64)
        values |= {base ^ sum(1 << b for b in pick.sample(range(64), pick.choice([0, 1, 2, 5]))) for _ in range(size)}
        values |= {base ^ 1 << 63, base ^ 0x8000_0000_0000_7FFF}       # 1 and 16 bits away, both with the sign
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    nodes = spark.createDataFrame([(signed(v),) for v in values], "fp bigint")
    links = similar_links(nodes, crowd=crowd)
    joined: dict = {}
    for r in components(links).collect():
        joined.setdefault(r.root % 2**64, {r.root % 2**64}).add(r.node % 2**64)
    assert {frozenset(g) for g in joined.values()} == groups_within(sorted(values), 4)
    if crowd == 2000:
        assert links.count() < 66 * len(values)


def test_chains_of_near_duplicates_are_one_group(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000 + i, 1001 + i) for i in range(0, 20, 2)] + [(5, 5)]
    random.Random(3).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {1001 + i: 1000 + i for i in range(0, 20, 2)}


@pytest.mark.parametrize("length", [7, 20])
def test_repeated_passages(docs, length):
    first: dict = {}
    want = {}
    for i, text, *_ in made_up_docs():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for at in range(len(words) - length + 1):
            if first.setdefault(tuple(words[at:at + length]), i) < i:
                keep[at:at + length] = [False] * length
        want[i] = len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)
    got = remove_repeated_passages(docs, passage_words=length, index_bits=1 << 16).collect()
    assert {r["id"]: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies(empty).count() == near_duplicates(empty).count() == remove_repeated_passages(empty).count() == 0
