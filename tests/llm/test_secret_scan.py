"""Secrets against Python's regular expressions.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from ordermill.llm.secret_scan import RULES, Rule, find_secrets, mandatory_trigrams


def test_trigrams_that_a_match_must_hold():
    sets = lambda pattern: {" ".join(sorted(grams)) for grams in mandatory_trigrams(pattern)}
    assert sets("TOKen=[a-z]+") == {"en= ken oke tok"}
    assert sets("(?i)(SUN|moon)[ab]") == {"sun una", "sun unb", "moo ona oon", "moo onb oon"}
    assert sets("api_?key") == {"api ike key pik", "_ke api i_k key pi_"}
    assert sets("abc[xy]?d") == {"abc bcd", "abc bcx cxd", "abc bcy cyd"}
    assert sets("[0-9a-f]+") == sets("ab.cd") == sets("(abc)?") == sets("abc|d") == set()
    assert sets("(abcd)+x{3}") == {"abc bcd"} and sets("abc|abcd") == {"abc"}


def slow_spans(text: str | None) -> list[tuple]:
    found = []
    for number, (kind, rule) in enumerate(RULES.items()):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if not rule.least or len(m[2]) >= rule.least:
                found.append((m.start(), number, kind, m.end()))
    return sorted(found)


def made_up_texts() -> list[str | None]:
    pick = random.Random(8)
    run = lambda chars, n: "".join(pick.choices(chars, k=n))
    upper, hexed = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
    parts = [
        lambda: f"{pick.choice(['Password', 'passwd', 'SECRET', 'token', 'apikey', 'API_KEY'])}{pick.choice(['', chr(34), chr(39)])} {pick.choice(':=')} {run(upper, pick.randint(3, 12))}",
        lambda: "AKIA" + run(upper, pick.randint(8, 20)), lambda: run(hexed, pick.randint(28, 70)),
        lambda: "secret=token=abcdefghij", lambda: "password=\"token: abcdefghijk", lambda: "AKIAAKIA",
        lambda: "-----BEGIN RSA PRIVATE KEY-----", lambda: "ghp_" + run(upper, 36), lambda: "xoxb-" + run(hexed, 12),
        lambda: "AIza" + run(upper, 35), lambda: f"eyJ{run(upper, 9)}.eyJ{run(upper, 9)}.{run(upper, 9)}",
        lambda: "https://me:pass@example.org", lambda: "Key ſecret: abcdefghi 😀", lambda: "the words of a token or a password", lambda: "é\n"]
    texts = [pick.choice(["", " ", "😀", "x"]).join(pick.choice(parts)() for _ in range(pick.randint(1, 6))) for _ in range(150)]
    return [None, "", *texts, " ".join(run(hexed, 32) for _ in range(5_000)), "a" * 200_000]


def test_spans_match_a_plain_search(spark):
    texts = made_up_texts()
    ids = [None if i % 50 == 7 else i // 2 for i in range(len(texts))]                # repeated and missing ids
    table = spark.createDataFrame([(i, t, "x", None) for i, t in zip(ids, texts)], "doc_id int, text string, spans string, suspected string")
    got = sorted(((r["id"], [tuple(s) for s in r.spans]) for r in find_secrets(table).collect()), key=repr)
    assert got == sorted(((i, slow_spans(t)) for i, t in zip(ids, texts)), key=repr)
    assert {s[2] for _, spans in got for s in spans} == set(RULES)


def test_empty_table_and_rules_without_trigrams(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    only = find_secrets(spark.createDataFrame([(1, "ab12")], "doc_id int, text string"), rules={"digits": Rule("[0-9]+")}).first()
    assert [tuple(s) for s in only.spans] == [(2, 0, "digits", 4)]
