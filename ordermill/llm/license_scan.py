"""Licence notices in documents, found by comparing word bigrams with licence templates.

Texts are lower-cased and stripped of punctuation.  The Dice coefficient of a passage and a template
is 2 |A and B| / (|A| + |B|) over the sets of word bigrams.  Passages are runs of words that begin and
end with a bigram of the template, so neither comment marks nor text around a notice hide it.

A passage that reaches the threshold shares most bigrams with its template, hence at least one of any
choice of the remaining number plus one.  Texts without those chosen bigrams are passed over.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Licence by SPDX identifier, and the notices by which texts name it.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions:",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
}
for _short, _name, _version in [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"),
                                ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]:
    _number = _version.removesuffix(".0")
    _program = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                f"{_name} Public License as published by the Free Software Foundation, ")
    TEMPLATES[f"{_short}-{_version}-only"] = [
        f"This work is licensed under the GNU {_name} Public License, version {_number}.", f"{_program}version {_number} of the License."]
    TEMPLATES[f"{_short}-{_version}-or-later"] = [
        f"{_program}either version {_number} of the License, or (at your option) any later version."]
for _short, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _scope in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        TEMPLATES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License."]
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


class _Notice:
    """A template notice: its bigrams, how many of them a passage must share, the most bigrams that a
    passage may have, and the version numbers that it must name."""

    def __init__(self, name: str, text: str, min_dice: float):
        words = words_of(text)
        self.name, self.grams = name, bigrams(words)
        self.need = max(1, math.ceil(len(self.grams) * min_dice / (2 - min_dice) - 1e-9))
        self.reach = int((len(words) - 1) * (2 - min_dice) / min_dice + 1e-9)
        self.numbers = {w for w in words if w.isdigit()} - {"0"}

    def telling(self) -> list[tuple[str, str]]:
        """The bigrams of the longest words, as many as no matching passage can do without."""
        return sorted(self.grams, key=lambda g: (-len(g[0]) - len(g[1]), g))[:len(self.grams) - self.need + 1]

    def passages(self, words: list[str], grams: list[tuple[str, str]], where: dict, min_dice: float):
        """(shared bigrams, dice, start, end) of the best passage from each bigram of the notice on."""
        at = sorted(i for g in self.grams for i in where.get(g, ()))
        after = 0
        for start, last in zip(at, at[self.need - 1:]):
            if start < after or last - start >= self.reach:
                continue
            seen, shared, best = set(), 0, (0.0, 0, 0)
            for i in range(start, min(start + self.reach, len(grams))):
                if grams[i] not in seen:
                    seen.add(grams[i])
                    if grams[i] in self.grams:
                        shared += 1
                        best = max(best, (2 * shared / (len(seen) + len(self.grams)), shared, i + 1), key=lambda b: b[0])
            dice, shared, end = best
            if dice >= min_dice and self.numbers.issubset(words[start:end + 1]):
                yield shared, dice, start, end
                after = end if dice == 1 else after


def _excerpt(text: str, start: int, end: int) -> str:
    """The text from ``start`` to ``end`` with the punctuation that touches it."""
    before, after = text[max(0, start - 9):start], text[end:end + 9]
    return re.search(r"[^\w\s]*\Z", before)[0] + text[start:end] + re.match(r"[^\w\s]*", after)[0]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, list[str]] = TEMPLATES,
                  min_dice: float = 0.8) -> DataFrame:
    """Per row: ``id`` and ``licenses``, an array of (license, dice, passage): each licence found,
    with the passage most like one of its notices (the first of equals), sorted by licence.

    Where passages of several licences overlap, the licence that accounts for most of the text counts.
    A passage must name the version numbers of its notice.  Null and empty texts have none.  Rows with
    equal ids are scanned one by one; other columns are ignored; an empty table gives an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    known = [n for name, notices in templates.items() for n in (_Notice(name, text, min_dice) for text in notices) if n.grams]
    telling: dict[tuple[str, str], list[_Notice]] = {}
    for notice in known:
        for gram in notice.telling():
            telling.setdefault(gram, []).append(notice)
    anywhere = {gram for notice in known for gram in notice.grams}
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("passage", pa.string())]))

    def scan(text: str | None) -> list[dict]:
        words = words_of(text or "")
        if telling.keys().isdisjoint(zip(words, words[1:])):
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        grams = list(zip(words, words[1:]))
        where: dict[tuple[str, str], list[int]] = {}
        for i, gram in enumerate(grams):
            if gram in anywhere:
                where.setdefault(gram, []).append(i)
        notices = {id(n): n for gram in where if gram in telling for n in telling[gram]}.values()
        found = [(*like, n.name) for n in notices if sum(g in where for g in n.grams) >= n.need
                 for like in n.passages(words, grams, where, min_dice)]
        owner: list[str | None] = [None] * len(grams)
        best: dict[str, tuple[float, int, int]] = {}
        for _, dice, start, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            if set(owner[start:end]) <= {None, name}:
                owner[start:end] = [name] * (end - start)
                best[name] = max(best.get(name, (0.0, 0, 0)), (dice, -start, end))
        return [{"license": name, "dice": dice, "passage": _excerpt(text, spans[-start][0], spans[end][1])}
                for name, (dice, start, end) in sorted(best.items())]

    def run(stream):
        for batch in stream:
            found = pa.array([scan(text.as_py()) for text in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "licenses"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
                                "licenses array<struct<license: string, dice: double, passage: string>>")
