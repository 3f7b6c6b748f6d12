"""Finding licence notices in documents by patience alignment.

A notice rarely matches its template to the letter: names are filled in, words are
dropped or added. Template and text are aligned at the words that occur exactly once
in both, in the longest run that has them in the same order; the gaps between these
anchors are aligned in the same way. The share of the template's words that find
their place is its coverage.

Related licences differ in a word or two, such as a version or "Lesser". A short notice
must hold the words that name its licence, and of templates that fit the same place the
one with the fewest words missing, changed or added is given.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm import words as W

MIN_COVERAGE = 0.8
_WORD = re.compile(r"\w+")
_FOUND = "doc_id bigint, license string, coverage double, start bigint, notice string"

# Templates of up to so many words must have their naming words in the text.
SHORT = 20
# With numbers, the words that tell one licence's short notice from another's.
_NAMING = set(
    "affero apache attribution boost bsd by cc cc0 clause eclipse general gnu isc lesser library mit mozilla nc nd "
    "noderivatives noderivs noncommercial sa sharealike unencumbered".split()
)

# Short notices, and the texts that common licences ask to be kept with a work.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version."
    ),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    ),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": (
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All rights reserved": "All rights reserved.",
    "BSD notice": "Released under the BSD License.",
    "BSD-2-Clause notice": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause notice": "Released under the BSD 3-Clause License.",
    "ISC notice": "Released under the ISC License.",
    "BSL-1.0 notice": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0 notice": "Licensed under CC0 1.0.",
}
for _version in ("1.0", "1.1"):
    TEMPLATES[f"Apache-{_version} notice"] = f"Licensed under the Apache License, Version {_version}."
for _version in ("1.0", "1.1", "2.0"):
    TEMPLATES[f"MPL-{_version} notice"] = f"Licensed under the Mozilla Public License, version {_version}."
for _version in ("1.0", "2.0"):
    TEMPLATES[f"EPL-{_version} notice"] = f"Licensed under the Eclipse Public License, version {_version}."
for _name, _kind, _version in (
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("LGPL-2.0", "Library ", "2"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
):
    TEMPLATES[f"{_name} notice"] = (
        f"This work is licensed under the GNU {_kind}General Public License, version {_version}."
    )
for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_terms}-{_version} notice"] = f"Licensed under CC {_terms} {_version}."
    for _version, _nd, _scope in (("3.0", "NoDerivs", "Unported"), ("4.0", "NoDerivatives", "International")):
        _long = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": _nd}
        TEMPLATES[f"CC-{_terms}-{_version}"] = (
            "This work is licensed under a Creative Commons "
            f"{'-'.join(_long[t] for t in _terms.split('-'))} {_version} {_scope} License."
        )


class Template(NamedTuple):
    """A licence text as words, words of which every good enough match holds one, and those it must hold all of."""

    name: str
    words: list[str]
    marks: list[str]
    naming: set[str]


class Match(NamedTuple):
    """A template's place among a text's words; ``score`` is the words matched less those missing, changed or added."""

    score: int
    first: int
    last: int
    coverage: float
    name: str


def prepare(templates: dict[str, str], min_coverage: float) -> list[Template]:
    """Templates with their marks: one more word than a match may lack, the longest ones."""
    found = []
    for name, text in templates.items():
        words = _WORD.findall(text.lower())
        lacking = int((1 - min_coverage) * len(words) + 1e-9)
        by_length = sorted(Counter(words).items(), key=lambda x: (-len(x[0]), x[0]))
        marks, counted = [], 0
        for word, times in by_length:
            if counted > lacking:
                break
            marks.append(word)
            counted += times
        naming = {w for w in words if w in _NAMING or w.isdigit()} if len(words) <= SHORT else set()
        found.append(Template(name, words, marks, naming))
    return found


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, sorted by first place, whose second places rise."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(ends, b)
        before.append(last[at - 1] if at else -1)
        ends[at : at + 1] = [b]
        last[at : at + 1] = [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Places in ``text`` and ``template`` that patience alignment puts together."""
    matched = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if in_template[w] == 1 and in_text[w] == 1}
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        matched += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(matched)


def _match(words: list[str], a: int, b: int, template: Template, min_coverage: float) -> Match | None:
    """The template's match among ``words[a:b]``, if it is good enough."""
    found = align(words[a:b], template.words)
    size = len(template.words)
    if not found or len(found) / size < min_coverage or not template.naming <= {template.words[j] for _, j in found}:
        return None
    first, last = a + found[0][0], a + found[-1][0]
    if last - first >= 2 * size:
        return None
    # Words in place of others count once, so an unreadable word speaks for no licence.
    off = found[0][1] + size - 1 - found[-1][1]
    off += sum(max(k - i, m - j) - 1 for (i, j), (k, m) in zip(found, found[1:]))
    return Match(len(found) - off, first, last, len(found) / size, template.name)


def _matches(words: list[str], template: Template, min_coverage: float) -> Iterator[Match]:
    size, marks = len(template.words), set(template.marks)
    done = 0
    for at in (i for i, w in enumerate(words) if w in marks):
        if at < done:
            continue
        # Where a notice is repeated, only a window of its own length holds no word of the next one.
        starts = [at - j for j, w in enumerate(template.words) if w == words[at]]
        near = [_match(words, max(done, a), min(len(words), a + size), template, min_coverage) for a in starts]
        if not any(m and m.coverage == 1 for m in near):
            # A match that holds this mark lies within a template's length of it.
            near.append(_match(words, max(done, at - size), min(len(words), at + 2 * size), template, min_coverage))
        # One that starts after this mark is found by its own marks.
        match = max((m for m in near if m and m.first <= at), key=lambda m: m.score, default=None)
        if match:
            yield match
            done = match.last + 1


def _notices(text: str, templates: list[Template], min_coverage: float) -> Iterator[tuple[str, float, int, str]]:
    present = set(_WORD.findall(text.lower()))
    near = [t for t in templates if t.naming <= present and not present.isdisjoint(t.marks)]
    if not near:
        return
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    best = [-2 * len(words)] * len(words)
    kept = []
    for match in sorted((m for t in near for m in _matches(words, t, min_coverage)), key=lambda m: -m.score):
        place = slice(match.first, match.last + 1)
        if max(best[place]) <= match.score:
            best[place] = [match.score] * (match.last + 1 - match.first)
            kept.append(match)
    for match in sorted(kept, key=lambda m: (m.first, m.name)):
        start = spans[match.first][0]
        yield match.name, match.coverage, start, text[start : spans[match.last][1]]


def _scanner(templates: list[Template], min_coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                rows = [
                    (doc_id, *notice)
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                    if text
                    for notice in _notices(text, templates, min_coverage)
                ]
                names = ["doc_id", "license", "coverage", "start", "notice"]
                types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.string()]
                if rows:
                    yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

    return scan


def find_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row per notice found: ``doc_id, license, coverage, start, notice``.

    ``start`` is the notice's first character, ``notice`` its text. Words are compared
    without regard to case and signs. A text may hold several notices, also of one
    licence; where several templates fit the same place, the closest is given, or all
    that are equally close.

    Null, empty and blank texts hold none. A row without a ``doc_id`` is scanned like
    any other, and repeated rows each. Columns but ``doc_id`` and ``text`` are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scanner(prepare(templates, min_coverage), min_coverage), _FOUND)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with how much of its template it covers."""
    return find_licenses(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
