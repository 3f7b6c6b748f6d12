"""Licence notices among other words. All surrounding texts are made up for the tests."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from triptych.llm.licenses import TEMPLATES, align, find_licenses, prepare

FILLER = ["and", "the", "under", "moss", "ble", "in", "version", "of", "rain", "copy", "work"]


def test_finds_every_template_in_prose(spark):
    rng = random.Random(8)
    rows = []
    for i in range(200):
        name = rng.choice([None, *TEMPLATES])
        words = rng.choices(FILLER, k=rng.randint(0, 400))
        if name:
            notice = TEMPLATES[name].split()
            if len(notice) > 20:
                for _ in range(len(notice) // 12):
                    notice[rng.randrange(len(notice))] = "CHANGED"
            words.insert(rng.randint(0, len(words)), " ".join(notice))
        rows.append((i, " ".join(words), name))
    docs = spark.createDataFrame(rows, "doc_id int, text string, license string")
    found = {}
    for r in find_licenses(docs).collect():
        assert r.coverage >= 0.8 and rows[r.doc_id][1][r.start :].startswith(r.notice)
        found.setdefault(r.doc_id, set()).add(r.license)
    for i, _, name in rows:
        assert (name in found[i]) if name else i not in found


def test_odd_rows(spark):
    text = "RELEASED, under the MIT license " * 2 + "x " * 30000 + TEMPLATES["CC-BY-NC-4.0 notice"]
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, text), (4, "license"), (4, "license")], "doc_id int, text string")
    got = find_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(None, "CC-BY-NC-4.0 notice"), (None, "MIT notice"), (None, "MIT notice")]
    assert find_licenses(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("abcdefgh"), max_size=25), st.lists(st.sampled_from("abcdefgh"), max_size=25))
def test_alignment_is_a_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(text, text)) == len(text)


def test_a_good_match_holds_a_mark():
    for template in prepare(TEMPLATES, 0.8):
        others = [w for w in template.words if w not in template.marks]
        assert len(others) < 0.8 * len(template.words)


def test_related_licences_get_their_own_names(spark):
    cases = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0 notice",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1 notice",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 notice",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0 notice",
        "Licensed under CC BY 4.0.": "CC-BY-4.0 notice",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0 notice",
        "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0 notice",
        "Released under the BSD License.": "BSD notice",
        "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0 notice",
        "Copyright 2020 A. Moss. All rights reserved.": "All rights reserved",
        "Released under the Moss License.": None,
        TEMPLATES["GPL"].replace("version 3", "version 2"): "GPL-2.0",
        TEMPLATES["BSD-3-Clause"]: "BSD-3-Clause",
        TEMPLATES["BSD-2-Clause"]: "BSD-2-Clause",
        TEMPLATES["Apache-2.0"]: "Apache-2.0",
    }
    rows = [(i, f"Rain on moss. {text} More rain.") for i, text in enumerate(cases)]
    got = sorted((r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert got == [(i, name) for i, name in enumerate(cases.values()) if name]


def test_repeated_notices_after_other_text(spark):
    names = ["GPL-3.0 notice", "CC-BY-4.0 notice", "MIT", "All rights reserved"]
    rows = [(i, "rain on moss " * 60 + f"{TEMPLATES[name]}\n" * 3 + "more rain") for i, name in enumerate(names)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in got) == [(i, name, 1) for i, name in enumerate(names) for _ in range(3)]
    assert len({(r.doc_id, r.start) for r in got}) == 12
