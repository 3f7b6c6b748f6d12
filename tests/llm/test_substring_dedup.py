"""Repeated passages against a direct search over all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from triptych.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, start string, n_words string"


def expected(rows, window):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][a : a + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for a in range(len(w) - window + 1):
            if first[tuple(w[a : a + window])] < i:
                gone.update(range(a, a + window))
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


@pytest.mark.parametrize("hot_windows", [1_000_000, 20])
def test_equals_direct_search(spark, hot_windows):
    rng = random.Random(5)
    phrases = [" ".join(rng.choice("abcdefgh") + rng.choice("xyzé") for _ in range(rng.randint(3, 14))) for _ in range(25)]
    rows = [(i, rng.choice(" \n\t").join(rng.choice(phrases) for _ in range(rng.randint(0, 6)))) for i in range(150)]
    rows += [(200, rows[9][1]), (201, rows[9][1]), (202, None), (203, ""), (204, " \n "), (205, "one " * 3000)]
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in rows], SCHEMA).repartition(5)
    got = remove_repeated_passages(docs, window=8, seed=3, hot_windows=hot_windows).collect()
    want = expected(rows, 8)
    assert len(got) == len(rows)
    assert any(r.n_removed for r in got)
    for r in got:
        assert r.start == "kept"
        assert (r.n_words, r.n_removed, WORD.findall(r.text or "")) == want[r.doc_id]
        assert r.n_removed or r.text == dict(rows)[r.doc_id]


def test_repeated_ids_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs, 8, 3).collect())
    assert got == [(0, 0), (3, 0), (3, 0), (4, 12)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_passages(docs).columns == ["doc_id", "text", "n_words", "n_removed"]
    assert remove_repeated_passages(docs).count() == 0
