"""Phrases and their scores against counting everything in one place. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from triptych.llm import phrases
from triptych.llm.phrases import collocations, phrase_counts

DOCS = "doc_id bigint, text string, lang string, phrase string, n int"


def count(rows, max_words):
    found, total = Counter(), Counter()
    for text, lang in rows:
        text, lang = re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                found.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    return found, total


def expected(rows, min_count, max_words=5, top=2000):
    found, total = count(rows, max_words)
    frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 2}
    inside = set()
    for (lang, *words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                part = (lang, *words[i:j])
                if j - i < len(words) and a >= found[part]:
                    inside.add(part)
    scored = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = found[lang, *words[:k]], found[lang, *words[k:]]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rows, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return rows


def documents(n=300):
    rng = random.Random(2)
    words = ["New", "york", "of", "the", "the", "é", "ß2", "a\x1fb", "𝒳", "United", "states", "x"]
    rows = []
    for _ in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60)))
        if rng.random() < 0.3:
            text += " as a matter of fact"
        rows.append((text, rng.choice(["en", "en", "en", "de", None, ""])))
    return rows + [(None, "en"), ("", "fr"), (" .\n", "fr"), ("the x " * 30_000, "en")]


def table(spark, rows, parts=7):
    return spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], DOCS).repartition(parts)


@pytest.mark.parametrize("shard_bytes", [32 << 20, 1000])
def test_equals_counting_everything(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rows = documents()
    got = [tuple(r) for r in collocations(table(spark, rows), min_count=15).orderBy("lang", "rank").collect()]
    assert got == expected(rows, 15)
    assert {len(r[2].split(" ")) for r in got} == {2, 3, 4, 5}


def test_counts_are_whole(spark):
    rows = documents()
    found, total = count(rows, 3)
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(table(spark, rows), min_count=9, max_words=3).collect()}
    want = {(lang, " ".join(words)): n for (lang, *words), n in found.items() if n >= 9}
    assert {k: n for k, n in got.items() if k[1] is not None} == want
    assert {k[0]: n for k, n in got.items() if k[1] is None and n} == {k: n for k, n in total.items() if n}


def test_first_phrases_only(spark):
    rows = documents(100)
    got = [tuple(r) for r in collocations(table(spark, rows), min_count=3, top=5).orderBy("lang", "rank").collect()]
    assert got == expected(rows, 3, top=5)


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(table(spark, [(None, None), ("", "en")])).count() == 0


def test_candidates_are_those_that_may_be_frequent():
    # Two shards that leave out what they hold once; hashes stand for phrases.
    shards = [({1: 9, 2: 3, 3: 2, 4: 2}, 1), ({1: 5, 2: 6, 3: 7}, 1)]
    rows = []
    for found, share in shards:
        hashes, counts = np.array([*found], dtype=np.uint64), np.array([*found.values()])
        rows += phrases._reports(hashes, counts, share, n_parts=1).to_pylist()
    key = lambda *hashes: sorted(phrases.bitmaps.cells_of(np.array(hashes, dtype=np.uint64), 1 << 32).tolist())
    assert phrases._may_reach(10, rows).tolist() == key(1)
    assert phrases._may_reach(9, rows).tolist() == key(1, 2, 3)
    # The last may have been left out once by the second shard.
    assert phrases._may_reach(3, rows).tolist() == key(1, 2, 3, 4)


def test_every_part_learns_the_share_of_every_shard():
    rows = phrases._reports(np.array([5], dtype=np.uint64), np.array([4]), 2, n_parts=3).to_pylist()
    assert [(row["part"], row["share"], len(row["keys"]), len(row["beyond"])) for row in rows] == [(0, 2, 0, 0), (1, 2, 0, 0), (2, 2, 4, 4)]
