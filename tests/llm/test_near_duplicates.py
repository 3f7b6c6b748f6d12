"""Near-duplicate groups against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from triptych.llm.near_duplicates import RareShingles, least_matches, near_duplicate_groups, signature


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {x: low if r == high else r for x, r in root.items()}
    return {i: (len(s), root[i], root[i] == i) for i, s in sets}


@pytest.mark.parametrize("block_shingles", [1_000_000, 150])
def test_equals_all_pairs(spark, block_shingles):
    rng = random.Random(3)
    rows = []
    for _ in range(25):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(1, 90))]
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"X{rng.randint(0, 99)}"
            rows.append((rng.choice([" ", "\n"]).join(copy)))
    rows = list(enumerate(rows, start=10)) + [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one TWO"), (6, "two one")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, band int").repartition(4)
    got = near_duplicate_groups(docs, block_shingles=block_shingles).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want
    assert sum(not w[2] for w in want.values()) > 20


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(60):
        x = rng.integers(0, 2**63, 400, dtype=np.uint64)
        errors.append((signature(x[:350]) == signature(x[50:])).mean() - 0.75)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_needed_matches_rise_with_hashes():
    needed = least_matches(0.75, 1e-6)
    assert needed[0] == 0 and needed[16] <= 4 and 65 <= needed[128] <= 80


def test_rare_shingles_lead_to_every_similar_set():
    rng = np.random.default_rng(5)
    common = np.arange(60, dtype=np.uint64)
    sets = []
    for _ in range(300):
        base = np.concatenate([rng.choice(common, rng.integers(1, 50), replace=False), rng.integers(100, 400, rng.integers(0, 30), dtype=np.uint64)])
        sets += [np.unique(base), np.unique(base[rng.random(len(base)) < 0.9]) if len(base) > 1 else base]
    sets = [s for s in sets if len(s)]
    rare = RareShingles(sets, 75)
    similar = 0
    for i, a in enumerate(sets):
        found = set(rare.later(i, 10**9).tolist())
        assert all(j > i for j in found)
        for j in range(i + 1, len(sets)):
            both = len(np.intersect1d(a, sets[j]))
            if 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                similar += 1
                assert j in found
    assert similar > 100


def test_many_half_alike_short_texts_take_seconds(spark):
    # A form of 40 fixed words filled in with 20 words of each text's own, and one real pair.
    form = " ".join(f"form{i}" for i in range(40))
    rows = [(i, form + " " + " ".join(f"v{i}x{k}" for k in range(20))) for i in range(12_000)]
    rows.append((20_000, rows[77][1] + " end"))
    began = time.monotonic()
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).where("NOT kept").collect()
    assert [(r.doc_id, r.component_id) for r in got] == [(20_000, 77)]
    assert time.monotonic() - began < 60


def test_a_very_long_text_finds_its_copy(spark):
    rng = random.Random(8)
    long = " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(200_000))
    docs = spark.createDataFrame([(1, long), (2, long.upper() + " more"), (3, "w1 " * 9)], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == {1: 1, 2: 1, 3: 3}
