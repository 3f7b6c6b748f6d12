"""Groups of equal texts against plain grouping. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from triptych.llm.exact_duplicates import directory, equal_documents, exact_duplicates

DOCS = "doc_id bigint, text string, slot int, bucket string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[lower(text)].append(doc)
    keep = {t: max((d for d in ids if d is not None), default=None) for t, ids in groups.items()}
    return sorted(
        (str(d), str(keep[lower(t)]), len(groups[lower(t)]), keep[lower(t)] in (d, None)) for d, t in rows
    )


def found(df):
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in df.collect())


def documents():
    rng = random.Random(11)
    texts = [None, "", " ", "É", "é", "İ", "i", "Same", "sAME", "same ", "x" * 300_000, "X" * 300_000]
    texts += [f"text {rng.randint(0, 150)}" for _ in range(400)] + ["hot"] * 300
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(None, "hot"), (None, "alone"), (None, "alone"), (3, texts[3])]


@pytest.mark.parametrize("bucket_entries", [10_000, 5])
@pytest.mark.parametrize("digits", [64, 1])
def test_equals_grouping(spark, bucket_entries, digits):
    def fingerprint(text):
        # With one digit of sixteen, most texts collide.
        return F.rpad(F.substring(F.sha2(text, 256), 1, digits), 64, "0")

    rows = documents()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], DOCS).repartition(6)
    assert found(exact_duplicates(docs, bucket_entries, fingerprint)) == expected(rows)


def test_overfull_buckets_are_split(spark):
    rng = random.Random(1)
    slots = [rng.randrange(1 << 16) for _ in range(2000)] + [77] * 60
    entries = spark.createDataFrame([(s,) for s in slots], "slot int")
    bucket_of = {r.slot: r.bucket for r in directory(entries, 50).collect()}
    assert set(bucket_of) == set(slots)
    sizes = defaultdict(int)
    for s in slots:
        sizes[bucket_of[s]] += 1
    assert {b for b, n in sizes.items() if n > 50} == {77}
    # Buckets are ranges that do not overlap.
    assert [bucket_of[s] for s in sorted(bucket_of)] == sorted(bucket_of.values())


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_query_digests(spark, tmp_path):
    rows = documents()[:50]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = equal_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r.doc_id: r.text_sha256 for r in got.collect()} == {
        d: hashlib.sha256(lower(t).encode()).hexdigest() for d, t in rows
    }
