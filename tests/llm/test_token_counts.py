"""Token rollups against a recount. All texts are made up for the tests."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from triptych.llm import token_counts
from triptych.llm.bpe import WORD_FILE
from triptych.llm.token_counts import changes, commit, count_tokens, totals

FILE = os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
SCHEMA = "doc_id int, text string, source string, lang string"


def recount(rows, version):
    library, sums = Tokenizer.from_file(FILE), {}
    for _, text, source, lang in rows:
        documents, tokens = sums.get((source, lang, version), (0, 0))
        more = len(library.encode(text or "", add_special_tokens=False).ids)
        sums[source, lang, version] = documents + 1, tokens + more
    return sums


def read(spark, rollup):
    return {tuple(r)[:3]: tuple(r)[3:] for r in totals(spark, rollup).collect()}


def test_inserts_deletes_and_revisions(spark, scratch):
    first = [(1, "one two three", "a", "en"), (2, None, "a", None), (3, "", None, "en"), (4, "gone soon", "b", "de"), (4, "gone soon", "b", "de")]
    docs = spark.createDataFrame(first, SCHEMA).selectExpr("*", "5 AS n_tokens")
    old = count_tokens(docs, FILE, "v1")
    assert read(spark, scratch) == {}
    assert commit(changes(None, old), scratch, "0")
    assert read(spark, scratch) == recount(first, "v1")
    assert not commit(changes(None, old), scratch, "0")
    assert read(spark, scratch) == recount(first, "v1")

    revised = [(1, "one two three four, five!", "a", "en")]
    new = count_tokens(spark.createDataFrame(revised, SCHEMA), FILE, "v1")
    assert commit(changes(old.where("doc_id = 1"), new), scratch, "1")
    assert commit(changes(old.where("doc_id = 4"), None), scratch, "2")
    assert read(spark, scratch) == recount(revised + first[1:3], "v1")

    again = count_tokens(spark.createDataFrame(revised, SCHEMA), FILE, "v2")
    commit(changes(new, again), scratch, "3")
    assert read(spark, scratch) == recount(revised, "v2") | recount(first[1:3], "v1")


def test_an_unfinished_batch_does_not_count(spark, scratch):
    counts = count_tokens(spark.createDataFrame([(1, "x", "a", "en")], SCHEMA), FILE, "v1")
    commit(changes(None, counts), scratch, "0")
    counts.selectExpr("source", "lang", "tokenizer_version", "9L AS n_documents", "n_tokens").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{scratch}/batch=1")
    assert read(spark, scratch) == {("a", "en", "v1"): (1, 1)}
    assert commit(changes(None, counts), scratch, "1")
    assert read(spark, scratch) == {("a", "en", "v1"): (2, 2)}


def test_a_feed_in_batches_ends_at_the_full_count(spark, scratch, monkeypatch):
    rows = [(i if i % 9 else None, "some words to count " * (i % 5), "ab"[i % 2], None) for i in range(80)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    seen = []

    def watched(changed, rollup, batch):
        deletes = changed.where("n_documents < 0").count()
        seen.append((commit(changed, rollup, batch), deletes > 0))
        return seen[-1][0]

    monkeypatch.setattr(token_counts, "commit", watched)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in token_counts.token_counts(spark, scratch).collect()}
    assert got == recount(rows, WORD_FILE.removesuffix(".json"))
    assert (True, False) in seen and (True, True) in seen and any(not new for new, _ in seen)


def test_many_groups_are_summed_by_many_tasks(spark, scratch):
    counts = spark.range(5000).selectExpr(
        "id AS doc_id", "CONCAT('site', id) AS source", "'en' AS lang", "'v1' AS tokenizer_version", "1L AS n_tokens"
    )
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        commit(changes(None, counts), scratch, "0")
    finally:
        spark.conf.set(name, before)
    assert len(spark.read.parquet(f"{scratch}/batch=0").inputFiles()) > 1
    assert totals(spark, scratch).count() == 5000
