"""Toxicity from document labels, on invented words. All texts and labels are made up for the tests."""

from __future__ import annotations

import random

from triptych.llm.toxicity import score_toxicity, train

BAD = ["grobnik", "zlort", "fümpel"]


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [[rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(1, 12))] for _ in range(rng.randint(1, 9))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            for _ in range(2):
                sentences[rng.randrange(len(sentences))].insert(0, rng.choice(BAD))
        rows.append((i + 1000 * seed, ". ".join(" ".join(s) for s in sentences) + ".", toxic))
    return rows


def test_held_out_documents_and_their_sentences(spark):
    rows = corpus(600, 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train(docs, docs)
    fresh = corpus(300, 2)
    scored = score_toxicity(spark.createDataFrame(fresh, "doc_id bigint, text string, label int"), model).collect()
    right = sum((r.toxicity >= 0.3) == bool(r.label) for r in scored)
    assert right >= 290
    found = [s for r in scored for s in r.toxic_sentences]
    assert found and all(any(b in s for b in BAD) for s in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, f"{w} x y. Fine", w == "zlort") for i, w in enumerate(["zlort", "good"] * 40)], "doc_id int, text string, toxic boolean")
    model = train(docs, docs)
    odd = [(None, None), (1, ""), (1, "12 !!"), (2, "ZLORT x. " + "good day. " * 5000), (2, "x\n\n.")]
    rows = spark.createDataFrame(odd, "doc_id int, text string").selectExpr("*", "7 AS toxicity", "'a' AS c0")
    got = score_toxicity(rows, model).collect()
    assert [r.toxicity for r in got[:3]] == [0, 0, 0]
    assert got[3].toxicity > 0.3 and got[3].toxic_sentences == ["ZLORT x"] and got[3].c0 == "a"
    assert score_toxicity(rows.limit(0), model).count() == 0


def test_without_labels_scores_are_low(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id int, text string")
    model = train(docs, docs.selectExpr("doc_id", "CAST(NULL AS INT) AS toxic"))
    assert score_toxicity(docs, model).head().toxicity < 0.01


def test_length_alone_is_not_toxic(spark):
    rows = corpus(600, 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    clean = "\n".join(text for _, text, toxic in corpus(2000, 3) if not toxic)
    assert len(clean.split()) > 20_000
    long = spark.createDataFrame([(1, clean), (2, f"{clean}\n{BAD[0]} {BAD[1]} a.")], "doc_id int, text string")
    got = score_toxicity(long, train(docs, docs)).collect()
    assert got[0].toxicity < 0.3 <= got[1].toxicity and not got[0].toxic_sentences
    unlabelled = train(docs, docs.where("false"))
    assert [r.toxicity for r in score_toxicity(long, unlabelled).collect()] == [0, 0]
