"""Languages by compression, on invented languages. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from triptych.llm.language import identify_language, learn

SYLLABLES = {"aa": ["tion", "the", "ing", "and"], "bb": ["heit", "und", "ße", "ver"], "cc": ["ción", "que", "ado", "los"]}


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 900))]
        rows.append((i, " ".join(words), lang))
    return rows


def test_held_out_documents(spark):
    schema = "doc_id int, text string, lang string"
    known = learn(spark.createDataFrame(corpus(200, 1) + [(900, "x", None), (901, None, "aa")], schema))
    assert sorted(known) == sorted(SYLLABLES)
    got = identify_language(spark.createDataFrame(corpus(150, 2), schema), known).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 148
    assert all(0 <= r.lang_margin <= 1 for r in got)


def test_odd_rows_and_narrow_margins(spark):
    schema = "doc_id int, text string, lang string"
    known = learn(spark.createDataFrame(corpus(60, 1), schema))
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "12 ²½ !?"), (None, "the tion and ing " * 5000), (3, "q")], "doc_id int, text string")
    odd = odd.selectExpr("*", "doc_id AS lang_pred", "1 AS c1")
    got = [r.lang_pred for r in identify_language(odd, known).collect()]
    assert got[:4] == ["und", "und", "und", "aa"] and got[4] in SYLLABLES
    assert identify_language(odd, known, margin=0.2).collect()[4].lang_pred == "und"
    assert identify_language(odd.limit(0), known).count() == 0
    assert identify_language(odd, {}).head().lang_pred == "und"


def test_samples_come_from_anywhere_and_keep_to_the_limit(spark):
    # Made-up texts whose words tell where in the text they stand.
    texts = [" ".join(f"{'é' * (i % 2)}w{k:05d}" for k in range(5000)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*texts, "", None])], "doc_id int, text string, lang string")
    sample = learn(docs, sample_documents=50, dictionary_bytes=20_000)["xx"]
    assert 0.7 * 20_000 < len(sample) <= 20_000 * 1.02
    places = [int(w) for w in re.findall(r"w(\d{5})", sample.decode())]
    assert min(places) < 1000 and max(places) > 4000
