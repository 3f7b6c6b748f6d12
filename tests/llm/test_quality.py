"""Quality measures against plain Python counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from triptych.llm.quality import RULES, cheapest_order, judge, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for found in at.values() if len(found) > 1 for i in found for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed)


def texts():
    rng = random.Random(6)
    vocabulary = ["the", "ünder", "of$", "🙂x", "cat", "<b>", "mat", "sat"]
    phrases = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(12)]
    made = [rng.choice([" ", "\n", "\t", "\n\n "]).join(rng.choices(phrases, k=rng.randint(0, 14))) for _ in range(200)]
    return made + [None, "", " \n\r ", "\x1c \x00 a", "word " * 20000, "a b c d e f g h", "\n".join(["one two three four"] * 3)]


def test_measures_equal_plain_counts(spark):
    rows = list(enumerate(texts())) + [(0, texts()[0]), (None, "x")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id int, text string, n_words int")
    got = judge(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][1] if r.doc_id is not None else "x"
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text)
        assert not (r.base_failed and r.kept)


def test_order_of_rules_never_changes_the_verdict(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id int, text string")
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert {r.doc_id for r in keep_good(docs, RULES[::-1]).collect()} == kept
    assert sorted(r.name for r in cheapest_order(docs)) == sorted(r.name for r in RULES)


def test_clean_text_stays_and_junk_goes(spark):
    rng = random.Random(7)
    clean = " ".join("".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(200)) + ". Done!"
    junk = [clean.upper().replace(" ", "!! "), clean.replace(" ", "*** "), clean.replace(" ", " | "), "spam " * 100]
    docs = spark.createDataFrame(list(enumerate([clean, *junk])), "doc_id int, text string")
    assert [r.doc_id for r in keep_good(docs).collect()] == [0]
    assert keep_good(docs.limit(0)).count() == 0
