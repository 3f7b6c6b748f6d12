"""Packed sequences hold every token once, without gaps. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triptych.llm.bpe import WORD_FILE
from triptych.llm.packing import pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


@pytest.mark.parametrize("block_tokens", [1_000_000, 3000])
def test_every_token_once_and_little_padding(spark, block_tokens):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "on", "mats"]) for _ in range(int(rng.expovariate(1 / 300)))) for _ in range(300)]
    texts += [None, "", "  ", "a " * 9000]
    rows = list(enumerate(texts)) + [(5, "twice"), (5, "twice"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("start", F.lit("clash"))
    pieces = pack_documents(docs.coalesce(2), FILE, block_tokens=block_tokens).collect()
    library = Tokenizer.from_file(FILE)
    want = sorted(tuple(library.encode(t or "", add_special_tokens=False).ids + [1]) for _, t in rows)

    sequences, found = defaultdict(list), defaultdict(dict)
    for p in pieces:
        ids = memoryview(p.ids).cast("I").tolist()
        assert len(ids) == p.length > 0 and p.start + p.length <= p.doc_tokens
        sequences[p.sequence_id].append((p.offset, p.length, p.sequence_length))
        if p.doc_id not in (5, None):
            found[p.doc_id][p.start] = ids
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _, _ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n, _ in parts) == parts[0][2] <= 2048
    whole = {d: tuple(i for s in sorted(x) for i in x[s]) for d, x in found.items()}
    assert all(whole[d] == tuple(library.encode(t or "", add_special_tokens=False).ids + [1]) for d, t in rows if d not in (5, None))
    assert sum(p.length for p in pieces) == sum(map(len, want))
    padded = [x[0][2] for x in sequences.values() if x[0][2] & (x[0][2] - 1)]
    assert len(padded) <= 2


def test_steps_hold_equal_tokens(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 900)) for i in range(400)], "doc_id int, text string").coalesce(1)
    steps = defaultdict(dict)
    for p in pack_documents(docs, FILE, step_tokens=8192).collect():
        steps[p.sequence_length, p.step_group][p.sequence_id] = p.sequence_length
    totals = defaultdict(list)
    for (length, _), sequences in sorted(steps.items()):
        totals[length].append(sum(sequences.values()))
    assert all(t == 8192 for x in totals.values() for t in x[:-1])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pack_documents(docs, FILE).count() == 0
