"""The encoder against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc
from array import array

import pytest
from tokenizers import Tokenizer

from triptych.llm.bpe import WORD_FILE, WordPairEncoder, encode_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello, World's end we'RE they'll!'s 'tis 12½ ²",
    "a<|endoftext|>b <|startoftext|> <|endoftext| >",
    "É école ΟΔΟΣ Straße İstanbul 한국어 각 漢字 ẹ́",
    "x\x1cy\x00z q r　s\x85t",
    "🙂🙂🏽 👩‍👩‍👧 ‼️ --- *** ...",
    "th" * 5000,
    "aaaaaaaaaaaaaaaaaaaa" * 300 + "!" * 3000,
    "the " * 3000,
]


@pytest.fixture(scope="module")
def ours():
    with open(FILE, encoding="utf-8") as file:
        return WordPairEncoder(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def made_up(rng: random.Random, length: int) -> str:
    kinds = ["aeinorst", "théàüßñ", "0123456789", " \n", "'.,!-", "Σσ漢한ẹ́", "QWERTY"]
    return "".join(rng.choice(rng.choices(kinds, [9, 2, 1, 2, 1, 0.3, 1])[0]) for _ in range(length))


def test_ids_and_names_equal_the_library(ours, library):
    rng = random.Random(1)
    texts = [t for t in TEXTS if t] + [made_up(rng, rng.randint(1, 400)) for _ in range(400)]
    texts += ["".join(rng.choice("abcdehilnorst") for _ in range(2500)) for _ in range(3)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        got = ours.encode(text)
        assert memoryview(got).cast("I").tolist() == want
        assert ours.decode(got) == library.decode(want, skip_special_tokens=False)


def test_stream_equals_whole_text(ours):
    rng = random.Random(2)
    for n in range(120):
        text = made_up(rng, rng.randint(1, 300)) if n % 20 else "".join(rng.choice("ehinrst") for _ in range(3000))
        cuts = sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 12)))
        pieces = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        parts = list(ours.encode_stream(pieces))
        assert b"".join(parts) == ours.encode(text), pieces
        assert "".join(ours.decode_names(parts)) == ours.decode(ours.encode(text))


def test_stream_finds_special_tokens_and_long_runs_across_pieces(ours):
    texts = ["a<|endoftext|>b <|startoftext|><|endoftext|", "it's'r'e" * 500, "-'r" * 900 + "\t" * 2000 + "x", "5" * 3000 + "\t's",
             "漢字" * 2000 + "!" * 2000 + "'ll" + "é" * 3000 + " end", "\u088f!" * 900 + "a\u088f" * 900]
    for text in texts:
        for step in (1, 7, 1000, 5000):
            pieces = [text[i : i + step] for i in range(0, len(text), step)]
            assert b"".join(ours.encode_stream(pieces)) == ours.encode(text), (text[:20], step)


def test_every_character_equals_the_library(ours, library):
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b !{c}1 " for c in characters[i : i + 64]) for i in range(0, len(characters), 64)]
    for text, ids, want in zip(texts, ours.encode_many(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids == array("I", want.ids).tobytes(), hex(ord(text[1]))


def test_memory_stays_constant_on_one_endless_word(ours):
    tracemalloc.start()
    n_tokens = sum(len(part) // 4 for part in ours.encode_stream("thernint" * 1000 for _ in range(60)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_tokens > 100_000 and peak < 3_000_000


def test_stream_emits_before_a_word_ends(ours):
    sent = []

    def pieces():
        for _ in range(400):
            yield "thernint" * 10
            sent.append(1)

    first = next(ours.encode_stream(pieces()))
    assert first and len(sent) < 40


def test_stream_decodes_to_readable_text(ours):
    ids = memoryview(ours.encode("Ünïque 漢字 it's 5")).cast("I").tolist()
    assert "".join(ours.decode_stream(ids)) == "ünïque 漢字 it 's 5 "


def test_documents_keep_their_other_columns(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, rest string")
    got = encode_documents(docs.withColumn("ids", docs.doc_id), FILE)
    assert got.columns == ["doc_id", "rest", "ids", "decoded"]
    for row in got.collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == array("I", ids).tobytes() and row.rest == "x"
    assert encode_documents(docs.limit(0), FILE).count() == 0
