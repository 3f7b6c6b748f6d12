"""Toxic documents and the sentences that make them so, learned from document labels alone.

Labels say whether a document is toxic, not where. Each sentence gets its own
probability from the words in it, and a document is toxic if at least one of its
sentences is: the sentences' probabilities are combined by noisy-or. Training
through that combination puts the blame on the sentences that explain the labels,
so the fitted model also points at them.

Even a sentence without any learned word has a small chance of being toxic, and over
a long text these would add up. Scores count only what a sentence's words add to that
chance, so no text is toxic for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triptych.llm import words as W

# Labelled documents the model is fitted on, and words it may weigh: both bound its size.
TRAINING_DOCUMENTS = 6_000
FEATURES = 20_000
MIN_DOCUMENTS = 3
# Standard deviations by which a word must be over- or under-represented in toxic documents.
STANDS_OUT = 4.5
SHRINK = 0.05
STEPS = 150
THRESHOLD = 0.3

# Every ASCII character but letters parts words here; only these end a sentence.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


class Model(NamedTuple):
    """Weights of word hashes, sorted by hash, and the score of a sentence without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences of a column of texts: the text of each, and its words with their hashes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word_sentence: np.ndarray
    word_hash: np.ndarray


def _sentences(texts: pa.Array) -> tuple[W.Words, Sentences]:
    words = W.split(texts, lower=True, between=W.NOT_LETTERS)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    ended = np.concatenate([[0], np.cumsum(_ENDS[words.data])])[words.start]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (ended[1:] != ended[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text)) - 1
    sentence = np.cumsum(new) - 1
    return words, Sentences(text[first], words.start[first], words.end[last] if len(first) else first, sentence, W.hashes(words))


def _all_sentences(texts: pa.Array) -> Sentences:
    # A few megabytes at a time: hashing takes many times the memory of the text.
    parts, n_texts, n_sentences = [], 0, 0
    for part in W.slices(pa.record_batch({"text": texts}), "text"):
        found = _sentences(part.column("text"))[1]
        parts.append(
            (
                (found.text + n_texts).astype(np.int32),
                (found.word_sentence + n_sentences).astype(np.int32),
                found.word_hash,
            )
        )
        n_texts += part.num_rows
        n_sentences += len(found.text)
    text, sentence, hashed = (np.concatenate(x) for x in zip(*parts))
    return Sentences(text, text[:0], text[:0], sentence, hashed)


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _combined(p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The chance that at least one of a text's sentences is toxic."""
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=n_texts))


def _evidence(logit: np.ndarray, bias: float) -> np.ndarray:
    """The chance of being toxic that a sentence has beyond one without any learned word."""
    plain = _sigmoid(bias)
    return np.where(logit > bias, (_sigmoid(logit) - plain) / (1 - plain), 0)


def fit(texts: pa.Array, labels: np.ndarray, features: int = FEATURES, steps: int = STEPS) -> Model:
    """Fit word weights to document labels through the noisy-or of sentences."""
    found = _all_sentences(texts)
    rate = float(np.clip(labels.mean() if len(labels) else 0, 1e-3, 0.999))
    start = float(np.log(rate / (1 - rate))) - 4
    if not len(found.text) or labels.min() == labels.max():
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), start)
    # Words that stand out in toxic or in other documents, counted once a document.
    words, word = np.unique(found.word_hash, return_inverse=True)
    word = word.astype(np.int32)
    once = np.unique(word.astype(np.int64) * len(texts) + found.text[found.word_sentence])
    word_of, text_of = once // len(texts), once % len(texts)
    total = np.bincount(word_of, minlength=len(words))
    toxic = np.bincount(word_of, labels[text_of], minlength=len(words))
    surprise = np.abs(toxic - total * rate) / np.sqrt(total * rate * (1 - rate))
    surprise[total < MIN_DOCUMENTS] = 0
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:features])
    chosen = chosen[surprise[chosen] > STANDS_OUT]
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    used = np.flatnonzero(place[word] >= 0)
    feature, sentence = place[word[used]], found.word_sentence[used]

    weights, bias = np.zeros(len(chosen)), start
    seen, seen_bias = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(steps):
        p = _sigmoid(np.bincount(sentence, weights[feature], minlength=len(found.text)) + bias)
        whole = np.clip(_combined(p, found.text, len(texts)), 1e-9, 1 - 1e-9)
        blame = np.where(labels == 1, (1 - whole) / whole, -1.0)[found.text] * p
        slope = np.bincount(feature, blame[sentence], minlength=len(chosen)) - SHRINK * weights
        seen += slope**2
        weights += 0.5 * slope / np.sqrt(seen)
        seen_bias += blame.sum() ** 2
        bias += 0.5 * blame.sum() / np.sqrt(seen_bias)
    return Model(words[chosen], weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model on up to ``documents`` labelled rows, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either,
    and labels without a text, teach nothing. Without any labels, or with only one
    kind of them, there is nothing to tell texts apart by and all score 0.
    """
    picked = (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(documents)
    )
    # At most ``documents`` rows of two numbers, so the broadcast is small.
    rows = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .join(F.broadcast(picked), "doc_id")
        .where("text IS NOT NULL")
        .select("doc_id", "text", "toxic")
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    if not rows.num_rows:
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), -7.0)
    return fit(rows.column("text").chunk(0), rows.column("toxic").to_numpy())


def _scorer(model: Model, threshold: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words, found = _sentences(part.column("text"))
                logit = np.full(len(found.text), model.bias)
                if len(model.words):
                    at = np.minimum(np.searchsorted(model.words, found.word_hash), len(model.words) - 1)
                    hit = model.words[at] == found.word_hash
                    logit += np.bincount(found.word_sentence[hit], model.weights[at[hit]], minlength=len(found.text))
                p = _evidence(logit, model.bias)
                offending: list[list[str]] = [[] for _ in range(part.num_rows)]
                marked = np.flatnonzero(p >= threshold)
                plain = W.split(part.column("text")).data if len(marked) else words.data
                for i in marked:
                    sentence = plain[found.start[i] : found.end[i]].tobytes()
                    offending[found.text[i]].append(sentence.decode("utf-8", "replace"))
                yield pa.record_batch(
                    {
                        "rest": part.column("rest"),
                        "toxicity": _combined(p, found.text, part.num_rows),
                        "toxic_sentences": pa.array(offending, type=pa.list_(pa.string())),
                    }
                )

    return score


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_sentences``, those of at least ``threshold`` alone.

    Null and empty texts, and texts without letters, have no sentences and score 0,
    as do texts of any length whose words say nothing of toxicity.
    Only ``text`` is looked at. Input columns called as the two added ones are
    replaced; all others pass through, and repeated rows are scored each.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_sentences")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("rest"),
        F.col("text").cast("string").alias("text"),
    )
    result = StructType([rows.schema["rest"]]).add("toxicity", "double")
    result = StructType([*result.fields, *StructType.fromDDL("toxic_sentences array<string>").fields])
    return rows.mapInArrow(_scorer(model, threshold), result).select(
        *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(kept)], "toxicity", "toxic_sentences"
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the ids teach nothing and can measure the model."""
    base = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )
