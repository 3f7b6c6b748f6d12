"""Quality rules as a short-circuit cascade of built-in expressions.

A document is kept if no rule rejects it, whatever the order of the rules; so the
order is free to be the cheapest. Each rule runs over a small sample, which gives
its time and the share it rejects, and the rules are tried in the order of
rejections per second. The first that rejects ends the work on a document.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.session import cut_lineage

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Rows on which rules are timed. They only set the order in which rules are tried.
SAMPLE_ROWS = 500
# Measures that are given for every document, rejected or not.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Measures = Callable[[str], Column]


class Rule(NamedTuple):
    """A named reason to reject a document, as a condition on its measures."""

    name: str
    rejects: Callable[[Measures], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m("n_words") < 20),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 30 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("shouting", lambda m: 10 * m("n_exclamations") > 3 * m("n_words")),
    Rule("echoes", lambda m: 10 * m("n_echoes") > 3 * m("n_words")),
    Rule("word_length", lambda m: F.abs(2 * m("word_chars") - 17 * m("n_words")) > 13 * m("n_words")),
    Rule("repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    # ``body`` may use ``value`` many times; it is computed once, and only if the result is needed.
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("bigint")


def _lines(text: Column) -> Column:
    # Lines that hold a word.
    return F.filter(F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(WHITE)) != "")


def _covered(windows: Column) -> Column:
    """Words under the windows that occur at least twice, given each window's hash."""

    def twice(ranked: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ranked, i)["hash"] == F.get(ranked, j)["hash"], F.lit(False))
        marked = F.transform(ranked, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["at"]))
        return F.array_sort(F.array_compact(marked))

    def words_under(at: Column) -> Column:
        reach = F.transform(
            at, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT_WINDOW)))
        )
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, x: total + x)

    ranked = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return _let(ranked, lambda r: _let(twice(r), words_under))


def _repeat_words(words: Column) -> Column:
    none = F.lit(0).cast("bigint")

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.size(hashes) - (REPEAT_WINDOW - 1))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, REPEAT_WINDOW)]))

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), none).otherwise(_covered(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= REPEAT_WINDOW, none).otherwise(
        _let(hashes, lambda h: _let(windows(h), counted))
    )


def split_words(text: Column) -> Column:
    """The words of ``text``; none for null."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", -1), "")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, each as an expression on ``text`` and its ``words``; all are zero for null.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_exclamations``; ``n_echoes``, words equal to the one before; ``n_lines`` that hold a word and ``n_dup_lines`` of them that
    equal an earlier one; ``n_repeat_words``, words in runs of eight that occur
    twice or more in the text.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.char_length(F.translate(text, WHITE, "")).cast("bigint"),
        "n_symbols": _count(text, SYMBOLS),
        "n_exclamations": _count(text, "!"),
        "n_echoes": F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("bigint"),
        "n_lines": F.size(_lines(text)).cast("bigint"),
        "n_dup_lines": _let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": _repeat_words(words),
    }


def cheapest_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second over the first ``sample_rows`` rows, most first."""
    sample = cut_lineage(docs.select(F.col("text").cast("string").alias("text")).limit(sample_rows))

    def timed(condition: Column) -> tuple[float, float]:
        rejects = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("double")))
        began = time.perf_counter()
        share = rejects.head()[0]
        return time.perf_counter() - began, share or 0.0

    timed(F.col("text").isNull())
    idle, _ = timed(F.col("text").isNull())
    gains = {}
    for rule in rules:
        seconds, share = timed(~_kept([rule], F.col("text")))
        gains[rule.name] = share / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def _verdict(rules: list[Rule], of: Measures) -> Column:
    # CASE tries its conditions in order and stops at the first that holds.
    chain = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        chain = chain.when(rule.rejects(of), F.lit(False))
    return chain.otherwise(F.lit(True))


def _kept(rules: list[Rule], text: Column) -> Column:
    # The words are split once, for all rules.
    return _let(split_words(text), lambda words: _verdict(rules, measures(text, words).__getitem__))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` no rule rejects, with all their columns.

    Null, empty and blank texts have no words and go with the default rules.
    Repeated rows are judged each; only ``text`` is looked at.
    """
    return docs.where(_kept(cheapest_order(docs, rules), F.col("text")))


def judge(docs: DataFrame, report: tuple[str, ...] = REPORTED, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row's ``doc_id`` with the measures named in ``report``, ``base_failed`` and the verdict ``kept``.

    ``base_failed`` marks rows that one of :data:`BASE_RULES` rejects; they are never kept.
    Measures that are not reported are computed only where the cascade gets to them.
    """
    order = cheapest_order(docs, rules)
    text = F.col("text")

    def judged(words: Column) -> Column:
        found = measures(text, words)
        reported = F.struct(*[found[name].alias(name) for name in report])

        def verdicts(known: Column) -> Column:
            of = lambda name: known[name] if name in report else found[name]
            passed = _verdict(list(BASE_RULES), of)
            return F.struct(known.alias("found"), (~passed).alias("base_failed"), (passed & _verdict(order, of)).alias("kept"))

        return _let(reported, verdicts)

    row = docs.select("doc_id", F.explode(F.transform(F.array(split_words(text)), judged)).alias("row"))
    return row.select("doc_id", "row.found.*", "row.base_failed", "row.kept")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return judge(docs)
