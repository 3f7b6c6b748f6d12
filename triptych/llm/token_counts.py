"""Token totals kept current by signed changes instead of recounting.

A rollup is a folder of committed batches. Each holds sums of signed changes for
every source, language and tokenizer version: a new document adds its tokens, a
deleted one takes them away, a recounted one does both. Sums of sums are totals, so
a batch costs what changed, in any order, and reading adds up small tables.

A batch is committed once, under its own id. Committing the same id again changes
nothing, so a job can be repeated after a failure without counting twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm import words as W
from triptych.llm.bpe import WORD_FILE, encoder
from triptych.session import job_dir
from triptych.streaming.tables import exists

KEYS = ("source", "lang", "tokenizer_version")
_COUNTED = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"
_TOTALS = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"


def _counter(file, version: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(file.value)
        for batch in batches:
            for part in W.slices(batch, "text"):
                ids = coder.encode_many(part.column("text").to_pylist())
                yield pa.record_batch(
                    {
                        **{c: part.column(c) for c in ("doc_id", "source", "lang")},
                        "tokenizer_version": pa.array([version] * len(ids), type=pa.string()),
                        "n_tokens": np.array([len(i) // 4 for i in ids], dtype=np.int64),
                    }
                )

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer_version, n_tokens`` for each row; a null text has no tokens."""
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    types = {"doc_id": "bigint", "source": "string", "lang": "string", "text": "string"}
    return docs.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()]).mapInArrow(
        _counter(shared, version), _COUNTED
    )


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed changes that turn the counts ``before`` into the counts ``after``.

    Either may be missing: only ``after`` means inserts, only ``before`` deletes. For
    revised documents pass their old and their new counts. Unchanged rows given on
    both sides cancel out when the changes are summed.
    """
    sides = [
        counts.select(*KEYS, F.lit(sign).cast("bigint").alias("n_documents"), (sign * F.col("n_tokens")).alias("n_tokens"))
        for counts, sign in ((before, -1), (after, 1))
        if counts is not None
    ]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))


def commit(changed: DataFrame, rollup: str, batch: str) -> bool:
    """Add signed changes to ``rollup`` as ``batch``; False if that batch is already in.

    Only one job may commit a given batch at a time. A batch counts once Spark has
    marked its files complete, so one that broke off is written again.
    """
    folder = f"{rollup.rstrip('/')}/batch={batch}"
    if exists(changed.sparkSession, f"{folder}/_SUCCESS"):
        return False
    totals = _summed(changed).where("n_documents != 0 OR n_tokens != 0")
    totals.write.mode("overwrite").parquet(folder)
    return True


def _committed(spark: SparkSession, rollup: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{rollup.rstrip('/')}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [status.getPath().getParent().toString() for status in found or []]


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current documents and tokens for each source, language and tokenizer version.

    A null source or language is a group of its own. Groups whose documents are all
    gone are left out; a rollup without batches is empty.
    """
    folders = _committed(spark, rollup)
    if not folders:
        return spark.createDataFrame([], _TOTALS)
    return _summed(spark.read.schema(_TOTALS).parquet(*folders)).where("n_documents != 0 OR n_tokens != 0")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new rollup fed in batches.

    Some documents are first loaded as half their text and revised later, some are
    deleted and come back, some arrive late, and one batch is committed twice. In the
    end each document counts once, as it is in the table.
    """
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    file, version = f"{os.environ['TOKENIZER_DIR']}/{WORD_FILE}", WORD_FILE.removesuffix(".json")
    folder = f"{job_dir(spark, 'token_counts')}/{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(8))
    revised, withdrawn, late = part == 0, part == 1, part == 2
    # Counts are small beside the texts, and several batches need them.
    drafts = docs.where(revised).withColumn("text", F.expr("left(text, CAST(length(text) / 2 AS INT))"))
    count_tokens(docs, file, version).write.parquet(f"{folder}/counts")
    count_tokens(drafts, file, version).write.parquet(f"{folder}/drafts")
    counts, drafts = spark.read.parquet(f"{folder}/counts"), spark.read.parquet(f"{folder}/drafts")
    rollup = f"{folder}/rollup"
    commit(changes(None, counts.where(~revised & ~late).unionByName(drafts)), rollup, "load")
    commit(changes(counts.where(withdrawn), None), rollup, "deletes")
    for _ in range(2):
        commit(changes(drafts, counts.where(revised)), rollup, "revisions")
    commit(changes(None, counts.where(withdrawn | late)), rollup, "arrivals")
    return totals(spark, rollup)
