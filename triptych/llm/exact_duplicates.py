"""Documents with equal texts, found through an extendible-hash index of fingerprints.

Equal texts meet byte for byte in a grouping, in which each task first merges its
own copies, so a text held by a third of all documents costs one row per task.
What is left of a text is an index entry: its fingerprint, the document that stays
and the number of copies.

The index is laid out in buckets, ranges of fingerprints. A directory has a slot
for each of the first bits' values; a bucket with too many entries is split by one
more bit, until all fit. One task owns a bucket and chains the entries whose
fingerprints collide. Documents then look up their entry by bucket and
fingerprint, and those of a chain by their text as well.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.session import cut_lineage

# Entries in a bucket before it is split.
BUCKET_ENTRIES = 10_000
# Bits by which buckets can be told apart; the directory has at most 2**16 slots.
DIRECTORY_BITS = 16


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z turned into a-z and nothing else changed; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Lower-casing is several times faster, but changes letters outside ASCII too.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _slot(fingerprint: Column) -> Column:
    return F.conv(F.substring(fingerprint, 1, DIRECTORY_BITS // 4), 16, 10).cast("int").alias("slot")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The bucket of every used slot: ``slot, bucket``, a bucket being named by its first slot.

    It is what splitting overfull buckets one bit at a time comes to: a slot belongs to the
    widest range of slots around it, halved from the whole, that holds at most ``bucket_entries``.
    """
    slots = entries.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    first = F.expr(f"shiftleft(shiftright(slot, {DIRECTORY_BITS} - depth), {DIRECTORY_BITS} - depth)")
    halved = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS)))).withColumn("bucket", first)
    # At most 2**17 ranges, for all depths together.
    ranges = halved.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
    fits = ranges.where((F.col("held") <= bucket_entries) | (F.col("depth") == DIRECTORY_BITS))
    return (
        halved.join(F.broadcast(fits), ["depth", "bucket"])
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "bucket"))["bucket"].alias("bucket"))
    )


def exact_duplicates(
    docs: DataFrame,
    bucket_entries: int = BUCKET_ENTRIES,
    fingerprint: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, fingerprint``.

    Texts are equal when they are after turning A-Z into a-z; null is an empty text.
    ``keep_id`` is the largest ``doc_id`` of all equal texts, ``group_size`` their number,
    ``kept`` marks the row with that id. A row without a ``doc_id`` counts as a copy, and
    is kept only if no equal text has an id. Rows that share id and text get the same
    verdict. ``fingerprint`` maps a text to hexadecimal digits, four at least. Other columns
    are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), ascii_lower(F.col("text")).alias("text"))
    group = F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    entries = rows.groupBy("text").agg(*group).select(fingerprint(F.col("text")).alias("fingerprint"), "keep_id", "group_size")
    entries = cut_lineage(entries.select("*", _slot(F.col("fingerprint"))))
    # At most 2**16 rows.
    buckets = F.broadcast(cut_lineage(directory(entries, bucket_entries)))
    chain = Window.partitionBy("bucket", "fingerprint")
    index = cut_lineage(
        entries.join(buckets, "slot").repartition("bucket").withColumn("chained", F.count(F.lit(1)).over(chain))
    )
    repeated = index.where("group_size > 1 AND chained = 1").select("bucket", "fingerprint", "keep_id", "group_size")
    looked_up = rows.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    found = (
        looked_up.select("*", _slot(F.col("fingerprint")))
        .join(buckets, "slot")
        .join(repeated, ["bucket", "fingerprint"], "left")
        # Whoever has no entry here is the only one with its text.
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            "fingerprint",
        )
    )
    chains = index.where("chained > 1").select("fingerprint").distinct()
    if not chains.isEmpty():
        texts = rows.withColumn("fingerprint", fingerprint(F.col("text"))).join(chains, "fingerprint")
        chained = texts.join(texts.groupBy("text").agg(*group), "text").select(found.columns)
        found = found.join(chains, "fingerprint", "left_anti").select(found.columns).unionByName(chained)
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "fingerprint")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with its text, and the text's SHA-256."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return exact_duplicates(docs).withColumnRenamed("fingerprint", "text_sha256")
