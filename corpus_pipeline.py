"""A training corpus from raw documents, as stages that each read what the one before kept.

Each stage takes the session, the documents so far and the folder of tables, and
returns the documents it keeps; the last returns packed training sequences.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.bpe import WORD_FILE
from triptych.llm.near_duplicates import near_duplicate_groups
from triptych.llm.packing import pack_documents
from triptych.llm.quality import keep_good
from triptych.llm.substring_dedup import remove_repeated_passages
from triptych.llm.toxicity import THRESHOLD, score_toxicity, train
from triptych.session import job_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def civil_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model of the labels in ``tables_dir``."""
    model = train(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.where(F.col("toxicity") < THRESHOLD).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; ``n_chars``, if there, is counted anew."""
    kept = remove_repeated_passages(docs).where("n_words > n_removed OR n_words = 0").select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{WORD_FILE}")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is written to the session's shared folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = f"{job_dir(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
