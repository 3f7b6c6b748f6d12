"""Batch-keyed tables that streaming jobs write, and the runner that drives a stream.

Each micro-batch writes its output to its own partition, ``batch_id=N``, with
overwrite: when Structured Streaming replays a batch after a failure, the replay
replaces that partition instead of adding to it, so nothing is counted twice.
Together with the query's checkpoint (which records which input was consumed),
a stopped job resumes from saved progress without losing or repeating input.

A table of changes keyed by some columns is read back as its current state by
taking, for each key, the row from the latest batch ("merge on read"). Every
few batches that state is also written as a snapshot under ``_snapshots``, and
reads start from the newest snapshot, so the cost of a read does not grow with
the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_snapshots"
# Every this many batches, a keyed table's current state is written as a snapshot.
SNAPSHOT_EVERY = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of ``table``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows of ``table`` with their ``batch_id``; only batches below ``before`` if given.

    A table no batch has written yet reads as empty with ``schema``.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType(), False)])
    if not exists(spark, table):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(table)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before))
    return df


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key, without ``batch_id``.

    A max over a struct led by the batch id is an ordinary aggregate, so keys
    with many versions are reduced before the shuffle.
    """
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    best = log.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _snapshot_ids(spark: SparkSession, table: str) -> list[int]:
    # Completed snapshots only: a snapshot folder counts once Spark has marked
    # its write as successful.
    folder = f"{table.rstrip('/')}/{SNAPSHOTS}"
    if not exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def current(
    spark: SparkSession, table: str, schema: StructType, keys: list[str], before: int | None = None
) -> DataFrame:
    """The latest row per key over the batches below ``before`` (all batches when ``None``).

    Starts from the newest snapshot taken within that range and applies only
    the batches written after it.
    """
    last = None if before is None else before - 1
    taken = [i for i in _snapshot_ids(spark, table) if last is None or i <= last]
    log = read_batches(spark, table, schema, before)
    if taken:
        upto = max(taken)
        base = spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{SNAPSHOTS}/upto={upto}")
        log = base.withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")).unionByName(
            log.where(F.col(BATCH_COLUMN) > F.lit(upto))
        )
    return latest(log, keys)


def snapshot_if_due(spark: SparkSession, table: str, schema: StructType, keys: list[str], batch_id: int) -> None:
    """After every :data:`SNAPSHOT_EVERY` batches, write the current state of ``table``."""
    if (batch_id + 1) % SNAPSHOT_EVERY:
        return
    state = current(spark, table, schema, keys, before=batch_id + 1)
    state.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{SNAPSHOTS}/upto={batch_id}")


def run_until_caught_up(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop.

    ``checkpoint`` holds the consumed offsets and any operator state; running
    again with the same folder continues where the last run stopped.
    """
    query = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``source`` (a folder or a pattern).

    The schema is taken from the files present at start; ``files_per_batch``
    bounds how many new files one micro-batch takes.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def single_file_pattern(path: str) -> str:
    """A glob that matches exactly the file ``path``.

    File stream sources watch folders or patterns, not a single file; landed
    files normally arrive in a folder, which can be passed as it is.
    """
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"
