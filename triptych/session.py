"""Session-level helpers: the shared folder for checkpoints, run output and state.

Iterative and streaming jobs cut lineage and keep state in the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be on storage every executor
can reach (HDFS, an object store, a shared mount), so work survives the loss of
an executor. The library reads the setting from the session and never changes a
configured value. Only a single-machine session (``local`` master), where every
task runs on one host, gets a fresh private folder when none is configured; on a
cluster a missing setting is an error.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder and make sure it is Spark's checkpoint folder."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="triptych-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` under the shared folder; reruns reuse it."""
    return f"{shared_dir(spark)}/triptych/{job}"


def input_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of ``job`` for one input folder, so that runs on other inputs leave it alone."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_dir(spark, job)}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint (not a local one) is used, so the data outlives the
    executor that computed it, and the partitioning of ``df`` is kept.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and read it back, without its lineage.

    Spark takes the product of both sides for the size of a join, and a checkpoint
    keeps that estimate: in a loop over joins its digits double every round, until
    planning takes longer than the work, and no table ever counts as small. A stored
    table has the size of its files, so small ones are broadcast again.
    """
    spark = df.sparkSession
    shared_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_by(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`store`, with the rows dealt and sorted by ``column``.

    Joins on that column then move the other side only, however often the table is read.
    All rows of one value are read by one task.
    """
    spark = df.sparkSession
    shared_dir(spark)
    name = f"by_{column}_{uuid.uuid4().hex}"
    path = f"{spark.sparkContext.getCheckpointDir()}/tables/{name}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(parts, column).write.bucketBy(parts, column).sortBy(column)
    dealt.option("path", path).option("compression", "zstd").format("parquet").saveAsTable(name)
    table = spark.table(name)
    # Only the name goes; the files stay, and so does what was read of their layout.
    spark.sql(f"DROP TABLE {name}")
    return table
