"""Spark session settings and the shared folder for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are designed for: adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# A task joins and groups at most about this many order lines, which takes it a few hundred MB.
ROWS_PER_TASK = 250_000
FIRST_CUT = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# How much a task gets of a file, and of small shuffle partitions merged by adaptive execution.
TASK_SHARES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def cut_shuffles_for(spark: SparkSession, rows: int) -> None:
    """Makes the session cut tables of ``rows`` rows finely enough for a task's memory.

    A fixed number of shuffle partitions would let each task's share grow with the tables.
    The number is only ever raised, and adaptive execution merges partitions that turn out
    small.  ``TASK_SHARES`` limit what it merges, also where there are partitions enough; they
    are set only where the session has no setting of its own.
    """
    wanted = -(-rows // ROWS_PER_TASK)
    if wanted > int(spark.conf.get(FIRST_CUT, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_CUT, str(wanted))
    for name, size in TASK_SHARES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and streaming state go below it, so that any executor
    can read them after another one is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every node can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/shopledger/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df``, written to a new folder below the checkpoint root and read from there.

    Like a checkpoint it is computed once and survives the loss of an executor.  It takes a
    fraction of a checkpoint's space, and later steps read only the columns they need.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
