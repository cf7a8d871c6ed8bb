"""Where jobs keep intermediate and output tables.

Jobs never pick a machine-local folder: they work under the shared
folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Rows that are read many times are dealt into parts of about this many bytes of their source,
PASS_BYTES = 32 * 2**20
# but into at most this many parts for each core.
MAX_ROUNDS = 4


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/centroidal/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def spread_for_passes(df):
    """Deal the rows evenly over all cores and store them, for work that reads them many times.

    Unlike :func:`spread` this shuffles an input of any size once: a large file
    with few row groups would otherwise keep few cores busy in every pass. The
    rows are stored as a checkpoint and not cached, so that Spark ML
    caches them in its own form, which its iterations read several times faster.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    rounds = 1 + _estimated_bytes(df) // (PASS_BYTES * cores)
    return df.repartition(cores * min(rounds, MAX_ROUNDS)).checkpoint(eager=True)


def _estimated_bytes(df) -> int:
    """The optimizer's size estimate, which runs nothing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df):
    """Give CPU-heavy work on a small input at least one partition per core.

    A small input read from one file split arrives as one partition and
    would run on one core; it is then spread round-robin. The decision uses
    the optimizer's size estimate, which runs nothing. An input of more than
    one file split is returned unchanged, so at most one split is ever
    shuffled, however many cores there are.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()  # a number of bytes, however it was written
    return df if _estimated_bytes(df) > split else df.repartition(spark.sparkContext.defaultParallelism)
