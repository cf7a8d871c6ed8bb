"""Seeded Bernoulli samples that do not depend on layout.

A row is kept when ``u(seed, replicate, key) < fraction``, ``u`` being an
MD5-derived uniform draw (see :func:`centroidal.functions.hashing.md5_uniform`).
Training samples use replicate 0; validation replicates count from 1, so
training and validation draws stay independent under one seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.hashing import md5_below
from centroidal.session import spread


def sample_points(points: DataFrame, fraction: float, seed: int, replicate: int = 0, key: str = "point_id") -> DataFrame:
    """Rows kept by the seeded draw of one replicate."""
    return points.where(md5_below(seed, replicate, F.col(key), fraction))


def replicate_samples(
    points: DataFrame, fraction: float, seed: int, replicates: int, key: str = "point_id"
) -> DataFrame:
    """All replicate samples 1..replicates in one pass, tagged with ``replicate``.

    Each row is paired with every replicate number and the seeded draw
    keeps about ``fraction`` of the pairs. The pairing and the hash filter
    compile into one pipelined stage, so the pairs are never stored; the
    output is about ``fraction * replicates`` times the input.
    """
    tagged = spread(points).select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    kept = tagged.where(md5_below(seed, F.col("replicate"), F.col(key), fraction))
    return kept.withColumn("replicate", F.col("replicate").cast("int"))


def replicate_ids(spark, replicates: int) -> DataFrame:
    """The replicate numbers 1..replicates as an ``int`` column."""
    return spark.range(1, replicates + 1).select(F.col("id").cast("int").alias("replicate"))
