"""Parquet tables under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_point_tables(spark: SparkSession, *paths: str) -> DataFrame:
    """Stored point tables under one or more folders, read as one table.

    Part files are found recursively (``part-*`` only), and repeated
    points in different folders are all kept. Lines quarantined beside the
    points have no vector and are left out.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .parquet(*paths)
        .where(F.col("x").isNotNull())
    )
