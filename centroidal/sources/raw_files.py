"""Lines of raw text files, read in splits and numbered afterwards.

Spark reads a large file in several splits at once, so no task knows how many
lines stand before its own. Each line therefore keeps the start of its split
and a number that grows by one from line to line there. Once the rows are
stored, the lines of all splits are counted, and a line's number follows from
those before its split.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE = ["file_name", "split", "place"]


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files under ``folder``: ``file_name, split, place, line``.

    Only a line feed ends a line; a carriage return before it stays. File names
    are relative to ``folder``.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    # A plus sign is itself in a path, where url_decode would make it a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.regexp_replace(path, "^.*?" + re.escape(root), "").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )


def split_starts(stored: DataFrame) -> DataFrame:
    """For each split of the stored lines, its first ``place`` and the lines ``before`` it in its file.

    ``stored`` must still hold a row for every line of the files.
    """
    splits = stored.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select("file_name", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def number_lines(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Replace ``split`` and ``place`` of stored rows by ``line_no``, counted from 1 in each file."""
    found = rows.join(starts, ["file_name", "split"])
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return found.select("file_name", number.alias("line_no"), *(c for c in rows.columns if c not in PLACE))
