"""Row keys for tables whose id column may hold nulls or repeated values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.session import ensure_checkpoint_dir

INTEGERS = {"tinyint", "smallint", "int", "bigint"}


def with_row_key(df: DataFrame, column: str, key: str = "_row") -> DataFrame:
    """Add a unique bigint ``key`` that sorts the rows as ``column`` does.

    Unique integer ids are taken as they are. If the column holds a null or a
    repeated value, or is no integer, the rows are sorted by it (nulls last,
    equal ids by a hash of the row), numbered in that order and stored. Two
    calls may then number the same rows differently, so a job that joins its
    findings to the rows must take both from one keyed table.
    """
    if dict(df.dtypes)[column] in INTEGERS:
        counts = df.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        if counts.where((F.col("n") > 1) | F.col("id").isNull()).isEmpty():
            return df.withColumn(key, F.col(column).cast("bigint"))
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(F.col(column).asc_nulls_last(), F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)))
    return ordered.withColumn(key, F.monotonically_increasing_id()).checkpoint(eager=True)


def with_position(stored: DataFrame, position: str = "position") -> DataFrame:
    """Number the rows of a table just read from Parquet 0, 1, ... in the order in which they were written.

    Spark reads files by size, so a sorted table does not come back in order.
    The order is that of the writing tasks, then of their files, then of the
    rows in a file. Only one row count per file is sent to all tasks.
    """
    number = lambda pattern: F.regexp_extract("_file", pattern, 1).try_cast("bigint")
    counts = stored.groupBy(F.col("_metadata.file_name").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)\."), "_file")
    starts = counts.select("_file", (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    placed = rows.join(F.broadcast(starts), "_file").withColumn(position, F.col("_start") + F.col("_index"))
    return placed.drop("_file", "_index", "_start")


def pack_columns(df: DataFrame, *own: str, results: tuple[str, ...] = ()) -> tuple[DataFrame, list]:
    """Put all columns but ``own`` in one struct, so that their names can't clash with those a job works with.

    Returns the table and the columns that take the others out again, except
    those named as one of ``results``, which the job's own results replace.
    """
    rest = [c for c in df.columns if c not in own]
    packed = df.select(*own, F.struct(F.col(own[0]).alias("_"), *(F.col(f"`{c}`") for c in rest)).alias("_rest"))
    return packed, [F.col("_rest").getField(c).alias(c) for c in rest if c not in results]


def keyed_rows(df: DataFrame, *own: str) -> tuple[DataFrame, list]:
    """:func:`with_row_key` by the first of ``own``, with the other columns packed away.

    Returns the table and the columns of ``df`` in their order, to select from
    it; so a column of ``df`` may be named ``_row`` too.
    """
    packed, others = pack_columns(df, *own)
    rest = dict(zip((c for c in df.columns if c not in own), others, strict=True))
    return with_row_key(packed, own[0]), [rest[c] if c in rest else F.col(c) for c in df.columns]
