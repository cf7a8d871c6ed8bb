"""Selecting rows by a computed status without recomputing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The rows meeting ``condition``, with the given columns.

    Written as a generator rather than a filter: Spark pushes a filter on a
    computed column below the projection that computes it and evaluates
    the computation again there, once for every use of the column.
    """
    row = F.struct(*[F.col(c) for c in columns])
    row_type = df.select(row.alias("_row")).schema["_row"].dataType
    none = F.array().cast(T.ArrayType(row_type))
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), F.array(row)).otherwise(none)))


def consecutive_rank(df: DataFrame, order_col: str, out: str) -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_col`` (unique values), without one task seeing all rows.

    Rows are range-partitioned by a sort and stored, numbered within their
    partition, and shifted by the row counts of the partitions before them;
    only one count per partition reaches the Spark driver.
    """
    from pyspark.sql import Window

    from centroidal.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(order_col).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted((r["_part"], r["n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for part, n in counts:
        offsets[part] = total
        total += n
    shift = F.lit(0).cast("bigint")
    if offsets:
        table = F.create_map(*[v for p, o in offsets.items() for v in (F.lit(p), F.lit(o).cast("bigint"))])
        shift = F.element_at(table, F.col("_part"))
    local = Window.partitionBy("_part").orderBy(order_col)
    return ordered.withColumn(out, (shift + F.row_number().over(local)).cast("bigint")).drop("_part")
