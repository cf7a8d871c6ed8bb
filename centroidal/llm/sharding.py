"""Split a corpus into shards of bounded size by extendible hashing.

The leading bits of a document's hash name its bucket. A directory indexed
by hash prefix maps to buckets; a bucket over the byte limit is split on
its next bit, the others stay whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.rows import keyed_rows, with_row_key
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table

SHARD_BYTES = 32 << 20


def _prefix(code: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 63-bit hash, as a number."""
    return F.shiftright(code, 63 - bits)


def directory(sized: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Map every hash prefix in use to its bucket; returns the table and the length of its prefixes.

    ``sized`` has ``code`` (a 63-bit hash) and ``bytes``. The directory doubles
    until no entry is over the limit unless it holds a single hash; entries
    then share the shortest prefix under which all documents fit. Columns:
    ``entry, depth, shard`` (the prefix in binary digits), ``shard_bytes,
    shard_documents``.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1.0, total / limit)))) + 1
    while True:
        entries = sized.groupBy(_prefix(F.col("code"), depth).alias("entry")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"), F.min("code").alias("low"), F.max("code").alias("high")
        )
        if depth >= 63 or entries.where((F.col("bytes") > limit) & (F.col("low") < F.col("high"))).isEmpty():
            break
        depth = min(63, depth + 2)
    above = entries.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(entry, {depth} - depth)")
    )
    fitting = (
        above.groupBy("depth", "prefix")
        .agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_documents"), F.min("low").alias("low"), F.max("high").alias("high")
        )
        .where((F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high")))
        .drop("low", "high")
    )
    chosen = (
        above.select("entry", "depth", "prefix")
        .join(fitting, ["depth", "prefix"])
        .groupBy("entry")
        .agg(F.min(F.struct("depth", "prefix", "shard_bytes", "shard_documents")).alias("b"))
    )
    digits = F.when(F.col("b.depth") == 0, F.lit("")).otherwise(F.expr("lpad(bin(b.prefix), b.depth, '0')"))
    return chosen.select("entry", "b.depth", digits.alias("shard"), "b.shard_bytes", "b.shard_documents"), depth


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, keyed: bool = False) -> DataFrame:
    """The shard of every document: ``_row, doc_id, bytes, shard, depth, shard_bytes, shard_documents``.

    ``bytes`` is the UTF-8 length of the text (null: 0). ``shard`` is the hash
    prefix in binary digits, empty if everything fits in one shard. A text
    longer than the limit gets a shard of its own. Rows with a null or
    repeated doc_id are told apart by :func:`with_row_key`, so any number of
    them is split like other documents. With ``keyed``, ``docs`` comes from
    that function and keeps its ``_row``.
    """
    spark = docs.sparkSession
    texts = docs.select("_row", "doc_id", "text") if keyed else with_row_key(docs.select("doc_id", "text"), "doc_id")
    path = fresh_dir(spark, "document-bytes")
    texts.select(
        "_row",
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
        F.shiftrightunsigned(F.xxhash64("_row"), 1).alias("code"),
    ).write.parquet(path)
    sized = spark.read.parquet(path)
    entries, depth = directory(sized, limit)
    return (
        sized.withColumn("entry", _prefix(F.col("code"), depth))
        .join(entries, "entry")
        .select("_row", "doc_id", "bytes", "shard", "depth", "shard_bytes", "shard_documents")
    )


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet, one folder ``shard=...`` for each shard.

    The folders name the shard, so a column ``shard`` of ``docs`` is stored as ``shard_before``.
    """
    rows, columns = keyed_rows(docs.withColumnRenamed("shard", "shard_before"), "doc_id", "text")
    shards = assign_shards(rows, limit, keyed=True).select("_row", F.concat(F.lit("b"), "shard").alias("shard"))
    joined = rows.join(shards, "_row").repartition("shard")
    joined.select(*columns, "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every row of the ``documents`` table."""
    return assign_shards(read_table(spark, base, "documents")).drop("_row")
