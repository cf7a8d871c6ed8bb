"""Mix sources to target sizes along a training curriculum.

Each source has a weight that changes over training. Its integral is the
source's token demand: how many of its words the run has taken by any
moment. A document's place in its source, turned back through that curve,
is the moment at which it is trained on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.rows import keyed_rows, with_row_key
from centroidal.llm.words import WORD_PATTERN
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table

WEIGHTS = (3, 1, 2)
#: Weight of a source at the start, the middle and the end of training, as a multiple of its mean; sources take these in turn.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
DOCUMENTS_PER_BLOCK = 1000


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words that the mix takes from each source.

    Sources in code-point order (null last) take ``weights`` in turn and
    divide ``share`` times the sum of all sizes. No target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    That is one common level per unit of weight, up to which every source is
    filled: sources are filled up in the order of their size per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    everything = Window.partitionBy()
    turn = (F.col("place") % len(weights)).cast("int") + 1
    full_before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full_before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
        # The first source that the level does not fill up sets the level for all after it.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct((F.col("limit") / F.col("weight")).alias("per_weight"), "place", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")))
        .select("source", "source_size", "target", "place")
    )


def _moment(demand: Column, schedule: Column) -> Column:
    """The moment of training, 0 to 1, by which ``demand`` (a part of the source's total, 0 to 1) is used up.

    The weight runs straight from the first to the second value of the
    schedule in the first half and to the third in the second half, so the
    demand is a quadratic curve in each half, solved for time.
    """
    a, b, c = (schedule[i] for i in range(3))
    total = (a + 2 * b + c) / 4
    used = demand * total
    middle = (a + b) / 4

    def solve(area: Column, start: Column, stop: Column) -> Column:
        # start * t + (stop - start) * t**2 = area, written so that it also holds for start = stop
        root = F.sqrt(F.greatest(start * start + 4 * (stop - start) * area, F.lit(0.0)))
        return F.coalesce(2 * area / F.nullif(start + root, F.lit(0.0)), F.lit(0.0))

    late = F.lit(0.5) + solve(used - middle, b, c)
    return F.least(F.when(used <= middle, solve(used, a, b)).otherwise(late), F.lit(1.0))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    seed: int = 7,
    keyed: bool = False,
) -> DataFrame:
    """Decide how often and when each document is trained on.

    Takes ``doc_id, source, text`` and returns one row per document: ``_row``
    (a unique key in the order of doc_id), ``doc_id, source, size`` (words;
    a null text has none), ``source_size, target, taken`` (words, repeats
    counted) and ``moments``, an ascending array with the time in training,
    0 to 1, of every copy taken.

    Documents of a source are lined up by a seeded hash of their key; the mix
    passes over this line until the target is reached, and takes a document
    of the last pass if at least half of it lies before the target. So each
    source misses its target by half a document at most. The line is cut in
    blocks of about 1,000 documents whose sizes are added up first, so a
    source of any size is spread over many tasks. A null source is a source
    of its own; documents without words are never taken. With ``keyed``,
    ``docs`` comes from :func:`with_row_key` and keeps its ``_row``.
    """
    spark = docs.sparkSession
    columns = ["doc_id", "source", "text"]
    texts = docs.select("_row", *columns) if keyed else with_row_key(docs.select(*columns), "doc_id")
    sizes = fresh_dir(spark, "document-sizes")
    texts.select(
        "_row", "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size")
    ).write.parquet(sizes)
    sized = spark.read.parquet(sizes)

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most)
    curves = F.array(*(F.array(*(F.lit(float(w)) for w in s)) for s in schedules))
    plan = (
        targets.join(totals.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("blocks", F.ceil(F.col("documents") / DOCUMENTS_PER_BLOCK))
        .withColumn("schedule", F.element_at(curves, (F.col("place") % len(schedules)).cast("int") + 1))
        .select("s", "source_size", "target", "blocks", "schedule")
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row"), 11)
    lined = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("draw", draw)
        .withColumn("block", F.floor(F.col("draw") / F.lit(float(2**53)) * F.col("blocks")))
    )
    blocks = (
        lined.groupBy("s", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(Window.partitionBy("s").orderBy("block")) - F.col("words"))
        .select(F.col("s").alias("bs"), F.col("block").alias("bb"), "before")
    )
    within = Window.partitionBy("source", "block").orderBy("draw", "_row")
    placed = lined.join(blocks, F.col("s").eqNullSafe(F.col("bs")) & (F.col("block") == F.col("bb"))).withColumn(
        "start", F.col("before") + F.sum("size").over(within) - F.col("size")
    )
    # Pass number p (from 0) takes the document if its middle, p source sizes further on, is before the target.
    passes = F.ceil((F.col("target") - F.col("start") - F.col("size") / 2) / F.col("source_size"))
    copies = F.when(F.col("size") > 0, F.greatest(F.least(passes, F.lit(int(most))), F.lit(0))).otherwise(F.lit(0)).cast("int")
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    demand = lambda p: F.least((F.col("start") + F.col("size") / 2 + p * F.col("source_size")) / F.col("target"), F.lit(1.0))
    return placed.withColumn("copies", copies).select(
        "_row",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.transform(numbers, lambda p: _moment(demand(p), F.col("schedule"))).alias("moments"),
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with the columns of ``docs``."""
    rows, columns = keyed_rows(docs, "doc_id", "source", "text")
    moments = mix_sources(rows, keyed=True, **options).select("_row", F.explode("moments").alias("_moment"))
    return rows.join(moments, "_row").orderBy("_moment", "_row").select(*columns)


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Mix all ``documents``; rows are sorted by the moment at which a document is first trained on."""
    mixed = mix_sources(read_table(spark, base, "documents"))
    return mixed.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "_row").select(
        "doc_id", "size", "source_size", "target", "taken", "moments"
    )
