"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Accuracy of the first estimate: its rank is off by at most this share of a group.
ERROR = 1e-4


def median(df: DataFrame, by: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` in each group: ``by..., out``; the mean of the middle two for an even number.

    Nulls are ignored. A sketch first brackets the median of each group by
    two values a few ten-thousandths of its rows apart. Only values between
    them are then counted and ranked, so no task holds a whole group. ``by``
    holds no nulls.
    """
    v = F.col(value)
    accuracy = F.lit(round(1 / ERROR))
    bracket = F.percentile_approx(v, [0.5 - 2 * ERROR, 0.5 + 2 * ERROR], accuracy)
    ranges = df.groupBy(*by).agg(bracket.alias("_range")).where("_range is not null")
    ranges = ranges.select(*by, F.col("_range")[0].alias("_from"), F.col("_range")[1].alias("_to"))
    known = df.where(v.isNotNull())
    inside = known.join(ranges, by) if by else known.crossJoin(ranges)
    # Values below the bracket count together, as do those above; the others count by value.
    place = F.when(v < F.col("_from"), -1).when(v > F.col("_to"), 1).otherwise(0)
    counts = inside.groupBy(*by, place.alias("_place"), F.when(place == 0, v).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*by).orderBy("_place", "_v")
    ranked = counts.select("*", F.sum("_n").over(order).alias("_upto"), F.sum("_n").over(Window.partitionBy(*by)).alias("_all"))
    at_rank = lambda rank: F.min(F.when((F.col("_place") == 0) & (F.col("_upto") >= rank), F.col("_v")))
    lower, upper = at_rank(F.expr("(_all + 1) div 2")), at_rank(F.expr("_all div 2 + 1"))
    return ranked.groupBy(*by).agg(((lower + upper) / 2).alias(out))
