"""Agreement between two labellings of the same points.

Rand (1971) and the adjusted Rand index (Hubert and Arabie, 1985) are
computed from the contingency counts n_ab alone, so only one small
aggregate of (cluster_a, cluster_b) pairs is shuffled, never the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def contingency(labelled: DataFrame, a: str = "cluster_a", b: str = "cluster_b", by: list[str] | None = None) -> DataFrame:
    """Point counts per pair of labels: ``by, cluster_a, cluster_b, points``."""
    by = list(by or [])
    return labelled.groupBy(*by, F.col(a).alias("cluster_a"), F.col(b).alias("cluster_b")).agg(
        F.count(F.lit(1)).alias("points")
    )


def _c2(m: Column) -> Column:
    m = m.cast("double")
    return m * (m - 1) / 2


def rand_indices(counts: DataFrame, by: list[str] | None = None, groups: DataFrame | None = None) -> DataFrame:
    """``n``, ``rand`` and ``adjusted_rand`` from contingency counts.

    rand is null with fewer than two points; adjusted_rand also when the
    expected and maximal index coincide.
    """
    by = list(by or [])

    def grouped(df):
        return df.groupBy(*by) if by else df.groupBy()

    cells = grouped(counts).agg(F.sum("points").alias("n"), F.sum(_c2(F.col("points"))).alias("s_ab"))
    rows = grouped(counts.groupBy(*by, "cluster_a").agg(F.sum("points").alias("a"))).agg(
        F.sum(_c2(F.col("a"))).alias("s_a")
    )
    cols = grouped(counts.groupBy(*by, "cluster_b").agg(F.sum("points").alias("b"))).agg(
        F.sum(_c2(F.col("b"))).alias("s_b")
    )
    if by:
        t = cells.join(rows, by).join(cols, by)
        if groups is not None:
            t = groups.select(*by).join(t, by, "left")
    else:
        t = cells.crossJoin(rows).crossJoin(cols)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    pairs = _c2(n)
    has_pairs = n >= 2
    rand = F.when(has_pairs, (pairs - F.col("s_a") - F.col("s_b") + 2 * F.col("s_ab")) / pairs)
    expected = F.col("s_a") * F.col("s_b") / pairs
    maximum = (F.col("s_a") + F.col("s_b")) / 2
    ari = F.when(has_pairs & (maximum != expected), (F.col("s_ab") - expected) / (maximum - expected))
    return t.select(*by, n.alias("n"), rand.alias("rand"), ari.alias("adjusted_rand"))


def normalised_mutual_information(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Mutual information of two labellings over the mean of their entropies, from 0 to 1.

    ``counts`` is a :func:`contingency` by the columns of ``groups``, the
    scorings that get a row. 1 when both labellings have a single cluster, null
    without points. Swapping or renumbering the labellings changes nothing.
    """
    by = groups.columns
    total = lambda *keys: F.sum("points").over(Window.partitionBy(*by, *keys)).cast("double")
    cells = counts.select("*", total().alias("n"), total("cluster_a").alias("a"), total("cluster_b").alias("b"))
    share = F.col("points") / F.col("n")
    sums = cells.groupBy(*by).agg(
        F.sum(share * F.ln(F.col("n") * F.col("points") / (F.col("a") * F.col("b")))).alias("shared"),
        (-F.sum(share * F.ln(F.col("a") / F.col("n"))) - F.sum(share * F.ln(F.col("b") / F.col("n")))).alias("entropies"),
    )
    value = F.when(F.col("entropies") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * F.col("shared") / F.col("entropies")))).otherwise(1.0)
    return groups.join(sums.select(*by, value.alias("value")), by, "left")
