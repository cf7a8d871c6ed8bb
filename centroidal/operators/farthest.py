"""Centres that are far apart, chosen without a random start."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.assign import nearest_centre
from centroidal.session import spread


def farthest_first(points: DataFrame, k: int, key: list[str]) -> DataFrame:
    """Farthest-first centres (Gonzalez, 1985): ``cluster_id, centre, size``.

    The first centre is the point with the least ``key``; each next one is the
    point farthest from its nearest centre so far, the least key on a tie. It
    ends at ``k`` centres, or when every point lies on one. ``size`` counts the
    points nearest to each centre. Each round is one pass over the points that
    keeps one candidate a task. No points give no centres.
    """
    spark = points.sparkSession
    order = F.struct(*key)
    schema = "cluster_id bigint, centre array<double>"
    held = spread(points.select(*key, "x")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen = []
        found = held.agg(F.min(F.struct(order, "x"))["x"].alias("x")).first()
        while found["x"] is not None and len(chosen) < k:
            chosen.append((len(chosen) + 1, list(found["x"])))
            near = nearest_centre(held, spark.createDataFrame(chosen, schema), spread_points=False)
            farthest = F.min(F.when(F.col("distance") > 0, F.struct(-F.col("distance"), order, "x")))
            found = near.agg(farthest["x"].alias("x")).first()
        if not chosen:
            return spark.createDataFrame([], f"{schema}, size bigint")
        sizes = near.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size")).collect()
    finally:
        held.unpersist()
    size = {r["cluster_id"]: r["size"] for r in sizes}
    return spark.createDataFrame([(c, x, size[c]) for c, x in chosen], f"{schema}, size bigint")
