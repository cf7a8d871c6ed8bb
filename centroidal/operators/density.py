"""Density-based clustering (DBSCAN; Ester et al., 1996) as Spark joins.

* Points at exactly the same coordinates are merged into one weighted
  location first, so a location shared by a large share of the rows costs
  one row.
* Neighbours are counted through pairs of cells (:mod:`.boxes`): cells wholly
  within ``eps`` of each other count by weight, and only locations of cells
  on the boundary are compared. No pairs of points are stored.
* The core locations of a cell belong to one cluster, so a cell is one graph
  node; only edges between cells go into the connected-components step.
* Neighbour pairs and k-distances use a grid on at most three coordinates
  (those with the largest spread): each point meets the points of its own
  and the adjacent cells in an equi-join, and the exact distance decides.

Rules: the neighbourhood is ``distance <= eps`` and includes the point
itself; a point is core with at least ``min_points`` neighbours. Clusters
are numbered from 1 in the order of their least core point key. A border
point joins the lowest-numbered cluster among its core neighbours; noise
is cluster 0.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.functions.rows import consecutive_rank
from centroidal.functions.vectors import dist, dist_fixed
from centroidal.operators.boxes import NearCells, near_cells
from centroidal.operators.components import connected_components
from centroidal.session import ensure_checkpoint_dir

MAX_GRID_DIMS = 3
# Vectors up to this length get their distance as plain arithmetic.
FIXED_DIST_DIMS = 16
# Cells are this much longer than the search radius, so that rounding cannot
# put two points within the radius more than one cell apart.
CELL_MARGIN = 1.001


def grid_dims(points: DataFrame, x: str, eps: float, dims: int, limit: int = MAX_GRID_DIMS) -> list[int]:
    """Coordinates to grid on: those spanning the most cells of side ``eps``."""
    if dims <= limit:
        return list(range(dims))
    row = points.agg(*[(F.max(F.get(F.col(x), i)) - F.min(F.get(F.col(x), i))).alias(f"r{i}") for i in range(dims)]).first()
    spans = sorted(range(dims), key=lambda i: (-(row[f"r{i}"] or 0.0), i))
    return sorted(spans[:limit])


def _cell(x: Column, gdims: list[int], side: float) -> Column:
    return F.array(*[F.floor(F.get(x, i) / F.lit(side)) for i in gdims])


def _shifted_cells(cell: Column, g: int) -> Column:
    shifts = list(itertools.product([-1, 0, 1], repeat=g))
    return F.array(*[F.array(*[F.get(cell, i) + F.lit(s[i]) for i in range(g)]) for s in shifts])


def within_eps_pairs(
    left: DataFrame, right: DataFrame, *, x: str, eps: float, gdims: list[int], dims: int | None = None
) -> DataFrame:
    """Pairs of rows of ``left`` and ``right`` within ``eps``, found through a grid equi-join.

    ``left`` and ``right`` must name their vector column ``x`` and
    ``x_b``; the result keeps all columns of both and adds ``distance``.
    """
    g = len(gdims)
    a = left.withColumn("_cell", _cell(F.col(x), gdims, eps * CELL_MARGIN))
    b = right.withColumn("_cell", F.explode(_shifted_cells(_cell(F.col("x_b"), gdims, eps * CELL_MARGIN), g)))
    if dims is not None and dims <= FIXED_DIST_DIMS:
        same = (F.size(F.col(x)) == dims) & (F.size(F.col("x_b")) == dims)
        d = F.when(same, dist_fixed(F.col(x), F.col("x_b"), dims))
    else:
        d = dist(F.col(x), F.col("x_b"))
    return a.join(b.hint("merge"), "_cell").withColumn("distance", d).where(F.col("distance") <= F.lit(eps)).drop("_cell")


def neighbour_pairs(points: DataFrame, eps: float, key: list[str], x: str = "x", dims: int | None = None) -> DataFrame:
    """All ordered pairs of different points within ``eps``, with their distance.

    Columns: ``<key>_a..., <key>_b..., distance``.
    """
    dims = dims or len(points.select(x).first()[0])
    gdims = grid_dims(points, x, eps, dims)
    a = points.select(*[F.col(k).alias(f"{k}_a") for k in key], F.col(x).alias("x"))
    b = points.select(*[F.col(k).alias(f"{k}_b") for k in key], F.col(x).alias("x_b"))
    pairs = within_eps_pairs(a, b, x="x", eps=eps, gdims=gdims, dims=dims)
    same = F.lit(True)
    for k in key:
        same = same & (F.col(f"{k}_a") == F.col(f"{k}_b"))
    return pairs.where(~same).select(*[f"{k}_a" for k in key], *[f"{k}_b" for k in key], "distance")


def _locations(points: DataFrame, key: list[str], x: str) -> DataFrame:
    """Distinct coordinates with their point count and a long id ``lid`` in the order of their least point key.

    The ids come from a range-partitioned sort and are stored at once, so
    later joins see the same ids; smaller ids belong to smaller keys.
    """
    pkey = F.struct(*[F.col(k) for k in key])
    locs = points.groupBy(F.col(x).alias("x")).agg(F.count(F.lit(1)).alias("w"), F.min(pkey).alias("_key"))
    ordered = locs.orderBy("_key").withColumn("lid", F.monotonically_increasing_id())
    return ordered.select("x", "w", "lid").checkpoint(eager=True)


def _neighbour_counts(near: NearCells, placed: DataFrame, enough: int | None = None) -> DataFrame:
    """The locations with ``neighbours``, the number of points within reach.

    With ``enough``, the number is exact only below it; all others are at
    least ``enough``. Most locations of dense or empty regions then need no comparison.
    """
    weights = placed.groupBy(F.col("cell").alias("b")).agg(F.sum("w").alias("w"))
    sure = F.coalesce(F.sum(F.when(F.col("inside"), F.col("w"))), F.lit(0))
    counts = near.pairs.join(weights.hint("merge"), "b").groupBy("a").agg(sure.alias("sure"), F.sum("w").alias("most"))
    unsure = F.col("sure") < F.col("most")
    if enough is not None:
        unsure = unsure & (F.col("sure") < F.lit(enough))
    counts = counts.checkpoint(eager=True)
    compared = near.count(near.pairs.where(~F.col("inside")).join(counts.where(unsure).hint("merge"), "a", "left_semi"), placed, placed)
    more = compared.groupBy("lid").agg(F.sum("n").alias("more"))
    known = placed.join(counts.select(F.col("a").alias("cell"), "sure").hint("merge"), "cell").join(more.hint("merge"), "lid", "left")
    return known.select("lid", "x", "w", "cell", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("neighbours"))


def _core_clusters(near: NearCells, core: DataFrame) -> DataFrame:
    """Cluster number of every cell that has core locations: ``cell, cluster``.

    The core locations of one cell are within reach of each other. Cells that
    are wholly near each other, or whose outermost core locations are, are
    joined first, so that only locations of cells that are still apart have to be compared.
    """
    ends = core.groupBy("cell").agg(F.array(*[f("x", F.get("x", i)) for i in range(near.dims) for f in (F.min_by, F.max_by)]).alias("ends"))
    nodes = core.groupBy("cell").agg(F.min("lid").alias("node")).checkpoint(eager=True)

    def between(pairs, of_cell):
        ends = [of_cell.select(F.col("cell").alias(c), F.col(of_cell.columns[-1]).alias(n)) for c, n in (("a", "src"), ("b", "dst"))]
        return pairs.select("a", "b").join(ends[0].hint("merge"), "a").join(ends[1].hint("merge"), "b").where(F.col("src") < F.col("dst"))

    met = near.pairs.where(F.col("a") < F.col("b"))
    for side in ("a", "b"):
        met = met.join(ends.select(F.col("cell").alias(side), F.col("ends").alias(f"{side}_ends")).hint("merge"), side)
    reach = lambda x: F.exists("b_ends", lambda y: dist(x, y) <= F.lit(near.eps))
    met = met.where(F.col("inside") | F.exists("a_ends", reach)).select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    joined = connected_components(between(met, nodes).select("src", "dst"), nodes.select("node"))
    parts = nodes.join(joined.hint("merge"), "node").select("cell", "component").checkpoint(eager=True)
    apart = between(near.pairs.where(~F.col("inside")), parts).checkpoint(eager=True)
    if not apart.isEmpty():
        met = near.compare(apart, core, core).select("a", "b").distinct().join(apart.hint("merge"), ["a", "b"])
        whole = connected_components(met.select("src", "dst"), parts.select(F.col("component").alias("node")))
        parts = parts.withColumnRenamed("component", "node").join(whole.hint("merge"), "node").select("cell", "component")
    numbers = consecutive_rank(parts.select("component").distinct(), "component", "cluster")
    return parts.join(numbers.hint("merge"), "component").select("cell", "cluster")


def _border_clusters(near: NearCells, others: DataFrame, core: DataFrame, clusters: DataFrame) -> DataFrame:
    """Lowest cluster within reach of locations that are not core: ``lid, border_cluster``."""
    met = near.pairs.join(others.select(F.col("cell").alias("a")).distinct().hint("merge"), "a", "left_semi").join(clusters.withColumnRenamed("cell", "b").hint("merge"), "b")
    sure = met.groupBy("a").agg(F.min(F.when(F.col("inside"), F.col("cluster"))).alias("sure")).checkpoint(eager=True)
    # Only a lower cluster than the one that is sure can change the result.
    lower = met.where(~F.col("inside")).join(sure.hint("merge"), "a").where(F.col("sure").isNull() | (F.col("cluster") < F.col("sure")))
    compared = near.compare(lower, others, core).select("b", F.inline("found")).join(clusters.withColumnRenamed("cell", "b").hint("merge"), "b")
    found = others.join(sure.withColumnRenamed("a", "cell").hint("merge"), "cell").select("lid", F.col("sure").alias("cluster"))
    return found.unionByName(compared.select("lid", "cluster")).groupBy("lid").agg(F.min("cluster").alias("border_cluster"))


def dbscan(
    points: DataFrame,
    eps: float,
    min_points: int,
    *,
    key: list[str],
    x: str = "x",
    border_as_noise: bool = False,
    count_all: bool = True,
) -> DataFrame:
    """Label every point: ``key..., x, cluster_id, role, neighbours``.

    ``x`` holds finite vectors of one length. ``role`` is ``core``, ``border`` or ``noise``. With
    ``border_as_noise`` border points keep their role but get cluster 0.
    Without ``count_all``, neighbours are counted only as far as the roles
    need it, which is much faster in dense regions, and ``neighbours`` is left out.
    """
    first = points.select(x).first()
    if first is None:
        schema = points.select(*key, x).schema
        return points.sparkSession.createDataFrame([], schema).select(
            "*",
            F.lit(None).cast("bigint").alias("cluster_id"),
            F.lit(None).cast("string").alias("role"),
            F.lit(None).cast("bigint").alias("neighbours"),
        )
    dims = len(first[0])
    ensure_checkpoint_dir(points.sparkSession)
    locs = _locations(points, key, x)
    near = near_cells(locs, eps, dims, **({} if count_all else {"finest": 1}))
    counted = _neighbour_counts(near, near.place(locs), None if count_all else min_points)
    loc_info = counted.withColumn("core", F.col("neighbours") >= F.lit(min_points)).checkpoint(eager=True)
    core, others = loc_info.where("core"), loc_info.where(~F.col("core"))
    clusters = _core_clusters(near, core).checkpoint(eager=True)
    border = _border_clusters(near, others, core, clusters)
    labels = (
        loc_info.join(clusters.withColumn("core", F.lit(True)).hint("merge"), ["cell", "core"], "left")
        .join(border.hint("merge"), "lid", "left")
        .select(
            "x",
            "neighbours",
            F.when(F.col("core"), "core").when(F.col("border_cluster").isNotNull(), "border").otherwise("noise").alias("role"),
            F.coalesce(
                F.col("cluster"),
                F.lit(None) if border_as_noise else F.col("border_cluster"),
                F.lit(0),
            ).cast("bigint").alias("cluster_id"),
        )
    )
    out = points.select(*key, F.col(x).alias("x")).join(labels.hint("merge"), "x")
    counts = [F.col("neighbours").cast("bigint")] if count_all else []
    return out.select(*key, F.col("x").alias(x), "cluster_id", "role", *counts)


def dbscan_sweep(points: DataFrame, radii: list[float], counts: list[int], *, key: list[str], x: str = "x") -> DataFrame:
    """What :func:`dbscan` finds for each radius and each least number of neighbours.

    One row for each pair: ``eps, min_points, clusters, core, border, noise``
    (points in each role) and ``largest``, the core points of the cluster that
    has most. Locations are merged once, and neighbours counted once for each
    radius; settings without core points need no clustering.
    """
    spark = points.sparkSession
    schema = "eps double, min_points int, clusters bigint, core bigint, border bigint, noise bigint, largest bigint"
    first = points.select(x).first()
    if first is None:
        return spark.createDataFrame([(float(eps), least, 0, 0, 0, 0, 0) for eps in radii for least in counts], schema)
    ensure_checkpoint_dir(spark)
    locs = _locations(points, key, x)
    weight = lambda found: F.coalesce(F.sum(F.when(found, F.col("w"))), F.lit(0))
    rows = []
    for eps in radii:
        near = near_cells(locs, eps, len(first[0]), finest=1)
        counted = _neighbour_counts(near, near.place(locs), max(counts)).checkpoint(eager=True)
        total, *cores = counted.agg(F.sum("w"), *(weight(F.col("neighbours") >= least) for least in counts)).first()
        for least, core in zip(counts, cores, strict=True):
            clusters = border = largest = 0
            if core:
                is_core = F.col("neighbours") >= least
                inner, others = counted.where(is_core), counted.where(~is_core)
                clustered = _core_clusters(near, inner).checkpoint(eager=True)
                sizes = inner.join(clustered, "cell").groupBy("cluster").agg(F.sum("w").alias("size"))
                clusters, largest = sizes.agg(F.count(F.lit(1)), F.max("size")).first()
                reached = _border_clusters(near, others, inner, clustered).where("border_cluster is not null")
                border = others.join(reached, "lid").agg(weight(F.lit(True))).first()[0]
            rows.append((float(eps), least, clusters, core, border, total - core - border, largest))
    return spark.createDataFrame(rows, schema)


def _radius_of_densest(locs: DataFrame, radius: float, gdims: list[int], most: int, least: float) -> float:
    """``radius``, halved until no grid cell of that side holds more than ``most`` locations, or ``least`` is reached."""
    while radius > least:
        densest = locs.groupBy(_cell(F.col("x"), gdims, radius)).count().agg(F.max("count")).first()[0]
        if densest <= most:
            break
        radius /= 2.0
    return radius


def _cells_with(locs: DataFrame, k: int, gdims: list[int], side: float) -> DataFrame:
    """The grid cells (``_cell``) that hold at least ``k`` points together with the adjacent cells."""
    weights = locs.groupBy(_cell(F.col("x"), gdims, side).alias("_own")).agg(F.sum("w").alias("w"))
    around = weights.select(F.explode(_shifted_cells(F.col("_own"), len(gdims))).alias("_cell"), "w")
    return around.groupBy("_cell").agg(F.sum("w").alias("w")).where(F.col("w") >= F.lit(k)).select("_cell")


def k_distance(
    points: DataFrame,
    k: int,
    *,
    key: list[str],
    x: str = "x",
    start_radius: float | None = None,
) -> DataFrame:
    """Distance from each point to its k-th nearest point, itself included: ``key..., kdist``.

    Exact. Candidates are searched within a radius on a grid; points with
    fewer than k candidates are searched again with twice the radius,
    until every point is resolved or the radius covers all points. The first
    radius suits the densest place, so that no point meets far more than k candidates there.
    Points at equal coordinates are merged and weighted first. ``kdist``
    is null when there are fewer than k points.
    """
    first = points.select(x).first()
    if first is None:
        return points.select(*key, F.lit(None).cast("double").alias("kdist"))
    dims = len(first[0])
    ensure_checkpoint_dir(points.sparkSession)
    locs = _locations(points, key, x)
    stats = points.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(F.get(F.col(x), i)).alias(f"lo{i}") for i in range(dims)],
        *[F.max(F.get(F.col(x), i)).alias(f"hi{i}") for i in range(dims)],
    ).first()
    n = stats["n"]
    diag = math.sqrt(sum((stats[f"hi{i}"] - stats[f"lo{i}"]) ** 2 for i in range(dims))) or 1.0
    if n < k:
        result = locs.select("x", F.lit(None).cast("double").alias("kdist"))
    else:
        gdims = grid_dims(locs, "x", diag, dims)
        if start_radius is None:
            volume = 1.0
            for i in gdims:
                volume *= max(stats[f"hi{i}"] - stats[f"lo{i}"], 1e-12)
            start_radius = (2.0 * k * volume / n) ** (1.0 / len(gdims)) / 2.0
            start_radius = _radius_of_densest(locs, start_radius, gdims, 4 * k, diag * 1e-9)
        radius = max(start_radius, diag * 1e-9)
        pending = locs.select("lid", "x")
        done = None
        every = locs.select("x", F.col("w").alias("w_b"))
        while True:
            final = radius >= diag
            # Locations with fewer than k points around them wait for a larger radius without being compared.
            ready = pending.withColumn("_cell", _cell(F.col("x"), gdims, radius * CELL_MARGIN))
            ready = ready.join(_cells_with(locs, k, gdims, radius * CELL_MARGIN).hint("merge"), "_cell", "left_semi")
            near = within_eps_pairs(every, ready.select("lid", F.col("x").alias("x_b")), x="x", eps=radius, gdims=gdims, dims=dims)
            # Running weight in distance order: the k-th distance is the first
            # where it reaches k. The window sorts each location's candidates
            # (spilling if needed) instead of holding them in one list.
            order = Window.partitionBy("lid").orderBy("distance").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            running = near.select("lid", "distance", F.sum("w_b").over(order).alias("cum"))
            cand = running.groupBy("lid").agg(
                F.max("cum").alias("found"), F.min(F.when(F.col("cum") >= k, F.col("distance"))).alias("kdist")
            )
            resolved = cand.where(F.col("found") >= k).select("lid", "kdist").checkpoint(eager=True)
            done = resolved if done is None else done.unionByName(resolved)
            pending = pending.join(resolved, "lid", "left_anti").checkpoint(eager=True)
            if final or pending.limit(1).count() == 0:
                break
            radius *= 2.0
        result = locs.join(done, "lid", "left").select("x", "kdist")
    out = points.select(*key, F.col(x).alias("x")).join(result, "x")
    return out.select(*key, "kdist")
