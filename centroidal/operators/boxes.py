"""Which groups of locations lie within a distance of each other.

The space is cut into cells so small that all locations of one cell are
within the distance of each other. Two cells are compared by the bounds of
the locations in them: cells wholly within the distance are settled as one
pair, cells wholly beyond it are dropped, and only locations of the others
have to be compared, block by block. A dense region thus costs a few pairs
of cells, not all pairs of its locations.

Cells are about as many as locations, and packed files hide how many that is.
So joins ask for a merge: Spark might send all cells through its driver otherwise.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are cut until comparing the rest directly costs, on average, at most
# this many comparisons for each location
DIRECT = 64
# or this many for each pair of cells, which takes about as long as handling the pair,
PAIR_COMPARISONS = 2**16
# but at most this many times more finely than the distance asks for.
FINEST = 4
# Cells meet through a grid on up to this many coordinates, those cut into most cells.
GRID_DIMS = 3
# Locations of a cell are compared in blocks of about this many,
BLOCK = 512
# and about so many pairs of them at a time, whose distances stay in a core's cache.
AT_ONCE = 2**15
# One more task for each so many comparisons.
TASK_COMPARISONS = 1e9
# Bounds this close to the distance (relative) are left to the direct comparison.
ROUNDING = 1e-9
# Quotients from here on have no fraction; such a coordinate is a cell of its own.
WHOLE_DOUBLES = 2.0**52


@dataclass
class NearCells:
    """Pairs of cells that hold every pair of locations within ``eps``.

    ``pairs`` (``a, b, inside``) has each pair in both orders, and each cell
    with itself. With ``inside``, all locations of ``a`` are within ``eps`` of
    all locations of ``b``, which holds for each cell with itself; otherwise
    some may be. ``sizes`` (``cell, n``) counts the locations of each cell.
    """

    pairs: DataFrame
    sizes: DataFrame
    cell: Column
    eps: float
    dims: int
    comparisons: int

    def place(self, locations: DataFrame) -> DataFrame:
        """The locations with their ``cell``."""
        return locations.withColumn("cell", self.cell)

    def _blocks(self, placed: DataFrame, side: str) -> DataFrame:
        block = F.pmod(F.xxhash64("lid"), F.ceil(F.col("n") / BLOCK)).alias(f"{side}_block")
        rows = placed.join(self.sizes.hint("merge"), "cell").groupBy(F.col("cell").alias(side), block).agg(F.collect_list(F.struct("lid", "x", "w")).alias("rows"))
        return rows.select(side, f"{side}_block", *[F.col(f"rows.{c}").alias(f"{side}_{c}") for c in ("lid", "w")], F.flatten("rows.x").alias(f"{side}_x"))

    def _meet(self, pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
        """Each two blocks of locations (``lid, x, w, cell``) in pairs of cells ``a, b``, in the order of the blocks of ``a``."""
        tasks = 2 * pairs.sparkSession.sparkContext.defaultParallelism + int(self.comparisons // TASK_COMPARISONS)
        numbers = lambda side: F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("n") / BLOCK) - 1)).alias(f"{side}_block")
        met = pairs.select("a", "b")
        for side in ("a", "b"):
            met = met.join(self.sizes.withColumnRenamed("cell", side).hint("merge"), side).select(*met.columns, numbers(side))
        met = met.join(self._blocks(right, "b").hint("merge"), ["b", "b_block"])
        # All that a location is compared with meets in one task, where its counts are summed.
        return met.repartition(tasks, "a", "a_block").join(self._blocks(left, "a").repartition(tasks, "a", "a_block").hint("merge"), ["a", "a_block"])

    def count(self, pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
        """The weight ``n`` of ``right`` within ``eps`` of each ``lid`` of ``left``, in parts to be summed.

        Compares the locations of pairs of cells ``a, b`` like :meth:`compare`, but
        a block of ``a`` with many blocks at once, and without keeping what came from which.
        """
        within = _weight_counter(self.eps, self.dims)

        def count(batches):
            for batch in batches:
                if not len(batch):
                    continue
                columns = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns]
                (at, lid), (x_at, x), (y_at, y), (w_at, w) = columns
                first = lid[at[:-1]]
                starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                ends = np.append(starts[1:], len(first))
                lids = [lid[at[i] : at[i + 1]] for i in starts]
                found = [within(x[x_at[i] : x_at[i + 1]], y[y_at[i] : y_at[j]], w[w_at[i] : w_at[j]]) for i, j in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lids)), pa.array(np.concatenate(found))], ["lid", "n"])

        return self._meet(pairs, left, right).select("a_lid", "a_x", "b_x", "b_w").mapInArrow(count, "lid bigint, n bigint")

    def compare(self, pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
        """Compare the locations (``lid, x, w, cell``) of pairs of cells ``a, b``.

        One row for each two blocks with anything within ``eps``: ``a, b`` and
        ``found``, an array of the ``lid`` of ``left`` with the weight ``n`` of
        ``right`` within ``eps`` of it.
        """
        near = self._meet(pairs, left, right).select("a", "b", "a_lid", _weights_within(self.eps, self.dims)("a_x", "b_x", "b_w").alias("n"))
        found = F.filter(F.arrays_zip(F.col("a_lid").alias("lid"), F.col("n").alias("n")), lambda r: r["n"] > 0)
        return near.select("a", "b", found.alias("found")).where(F.size("found") > 0)


def _weight_counter(eps: float, dims: int):
    """A function of vectors ``x``, and of ``y`` with weights ``w``: the weight within ``eps`` of each of ``x``."""
    # The largest square whose root is at most eps: spares the roots and decides alike.
    most = eps * eps
    while math.sqrt(most) > eps:
        most = math.nextafter(most, 0.0)
    while math.sqrt(math.nextafter(most, math.inf)) <= eps:
        most = math.nextafter(most, math.inf)

    def count(x, y, w):
        x, y = x.reshape(-1, dims, 1), np.ascontiguousarray(y.reshape(-1, dims).T)
        w = w.astype("float64")
        found = np.empty(len(x))
        rows = min(len(x), AT_ONCE // len(w) + 1)
        total, gap = np.empty((2, rows, len(w)))
        with np.errstate(over="ignore"):
            for start in range(0, len(x), rows):
                some = x[start : start + rows]
                total, gap = total[: len(some)], gap[: len(some)]
                np.subtract(some[:, 0], y[0], out=total)
                total *= total
                for i in range(1, dims):
                    np.subtract(some[:, i], y[i], out=gap)
                    gap *= gap
                    total += gap
                found[start : start + rows] = np.less_equal(total, most, out=gap) @ w
        return found.astype("int64")

    return count


def _weights_within(eps: float, dims: int):
    """For each vector of one block, the weight of another block's vectors within ``eps``."""
    count = _weight_counter(eps, dims)

    @F.pandas_udf("array<bigint>")
    def weights(xs: pd.Series, ys: pd.Series, ws: pd.Series) -> pd.Series:
        return pd.Series([count(x, y, w) for x, y, w in zip(xs, ys, ws)], dtype=object)

    # Filters on the result are then not moved below it, where Spark would compare everything once more for them.
    return weights.asNondeterministic()


def _sides(ranges: list[float], diagonal: float) -> dict[int, float]:
    """Side of the cells in each coordinate that is cut, for cells of at most this diagonal."""
    order = sorted(range(len(ranges)), key=lambda i: ranges[i])
    left = diagonal**2
    for done, i in enumerate(order):
        side = math.sqrt(left / (len(order) - done))
        if ranges[i] > side:
            return {j: max(side, 1e-300) for j in order[done:]}
        left -= ranges[i] ** 2
    return {}


def near_cells(locations: DataFrame, eps: float, dims: int, finest: int = FINEST) -> NearCells:
    """Settle which cells of ``locations`` are within ``eps`` of each other.

    ``x`` holds different vectors of ``dims`` finite numbers. Only pairs of
    cells are stored, never pairs of locations. ``finest`` limits how finely
    cells are cut to spare comparisons.
    """
    each = range(dims)
    extent = locations.agg(
        F.count(F.lit(1)).alias("n"), *[f(F.get("x", i)).alias(f"{c}{i}") for i in each for c, f in (("lo", F.min), ("hi", F.max))]
    ).first()
    low = [extent[f"lo{i}"] or 0.0 for i in each]
    ranges = [(extent[f"hi{i}"] or 0.0) - low[i] for i in each]
    gaps = [F.greatest(F.col(f"a_lo{i}") - F.col(f"b_hi{i}"), F.col(f"b_lo{i}") - F.col(f"a_hi{i}"), F.lit(0.0)) for i in each]
    spans = [F.greatest(F.col(f"a_hi{i}") - F.col(f"b_lo{i}"), F.col(f"b_hi{i}") - F.col(f"a_lo{i}")) for i in each]
    least, most = (F.sqrt(sum((v * v for v in vs), F.lit(0.0))) for vs in (gaps, spans))

    finer = 1
    while True:
        sides = _sides(ranges, eps * 0.999 / finer)
        steps = {i: (F.get("x", i) - F.lit(low[i])) / F.lit(s) for i, s in sides.items()}
        cell = F.array(F.lit(0).cast("bigint"), *[F.when(q < WHOLE_DOUBLES, F.floor(q)).otherwise(F.xxhash64(F.get("x", i))) for i, q in steps.items()])
        bounds = [f(F.get("x", i)).alias(f"{c}{i}") for i in each for c, f in (("lo", F.min), ("hi", F.max))]
        cells = locations.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"), *bounds).checkpoint(eager=True)

        # Locations within eps are at most eps / side + 1 cells apart, so at most one cell of this grid.
        cut = list(sides)
        grid = [(1 + cut.index(i), math.ceil(eps * 1.001 / sides[i]) + 1) for i in sorted(cut, key=lambda i: -ranges[i])[:GRID_DIMS]]
        at = [F.floor(F.get("cell", i) / F.lit(k)) for i, k in grid]
        around = [F.array(*[c + F.lit(s) for c, s in zip(at, shift)]) for shift in itertools.product((-1, 0, 1), repeat=len(grid))]
        a, b = (cells.select(F.col("cell").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in cells.columns[1:]], where.alias("_grid"))
                for s, where in (("a", F.array(*at)), ("b", F.explode(F.array(*around)))))
        inside = (F.col("a") == F.col("b")) | (most <= F.lit(eps * (1 - ROUNDING)))
        pairs = a.join(b.hint("merge"), "_grid").where(least <= F.lit(eps * (1 + ROUNDING))).select("a", "b", inside.alias("inside"), (F.col("a_n").cast("double") * F.col("b_n")).alias("n"))
        pairs = pairs.checkpoint(eager=True)
        rest = pairs.where(~F.col("inside")).agg(F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum("n"), F.lit(0.0)).alias("n")).first()
        if finer >= finest or rest["n"] <= max(DIRECT * extent["n"], PAIR_COMPARISONS * rest["pairs"]):
            return NearCells(pairs.drop("n"), cells.select("cell", "n"), cell, eps, dims, int(rest["n"]))
        finer *= 2
