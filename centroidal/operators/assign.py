"""Label points by their nearest centre.

The centres are sent to the tasks, and each batch of points is compared with
all of them where it lies: no shuffle of points, and only the vector column
crosses to Python. At most ``BLOCK_VALUES`` numbers are sent at once. Larger
models are worked through block by block, each pass keeping the best two
centres so far, so labels do not depend on the size of a model or a block.

A point is compared with the centres of its own length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions import kernels
from centroidal.session import ensure_checkpoint_dir, spread

#: Most centre coordinates, over all models, that a task holds at once.
BLOCK_VALUES = 1_000_000

Centre = tuple[int, list[float]]


def centre_blocks(centres: DataFrame, most: int) -> Iterator[list[Centre]]:
    """One model's centres by cluster id, in blocks of at most ``most`` numbers (or one centre)."""
    block, values = [], 0
    ordered = centres.select(F.col("cluster_id").cast("bigint"), "centre").orderBy("cluster_id")
    for cluster, centre in ordered.toLocalIterator():
        if block and values + len(centre) > most:
            yield block
            block, values = [], 0
        block.append((cluster, list(centre)))
        values += len(centre)
    if block:
        yield block


def _model_packs(centres: DataFrame, by: list[str], most: int) -> Iterator[list[tuple]]:
    """Keys of models that together hold at most ``most`` numbers; a larger model is alone."""
    sizes = centres.groupBy(*by).agg(F.sum(F.size("centre")).alias("_values")).orderBy(*by).collect()
    pack, values = [], 0
    for *key, size in sizes:
        if pack and values + size > most:
            yield pack
            pack, values = [], 0
        pack.append((tuple(key), size))
        values += size
    if pack:
        yield pack


def _of_models(centres: DataFrame, by: list[str], *keys: tuple) -> DataFrame:
    same = lambda key: reduce(Column.__and__, (F.col(b).eqNullSafe(F.lit(v)) for b, v in zip(by, key, strict=True)))
    return centres.where(reduce(Column.__or__, map(same, keys)))


def nearest_centre(
    points: DataFrame,
    centres: DataFrame,
    *,
    x: str = "x",
    by: list[str] | None = None,
    second: bool = False,
    block_values: int = BLOCK_VALUES,
    spread_points: bool = True,
) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` of the nearest centre to every point.

    ``centres`` has ``cluster_id`` and ``centre`` plus the ``by`` columns
    that identify a model; with several models every point gets one row for
    each model that has a centre of its length. Ties go to the lower cluster id. With ``second=True`` the
    second-smallest distance is added as ``second_distance`` (equal to
    ``distance`` on a tie, null for a one-centre model). Without ``by``, a
    point without a centre of its length keeps its row, with nulls.
    ``spread_points=False`` leaves the partitions as they are, for points
    that were spread before.
    """
    if spread_points:
        points = spread(points)
    own = [F.col(f"`{c}`") for c in points.columns]
    found = lambda row: [
        row["best"]["cluster_id"].alias("cluster_id"),
        F.sqrt(row["best"]["d2"]).alias("distance"),
        *([F.sqrt(row["second"]).alias("second_distance")] if second else []),
    ]
    if not by:
        return _nearest_of_one(points, centres, x, block_values).select(*own, *found(F.col("_nearest")))
    parts = []
    for pack in _model_packs(centres, by, block_values):
        keys = [key for key, _ in pack]
        if len(pack) == 1 and pack[0][1] > block_values:
            labelled = _nearest_of_one(points, _of_models(centres, by, keys[0]), x, block_values).where("_nearest.best is not null")
            model = F.lit(0)
        else:
            labelled = points.select("*", F.inline(_nearest_of_each(_models(centres, by, keys))(F.col(x))).alias("_model", "best", "second"))
            labelled = labelled.select(*own, "_model", F.struct("best", "second").alias("_nearest"))
            model = F.col("_model")
        names = [F.get(F.array(*[F.lit(key[i]) for key in keys]), model).cast(centres.schema[b].dataType).alias(b) for i, b in enumerate(by)]
        parts.append(labelled.select(*own, *names, *found(F.col("_nearest"))))
    if not parts:
        raise ValueError("no centres to label points with")
    return reduce(DataFrame.unionByName, parts)


def _models(centres: DataFrame, by: list[str], keys: list[tuple]) -> list[list[Centre]]:
    """The centres of the models with these keys, each by cluster id; they hold no more numbers than a block."""
    number = {key: n for n, key in enumerate(keys)}
    wanted = _of_models(centres, by, *keys).select(*by, F.col("cluster_id").cast("bigint"), "centre")
    models: list[list[Centre]] = [[] for _ in keys]
    for *key, cluster, centre in wanted.collect():
        models[number[tuple(key)]].append((cluster, list(centre)))
    return [sorted(m) for m in models]


def _nearest_of_one(points: DataFrame, centres: DataFrame, x: str, most: int) -> DataFrame:
    """Add ``_nearest``: the squared distance and id of the nearest centre, and the next squared distance."""
    labelled = None
    for block in centre_blocks(centres, most):
        here = _nearest_in_block(block)(F.col(x))
        if labelled is None:
            labelled = points.withColumn("_nearest", here)
            continue
        # Stored, so that no more than one block of centres is held at a time.
        ensure_checkpoint_dir(points.sparkSession)
        a, b = F.col("_nearest"), F.col("_here")
        loser = F.when(a["best"].isNotNull() & b["best"].isNotNull(), F.greatest(a["best"], b["best"])["d2"])
        both = F.struct(F.least(a["best"], b["best"]).alias("best"), F.least(loser, a["second"], b["second"]).alias("second"))
        labelled = labelled.checkpoint(eager=True).withColumn("_here", here).withColumn("_nearest", both).drop("_here")
    if labelled is None:
        raise ValueError("no centres to label points with")
    return labelled


def _nearest_in_block(block: list[Centre]):
    ids, stacked = np.array([i for i, _ in block], np.int64), kernels.by_length([c for _, c in block])

    @F.arrow_udf("struct<best:struct<d2:double,cluster_id:bigint>,second:double>")
    def nearest(x: pa.Array) -> pa.Array:
        best, cluster, second, none = np.zeros(len(x)), np.zeros(len(x), np.int64), np.full(len(x), np.nan), np.ones(len(x), bool)
        for dims, (own, matrix) in stacked.items():
            rows, vectors = kernels.rows_of_length(x, dims)
            first, best[rows], second[rows] = kernels.best_two(kernels.sq_distances(vectors, matrix))
            cluster[rows], none[rows] = ids[own[first]], False
        return pa.StructArray.from_arrays([kernels.best_array(best, cluster, none), pa.array(second, from_pandas=True)], ["best", "second"])

    return nearest


def _nearest_of_each(models: list[list[Centre]]):
    """A vectorised UDF giving, for one vector, the nearest centre of every model that has one of its length."""
    stacked: dict[int, list] = {}
    for number, model in enumerate(models):
        ids = np.array([i for i, _ in model], np.int64)
        for dims, (own, matrix) in kernels.by_length([c for _, c in model]).items():
            stacked.setdefault(dims, []).append((number, ids[own], matrix))

    @F.arrow_udf("array<struct<model:int,best:struct<d2:double,cluster_id:bigint>,second:double>>")
    def nearest(x: pa.Array) -> pa.Array:
        counts = np.zeros(len(x) + 1, np.int64)
        lengths = x.value_lengths().fill_null(-1).to_numpy()
        for dims, own in stacked.items():
            counts[1:][lengths == dims] = len(own)
        starts = np.cumsum(counts)
        n = starts[-1]
        model, best, cluster, second = np.zeros(n, np.int32), np.zeros(n), np.zeros(n, np.int64), np.full(n, np.nan)
        for dims, own in stacked.items():
            rows, vectors = kernels.rows_of_length(x, dims)
            for place, (number, ids, matrix) in enumerate(own):
                at = starts[rows] + place
                first, best[at], second[at] = kernels.best_two(kernels.sq_distances(vectors, matrix))
                model[at], cluster[at] = number, ids[first]
        found = [pa.array(model), kernels.best_array(best, cluster), pa.array(second, from_pandas=True)]
        return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.StructArray.from_arrays(found, ["model", "best", "second"]))

    return nearest


def centre_distances(points: DataFrame, centres: DataFrame, *, x: str = "x", block_values: int = BLOCK_VALUES) -> DataFrame:
    """Distance from every point to every centre of its length: one row per point and centre.

    The centres travel in blocks, each with a vectorised UDF whose distances
    are exploded in place.
    """

    def in_block(block: list[Centre]) -> DataFrame:
        ids, stacked = np.array([i for i, _ in block], np.int64), kernels.by_length([c for _, c in block])

        @F.arrow_udf("array<struct<cluster_id:bigint,distance:double>>")
        def distances(x: pa.Array) -> pa.Array:
            counts = np.zeros(len(x) + 1, np.int64)
            lengths = x.value_lengths().fill_null(-1).to_numpy()
            for dims, (own, _) in stacked.items():
                counts[1:][lengths == dims] = len(own)
            starts = np.cumsum(counts)
            cluster, distance = np.zeros(starts[-1], np.int64), np.zeros(starts[-1])
            for dims, (own, matrix) in stacked.items():
                rows, vectors = kernels.rows_of_length(x, dims)
                at = starts[rows][:, None] + np.arange(len(own))
                cluster[at], distance[at] = ids[own], np.sqrt(kernels.sq_distances(vectors, matrix))
            found = pa.StructArray.from_arrays([pa.array(cluster), pa.array(distance)], ["cluster_id", "distance"])
            return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), found)

        return spread(points).select("*", F.inline(distances(F.col(x))))

    return reduce(DataFrame.unionByName, map(in_block, centre_blocks(centres, block_values)))


def _label_of(names: Column):
    return lambda found: F.struct(F.get(names, found["model"]).alias("model"), found["best"]["cluster_id"].alias("cluster_id"))


def labels_by_model(points: DataFrame, centres: DataFrame, *, x: str = "x", model_col: str = "model_path", block_values: int = BLOCK_VALUES) -> DataFrame:
    """Add ``labels``: the nearest cluster id under every model, in one row per point.

    Each point is labelled by every model in the task that holds it and stays
    one row; pairs of models can then be compared without joining points to
    themselves. ``labels`` is an array of ``(model, cluster_id)`` sorted by
    model. A model too large for one block adds a pass of its own.
    """
    own, labels = [F.col(f"`{c}`") for c in points.columns], []
    for n, pack in enumerate(_model_packs(centres, [model_col], block_values)):
        keys = [key for key, _ in pack]
        names = F.array(*[F.lit(key[0]) for key in keys])
        if len(pack) == 1 and pack[0][1] > block_values:
            points = _nearest_of_one(points, _of_models(centres, [model_col], keys[0]), x, block_values).withColumnRenamed("_nearest", f"_labels{n}")
            one = F.struct(F.get(names, 0).alias("model"), F.col(f"_labels{n}.best.cluster_id").alias("cluster_id"))
            labels.append(F.array(one))
        else:
            points = points.withColumn(f"_labels{n}", _nearest_of_each(_models(centres, [model_col], keys))(F.col(x)))
            labels.append(F.transform(f"_labels{n}", _label_of(names)))
    return points.select(*own, F.concat(*labels).alias("labels"))


def label_pairs(labels: str = "labels") -> Column:
    """All pairs (model_a < model_b) of a ``labels`` array, with both cluster ids."""
    arr = F.col(labels)
    n = F.size(arr)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.filter(idx, lambda j: (j > i) & (j < n)),
                lambda j: F.struct(
                    arr[i]["model"].alias("model_a"),
                    arr[j]["model"].alias("model_b"),
                    arr[i]["cluster_id"].alias("cluster_a"),
                    arr[j]["cluster_id"].alias("cluster_b"),
                ),
            ),
        )
    )
