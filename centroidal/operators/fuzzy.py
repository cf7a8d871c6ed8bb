"""Fuzzy c-means (Bezdek, 1981).

Memberships depend only on a point and the centres, so they are never
stored: each iteration is one pass over the points that computes, batch
by batch, the memberships under the previous and the current centres,
the largest membership change, and the weighted sums for the next
centres. Each batch yields k partial rows, which Spark sums per cluster;
only the k centres travel between iterations.

Memberships use the stable form ``u_j = r_j / Σ_l r_l`` with
``r_j = (d_min / d_j)^(2/(m-1))``, which equals
``1 / Σ_l (d_j / d_l)^(2/(m-1))`` and cannot overflow. A point lying on
z centres gives each of them 1/z.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions import kernels
from centroidal.functions.hashing import hash_normal
from centroidal.operators.assign import BLOCK_VALUES, centre_blocks
from centroidal.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Largest number of centre coordinates collected to the Spark driver.
MAX_CENTRE_VALUES = 1_000_000


@dataclass(frozen=True)
class FuzzyPreset:
    k: int = 15
    m: float = 2.0
    threshold: float = 0.1
    max_iter: int = 100
    seed: int = 7


# The bundled fuzzy c-means preset.
FUZZY_PRESET = FuzzyPreset()

Centres = list[tuple[int, list[float]]]


def collect_centres(centres: DataFrame, unique_ids: bool = True) -> Centres:
    """A model's centres on the Spark driver, sorted by cluster id.

    At most a bounded number of rows is read. Exact copies of a centre row
    should be removed first; with ``unique_ids`` a cluster id that still
    repeats makes the model ambiguous and raises ``ValueError``.
    """
    rows = centres.limit(MAX_CENTRE_VALUES + 1).collect()
    if len(rows) > MAX_CENTRE_VALUES or sum(len(r["centre"]) for r in rows) > MAX_CENTRE_VALUES:
        raise ValueError(f"model has more than {MAX_CENTRE_VALUES} centre values")
    if not rows:
        raise ValueError("model has no centres")
    ids = [int(r["cluster_id"]) for r in rows]
    if unique_ids and len(set(ids)) != len(ids):
        raise ValueError("model repeats a cluster id with different centres")
    return sorted((int(r["cluster_id"]), [float(v) for v in r["centre"]]) for r in rows)


def _check_m(m: float) -> None:
    if m <= 1:
        raise ValueError("the weighting exponent m must be greater than 1")


def _matrix(centres: Centres) -> np.ndarray:
    return np.array([c for _, c in sorted(centres)], dtype=np.float64)


def memberships_udf(centres: Centres, m: float):
    """A vectorised UDF giving a point's memberships in the centres, ordered by cluster id."""
    _check_m(m)
    cm = _matrix(centres)
    dims = cm.shape[1]

    @F.pandas_udf("array<double>")
    def memberships(x: pd.Series) -> pd.Series:
        pts, ok = kernels.stack(x, dims)
        out = np.empty(len(x), dtype=object)
        if len(pts):
            u = kernels.memberships(pts, cm, m)
            for i, row in zip(np.flatnonzero(ok), u):
                out[i] = row
        return pd.Series(out)

    return memberships


def with_initial_memberships(df: DataFrame, key: list[Column], k: int, seed: int, out: str) -> DataFrame:
    """Add ``out``: seeded random memberships |g_j| / Σ|g_l| for hashed standard normal draws g."""
    g, tot = f"{out}_g", f"{out}_t"
    staged = df.withColumn(g, F.array(*[F.abs(hash_normal(seed, *key, F.lit(j))) for j in range(1, k + 1)]))
    staged = staged.withColumn(tot, F.aggregate(F.col(g), F.lit(0.0), lambda a, v: a + v))
    return staged.withColumn(out, F.transform(F.col(g), lambda v: v / F.col(tot))).drop(g, tot)


def explode_memberships(df: DataFrame, u: str, ids: Column, keep: list[str]) -> DataFrame:
    """One row per point and cluster: ``keep..., cluster_id, u``; ``ids`` lists the cluster ids."""
    return df.select(*keep, F.inline(F.arrays_zip(ids.alias("cluster_id"), F.col(u).alias("u"))))


def point_memberships(points: DataFrame, centres: Centres, m: float, keep: list[str], x: str = "x") -> DataFrame:
    """Memberships of every point in every centre: ``keep..., cluster_id, u``."""
    ids = F.array(*[F.lit(int(c)).cast("bigint") for c, _ in sorted(centres)])
    scored = points.select(*keep, memberships_udf(centres, m)(F.col(x)).alias("_u"))
    return explode_memberships(scored, "_u", ids, keep)


def _partial_sums(data: DataFrame, current: Centres, previous: Centres | None, m: float) -> list:
    """Per cluster index: weight sum, weighted coordinate sums and membership changes.

    ``data`` has the point ``_x`` and, without ``previous``, the starting
    memberships ``_u0``. With ``current`` None the memberships ``_u0``
    themselves are summed.
    """
    cur = _matrix(current) if current is not None else None
    prev = _matrix(previous) if previous is not None else None
    dims = cur.shape[1] if cur is not None else None

    def batches(it):
        for pdf in it:
            x = pdf["_x"]
            d = dims or (len(x.iloc[0]) if len(x) else 0)
            pts, ok = kernels.stack(x, d)
            if not len(pts):
                continue
            if prev is not None:
                old = kernels.memberships(pts, prev, m)
            else:
                old = np.stack(pdf["_u0"][ok].to_numpy())
            new = kernels.memberships(pts, cur, m) if cur is not None else old
            w = np.power(new, m)
            diff = new - old
            sums = w.T @ pts
            yield pd.DataFrame(
                {
                    "j": np.arange(new.shape[1], dtype=np.int32),
                    "w": w.sum(axis=0),
                    "s": list(sums),
                    "delta": diff.max(axis=0),
                    "abs_delta": np.abs(diff).max(axis=0),
                }
            )

    schema = "j int, w double, s array<double>, delta double, abs_delta double"
    parts = data.mapInPandas(batches, schema)
    k = len(current) if current is not None else None
    d = dims
    if d is None:
        d = len(data.select("_x").first()[0])
    agg = parts.groupBy("j").agg(
        F.sum("w").alias("w"),
        F.array(*[F.sum(F.get(F.col("s"), i)) for i in range(d)]).alias("s"),
        F.max("delta").alias("delta"),
        F.max("abs_delta").alias("abs_delta"),
    )
    rows = sorted(agg.collect(), key=lambda r: r["j"])
    if k is not None and len(rows) > k:
        raise AssertionError("more clusters than centres")
    return rows


def _next_centres(rows, ids, previous, dims) -> Centres:
    by_j = {r["j"]: r for r in rows}
    out = []
    for j, cid in enumerate(ids):
        r = by_j.get(j)
        if r is None or not r["w"]:
            out.append((cid, list(previous[j][1]) if previous else [0.0] * dims))
        else:
            out.append((cid, [v / r["w"] for v in r["s"]]))
    return out


def centre_update(points: DataFrame, centres: Centres, m: float, x: str = "x") -> list[tuple[int, list[float], float]]:
    """One centre update: membership-weighted means of the points, with the weight sums.

    A cluster whose weights sum to 0 keeps its centre.
    """
    _check_m(m)
    centres = sorted(centres)
    ids = [c for c, _ in centres]
    dims = len(centres[0][1])
    data = points.select(F.col(x).alias("_x"))
    rows = _partial_sums(data, centres, centres, m)
    new = _next_centres(rows, ids, centres, dims)
    weights = {r["j"]: r["w"] for r in rows}
    return [(cid, c, float(weights.get(j) or 0.0)) for j, (cid, c) in enumerate(new)]


def membership_delta(points: DataFrame, old: Centres, new: Centres, m: float, x: str = "x") -> DataFrame:
    """Largest signed and absolute change of a point's membership in a cluster between two models.

    Clusters are matched by id, over the ids of both models: centres that
    share an id are one cluster, and a model without an id has no members
    there. Both values are null without points.
    """
    _check_m(m)
    ids = np.unique([c for c, _ in old + new])
    models = [(_matrix(model), np.array([[c == i for i in ids] for c, _ in sorted(model)], np.float64)) for model in (old, new)]

    def batches(it):
        for pdf in it:
            before, after = (kernels.memberships(kernels.stack(pdf["_x"], centres.shape[1])[0], centres, m) @ own for centres, own in models)
            if len(after):
                yield pd.DataFrame({"delta": [(after - before).max()], "abs_delta": [np.abs(after - before).max()]})

    changes = points.select(F.col(x).alias("_x")).mapInPandas(batches, "delta double, abs_delta double")
    return changes.agg(F.max("delta").alias("delta"), F.max("abs_delta").alias("abs_delta"))


@dataclass
class FuzzyResult:
    centres: Centres
    iterations: int
    delta: float | None
    converged: bool


def fuzzy_cmeans(
    points: DataFrame,
    *,
    m: float = 2.0,
    threshold: float = 0.1,
    max_iter: int = 100,
    init_centres: Centres | None = None,
    k: int | None = None,
    seed: int = 7,
    key: list[str] | None = None,
    x: str = "x",
    absolute: bool = False,
) -> FuzzyResult:
    """Fuzzy c-means from given centres or from seeded random memberships.

    Iteration t computes centres c_t from the memberships U_(t-1), then
    U_t = U(c_t) and delta_t = max(U_t - U_(t-1)), signed unless
    ``absolute``. It stops at the first t with delta_t < threshold, or at
    ``max_iter`` (with a warning), and returns c_t: the centres computed
    before that last membership update. U_0 is U(init_centres), or random
    memberships of ``k`` clusters keyed on ``key`` columns.
    """
    _check_m(m)
    first = points.select(F.size(x)).first()
    if first is None:
        raise ValueError("no points to cluster")
    dims = int(first[0])
    if init_centres is not None:
        init_centres = sorted(init_centres)
        ids = [c for c, _ in init_centres]
        data = points.select(F.col(x).alias("_x"))
    else:
        if not k or not key:
            raise ValueError("give init_centres, or k and key for random memberships")
        ids = list(range(1, k + 1))
        data = with_initial_memberships(points.select(F.col(x).alias("_x"), *key), [F.col(c) for c in key], k, seed, "_u0")
        data = data.select("_x", "_u0")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # c_1 from U_0.
        if init_centres is not None:
            rows = _partial_sums(data, init_centres, init_centres, m)
        else:
            rows = _partial_sums(data, None, None, m)
        current = _next_centres(rows, ids, init_centres, dims)
        previous = init_centres
        for t in range(1, max_iter + 1):
            rows = _partial_sums(data, current, previous, m)
            stats = [r["abs_delta" if absolute else "delta"] for r in rows if r["delta"] is not None]
            delta = max(stats) if stats else None
            if delta is None or delta < threshold:
                return FuzzyResult(current, t, delta, True)
            if t == max_iter:
                log.warning("fuzzy c-means stopped after %d iterations with delta %s", t, delta)
                return FuzzyResult(current, t, delta, False)
            previous, current = current, _next_centres(rows, ids, current, dims)
        return FuzzyResult(current, max_iter, None, False)
    finally:
        data.unpersist()


def fuzzy_objective(points: DataFrame, centres: Centres, m: float, x: str = "x") -> DataFrame:
    """Point count and objective Σ_i Σ_j u_ij^m d_ij² of a model."""
    _check_m(m)
    cm = _matrix(centres)
    dims = cm.shape[1]

    @F.pandas_udf("double")
    def term(xs: pd.Series) -> pd.Series:
        pts, ok = kernels.stack(xs, dims)
        out = np.full(len(xs), np.nan)
        if len(pts):
            u = kernels.memberships(pts, cm, m)
            out[ok] = (np.power(u, m) * kernels.sq_distances(pts, cm)).sum(axis=1)
        return pd.Series(out)

    return points.agg(F.count(F.lit(1)).alias("points"), F.sum(term(F.col(x))).alias("objective"))


def model_objectives(labelled: DataFrame, centres: DataFrame, by: list[str], m: float = 2.0, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Add ``term``: what each point adds to the fuzzy objective of the model in its ``by`` columns.

    With the memberships filled in, Σ_j u_ij^m d_ij² is (Σ_j d_ij^(-2/(m-1)))^(1-m).
    The inner sum is gathered over blocks of centres, so a model may have any
    size and one pass serves all models that fit in a block together.
    """
    _check_m(m)
    own, power = [F.col(f"`{c}`") for c in labelled.columns], 1 / (1 - m)

    def closeness(block: list):
        models: dict[int, list] = {}
        for model, centre in block:
            models.setdefault(model, []).append(centre)
        matrices = {model: np.array(rows, np.float64) for model, rows in models.items()}

        @F.arrow_udf("double")
        def summed(x: pa.Array, model: pa.Array) -> pa.Array:
            of, out = model.to_numpy(), np.zeros(len(x))
            for number, matrix in matrices.items():
                mine = np.flatnonzero(of == number)
                if len(mine):
                    rows, points = kernels.rows_of_length(x.take(pa.array(mine)), matrix.shape[1])
                    with np.errstate(divide="ignore"):
                        out[mine[rows]] = np.power(kernels.sq_distances(points, matrix), power).sum(axis=1)
            return pa.array(out)

        return summed

    found = labelled.withColumn("_model", F.xxhash64(*by)).withColumn("_sum", F.lit(0.0))
    ordered = centres.select(F.xxhash64(*by).alias("cluster_id"), "centre")
    for n, block in enumerate(centre_blocks(ordered, block_values)):
        if n:
            # Stored, so that no more than one block of centres is held at a time.
            ensure_checkpoint_dir(labelled.sparkSession)
            found = found.checkpoint(eager=True)
        found = found.withColumn("_sum", F.col("_sum") + closeness(block)(F.col("x"), F.col("_model")))
    return found.select(*own, F.pow("_sum", F.lit(1 - m)).alias("term"))
