"""NumPy kernels applied to Arrow batches of points inside Spark tasks.

Spark evaluates array lambdas (``transform``, ``zip_with``) without code
generation, which makes point-to-centre distances its slowest step; these
kernels do the same arithmetic on whole batches. Spark still partitions,
ships and aggregates the data; a kernel only sees one batch of one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle


def stack(x: pd.Series, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a Series of vectors as an (n, dims) matrix, with a mask of rows of that length."""
    lengths = x.map(lambda v: -1 if v is None else len(v)).to_numpy()
    ok = lengths == dims
    if not ok.any():
        return np.empty((0, dims)), ok
    return np.stack(x[ok].to_numpy()).astype(np.float64, copy=False).reshape(-1, dims), ok


def by_length(centres) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Numbers and matrix of the centres of each length."""
    lengths = np.array([len(c) for c in centres], np.int64)
    return {int(d): (rows := np.flatnonzero(lengths == d), np.array([centres[i] for i in rows], np.float64)) for d in np.unique(lengths)}


def rows_of_length(x: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors of ``dims`` numbers in a list array, and their matrix."""
    rows = np.flatnonzero(x.value_lengths().fill_null(-1).to_numpy() == dims)
    return rows, x.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), dims)


def best_two(d2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, the column of the least value (the first on a tie), that value, and the next one (NaN for one column)."""
    first = np.argmin(d2, axis=1)
    second = np.partition(d2, 1, axis=1)[:, 1] if d2.shape[1] > 1 else np.full(len(d2), np.nan)
    return first, d2[np.arange(len(d2)), first], second


def best_array(d2: np.ndarray, ids: np.ndarray, none: np.ndarray | None = None) -> pa.StructArray:
    """Squared distances with the ids of their centres, null where there is ``none``."""
    return pa.StructArray.from_arrays([pa.array(d2), pa.array(ids)], ["d2", "cluster_id"], mask=None if none is None else pa.array(none))


def sq_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(n, k) squared Euclidean distances, summed coordinate by coordinate."""
    out = np.zeros((points.shape[0], centres.shape[0]))
    for i in range(points.shape[1]):
        diff = points[:, i : i + 1] - centres[None, :, i]
        out += diff * diff
    return out


def memberships(points: np.ndarray, centres: np.ndarray, m: float) -> np.ndarray:
    """(n, k) fuzzy c-means memberships; a point on z centres gives each 1/z."""
    d = np.sqrt(sq_distances(points, centres))
    dmin = d.min(axis=1, keepdims=True)
    on = d == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.power(dmin / d, 2.0 / (m - 1.0))
        u = r / r.sum(axis=1, keepdims=True)
    exact = on / np.maximum(on.sum(axis=1, keepdims=True), 1)
    return np.where(dmin == 0, exact, u)


def add_to_nearest(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, totals: np.ndarray) -> None:
    """Add to each centre's row of ``totals`` the weight of the points nearest to it, their weighted
    squared distances and, coordinate by coordinate, their weighted differences from the centre."""
    first = np.argmin((centres * centres).sum(axis=1) - 2.0 * (points @ centres.T), axis=1)
    gaps = (points - centres[first]).T
    for i, values in enumerate([np.ones(len(points)), (gaps * gaps).sum(axis=0), *gaps]):
        totals[:, i] += np.bincount(first, values * weights, len(centres))


# UDFs built on these kernels carry the module with them, so Python
# workers can run them without this package being installed where they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
