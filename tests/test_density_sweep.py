"""The sweep over density parameters against brute force, on small rows made up for the test."""

import math

import numpy as np

from centroidal.operators.density import dbscan_sweep


def brute_force(points, eps, least):
    near = [[j for j, y in enumerate(points) if math.dist(x, y) <= eps] for x in points]
    core = {i for i, n in enumerate(near) if len(n) >= least}
    sizes, left = [], set(core)
    while left:
        found, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            found.add(i)
            new = [j for j in near[i] if j in left]
            left -= set(new)
            todo += new
        sizes.append(len(found))
    border = sum(i not in core and any(j in core for j in n) for i, n in enumerate(near))
    return eps, least, len(sizes), len(core), border, len(points) - len(core) - border, max(sizes, default=0)


def test_sweep_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    points = [[float(a), float(b)] for a, b in np.concatenate([rng.integers(0, 9, (40, 2)), rng.integers(0, 60, (25, 2)), [[50, 50]] * 6])]
    frame = spark.createDataFrame(list(enumerate(points)), "id long, x array<double>")
    found = dbscan_sweep(frame, [1.0, 4.0], [3, 7, 90], key=["id"]).collect()
    assert [tuple(r) for r in found] == [brute_force(points, eps, least) for eps in (1.0, 4.0) for least in (3, 7, 90)]
    none = dbscan_sweep(frame.limit(0), [1.0], [3], key=["id"]).collect()
    assert [tuple(r) for r in none] == [(1.0, 3, 0, 0, 0, 0, 0)]
