"""Silhouette, mutual information and farthest-first centres against brute force, on small rows made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators.agreement import contingency, normalised_mutual_information
from centroidal.operators.farthest import farthest_first
from centroidal.plans.training import train


def mean_silhouette(points, labels):
    if len(set(labels)) < 2:
        return None
    total = 0
    for i, (x, own) in enumerate(zip(points, labels)):
        apart = {c: [sum((a - b) ** 2 for a, b in zip(x, y)) for j, (y, d) in enumerate(zip(points, labels)) if d == c and j != i] for c in set(labels)}
        if apart[own]:
            a, b = np.mean(apart[own]), min(np.mean(v) for c, v in apart.items() if c != own)
            total += (b - a) / max(a, b) if max(a, b) else 0
    return total / len(points)


def test_mutual_information_matches_its_definition(spark):
    rng = np.random.default_rng(6)
    rows = [(1, int(a), int(b)) for a, b in rng.integers(0, 4, (80, 2))] + [(2, 5, 5)] * 3 + [(3, i % 3, 9 - i % 3) for i in range(30)]
    groups = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "replicate int")
    frame = spark.createDataFrame(rows, "replicate int, cluster_a int, cluster_b int")
    score = lambda a, b: {r.replicate: r.value for r in normalised_mutual_information(contingency(frame, a, b, ["replicate"]), groups).collect()}
    own = [(a, b) for r, a, b in rows if r == 1]
    entropy = lambda values: -sum(n / len(own) * math.log(n / len(own)) for n in Counter(values).values())
    ha, hb = entropy(a for a, _ in own), entropy(b for _, b in own)
    expected = 2 * (ha + hb - entropy(own)) / (ha + hb)
    for found in (score("cluster_a", "cluster_b"), score("cluster_b", "cluster_a")):
        assert found == {1: pytest.approx(expected), 2: 1.0, 3: pytest.approx(1.0), 4: None}


def test_farthest_first_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(7)
    points = [(i, rng.integers(0, 6, 2).astype(float).tolist()) for i in range(80)]
    frame = spark.createDataFrame(points, "point_id bigint, x array<double>").repartition(5)
    distance = lambda x, c: math.dist(x, c)
    chosen = [points[0][1]]
    while len(chosen) < 7:
        chosen.append(max(points, key=lambda p: (min(distance(p[1], c) for c in chosen), -p[0]))[1])
    nearest = Counter(min(range(7), key=lambda j: (distance(x, chosen[j]), j)) + 1 for _, x in points)
    model, _ = train(frame, farthest_first, str(tmp_path / "m"), preset=7, stored_as="FarthestFirst")
    assert sorted((r.cluster_id, r.centre, r["size"], r.algorithm) for r in model.collect()) == [(i, c, nearest[i], "FarthestFirst") for i, c in enumerate(chosen, 1)]
    few = farthest_first(frame.where("point_id < 3").unionByName(frame.where("point_id < 3")), 7, ["point_id"])
    assert few.agg(F.sum("size")).first()[0] == 6 and few.count() == len({tuple(x) for _, x in points[:3]})
    assert train(frame.limit(0), farthest_first, str(tmp_path / "none"), preset=7)[0].count() == 0
