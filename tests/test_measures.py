"""Assignment and internal measures on a hand-computable example.

Model A: 1 = (0, 0), 2 = (30, 0), 3 = (0, 40); model B: 1 = (0, 0), 2 = (20, 0).
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators.agreement import contingency, rand_indices
from centroidal.operators.assign import centre_distances, labels_by_model, nearest_centre

POINTS = [(1, [3.0, 4.0]), (2, [0.0, 1.0]), (3, [15.0, 0.0]), (4, [30.0, 2.0]), (5, [36.0, 8.0])]
MODEL_A = [(1, [0.0, 0.0]), (2, [30.0, 0.0]), (3, [0.0, 40.0])]
MODEL_B = [(1, [0.0, 0.0]), (2, [20.0, 0.0])]


@pytest.fixture
def pts(spark):
    return spark.createDataFrame(POINTS, "point_id bigint, x array<double>")


def centres(spark, rows):
    return spark.createDataFrame(rows, "cluster_id bigint, centre array<double>")


def test_nearest_centre_breaks_ties_to_lower_id(spark, pts):
    got = {r["point_id"]: (r["cluster_id"], r["distance"]) for r in nearest_centre(pts, centres(spark, MODEL_A)).collect()}
    assert got == {1: (1, 5.0), 2: (1, 1.0), 3: (1, 15.0), 4: (2, 2.0), 5: (2, 10.0)}


@pytest.mark.parametrize("block_values", [1, 5, 1_000_000])
def test_labels_do_not_depend_on_the_block_size(spark, block_values):
    """Three models, one with centres of two lengths; points of three lengths, many of them tied."""
    rng = np.random.default_rng(2)
    vector = lambda dims: rng.integers(0, 4, dims).astype(float).tolist()
    points = {i: vector(1 + i % 3) for i in range(60)}
    models = {"a": [(i, vector(2)) for i in range(9)], "b": [(7, vector(1))], "c": [(i, vector(1 + i % 2)) for i in range(5)]}
    frame = spark.createDataFrame([*points.items(), (99, None)], "point_id int, x array<double>")
    stored = spark.createDataFrame([(m, *c) for m, own in models.items() for c in own], "model_path string, cluster_id int, centre array<double>")
    expected = {}
    for model, own in models.items():
        for i, x in points.items():
            near = sorted((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in own if len(c) == len(x))
            if near:
                expected[i, model] = (near[0][1], near[0][0] ** 0.5, near[1][0] ** 0.5 if len(near) > 1 else None)
    size = {"block_values": block_values}
    found = nearest_centre(frame, stored, by=["model_path"], second=True, **size).collect()
    assert {(r.point_id, r.model_path): (r.cluster_id, r.distance, r.second_distance) for r in found} == expected
    assert len(found) == len(expected)
    one = nearest_centre(frame, stored.where("model_path = 'c'"), second=True, **size).collect()
    assert {r.point_id: (r.cluster_id, r.distance, r.second_distance) for r in one} == {i: expected.get((i, "c"), (None, None, None)) for i in [*points, 99]}
    two = frame.where("size(x) = 2")
    labels = labels_by_model(two, stored.where("model_path != 'b'"), **size).collect()
    assert {(r.point_id, m): c for r in labels for m, c in r.labels} == {k: v[0] for k, v in expected.items() if len(points[k[0]]) == 2 and k[1] != "b"}
    pairs = centre_distances(two, stored.where("model_path = 'a'"), **size).collect()
    assert {(r.point_id, r.cluster_id): r.distance for r in pairs} == {
        (i, k): sum((a - b) ** 2 for a, b in zip(x, c)) ** 0.5 for i, x in points.items() if len(x) == 2 for k, c in models["a"]
    }


def test_second_distance_equals_first_on_tie(spark, pts):
    got = {r["point_id"]: r["second_distance"] for r in nearest_centre(pts, centres(spark, MODEL_A), second=True).collect()}
    assert got[3] == 15.0


def test_rand_and_adjusted_rand(spark, pts):
    la = nearest_centre(pts, centres(spark, MODEL_A)).withColumnRenamed("cluster_id", "cluster_a").drop("distance")
    both = nearest_centre(la, centres(spark, MODEL_B)).withColumnRenamed("cluster_id", "cluster_b")
    counts = {(r["cluster_a"], r["cluster_b"]): r["points"] for r in contingency(both).collect()}
    assert counts == {(1, 1): 2, (1, 2): 1, (2, 2): 2}
    r = rand_indices(contingency(both)).first()
    assert r["n"] == 5 and r["rand"] == pytest.approx(0.6) and r["adjusted_rand"] == pytest.approx(1 / 6)


def test_labels_by_model_agrees_with_nearest_centre(spark, pts):
    models = spark.createDataFrame(
        [("a", c, v) for c, v in MODEL_A] + [("b", c, v) for c, v in MODEL_B],
        "model_path string, cluster_id bigint, centre array<double>",
    )
    rows = labels_by_model(pts, models).select("point_id", F.col("labels.cluster_id").alias("ids")).collect()
    got = {r["point_id"]: r["ids"] for r in rows}
    assert got == {1: [1, 1], 2: [1, 1], 3: [1, 2], 4: [2, 2], 5: [2, 2]}


def test_assignment_does_not_shuffle_points(spark, pts):
    plan = nearest_centre(pts, centres(spark, MODEL_A))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "CartesianProduct" not in plan
