"""DBSCAN, neighbour pairs, k-distance and connected components against brute force."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from centroidal.operators import boxes, density
from centroidal.operators.boxes import DIRECT, NearCells, near_cells
from centroidal.operators.components import connected_components, with_least
from centroidal.operators.density import dbscan, k_distance, neighbour_pairs

XS = [0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 10, 20]


@pytest.fixture
def line(spark):
    return spark.createDataFrame([(i, [float(v)]) for i, v in enumerate(XS)], "point_id bigint, x array<double>")


def test_dbscan_fixture(spark, line):
    got = {r["point_id"]: (r["cluster_id"], r["role"], r["neighbours"]) for r in dbscan(line, 1.0, 4, key=["point_id"]).collect()}
    assert [got[i][2] for i in range(11)] == [4, 4, 4, 5, 3, 5, 4, 4, 4, 1, 1]
    assert [got[i][1] for i in range(11)] == ["core"] * 4 + ["border"] + ["core"] * 4 + ["noise"] * 2
    assert [got[i][0] for i in range(11)] == [1, 1, 1, 1, 1, 2, 2, 2, 2, 0, 0]


def test_dbscan_border_as_noise(spark, line):
    got = {r["point_id"]: r["cluster_id"] for r in dbscan(line, 1.0, 4, key=["point_id"], border_as_noise=True).collect()}
    assert [got[i] for i in range(11)] == [1, 1, 1, 1, 0, 2, 2, 2, 2, 0, 0]


def _brute_dbscan(pts, eps, min_points):
    n = len(pts)
    nb = [[j for j in range(n) if math.dist(pts[i], pts[j]) <= eps] for i in range(n)]
    core = [len(nb[i]) >= min_points for i in range(n)]
    comp = list(range(n))

    def find(a):
        while comp[a] != a:
            comp[a] = comp[comp[a]]
            a = comp[a]
        return a

    for i in range(n):
        if core[i]:
            for j in nb[i]:
                if core[j]:
                    ra, rb = find(i), find(j)
                    comp[max(ra, rb)] = min(ra, rb)
    roots = sorted({find(i) for i in range(n) if core[i]})
    number = {r: k + 1 for k, r in enumerate(roots)}
    labels = []
    for i in range(n):
        if core[i]:
            labels.append(number[find(i)])
        else:
            cl = [number[find(j)] for j in nb[i] if core[j]]
            labels.append(min(cl) if cl else 0)
    return labels, [len(v) for v in nb]


@pytest.mark.parametrize("seed, direct", [(1, 64), (2, 64), (1, 1), (2, 0.1)])
def test_dbscan_matches_brute_force(spark, monkeypatch, seed, direct):
    monkeypatch.setattr(boxes, "DIRECT", direct)  # lower values cut the cells further
    monkeypatch.setattr(boxes, "PAIR_COMPARISONS", direct)
    rnd = random.Random(seed)
    pts = [[rnd.choice([0, 5, 9]) + rnd.gauss(0, 0.8), rnd.gauss(0, 0.8)] for _ in range(120)]
    pts += [pts[3], pts[3], pts[7]]  # exact repeats share a location
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "point_id bigint, x array<double>")
    got = {r["point_id"]: (r["cluster_id"], r["neighbours"]) for r in dbscan(df, 0.6, 5, key=["point_id"]).collect()}
    labels, counts = _brute_dbscan(pts, 0.6, 5)
    assert [got[i][1] for i in range(len(pts))] == counts
    assert [got[i][0] for i in range(len(pts))] == labels


def test_a_dense_region_is_not_compared_point_by_point(spark):
    rnd = random.Random(4)
    pts = [[rnd.uniform(0, 0.5) for _ in range(4)] for _ in range(3000)] + [[1e9, 0.0, 0.0, 0.0]]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "lid bigint, x array<double>")
    near = near_cells(df, 1.5, 4)
    assert near.comparisons <= DIRECT * len(pts)
    labels = dbscan(df, 1.5, 10, key=["lid"]).groupBy("cluster_id", "neighbours").count().collect()
    assert sorted(tuple(r) for r in labels) == [(0, 1, 1), (1, 3000, 3000)]


def test_roles_need_few_cells_and_no_full_counts(spark, monkeypatch):
    monkeypatch.setattr(boxes, "BLOCK", 7)  # cells are compared in many blocks
    rnd = random.Random(6)
    pts = [[rnd.gauss(0, 1), rnd.gauss(0, 1)] for _ in range(300)] + [[rnd.uniform(-6, 6), rnd.uniform(-6, 6)] for _ in range(60)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "lid bigint, x array<double>")
    # Pairs of cells depend on the region, not on how many points lie in it.
    assert near_cells(df, 1.0, 2, finest=1).pairs.count() <= 18 * 18 * 25
    labels, counts = _brute_dbscan(pts, 1.0, 6)
    found = dbscan(df, 1.0, 6, key=["lid"], count_all=False)
    assert "neighbours" not in found.columns
    role = lambda i: "core" if counts[i] >= 6 else "border" if labels[i] else "noise"
    assert {r.lid: (r.cluster_id, r.role) for r in found.collect()} == {i: (labels[i], role(i)) for i in range(len(pts))}


def test_pairs_at_the_edge_of_a_cell_are_found(spark):
    df = spark.createDataFrame([(1, [1 - 2**-53]), (2, [2.0])], "point_id bigint, x array<double>")
    assert neighbour_pairs(df, 1.0, ["point_id"]).count() == 2
    assert {r.neighbours for r in dbscan(df, 1.0, 2, key=["point_id"]).collect()} == {2}


def test_neighbour_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    pts = [[rnd.uniform(0, 10), rnd.uniform(0, 10), rnd.uniform(0, 10)] for _ in range(80)] + [[1.0, 1.0, 1.0]] * 2
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "point_id bigint, x array<double>")
    got = {(r["point_id_a"], r["point_id_b"]) for r in neighbour_pairs(df, 2.5, ["point_id"]).collect()}
    want = {(i, j) for i, j in itertools.permutations(range(len(pts)), 2) if math.dist(pts[i], pts[j]) <= 2.5}
    assert got == want


def test_neighbour_join_is_not_a_cartesian_product(spark, line):
    plan = neighbour_pairs(line, 1.0, ["point_id"])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_neighbour_pairs_do_not_send_all_points_to_all_tasks(line):
    plan = neighbour_pairs(line, 1.0, ["point_id"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_cells_are_never_sent_to_all_tasks(spark, line):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    locations = line.select("x", F.lit(1).cast("bigint").alias("w"), F.col("point_id").alias("lid")).checkpoint()
    near = near_cells(locations, 1.0, 1)
    placed = near.place(locations)
    for found in (
        near.compare(near.pairs, placed, placed),
        dbscan(line, 1.0, 4, key=["point_id"]),
        with_least(spark.range(5).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")), 5),
    ):
        assert "Join" in plan(found) and "Broadcast" not in plan(found)


def test_locations_are_compared_once_and_counted_together(spark):
    locations = spark.range(400).select(F.array((F.col("id") / 100).cast("double")).alias("x"), F.lit(2).cast("bigint").alias("w"), F.col("id").alias("lid")).checkpoint()
    near = near_cells(locations, 1.0, 1)
    placed = near.place(locations)
    found = near.compare(near.pairs, placed, placed).select("b", F.inline("found"))
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    counted = near.count(near.pairs, placed, placed)
    assert counted.count() < found.count()
    want = {i: 2 * sum(abs(i / 100 - j / 100) <= 1.0 for j in range(400)) for i in range(400)}
    for parts in (found, counted):
        assert {r["lid"]: r["n"] for r in parts.groupBy("lid").agg(F.sum("n").alias("n")).collect()} == want


def test_k_distance_matches_brute_force(spark):
    rnd = random.Random(9)
    pts = [[rnd.uniform(0, 100), rnd.uniform(0, 100)] for _ in range(60)] + [[50.0, 50.0]] * 3
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "point_id bigint, x array<double>")
    got = {r["point_id"]: r["kdist"] for r in k_distance(df, 7, key=["point_id"], start_radius=3.0).collect()}
    for i, p in enumerate(pts):
        want = sorted(math.dist(p, q) for q in pts)[6]
        assert got[i] == pytest.approx(want)


def test_k_distance_compares_few_candidates_in_dense_places(spark, monkeypatch):
    met, pairs_within = [], density.within_eps_pairs
    monkeypatch.setattr(density, "within_eps_pairs", lambda *sides, **at: met.append(pairs_within(*sides, **at)) or met[-1])
    rnd = random.Random(3)
    pts = [[rnd.uniform(0, 1), rnd.uniform(0, 1)] for _ in range(1500)] + [[rnd.uniform(0, 500), rnd.uniform(0, 500)] for _ in range(20)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "point_id bigint, x array<double>")
    got = {r["point_id"]: r["kdist"] for r in k_distance(df, 5, key=["point_id"]).collect()}
    assert got == {i: pytest.approx(sorted(math.dist(p, q) for q in pts)[4]) for i, p in enumerate(pts)}
    assert sum(pairs.count() for pairs in met) < 100 * len(pts)


def test_k_distance_null_with_too_few_points(spark, line):
    assert all(r["kdist"] is None for r in k_distance(line, 50, key=["point_id"]).collect())


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)]
    df = spark.createDataFrame(edges, "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(60)], "node long")
    got = {r["node"]: r["component"] for r in connected_components(df, nodes).collect()}
    parent = list(range(60))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {i: find(i) for i in range(60)}


def test_edges_of_a_hub_stay_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    star = spark.range(1, 100_001, numPartitions=8).select((F.col("id") * 0).alias("src"), F.col("id").alias("dst"))
    star = star.unionByName(spark.createDataFrame([(200_001, 200_002), (200_001, 200_003)], "src long, dst long"))
    # As with large tables: both sides are shuffled, and partitions are not merged.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        found = with_least(star, 100_002, hub_edges=1000)
        sizes = found.groupBy("src", "m", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for name in large:
            spark.conf.unset(name)
    assert {(r.src, r.m) for r in sizes} == {(0, 1), (200_001, 200_002)}
    assert max(r["count"] for r in sizes) < 15_000 and sum(r["count"] for r in sizes) == 100_002
    parts = connected_components(star, hub_edges=1000).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in parts} == {(0, 100_001), (200_001, 3)}


def test_consecutive_rank_spans_partitions(spark):
    from pyspark.sql import functions as F

    from centroidal.functions.rows import consecutive_rank

    df = spark.range(0, 500).select((F.col("id") * 7919 % 1009).alias("v")).repartition(6)
    ranked = consecutive_rank(df, "v", "r").collect()
    values = sorted(r["v"] for r in ranked)
    assert sorted((r["v"], r["r"]) for r in ranked) == list(zip(values, range(1, len(values) + 1)))


def test_dense_cells_side_by_side_are_joined_without_comparing_their_locations(spark, monkeypatch):
    compared, compare = [], NearCells.compare
    monkeypatch.setattr(NearCells, "compare", lambda near, pairs, *sides: compared.append(pairs.count()) or compare(near, pairs, *sides))
    rows = [(i, [i / 100, i % 7 / 100]) for i in range(1000)] + [(1000 + i, [i / 100 + 12, 0.0]) for i in range(100)]
    points = spark.createDataFrame(rows, "k int, x array<double>")
    labels = dbscan(points, 1.0, 1, key=["k"], count_all=False).collect()
    assert {(r["k"] >= 1000, r["cluster_id"], r["role"]) for r in labels} == {(False, 1, "core"), (True, 2, "core")}
    assert compared and not any(compared)
