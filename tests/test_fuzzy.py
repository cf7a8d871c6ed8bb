"""Fuzzy c-means on one-dimensional points 0, 2, 8, 10 with k = 2 and m = 2."""

import pytest

from centroidal.operators.fuzzy import centre_update, fuzzy_cmeans, membership_delta, point_memberships


@pytest.fixture
def pts(spark):
    return spark.createDataFrame([(i, [v]) for i, v in enumerate([0.0, 2.0, 8.0, 10.0])], "point_id bigint, x array<double>")


def test_memberships_regular(spark, pts):
    rows = point_memberships(pts, [(1, [1.0]), (2, [9.0])], 2.0, ["point_id"]).where("cluster_id = 1").collect()
    got = {r["point_id"]: r["u"] for r in rows}
    assert got == {0: pytest.approx(81 / 82), 1: pytest.approx(49 / 50), 2: pytest.approx(1 / 50), 3: pytest.approx(1 / 82)}


def test_memberships_on_a_centre(spark, pts):
    rows = point_memberships(pts, [(1, [2.0]), (2, [8.0])], 2.0, ["point_id"]).where("cluster_id = 1").collect()
    got = {r["point_id"]: r["u"] for r in rows}
    assert got == {0: pytest.approx(16 / 17), 1: 1.0, 2: 0.0, 3: pytest.approx(1 / 17)}


def test_memberships_sum_to_one(spark, pts):
    rows = point_memberships(pts, [(1, [1.0]), (2, [5.0]), (3, [9.0])], 2.0, ["point_id"]).groupBy("point_id").sum("u").collect()
    assert all(abs(r[1] - 1.0) < 1e-12 for r in rows)


def test_centre_update_and_delta(spark, pts):
    upd = centre_update(pts, [(1, [1.0]), (2, [9.0])], 2.0)
    assert upd[0][1][0] < 2 and upd[1][1][0] > 8
    d = membership_delta(pts, [(1, [2.0]), (2, [8.0])], [(1, [1.0]), (2, [9.0])], 2.0).first()
    assert d["abs_delta"] >= d["delta"]


def test_fuzzy_cmeans_stops_after_small_change(spark, pts):
    res = fuzzy_cmeans(pts, m=2.0, threshold=0.1, init_centres=[(1, [1.0]), (2, [9.0])])
    assert res.iterations == 1
    assert res.centres[0][1][0] == pytest.approx(1.0, abs=0.2) and res.centres[1][1][0] == pytest.approx(9.0, abs=0.2)


def test_rejects_m_at_most_one(spark, pts):
    with pytest.raises(ValueError):
        fuzzy_cmeans(pts, m=1.0, init_centres=[(1, [1.0])])


def test_random_start_is_reproducible(spark, pts):
    a = fuzzy_cmeans(pts, k=2, key=["point_id"], seed=3)
    b = fuzzy_cmeans(pts.repartition(3), k=2, key=["point_id"], seed=3)
    assert [c for _, c in a.centres] == [pytest.approx(c) for _, c in b.centres]


def test_delta_matches_clusters_by_id(spark, pts):
    """Centres that share an id count as one cluster; an id that a model lacks has no members there."""
    old, new = [(1, [0.0]), (1, [2.0]), (2, [8.0])], [(2, [8.0]), (3, [0.0])]
    d = membership_delta(pts, old, new, 2.0).first()
    assert (d.delta, d.abs_delta) == (1.0, 1.0)  # the point 0 moves from cluster 1 to cluster 3
    same = membership_delta(pts, old, [(1, [2.0]), (2, [8.0]), (1, [0.0])], 2.0).first()
    assert same.abs_delta == pytest.approx(0)
    assert tuple(membership_delta(pts.limit(0), old, new, 2.0).first()) == (None, None)
