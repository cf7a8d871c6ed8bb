"""Queries without a SQL statement of their result, checked by round trips, brute force and stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.plans import fuzzy_queries, model_queries, text_queries
from centroidal.plans.common import stored_points, table
from centroidal.plans.text_queries import demo_points


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def _same(a, b):
    return all((math.isnan(p) and math.isnan(q)) or p == q for p, q in zip(a, b)) and len(a) == len(b)


def test_export_points_csv_reads_back(spark, base):
    got = {r["point_id"]: r["value"] for r in text_queries.export_points_csv(spark, base).collect()}
    src = table(spark, base, "event_points").collect()
    assert len(got) == len(src)
    assert all(_same([float(v) for v in got[r["point_id"]].split(",")], r["x"]) for r in src)


def test_export_tuning_sample_is_the_seeded_sample(spark, base):
    got = {r["point_id"]: r["value"] for r in text_queries.export_tuning_sample(spark, base).collect()}
    want = model_queries.sample_event_points(spark, base, fraction=0.001, seed=7).collect()
    assert set(got) == {r["point_id"] for r in want}
    assert all(_same([float(v) for v in got[r["point_id"]].split(",")], r["x"]) for r in want)


def test_labelled_centroid_report_lines(spark, base):
    rows = text_queries.labelled_centroid_report(spark, base).collect()
    pts = text_queries.read_labelled_lines(spark, base).where("cluster_id != 0").collect()
    for r in rows:
        mine = [p["x"] for p in pts if p["cluster_id"] == r["cluster_id"]]
        assert r["size"] == len(mine)
        assert r["x_mean"] == pytest.approx(np.mean([m[0] for m in mine]), rel=1e-12)
        assert [float(v) for v in r["line"].split("\t")] == [r["x_mean"], r["y_mean"]]


def test_write_labelled_lines_round_trip(spark, base):
    rows = text_queries.write_labelled_lines(spark, base).collect()
    pts = {(r["file_name"], r["line_no"]): r["x"] for r in demo_points(spark, base).collect()}
    assert len(rows) == len(pts)
    for r in rows:
        *xs, cid = r["line"].split(",")
        assert [float(v) for v in xs] == pts[(r["file_name"], r["line_no"])] and int(cid) == r["cluster_id"]


def test_distance_quantiles_within_rank_bound(spark, base):
    rows = model_queries.distance_quantiles_approx(spark, base).collect()
    exact = model_queries.assign_nearest_centre(spark, base).collect()
    for r in rows:
        d = sorted(e["distance"] for e in exact if e["cluster_id"] == r["cluster_id"])
        n = len(d)
        assert r["n"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = d.index(v) + 1
            hi = n - d[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark, base):
    rows = model_queries.approx_distinct_events_per_cluster(spark, base).collect()
    exact = model_queries.cluster_profile(spark, base).collect()
    want = {r["cluster_id"]: (r["size"], r["events"]) for r in exact}
    for r in rows:
        size, events = want[r["cluster_id"]]
        assert r["points"] == size and abs(r["events"] - events) <= 0.05 * events


def _memberships(x, c, m=2.0):
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        u = 1.0 / ((d[:, :, None] / d[:, None, :]) ** (2 / (m - 1))).sum(axis=2)
    on = d == 0
    rows = on.any(axis=1)
    u[rows] = on[rows] / on[rows].sum(axis=1, keepdims=True)
    return u


def test_fuzzy_cmeans_from_centres_matches_numpy(spark, base):
    got = fuzzy_queries.fuzzy_cmeans_from_centres(spark, base).orderBy("cluster_id").collect()
    x = np.array([r["x"] for r in demo_points(spark, base).collect()])
    init = (
        table(spark, base, "model_centres").where(F.col("model_path") == "/models/demo/fcm").orderBy("cluster_id").collect()
    )
    c = np.array([r["centre"] for r in init])
    u_prev = _memberships(x, c)
    for t in range(1, 101):
        w = u_prev**2
        c = (w.T @ x) / w.sum(axis=0)[:, None]
        u = _memberships(x, c)
        if (u - u_prev).max() < 0.1:
            break
        u_prev = u
    assert got[0]["iterations"] == t
    assert np.allclose(np.array([r["centre"] for r in got]), c, rtol=1e-9, atol=1e-6)
