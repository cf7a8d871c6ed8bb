"""Fuzzy c-means queries on the demonstration points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.fuzzy import (
    centre_update,
    collect_centres,
    explode_memberships,
    fuzzy_cmeans,
    fuzzy_objective as objective,
    with_initial_memberships,
    membership_delta,
    point_memberships,
)
from centroidal.plans.common import DEMO_FCM, DEMO_KMEANS, DEMO_MODELS, model_table
from centroidal.plans.text_queries import demo_points
from centroidal.sources.models import model_centres

KEY = ["file_name", "line_no"]


def initial_memberships(spark: SparkSession, base: str, k: int = 15, seed: int = 7) -> DataFrame:
    """Seeded random starting memberships of every demo point in k clusters."""
    pts = with_initial_memberships(demo_points(spark, base), [F.col(c) for c in KEY], k, seed, "_u")
    ids = F.array(*[F.lit(j).cast("bigint") for j in range(1, k + 1)])
    return explode_memberships(pts, "_u", ids, KEY)


def fuzzy_memberships(spark: SparkSession, base: str, model_path: str = DEMO_FCM, m: float = 2.0) -> DataFrame:
    """Memberships of every demo point in every centre of a stored model."""
    centres = collect_centres(model_centres(model_table(spark, base), model_path), unique_ids=False)
    return point_memberships(demo_points(spark, base), centres, m, KEY)


def fuzzy_centre_update(spark: SparkSession, base: str, model_path: str = DEMO_FCM, m: float = 2.0) -> DataFrame:
    """One centre update from a stored model's memberships of the demo points."""
    centres = collect_centres(model_centres(model_table(spark, base), model_path))
    updated = centre_update(demo_points(spark, base), centres, m)
    return spark.createDataFrame(updated, "cluster_id bigint, centre array<double>, weight double")


def fuzzy_membership_delta(
    spark: SparkSession, base: str, old_model: str = DEMO_FCM, new_model: str = DEMO_KMEANS, m: float = 2.0
) -> DataFrame:
    """Largest signed and absolute membership change between two stored models."""
    models = model_table(spark, base)
    old = collect_centres(model_centres(models, old_model), unique_ids=False)
    new = collect_centres(model_centres(models, new_model), unique_ids=False)
    return membership_delta(demo_points(spark, base), old, new, m)


def fuzzy_cmeans_from_centres(
    spark: SparkSession, base: str, model_path: str = DEMO_FCM, m: float = 2.0, threshold: float = 0.1, max_iter: int = 100
) -> DataFrame:
    """Fuzzy c-means on the demo points started from a stored model's centres."""
    init = collect_centres(model_centres(model_table(spark, base), model_path))
    res = fuzzy_cmeans(demo_points(spark, base), m=m, threshold=threshold, max_iter=max_iter, init_centres=init)
    rows = [(cid, c, res.iterations) for cid, c in res.centres]
    return spark.createDataFrame(rows, "cluster_id bigint, centre array<double>, iterations int")


def fuzzy_objective(spark: SparkSession, base: str, m: float = 2.0) -> DataFrame:
    """Fuzzy c-means objective of each stored demo model on the demo points.

    The sum runs over centres, so a model that gives two centres one id
    still has a well-defined objective.
    """
    pts = demo_points(spark, base)
    models = model_table(spark, base)
    parts = [
        objective(pts, collect_centres(model_centres(models, path), unique_ids=False), m).select(F.lit(path).alias("model_path"), "points", "objective")
        for path in DEMO_MODELS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
