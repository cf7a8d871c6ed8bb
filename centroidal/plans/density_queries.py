"""Density-clustering queries on the demonstration points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.centroids import centroids
from centroidal.operators.density import dbscan, dbscan_sweep, k_distance, neighbour_pairs as pairs_within
from centroidal.operators.sampling import sample_points
from centroidal.plans.common import stored_points
from centroidal.plans.text_queries import demo_points
from centroidal.plans.training import DENSITY_PRESET

KEY = ["file_name", "line_no"]


def neighbour_pairs(spark: SparkSession, base: str, eps: float = 2000.0) -> DataFrame:
    """Ordered pairs of different demo points within ``eps``."""
    return pairs_within(demo_points(spark, base), eps, KEY, dims=2)


def dbscan_k_distance(spark: SparkSession, base: str, min_points: int = DENSITY_PRESET.min_points) -> DataFrame:
    """Distance from each demo point to its min_points-th nearest point."""
    return k_distance(demo_points(spark, base), min_points, key=KEY)


def _labels(spark, base, **options):
    p = DENSITY_PRESET
    return dbscan(demo_points(spark, base), p.eps, p.min_points, key=KEY, **options)


def dbscan_labels(spark: SparkSession, base: str) -> DataFrame:
    """Core, border and noise labels of the demo points with the bundled preset."""
    return _labels(spark, base).select(*KEY, "cluster_id", "role", "neighbours")


def dbscan_core_only_labels(spark: SparkSession, base: str) -> DataFrame:
    """Density labels of the demo points with border points counted as noise."""
    return _labels(spark, base, border_as_noise=True, count_all=False).select(*KEY, "cluster_id", "role")


def dbscan_centres(spark: SparkSession, base: str) -> DataFrame:
    """Centre model of the demo points' density clustering, noise centre included."""
    return centroids(_labels(spark, base, count_all=False), dims=2).select("cluster_id", "size", "centre")


def dbscan_centres_without_noise(spark: SparkSession, base: str) -> DataFrame:
    """Centre model of the demo points' density clustering without the noise cluster."""
    return dbscan_centres(spark, base).where(F.col("cluster_id") != 0)


def dbscan_parameter_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Clusters and roles of the demo points for several radii and neighbour counts, to choose the two."""
    return dbscan_sweep(demo_points(spark, base), [10000.0, 20000.0, 30000.0, 40000.0], [3, 12, 96], key=KEY)


def labels_beside_sample(points: DataFrame, fraction: float, seed: int, preset=DENSITY_PRESET) -> DataFrame:
    """Density labels of all points, next to those of a seeded sample clustered on its own.

    ``sample_cluster_id`` and ``sample_role`` are null for points outside the
    sample. Points that share id and vector are in it together, with one label.
    """
    label = lambda part: dbscan(part, preset.eps, preset.min_points, key=["point_id"], border_as_noise=preset.border_as_noise, count_all=False)
    sampled = label(sample_points(points, fraction, seed)).select(
        "point_id", "x", F.col("cluster_id").alias("sample_cluster_id"), F.col("role").alias("sample_role")
    )
    both = label(points).join(sampled.distinct(), ["point_id", "x"], "left")
    return both.select("point_id", "cluster_id", "role", "sample_cluster_id", "sample_role")


def dbscan_labels_events_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Density labels of all stored event points and of the 1% sample on which density models are trained."""
    return labels_beside_sample(stored_points(spark, base), fraction, seed)
