"""Queries over stored models and stored points.

Points are labelled by nearest centre once per model in a single scan;
measures then aggregate the labelled rows with map-side partial
aggregation, so only a few rows per cluster cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.operators.agreement import contingency, rand_indices
from centroidal.operators.assign import centre_distances, nearest_centre
from centroidal.operators.measures import cluster_scatter, compactness, davies_bouldin, kmeans_cost, separation
from centroidal.operators.pairs import centre_pairs
from centroidal.operators.sampling import sample_points
from centroidal.plans.common import (
    DBSCAN_SAMPLE,
    EVENT_DIMS,
    FCM_SAMPLE,
    KMEANS_FULL,
    model_table,
    stored_points,
    table,
)
from centroidal.sources.models import (
    centre_lines_truncated as truncate_centres,
    drop_noise,
    list_models,
    load_model,
    model_centres,
    usable_models,
)


def list_stored_models(spark: SparkSession, base: str) -> DataFrame:
    """Every stored model with run identity, size, shape and usability."""
    return list_models(model_table(spark, base))


def load_model_centres(spark: SparkSession, base: str, model_path: str = KMEANS_FULL) -> DataFrame:
    """One model's checked centres with its typed run identity."""
    return load_model(model_table(spark, base), model_path)


def drop_noise_centres(spark: SparkSession, base: str, model_path: str = DBSCAN_SAMPLE) -> DataFrame:
    """A density model's centres without the noise centre."""
    centres = model_table(spark, base).where(F.col("model_path") == model_path)
    return drop_noise(centres.select(F.col("cluster_id").cast("bigint").alias("cluster_id"), "centre"))


def centre_lines_truncated(spark: SparkSession, base: str) -> DataFrame:
    """Every stored centre as tab-separated whole numbers, truncated toward zero."""
    return truncate_centres(model_table(spark, base))


def sample_event_points(
    spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7, replicate: int = 0
) -> DataFrame:
    """Seeded Bernoulli sample of stored points, the same on every layout."""
    return sample_points(table(spark, base, "event_points"), fraction, seed, replicate)


def _labelled(spark, base, model_path, second=False):
    centres = model_centres(model_table(spark, base), model_path)
    pts = stored_points(spark, base)
    return nearest_centre(pts, centres, second=second)


def assign_nearest_centre(spark: SparkSession, base: str, model_path: str = KMEANS_FULL) -> DataFrame:
    """Nearest centre and distance for every stored point."""
    return _labelled(spark, base, model_path).select("point_id", "cluster_id", "distance")


def point_centre_distances(spark: SparkSession, base: str, model_path: str = FCM_SAMPLE) -> DataFrame:
    """Distance from every stored point to every centre of a model."""
    centres = model_centres(model_table(spark, base), model_path)
    return centre_distances(stored_points(spark, base), centres).select("point_id", "cluster_id", "distance")


def centre_pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distances between ordered pairs of different centres of every usable model."""
    return centre_pairs(usable_models(model_table(spark, base)), ["model_path"]).select(
        "model_path", "cluster_i", "cluster_j", "distance"
    )


def cluster_scatter_query(spark: SparkSession, base: str, model_path: str = KMEANS_FULL) -> DataFrame:
    """Size and mean distance to centre of each cluster of a model."""
    return cluster_scatter(_labelled(spark, base, model_path)).select("cluster_id", "size", "scatter")


def _all_event_models(spark, base):
    return usable_models(model_table(spark, base), dims=EVENT_DIMS)


def _labelled_all(spark, base):
    models = _all_event_models(spark, base)
    return models, nearest_centre(stored_points(spark, base), models, by=["model_path"])


def model_compactness(spark: SparkSession, base: str) -> DataFrame:
    """Compactness of every usable event model over all stored points."""
    models, labelled = _labelled_all(spark, base)
    return compactness(labelled, ["model_path"], groups=models.select("model_path").distinct())


def model_separation(spark: SparkSession, base: str) -> DataFrame:
    """Separation of every usable model, demo models included."""
    return separation(usable_models(model_table(spark, base)), ["model_path"])


def model_davies_bouldin(spark: SparkSession, base: str) -> DataFrame:
    """Davies-Bouldin index of every usable event model over all stored points."""
    models, labelled = _labelled_all(spark, base)
    return davies_bouldin(labelled, models, ["model_path"])


def kmeans_cost_query(spark: SparkSession, base: str) -> DataFrame:
    """Point count and sum of squared distances to the nearest centre, per usable event model."""
    models, labelled = _labelled_all(spark, base)
    cost = kmeans_cost(labelled, ["model_path"])
    return (
        models.select("model_path")
        .distinct()
        .join(cost, "model_path", "left")
        .select("model_path", F.coalesce("points", F.lit(0)).alias("points"), F.coalesce("cost", F.lit(0.0)).alias("cost"))
    )


def _two_model_labels(spark, base, model_a, model_b):
    models = model_table(spark, base)
    a = model_centres(models, model_a)
    b = model_centres(models, model_b)
    pts = stored_points(spark, base).select("point_id", "x")
    la = nearest_centre(pts, a).withColumnRenamed("cluster_id", "cluster_a").drop("distance")
    return nearest_centre(la, b).withColumnRenamed("cluster_id", "cluster_b")


def model_contingency(spark: SparkSession, base: str, model_a: str = KMEANS_FULL, model_b: str = FCM_SAMPLE) -> DataFrame:
    """Points per pair of clusters under two models."""
    return contingency(_two_model_labels(spark, base, model_a, model_b))


def model_agreement_full(spark: SparkSession, base: str, model_a: str = KMEANS_FULL, model_b: str = FCM_SAMPLE) -> DataFrame:
    """Rand and adjusted Rand agreement of two models over all stored points."""
    return rand_indices(model_contingency(spark, base, model_a, model_b))


def cluster_profile(spark: SparkSession, base: str, model_path: str = KMEANS_FULL) -> DataFrame:
    """Size, distinct events, mean features and distances of each cluster."""
    labelled = _labelled(spark, base, model_path)
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.countDistinct("event_id").alias("events"),
        F.array(*[F.avg(F.get(F.col("x"), i)) for i in range(EVENT_DIMS)]).alias("mean"),
        F.avg("distance").alias("scatter"),
        F.max("distance").alias("max_distance"),
    )


def farthest_points_per_cluster(spark: SparkSession, base: str, model_path: str = KMEANS_FULL, top: int = 10) -> DataFrame:
    """The points farthest from their centre in each cluster (outlier candidates).

    The rank filter lets Spark keep only the top rows of every cluster in
    each task before the shuffle, so a huge cluster never moves whole.
    """
    labelled = _labelled(spark, base, model_path)
    w = Window.partitionBy("cluster_id").orderBy(F.desc("distance"), F.asc("point_id"))
    return (
        labelled.select("cluster_id", "point_id", "distance", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("cluster_id", "rank", "point_id", "distance")
    )


def ambiguous_assignments(spark: SparkSession, base: str, model_path: str = KMEANS_FULL, margin: float = 0.01) -> DataFrame:
    """Per cluster, points almost as close to a second centre as to their own."""
    labelled = _labelled(spark, base, model_path, second=True)
    amb = F.coalesce(
        (F.col("second_distance") - F.col("distance")) <= F.lit(margin) * F.col("distance"), F.lit(False)
    )
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(amb).alias("ambiguous")
    )


def distance_quantiles_approx(spark: SparkSession, base: str, model_path: str = KMEANS_FULL) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distance per cluster."""
    labelled = _labelled(spark, base, model_path)
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], 10000)
    return labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "cluster_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_events_per_cluster(spark: SparkSession, base: str, model_path: str = KMEANS_FULL) -> DataFrame:
    """Exact points and estimated distinct events per cluster (HyperLogLog++)."""
    labelled = _labelled(spark, base, model_path)
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("points"), F.approx_count_distinct("event_id", 0.01).alias("events")
    )
