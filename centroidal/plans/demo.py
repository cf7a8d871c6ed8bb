"""The four-algorithm demonstration on the two-dimensional demo points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.centroids import centroids
from centroidal.operators.density import dbscan
from centroidal.operators.fuzzy import FUZZY_PRESET, fuzzy_cmeans
from centroidal.operators.kmeans import centres_frame, fit_kmeans, sized_centres
from centroidal.operators.mixture import fit_mixture
from centroidal.plans.text_queries import demo_points
from centroidal.plans.training import DENSITY_PRESET
from centroidal.session import fresh_dir

KEY = ["file_name", "line_no"]


def save_demo_model(centres: DataFrame, root: str, name: str) -> None:
    """Store a demo model's centres under ``root`` partitioned by model name."""
    centres.withColumn("name", F.lit(name)).write.mode("append").partitionBy("name").parquet(root)


def demo_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """k-means with the bundled preset on the demo points, stored as a demo model."""
    model = fit_kmeans(demo_points(spark, base)).cache()
    save_demo_model(model, fresh_dir(spark, "demo-models"), "kmeans")
    return model


def demo_gaussian_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian mixture with the bundled preset on the demo points, stored as a demo model."""
    model = fit_mixture(demo_points(spark, base)).cache()
    save_demo_model(model, fresh_dir(spark, "demo-models"), "em")
    return model


def fit_all(points: DataFrame, key: list[str], root: str, name_prefix: str = "") -> DataFrame:
    """Fit k-means, a Gaussian mixture, fuzzy c-means and DBSCAN with their presets and store all four.

    ``points`` is cached for the four fits. Returns ``algorithm, cluster_id,
    centre, size`` for every model; sizes count the points nearest to each
    centre (for DBSCAN, the points of each cluster, noise included).
    """
    spark = points.sparkSession
    points = points.cache()
    try:
        km = fit_kmeans(points)
        em = fit_mixture(points).select("cluster_id", "centre")
        fcm = fuzzy_cmeans(
            points, m=FUZZY_PRESET.m, threshold=FUZZY_PRESET.threshold, max_iter=FUZZY_PRESET.max_iter,
            k=FUZZY_PRESET.k, seed=FUZZY_PRESET.seed, key=key,
        )
        fcm_df = centres_frame(spark, [c for _, c in fcm.centres])
        p = DENSITY_PRESET
        labels = dbscan(points, p.eps, p.min_points, key=key, border_as_noise=p.border_as_noise, count_all=False)
        dims = len(points.select("x").first()[0])
        db = centroids(labels, dims=dims).select("cluster_id", "centre", "size")
        models = {
            "KMeans": km,
            "ExpectationMaximization": sized_centres(points, em),
            "FuzzyCMeans": sized_centres(points, fcm_df),
            "DBScan": db,
        }
        for name, model in models.items():
            part = model.select(F.lit(name).alias("algorithm"), "cluster_id", "centre", "size")
            save_demo_model(part, root, name_prefix + name)
    finally:
        points.unpersist()
    return spark.read.parquet(root).select("algorithm", "cluster_id", "centre", "size")


def demo_fit_all(spark: SparkSession, base: str) -> DataFrame:
    """Fit all four algorithms with their presets on the demo points and store every model."""
    return fit_all(demo_points(spark, base), KEY, fresh_dir(spark, "demo-models"))
