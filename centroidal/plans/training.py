"""Training jobs: fit an algorithm by name and store the model under its run identity.

A run is identified by the algorithm name, the training sample fraction
and the run's start time in milliseconds. Stored models are partitioned by
these columns, so later jobs load a run by partition pruning.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.hashing import md5_uniform
from centroidal.functions.vectors import finite_of_length
from centroidal.operators.centroids import centroids
from centroidal.operators.density import dbscan
from centroidal.operators.farthest import farthest_first
from centroidal.operators.fuzzy import FUZZY_PRESET, fuzzy_cmeans
from centroidal.operators.kmeans import (
    KMEANS_PRESET,
    best_run,
    centres_frame,
    fit_kmeans,
    fit_points,
    fit_runs,
    kmeans_runs,
)
from centroidal.operators.mixture import MIXTURE_PRESET, fit_mixture
from centroidal.plans.common import EVENT_DIMS, stored_points, table
from centroidal.session import fresh_dir
from centroidal.sources.models import RUN_KEY, save_model


@dataclass(frozen=True)
class DensityPreset:
    eps: float = 30000.0
    min_points: int = 96
    border_as_noise: bool = False


# The bundled density-clustering preset.
DENSITY_PRESET = DensityPreset()


def _fit_kmeans(points, preset, key):
    return fit_kmeans(points, preset)


def _fit_mixture(points, preset, key):
    return fit_mixture(points, preset)


def _fit_fuzzy(points, preset, key):
    res = fuzzy_cmeans(
        points, m=preset.m, threshold=preset.threshold, max_iter=preset.max_iter, k=preset.k, seed=preset.seed, key=key
    )
    frame = centres_frame(points.sparkSession, [c for _, c in res.centres])
    return frame.withColumns({"iterations": F.lit(res.iterations), "converged": F.lit(res.converged)})


def _fit_density(points, preset, key):
    labels = dbscan(points, preset.eps, preset.min_points, key=key, border_as_noise=preset.border_as_noise, count_all=False)
    return centroids(labels).select("cluster_id", "centre", "size")


# Algorithms by the name stored in a run identity, with their bundled presets.
ALGORITHMS = {
    "KMeans": (_fit_kmeans, KMEANS_PRESET),
    "ExpectationMaximization": (_fit_mixture, MIXTURE_PRESET),
    "FuzzyCMeans": (_fit_fuzzy, FUZZY_PRESET),
    "DBScan": (_fit_density, DENSITY_PRESET),
}


def algorithm(name: str):
    if name not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {name!r}; choose from {sorted(ALGORITHMS)}")
    return ALGORITHMS[name]


def train(
    points: DataFrame,
    name: str | Callable,
    root: str,
    *,
    fraction: float = 1.0,
    seed: int = 7,
    preset=None,
    key: str = "point_id",
    valid: Column | None = None,
    run_id: int | None = None,
    stored_as: str | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Fit algorithm ``name`` on a seeded sample of ``points`` and store the model.

    Counts the rows before and after sampling in one pass, fits on the
    sampled rows that satisfy ``valid`` and writes the centres under
    ``root`` partitioned by algorithm, fraction and run id, with both
    counts as ``rows_total`` and ``rows_sampled``. Returns the stored model (read back) and the counts.

    In place of a name, ``name`` may be your own function of (points, preset,
    key columns) that returns ``cluster_id, centre`` and any further columns;
    the run is stored under the function's name, or ``stored_as``.
    """
    if callable(name):
        fit, default, name = name, None, stored_as or getattr(name, "__name__", "custom")
    else:
        fit, default = algorithm(name)
    preset = preset or default
    run_id = run_id if run_id is not None else int(time.time() * 1000)
    drawn = md5_uniform(seed, 0, F.col(key)) < F.lit(fraction)
    counts = points.agg(F.count(F.lit(1)).alias("rows_total"), F.count_if(drawn).alias("rows_sampled")).first()
    sample = points if fraction >= 1.0 else points.where(drawn)
    if valid is not None:
        sample = sample.where(valid)
    model = fit(sample, preset, [key])
    stored = model.select(
        F.lit(name).alias("algorithm"), F.lit(float(fraction)).alias("fraction"), F.lit(run_id).cast("bigint").alias("run_id"), "*",
        *[F.lit(counts[c]).cast("bigint").alias(c) for c in ("rows_total", "rows_sampled")],
    )
    save_model(stored, root)
    spark = points.sparkSession
    back = (
        spark.read.schema(stored.schema)
        .parquet(root)
        .where((F.col("algorithm") == name) & (F.col("fraction") == float(fraction)) & (F.col("run_id") == run_id))
    )
    cols = ["algorithm", "fraction", "run_id"] + [c for c in model.columns]
    back = back.select(
        F.col("algorithm").cast("string"), F.col("fraction").cast("double"), F.col("run_id").cast("bigint"), *model.columns
    )
    return back.select(*cols), {"rows_total": int(counts["rows_total"]), "rows_sampled": int(counts["rows_sampled"])}


def _finite_events():
    return finite_of_length(F.col("x"), EVENT_DIMS)


def train_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """k-means with the bundled preset on all stored points, stored under its run."""
    model, _ = train(table(spark, base, "event_points"), "KMeans", fresh_dir(spark, "models"), valid=_finite_events())
    return model.select(*RUN_KEY, "cluster_id", "centre", "size")


def train_kmeans_on_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """k-means on a seeded 1% sample, with row counts before and after sampling."""
    model, counts = train(
        table(spark, base, "event_points"), "KMeans", fresh_dir(spark, "models"), fraction=fraction, seed=seed, valid=_finite_events()
    )
    return model.select(
        *RUN_KEY,
        "cluster_id",
        "centre",
        "size",
        F.lit(counts["rows_total"]).cast("bigint").alias("rows_total"),
        F.lit(counts["rows_sampled"]).cast("bigint").alias("rows_sampled"),
    )


def train_gaussian_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian mixture with the bundled preset on all stored points: means, weights, covariances."""
    model, _ = train(
        table(spark, base, "event_points"), "ExpectationMaximization", fresh_dir(spark, "models"), valid=_finite_events()
    )
    return model.select(*RUN_KEY, "cluster_id", "centre", "weight", "covariance")


def train_fuzzy_cmeans(spark: SparkSession, base: str) -> DataFrame:
    """Fuzzy c-means with the bundled preset from seeded random memberships on all stored points."""
    model, _ = train(table(spark, base, "event_points"), "FuzzyCMeans", fresh_dir(spark, "models"), valid=_finite_events())
    return model.select(*RUN_KEY, "cluster_id", "centre", "iterations")


def train_dbscan(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Density clustering of a seeded 1% sample, stored as cluster means with the noise centre."""
    model, _ = train(
        table(spark, base, "event_points"), "DBScan", fresh_dir(spark, "models"), fraction=fraction, seed=seed, valid=_finite_events()
    )
    return model.select(*RUN_KEY, "cluster_id", "centre", "size")


def train_own_algorithm(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Train and store a model with an algorithm that is passed in: farthest-first centres."""
    model, _ = train(table(spark, base, "event_points"), farthest_first, fresh_dir(spark, "models"), preset=k, valid=_finite_events(), stored_as="FarthestFirst")
    return model.select(*RUN_KEY, "cluster_id", "centre", "size")


def kmeans_restart_costs(spark: SparkSession, base: str, runs: int = 5) -> DataFrame:
    """Cost of each randomly started k-means run and which one the restart rule keeps."""
    preset = replace(KMEANS_PRESET, init="random")
    results = kmeans_runs(
        stored_points(spark, base),
        preset.k,
        tol=preset.tol,
        init=preset.init,
        init_steps=preset.init_steps,
        max_iter=preset.max_iter,
        runs=runs,
        seed=preset.seed,
    )
    best = best_run(results)
    rows = [(r.run, len(r.centres), r.cost, r.run == best.run) for r in results]
    return spark.createDataFrame(rows, "run int, k_found int, cost double, chosen boolean")


def elbow_sweep(spark: SparkSession, base: str, k_from: int = 2, k_to: int = 20) -> DataFrame:
    """k-means cost on all stored points for every k in a range, one k-means|| run per k."""
    stored = fit_points(stored_points(spark, base))
    rows = []
    for k in range(k_from, k_to + 1):
        run = fit_runs(
            stored, k, tol=KMEANS_PRESET.tol, init="k-means||", init_steps=KMEANS_PRESET.init_steps,
            max_iter=KMEANS_PRESET.max_iter, runs=1, seed=KMEANS_PRESET.seed,
        )[0]
        rows.append((k, len(run.centres), run.cost))
    return spark.createDataFrame(rows, "k int, k_found int, cost double")
