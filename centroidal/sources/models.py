"""Stored models: one row per centre, identified by a run.

A model path ``/models/ALGORITHM/FRACTION/RUN`` carries the run identity:
the algorithm name, the training sample fraction and the run's start time
in milliseconds. Parsed, these become typed columns, so stored models can
be partitioned and pruned by run instead of matched by string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import all_finite, truncated_line

MODEL_PATH_PATTERN = r"^/models/([^/]+)/([0-9.]+)/([0-9]+)$"
RUN_KEY = ["algorithm", "fraction", "run_id"]


def run_identity(path: Column) -> list[Column]:
    """``algorithm, fraction, run_id`` parsed from a model path, null when it has another form."""
    m = path.rlike(MODEL_PATH_PATTERN)
    return [
        F.when(m, F.regexp_extract(path, MODEL_PATH_PATTERN, 1)).alias("algorithm"),
        F.when(m, F.regexp_extract(path, MODEL_PATH_PATTERN, 2).try_cast("double")).alias("fraction"),
        F.when(m, F.regexp_extract(path, MODEL_PATH_PATTERN, 3).try_cast("bigint")).alias("run_id"),
    ]


def list_models(centres: DataFrame) -> DataFrame:
    """One row per model with run identity, size, shape and whether it is usable.

    A model is usable when no cluster id repeats, all centres have one
    length and every coordinate is finite.
    """
    per_model = centres.groupBy("model_path").agg(
        F.countDistinct("cluster_id").cast("int").alias("k"),
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.min(F.size("centre")).cast("int").alias("min_dims"),
        F.max(F.size("centre")).cast("int").alias("max_dims"),
        F.bool_and(all_finite("centre")).alias("_finite"),
    )
    return per_model.select(
        "model_path",
        *run_identity(F.col("model_path")),
        "k",
        "rows",
        "min_dims",
        "max_dims",
        ((F.col("k") == F.col("rows")) & (F.col("min_dims") == F.col("max_dims")) & F.col("_finite")).alias(
            "usable"
        ),
    )


def usable_models(centres: DataFrame, dims: int | None = None) -> DataFrame:
    """Centres of usable models (optionally of one dimension), with the path."""
    info = list_models(centres).where("usable")
    if dims is not None:
        info = info.where(F.col("max_dims") == dims)
    return centres.join(info.select("model_path"), "model_path", "left_semi").select(
        "model_path", F.col("cluster_id").cast("bigint").alias("cluster_id"), "centre"
    )


def load_model(centres: DataFrame, model_path: str, *, copies_ok: bool = False) -> DataFrame:
    """Centres of one stored model, checked, with its typed run identity.

    Raises ``ValueError`` when no centre has the path, a cluster id repeats
    or centres differ in length. With ``copies_ok`` exact copies of a
    centre row count once before the checks.
    """
    model = centres.where(F.col("model_path") == model_path)
    if copies_ok:
        model = model.dropDuplicates(["model_path", "cluster_id", "centre"])
    stats = model.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cluster_id").alias("k"),
        F.min(F.size("centre")).alias("lo"),
        F.max(F.size("centre")).alias("hi"),
    ).first()
    if stats["rows"] == 0:
        raise ValueError(f"unknown model: {model_path}")
    if stats["k"] != stats["rows"]:
        raise ValueError(f"model {model_path} repeats a cluster id")
    if stats["lo"] != stats["hi"]:
        raise ValueError(f"model {model_path} has centres of different lengths")
    return model.select(
        *run_identity(F.col("model_path")),
        F.col("cluster_id").cast("bigint").alias("cluster_id"),
        "centre",
    )


def model_centres(centres: DataFrame, model_path: str) -> DataFrame:
    """``cluster_id, centre`` of one model for labelling points.

    Exact copies of a centre row count once. Nothing is read here; an
    unknown model shows up as a model without centres when it is used.
    """
    return (
        centres.where(F.col("model_path") == model_path)
        .select(F.col("cluster_id").cast("bigint").alias("cluster_id"), "centre")
        .dropDuplicates()
    )


def drop_noise(df: DataFrame) -> DataFrame:
    """Remove cluster 0, the noise of density clustering."""
    return df.where(F.col("cluster_id") != 0)


def centre_lines_truncated(centres: DataFrame) -> DataFrame:
    """Each centre as tab-separated whole numbers truncated toward zero."""
    return centres.select("model_path", "cluster_id", truncated_line("centre").alias("line"))


def save_model(centres: DataFrame, root: str, mode: str = "append") -> None:
    """Store centres partitioned by run identity (algorithm, fraction, run_id)."""
    centres.write.mode(mode).partitionBy(*RUN_KEY).parquet(root)


def load_stored_model(spark: SparkSession, root: str, algorithm: str, fraction: float, run_id: int) -> DataFrame:
    """Centres of one stored run; raises ``ValueError`` for an unknown run."""
    df = spark.read.parquet(root).where(
        (F.col("algorithm") == algorithm) & (F.col("fraction") == fraction) & (F.col("run_id") == run_id)
    )
    if df.limit(1).count() == 0:
        raise ValueError(f"unknown run: {algorithm}/{fraction}/{run_id}")
    return df
