"""Queries over point files, labelled CSV output and text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import to_csv
from centroidal.operators.assign import nearest_centre
from centroidal.operators.sampling import sample_points
from centroidal.plans.common import DEMO_KMEANS, model_table, table
from centroidal.session import fresh_dir
from centroidal.sources.labelled import labelled_line, read_labelled, rejected_labelled
from centroidal.sources.models import model_centres
from centroidal.sources.point_text import read_points, rejected_lines


def demo_points(spark: SparkSession, base: str) -> DataFrame:
    """The demonstration points, identified by ``(file_name, line_no)``."""
    return read_points(table(spark, base, "point_lines"))


def read_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Two-dimensional points of the demonstration point file."""
    return demo_points(spark, base)


def rejected_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the demonstration point file that are not points."""
    return rejected_lines(table(spark, base, "point_lines"))


def read_labelled_lines(spark: SparkSession, base: str) -> DataFrame:
    """Points with their cluster id from density-clustering CSV output."""
    return read_labelled(table(spark, base, "labelled_lines"))


def rejected_labelled_lines(spark: SparkSession, base: str) -> DataFrame:
    """Labelled CSV lines that do not parse."""
    return rejected_labelled(table(spark, base, "labelled_lines"))


def export_points(points: DataFrame, path: str) -> DataFrame:
    """Write each point's vector as one comma-separated text line.

    Returns ``point_id, value``; numbers are printed so that they read back
    to the identical double (NaN and Infinity included).
    """
    lines = points.select("point_id", to_csv("x").alias("value"))
    lines.select("value").write.text(path)
    return lines


def export_points_csv(spark: SparkSession, base: str) -> DataFrame:
    """Every stored point as a comma-separated line, written as text files."""
    return export_points(table(spark, base, "event_points"), fresh_dir(spark, "points-csv"))


def export_tuning_sample(spark: SparkSession, base: str, fraction: float = 0.001, seed: int = 7) -> DataFrame:
    """A small seeded sample of stored points written as CSV text for choosing density parameters."""
    sample = sample_points(table(spark, base, "event_points"), fraction, seed, 0)
    return export_points(sample, fresh_dir(spark, "tuning-sample"))


def labelled_centroids(labelled: DataFrame) -> DataFrame:
    """Size and mean vector per cluster; points of one cluster must share a length."""
    shape = labelled.groupBy("cluster_id").agg(
        F.min(F.size("x")).alias("lo"), F.max(F.size("x")).alias("hi")
    )
    bad = shape.where(F.col("lo") != F.col("hi")).limit(1).collect()
    if bad:
        raise ValueError(f"points of cluster {bad[0]['cluster_id']} differ in length")
    dims = shape.agg(F.max("hi")).first()[0] or 0
    means = F.array(*[F.avg(F.get(F.col("x"), i)) for i in range(dims)])
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.slice(means, 1, F.min(F.size("x"))).alias("centre")
    )


def cluster_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Size and mean vector of every labelled cluster, noise included."""
    return labelled_centroids(read_labelled_lines(spark, base))


def labelled_centroid_report(spark: SparkSession, base: str) -> DataFrame:
    """Mean position of each non-noise cluster, written as tab-separated lines."""
    labelled = read_labelled_lines(spark, base).where(F.col("cluster_id") != 0)
    report = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(F.get(F.col("x"), 0)).alias("x_mean"),
        F.avg(F.get(F.col("x"), 1)).alias("y_mean"),
    )
    report = report.withColumn(
        "line", F.concat_ws("\t", F.col("x_mean").cast("string"), F.col("y_mean").cast("string"))
    )
    report.select("line").write.text(fresh_dir(spark, "centroid-report"))
    return report


def write_labelled_lines(spark: SparkSession, base: str, model_path: str = DEMO_KMEANS) -> DataFrame:
    """Label demo points by nearest demo centre and write them as labelled CSV."""
    centres = model_centres(model_table(spark, base), model_path)
    labelled = nearest_centre(demo_points(spark, base), centres)
    out = labelled.select("file_name", "line_no", "cluster_id", labelled_line().alias("line"))
    out.select("line").write.text(fresh_dir(spark, "labelled-lines"))
    return out
