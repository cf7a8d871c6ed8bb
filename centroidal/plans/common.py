"""Inputs shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import finite_of_length
from centroidal.sources.tables import read_table

EVENT_DIMS = 10
DEMO_DIMS = 2

# Stored models the named queries use by default.
KMEANS_FULL = "/models/KMeans/1.0/1451606400000"
FCM_SAMPLE = "/models/FuzzyCMeans/0.01/1452038400000"
DBSCAN_SAMPLE = "/models/DBScan/0.001/1452384000000"
DEMO_KMEANS = "/models/demo/kmeans"
DEMO_FCM = "/models/demo/fcm"
DEMO_EM = "/models/demo/em"
DEMO_MODELS = [DEMO_KMEANS, DEMO_FCM, DEMO_EM]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def stored_points(spark: SparkSession, base: str) -> DataFrame:
    """Stored event points whose vector holds ten finite values."""
    return table(spark, base, "event_points").where(finite_of_length(F.col("x"), EVENT_DIMS))


def model_table(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "model_centres")
