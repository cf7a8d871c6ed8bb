"""Choosing a model: exact medians, drift, fuzzy objectives and all algorithms side by side."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from centroidal.operators.quantiles import median


def test_median_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.choice([rnd.randrange(5), rnd.gauss(0, 9)]))) for g, n in enumerate([1, 2, 3, 4, 999, 1000]) for _ in range(n)]
    df = spark.createDataFrame(rows + [(0, None), (9, None)], "g int, v double")
    got = {r.g: r.median for r in median(df, ["g"], "v").collect()}
    assert got == {g: pytest.approx(statistics.median(v for h, v in rows if h == g)) for g in range(6)}


def test_median_of_many_rows_and_of_none(spark):
    df = spark.range(300_000).select(((F.col("id") * 7919) % 300_000).cast("double").alias("v"))
    assert median(df, [], "v").collect()[0].median == 149_999.5
    assert median(df.where("v < 0"), [], "v").where("median is not null").isEmpty()


CENTRES = [(1, [0.0, 0.0]), (2, [10.0, 0.0])]


@pytest.fixture(scope="module")
def points(spark):
    rnd = random.Random(8)
    rows = [(i, [rnd.gauss(40.0 * (i % 3), 1), rnd.gauss(0, 1)]) for i in range(400)]
    return spark.createDataFrame(rows, "point_id bigint, x array<double>")
