"""Replicate samples: their seeded draws, and how often they are drawn."""

import pytest
from pyspark.sql import functions as F

from centroidal.functions.hashing import md5_below, md5_uniform


@pytest.mark.parametrize("fraction", [0.0, 1e-12, 0.001, 1 / 3, 0.5, 1.0, 2.0])
def test_draws_are_compared_as_numbers(spark, fraction):
    ids = spark.range(20000)
    wrong = ids.where(md5_below(7, 1, F.col("id"), fraction) != (md5_uniform(7, 1, F.col("id")) < F.lit(fraction)))
    assert wrong.count() == 0
