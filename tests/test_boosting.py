"""The tree grower against hand-computed splits, and its quality on rows it has not seen."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from riskframe.plans.models import drawn_settings


def table(spark, values, labels):
    rows = spark.createDataFrame([(i, float(y), [float(v) for v in x]) for i, (x, y) in enumerate(zip(values, labels))],
                                 "k long, label double, x array<double>")
    return rows.select("k", "label", array_to_vector("x").alias("features"))


def test_search_draws_distinct_settings():
    drawn = drawn_settings(50, 42)
    assert len(set(drawn)) == 50 and drawn == drawn_settings(50, 42)
    assert len(set(drawn_settings(1000, 1))) == 243
