"""Tests for the custom Spark ML extensions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from staywise.ml.centroids import ShrunkenCentroids


@pytest.fixture(scope="module")
def points(spark):
    """Return labelled points where only the first feature separates the classes and the last is constant."""
    features = array_to_vector(F.expr("array(id % 2 + sin(id) / 4, cos(id), 7D)"))
    return spark.range(40, numPartitions=2).select(
        F.expr("int(id % 2) AS label"), features.alias("features")
    )


def test_shrunken_centroids_drop_uninformative_features(points):
    model = ShrunkenCentroids(shrinkage=0.3).fit(points)
    assert list(np.sign(model.getOrDefault(model.weights))) == [1, 0, 0]
    assert all(
        row.label == (row.closeness > 0) for row in model.transform(points).collect()
    )


@pytest.fixture(scope="module")
def noisy_points(spark):
    """Return points with noisy labels so trees grow deep and unbalanced. The first feature has three distinct values."""
    features = array_to_vector(
        F.expr("array(double(id % 3), sin(id), cos(7 * id), double(id % 11))")
    )
    columns = F.expr("int(id % 3 + sin(id * id) > 1.3) AS label"), F.expr(
        "1 + id % 2 / 3 AS weight"
    )
    return spark.range(600, numPartitions=2).select(
        *columns, features.alias("features")
    )
