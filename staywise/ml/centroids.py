"""Nearest shrunken centroids (Tibshirani et al., 2002), as an example of a custom estimator.

This is a standard ``pyspark.ml`` estimator. Wrapping it in an ``EstimatorFamily`` is enough to support
hyperparameter search, calibration, persistence and scoring.
"""

from __future__ import annotations

from operator import add

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal
from staywise.ml.families import EstimatorFamily, uniform


class ShrunkenCentroids(Estimator):
    """Binary nearest-centroid classifier that uses soft thresholding to ignore features with similar class means."""

    shrinkage = Param(
        Params._dummy(),
        "shrinkage",
        "how much of the widest standardized gap between the means is taken off every gap, from 0 to 1",
        TypeConverters.toFloat,
    )

    @keyword_only
    def __init__(self, *, shrinkage=0.0):
        super().__init__()
        self._setDefault(shrinkage=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ShrunkenCentroidsModel:
        moments = Summarizer.metrics("mean", "variance").summary(F.col("features"))
        moments_by_label = dict(dataset.groupBy("label").agg(moments).collect())
        neg_mean, neg_variance = (moment.toArray() for moment in moments_by_label[0])
        pos_mean, pos_variance = (moment.toArray() for moment in moments_by_label[1])
        pooled_std = np.sqrt((neg_variance + pos_variance) / 2)
        pooled_std[pooled_std == 0] = 1.0
        mean_diffs = (pos_mean - neg_mean) / pooled_std
        shrunken_diffs = np.maximum(
            np.abs(mean_diffs)
            - self.getOrDefault(self.shrinkage) * np.abs(mean_diffs).max(),
            0,
        )
        weights = np.sign(mean_diffs) * shrunken_diffs / pooled_std
        return ShrunkenCentroidsModel(
            weights=weights.tolist(), offset=float(-weights @ (pos_mean + neg_mean) / 2)
        )


class ShrunkenCentroidsModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``closeness`` score: how much closer a row is to the churn centroid than to the non-churn centroid."""

    weights = Param(
        Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat
    )
    offset = Param(
        Params._dummy(),
        "offset",
        "makes the centroids' midpoint score 0",
        TypeConverters.toFloat,
    )

    @keyword_only
    def __init__(self, *, weights=None, offset=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = array_literal(self.getOrDefault(self.weights), "double")
        products = F.zip_with(
            vector_to_array("features"), weights, lambda value, weight: value * weight
        )
        score = F.aggregate(products, F.lit(self.getOrDefault(self.offset)), add)
        return dataset.withColumn("closeness", score)


SHRUNKEN_CENTROIDS = EstimatorFamily(
    "shrunken_centroids",
    {"shrinkage": uniform(0, 0.8)},
    lambda context, shrinkage: ShrunkenCentroids(shrinkage=shrinkage),
    score_column="closeness",
)
