"""Model protocols for the scoring and explanation operators, and an adapter for third-party models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import to_aliased_columns, quoted
from staywise.functions.parsing import parse_number
from staywise.sources.tables import require_columns


class Scorer(Protocol):
    """Interface for predicting churn probabilities from feature columns."""

    feature_columns: Sequence[str]
    numeric_features: Sequence[str]

    def transform(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each row's churn probability and keep all other columns."""


class Model(Scorer, Protocol):
    """A scorer that also exposes its known categories."""

    def categories(self, feature: str) -> Sequence[str]:
        """Return the model's known categories for a categorical feature."""


@dataclass(frozen=True)
class FunctionScorer:
    """Scores with a Python function that takes a pandas DataFrame of features, such as a third-party model.

    The function runs on the executors, in batches of ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows.
    """

    predict: Callable[[pd.DataFrame], Sequence[float]]
    feature_columns: Sequence[str]
    numeric_features: Sequence[str] = ()

    def transform(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probabilities from ``predict``. Numeric features are passed as floats, with NaN if unparseable."""
        require_columns(df, self.feature_columns, "The table to score")
        predict = self.predict
        predict_udf = F.pandas_udf(
            lambda batch: pd.Series(predict(batch), dtype="float64"), "double"
        )
        return df.withColumn(
            output_col, predict_udf(F.struct(*cast_features(self, df)))
        )


def cast_features(scorer: Scorer, df: DataFrame) -> list[Column]:
    """Return the scorer's feature columns with numeric features parsed, so replicated rows need no reparsing."""
    require_columns(df, scorer.feature_columns, "The table to score")
    numeric_exprs = {name: parse_number(df, name) for name in scorer.numeric_features}
    return to_aliased_columns(
        {name: numeric_exprs.get(name, quoted(name)) for name in scorer.feature_columns}
    )


def make_unseen_category(model: Model, feature: str) -> str:
    """Return a sentinel string that is longer than every known category of the feature, so it matches none."""
    return "?" * (1 + max(map(len, model.categories(feature)), default=0))
