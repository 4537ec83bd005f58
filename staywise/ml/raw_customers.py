"""Score raw customer records with a model trained on engineered features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.ml.model import ChurnModel
from staywise.ml.scorers import Model, Scorer
from staywise.operators import customers
from staywise.sources.schemas import CUSTOMERS
from staywise.sources.tables import require_columns, cast_to_declared_types


@dataclass(frozen=True)
class RawCustomerModel:
    """Wraps a model with its feature engineering, so that each row's score depends only on that row's features."""

    model: ChurnModel

    feature_columns = customers.FEATURES
    numeric_features = customers.NUMERIC_FEATURES

    def categories(self, feature: str) -> Sequence[str]:
        """Return the categories that feature engineering recognizes for a categorical feature."""
        indicator_values = [
            value for name, value in customers.INDICATORS.values() if name == feature
        ]
        return customers.ALLOWED_VALUES.get(feature, indicator_values)

    def transform(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the prediction column, which is null for rows whose features fail the export's validation rules."""
        require_columns(df, self.feature_columns, "The table to score")
        typed_df = cast_to_declared_types(
            df.select(F.struct("*").alias("given"), *self.feature_columns), CUSTOMERS
        )
        flagged_df = typed_df.selectExpr(
            "*", f"{customers.HAS_VALID_FEATURES} AS is_valid"
        )
        # Null out the features of invalid rows to prevent arithmetic errors.
        masked_features = {
            name: F.when(F.col("is_valid"), F.col(name))
            for name in self.feature_columns
        }
        encoded_df = customers.encode_features(
            flagged_df.withColumns(masked_features), "given", "is_valid"
        )
        scored_df = self.model.transform(
            customers.engineer_features(
                encoded_df, get_high_charge_threshold(self.model)
            )
        )
        output_struct = F.col("given").withField(
            output_col, F.when(F.col("is_valid"), F.col("probability"))
        )
        return scored_df.select(output_struct.alias("given")).select("given.*")


def get_high_charge_threshold(scorer: Scorer) -> float | None:
    """Return the high monthly charge threshold used in training, or ``None`` if the model lacks that feature."""
    return scorer.encoder.high_charge if isinstance(scorer, ChurnModel) else None


def ensure_feature_engineering(model: Model, columns: Iterable[str] = ()) -> Model:
    """Wrap the model in ``RawCustomerModel`` if it needs engineered features that are missing from ``columns``."""
    can_score_directly = get_high_charge_threshold(model) is None or set(
        model.feature_columns
    ) <= set(columns)
    return model if can_score_directly else RawCustomerModel(model)
