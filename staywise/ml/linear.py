"""A linear churn model as stored in the registry, scored with a single SQL expression during the scan."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staywise.functions.literals import quoted, sql_literal
from staywise.functions.parsing import parse_number
from staywise.functions.probability import sigmoid
from staywise.sources.tables import require_columns


class NumericTerm(NamedTuple):
    """A term standardized as ``(value - center) / spread``. Null or unparseable values are imputed with ``fill``."""

    feature: str
    fill: float
    center: float
    spread: float
    weight: float

    @property
    def name(self) -> str:
        """The term name, which is the same as the feature name."""
        return self.feature

    def value(self, df: DataFrame) -> str:
        """Return SQL for the parsed and imputed feature value."""
        return f"coalesce({parse_number(df, self.feature)}, {sql_literal(self.fill)})"

    def input(self, df: DataFrame) -> str:
        """Return SQL for the standardized value that is multiplied by the weight."""
        return f"({self.value(df)} - {sql_literal(self.center)}) / {sql_literal(self.spread)}"


class CategoryTerm(NamedTuple):
    """An indicator term: 1 if the feature equals ``category``, otherwise 0. Nulls are imputed with ``fill``."""

    feature: str
    fill: str
    category: str
    weight: float

    @property
    def name(self) -> str:
        """The term name, formatted as ``feature=category``."""
        return f"{self.feature}={self.category}"

    def value(self, df: DataFrame) -> str:
        """Return SQL for the imputed feature value as a string."""
        return f"coalesce(string({quoted(self.feature)}), {sql_literal(self.fill)})"

    def input(self, df: DataFrame) -> str:
        """Return SQL for the 0/1 indicator that is multiplied by the weight."""
        return f"double({self.value(df)} = {sql_literal(self.category)})"


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose margin (intercept plus weighted inputs) is calibrated by ``slope`` and ``shift``."""

    feature_columns: Sequence[str]
    intercept: float
    numeric_terms: Sequence[NumericTerm]
    category_terms: Sequence[CategoryTerm]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def from_row(cls, row: Row) -> LinearModel:
        """Build a model from a row of the registry's version table."""
        return cls(
            row.feature_columns,
            row.intercept,
            [NumericTerm(**term.asDict()) for term in row.numeric_terms],
            [CategoryTerm(**term.asDict()) for term in row.category_terms],
            row.slope,
            row.shift,
        )

    @property
    def terms(self) -> list[NumericTerm | CategoryTerm]:
        """All terms, with numeric terms first."""
        return [*self.numeric_terms, *self.category_terms]

    @property
    def numeric_features(self) -> list[str]:
        """The names of the numeric features."""
        return [term.feature for term in self.numeric_terms]

    def categories(self, feature: str) -> list[str]:
        """Return the categories of ``feature`` that have their own indicator term."""
        return [
            term.category for term in self.category_terms if term.feature == feature
        ]

    def contribution(self, df: DataFrame, *features: str) -> str:
        """Return SQL for the features' total contribution to the margin. Features not in the model contribute 0."""
        numeric_terms = [
            term for term in self.numeric_terms if term.feature in features
        ]
        exprs = [
            f"{term.input(df)} * {sql_literal(term.weight)}" for term in numeric_terms
        ]
        exprs += [
            self._category_weight(feature)
            for feature in features
            if self.categories(feature)
        ]
        return f"({' + '.join(exprs)})" if exprs else "0D"

    def margin(self, df: DataFrame) -> str:
        """Return SQL for the uncalibrated log-odds of churn."""
        return f"{sql_literal(self.intercept)} + {self.contribution(df, *self.feature_columns)}"

    def transform(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the churn probability column. Raises a ``ValueError`` listing any missing feature columns."""
        require_columns(df, self.feature_columns, "The table to score")
        return df.withColumn(
            output_col, sigmoid(F.expr(self.margin(df)) * self.slope + self.shift)
        )

    def freeze_all_but(
        self, df: DataFrame, varying_features: Collection[str]
    ) -> tuple[DataFrame, LinearModel]:
        """Precompute the fixed features' contribution as one column; return the result and an equivalent reduced model.

        Row variants that differ only in ``varying_features`` can then be scored with just a few terms each.
        """
        require_columns(df, self.feature_columns, "The table to score")
        frozen_term = NumericTerm(
            "_frozen_margin", fill=0.0, center=0.0, spread=1.0, weight=1.0
        )
        fixed_features = [
            name for name in self.feature_columns if name not in varying_features
        ]
        reduced_model = replace(
            self,
            feature_columns=[
                frozen_term.feature,
                *(name for name in self.feature_columns if name in varying_features),
            ],
            numeric_terms=[
                frozen_term,
                *(
                    term
                    for term in self.numeric_terms
                    if term.feature in varying_features
                ),
            ],
            category_terms=[
                term for term in self.category_terms if term.feature in varying_features
            ],
        )
        return (
            df.withColumn(
                frozen_term.feature, F.expr(self.contribution(df, *fixed_features))
            ),
            reduced_model,
        )

    def _category_weight(self, feature: str) -> str:
        terms = [term for term in self.category_terms if term.feature == feature]
        null_weight = sum(
            (term.weight for term in terms if term.category == term.fill), 0.0
        )
        when_clauses = " ".join(
            f"WHEN {sql_literal(term.category)} THEN {sql_literal(term.weight)}"
            for term in terms
        )
        value_sql = f"string({quoted(feature)})"
        return f"if({value_sql} IS NULL, {sql_literal(null_weight)}, CASE {value_sql} {when_clauses} ELSE 0D END)"
