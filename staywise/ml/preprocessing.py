"""Imputation, scaling and one-hot encoding, fitted on training data and applied to new data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staywise.functions.literals import (
    to_aliased_columns,
    unpivot_expressions,
    quoted,
    sql_list,
    sql_literal,
    struct_array,
)
from staywise.functions.parsing import parse_number
from staywise.operators.customers import get_stored_high_charge_threshold
from staywise.operators.joins import lookup_join
from staywise.operators.quantiles import compute_exact_quantiles
from staywise.session import run_concurrently
from staywise.sources.scratch import stage
from staywise.sources.tables import create_small_dataframe

# A model stores one weight per category and is serialized in full to every task.
MAX_MODEL_CATEGORIES = 1_000_000
MAX_MODEL_CATEGORY_BYTES = 64 * 2**20

_STATISTICS = "feature string, missing_rows bigint, fill_number double, center double, spread double, fill_text string"


class FeatureStatistics(NamedTuple):
    """Training statistics for one feature. Only ``missing_rows`` is set if the feature has no non-null values."""

    feature: str
    missing_rows: int
    fill_number: float | None = None
    center: float | None = None
    spread: float | None = None
    fill_text: str | None = None


class NumericInput(NamedTuple):
    """A numeric feature that is imputed when null or unparseable, then centered and scaled."""

    feature: str
    fill: float = 0.0
    center: float = 0.0
    spread: float = 1.0

    def of(self, df: DataFrame) -> str:
        """Return the SQL expression that imputes and standardizes this feature in ``df``."""
        imputed_expr = (
            f"coalesce({parse_number(df, self.feature)}, {sql_literal(self.fill)})"
        )
        if (self.center, self.spread) == (0, 1):
            return imputed_expr
        return f"({imputed_expr} - {sql_literal(self.center)}) * {sql_literal(1 / self.spread)}"


class TextInput(NamedTuple):
    """A one-hot encoded categorical feature. Unseen categories are encoded as all zeros."""

    feature: str
    fill: str
    categories: Sequence[str] = ()

    @property
    def filled(self) -> str:
        """The SQL expression for the feature as a string, with nulls imputed."""
        return f"coalesce(string({quoted(self.feature)}), {sql_literal(self.fill)})"

    @property
    def term(self) -> str:
        """The SQL expression for the row's indicator name, ``feature=category``."""
        return f"{sql_literal(self.feature + '=')} || {self.filled}"


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes feature columns into the vector used for training and scoring.

    For engineered customer features, ``high_charge`` is the threshold used to derive them.
    """

    numeric: Sequence[NumericInput]
    text: Sequence[TextInput] = ()
    high_charge: float | None = None

    @classmethod
    def plain(
        cls, df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str] = ()
    ) -> FeatureEncoder:
        """Build an encoder with no scaling, zero imputation for numbers and a separate category for null text."""
        categories = (
            _collect_categories(_fit_text_features(df, text_cols)[1])
            if text_cols
            else {}
        )
        text_inputs = []
        for name in text_cols:
            null_sentinel = "(null)"
            while null_sentinel in categories[name]:
                null_sentinel = f"({null_sentinel})"
            text_inputs.append(
                TextInput(name, null_sentinel, [*categories[name], null_sentinel])
            )
        return cls(
            [NumericInput(name) for name in numeric_cols],
            text_inputs,
            get_stored_high_charge_threshold(df),
        )

    @property
    def feature_columns(self) -> list[str]:
        """The required input columns."""
        return [item.feature for item in (*self.numeric, *self.text)]

    @property
    def terms(self) -> list[str]:
        """The name of each vector entry: a numeric feature, or ``feature=category``."""
        indicators = [
            f"{item.feature}={category}"
            for item in self.text
            for category in item.categories
        ]
        return [*(item.feature for item in self.numeric), *indicators]

    def transform(self, df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return the passthrough columns and the ``features`` vector, which is sparse if there are many categories."""
        numeric_col = F.expr(
            f"cast(array({', '.join(item.of(df) for item in self.numeric)}) AS array<double>)"
        )
        numeric_col = array_to_vector(numeric_col).alias(
            "features", metadata={"ml_attr": {"num_attrs": len(self.numeric)}}
        )
        if not self.text:
            return df.select(*passthrough_cols, numeric_col)

        active_terms = F.expr(f"array({', '.join(item.term for item in self.text)})")
        one_hot = CountVectorizerModel.from_vocabulary(
            self.terms[len(self.numeric) :], "_terms", "_indicators"
        )
        input_cols = ["_numbers", "_indicators"] if self.numeric else ["_indicators"]
        encoded_df = one_hot.transform(
            df.select(*passthrough_cols, numeric_col, active_terms.alias("_terms"))
        )
        encoded_df = encoded_df.withColumnRenamed("features", "_numbers")
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(encoded_df).drop("_numbers", "_terms", "_indicators")

    def compact_inputs(self, df: DataFrame) -> dict[str, str]:
        """Return a named SQL expression per feature: its scaled value or 1-based category index (0 if unseen)."""
        exprs = [item.of(df) for item in self.numeric]
        exprs += [
            f"int(array_position(array({sql_list(item.categories)}), {item.filled}))"
            for item in self.text
        ]
        return {f"_input_{index}": expr for index, expr in enumerate(exprs)}

    def dot_product(self, weights: Sequence[float]) -> str:
        """Return SQL for the dot product of the feature vector and weights, using the ``compact_inputs`` columns."""
        weight_iter, products = iter(weights), []
        for _ in self.numeric:
            products.append(
                f"_input_{len(products)} * {sql_literal(next(weight_iter))}"
            )
        for item in self.text:
            products.append(
                f"get(array(0D, {sql_list(islice(weight_iter, len(item.categories)))}), _input_{len(products)})"
            )
        return " + ".join(products) or "0D"


@dataclass(frozen=True)
class Preprocessing:
    """Fitted statistics per feature, and a DataFrame of the ``feature`` and ``category`` pairs seen in training."""

    statistics: Sequence[FeatureStatistics]
    categories: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
    ) -> Preprocessing:
        """Compute exact medians, means and population standard deviations, plus modes and categories for text.

        The input is scanned several times, so stage it first if it is expensive to compute.
        """
        numeric_df = train_df.select(
            *to_aliased_columns(
                {name: parse_number(train_df, name) for name in numeric_cols}
            )
        )
        medians, moments, (text_stats, categories_df) = run_concurrently(
            train_df.sparkSession,
            [
                lambda: compute_exact_quantiles(
                    numeric_df, {name: quoted(name) for name in numeric_cols}, [0.5]
                ),
                lambda: _compute_moments(numeric_df),
                lambda: _fit_text_features(train_df, text_cols),
            ],
        )
        numeric_stats = [
            _compute_imputed_statistics(
                name, moments.get(name), *medians.get(name, [None])
            )
            for name in numeric_cols
        ]
        return cls([*numeric_stats, *text_stats], categories_df)

    @classmethod
    def from_table(cls, df: DataFrame) -> Preprocessing:
        """Restore the fitted state from the output of ``to_table``, which has one row per feature."""
        statistics = [
            FeatureStatistics(*row)
            for row in df.select(*FeatureStatistics._fields).collect()
        ]
        return cls(
            sorted(statistics),
            df.select("feature", F.explode("categories").alias("category")),
        )

    def to_table(self) -> DataFrame:
        """Return one row of statistics per feature, with its categories in ascending order."""
        grouped_df = self.categories.groupBy("feature").agg(
            F.array_sort(F.collect_list("category")).alias("categories")
        )
        return create_small_dataframe(
            self.categories.sparkSession, self.statistics, _STATISTICS
        ).join(grouped_df, "feature", "left")

    def encode_terms(self, df: DataFrame) -> DataFrame:
        """Return one ``term`` and ``encoded_value`` per row and feature, dropping categories unseen in training."""
        numeric_inputs = self._numeric_inputs()
        entries = [
            {"term": sql_literal(item.feature), "encoded_value": item.of(df)}
            for item in numeric_inputs
        ]
        entries += [
            {"term": item.term, "encoded_value": "1D"} for item in self._text_inputs()
        ]
        entries = struct_array(entries).cast(
            "array<struct<term:string,encoded_value:double>>"
        )
        vocab_df = self.categories.select(
            F.concat("feature", F.lit("="), "category").alias("term")
        )
        vocab_df = vocab_df.union(
            create_small_dataframe(
                df.sparkSession,
                [(item.feature,) for item in numeric_inputs],
                "term string",
            )
        )
        encoded_df = lookup_join(
            df.select("row_id", F.inline(entries)),
            vocab_df,
            ["term"],
            "row_id",
            "left_semi",
        )
        return encoded_df.select("row_id", "term", "encoded_value")

    def encoder(self) -> FeatureEncoder:
        """Build the self-contained encoder that is saved with a model."""
        categories = _collect_categories(self.categories)
        text_inputs = [
            item._replace(categories=categories[item.feature])
            for item in self._text_inputs()
        ]
        return FeatureEncoder(self._numeric_inputs(), text_inputs)

    def _numeric_inputs(self) -> list[NumericInput]:
        numeric_stats = [
            item for item in self.statistics if item.fill_number is not None
        ]
        return [
            NumericInput(item.feature, item.fill_number, item.center, item.spread)
            for item in numeric_stats
        ]

    def _text_inputs(self) -> list[TextInput]:
        return [
            TextInput(item.feature, item.fill_text)
            for item in self.statistics
            if item.fill_text is not None
        ]


def _collect_categories(categories_df: DataFrame) -> dict[str, list[str]]:
    """Collect each feature's sorted categories, checking size limits first to protect driver memory."""
    count, total_bytes = categories_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("category")))
    ).first()
    if count > MAX_MODEL_CATEGORIES or total_bytes > MAX_MODEL_CATEGORY_BYTES:
        raise ValueError(
            f"Text features have {count:,} values of {total_bytes:,} bytes; is one of them an id or free text?"
        )
    categories_by_feature = defaultdict(list)
    for feature, category in sorted(
        categories_df.select("feature", "category").collect()
    ):
        categories_by_feature[feature].append(category)
    return categories_by_feature


def _compute_moments(numeric_df: DataFrame) -> dict[str, Row]:
    """Compute each column's null and non-null counts, mean, variance and whether its non-null values are constant."""
    if not numeric_df.columns:
        return {}
    long_df = numeric_df.select(
        unpivot_expressions(
            {name: quoted(name) for name in numeric_df.columns}, "feature", "value"
        )
    )
    agg_exprs = {
        "missing": "count_if(value IS NULL)",
        "present": "count(value)",
        "mean": "avg(value)",
        "variance": "var_pop(value)",
        "is_constant": "min(value) = max(value)",
    }
    return {
        row.feature: row
        for row in long_df.groupBy("feature")
        .agg(*to_aliased_columns(agg_exprs))
        .collect()
    }


def _compute_imputed_statistics(
    feature: str, moments: Row | None, median: float | None
) -> FeatureStatistics:
    """Derive the statistics after median imputation from the observed moments, avoiding another scan."""
    if median is None:
        return FeatureStatistics(feature, moments.missing if moments else 0)
    if moments.is_constant:
        return FeatureStatistics(feature, moments.missing, median, median, 1.0)
    null_fraction = moments.missing / (moments.missing + moments.present)
    delta = median - moments.mean
    stddev = math.sqrt(
        (1 - null_fraction) * (moments.variance + null_fraction * delta * delta)
    )
    return FeatureStatistics(
        feature,
        moments.missing,
        median,
        moments.mean + null_fraction * delta,
        stddev or 1.0,
    )


def _fit_text_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[FeatureStatistics], DataFrame]:
    if not features:
        return [], create_small_dataframe(
            df.sparkSession, [], "feature string, category string"
        )
    long_df = df.select(
        unpivot_expressions(
            {name: f"string({quoted(name)})" for name in features},
            "feature",
            "category",
        )
    )
    counts_df = stage(long_df.groupBy("feature", "category").count())
    is_missing = F.col("category").isNull()
    modes_df = counts_df.groupBy("feature").agg(
        F.sum(F.when(is_missing, F.col("count")).otherwise(0)),
        F.min(F.when(~is_missing, F.struct(-F.col("count"), "category")))["category"],
    )
    stats_by_feature = {
        name: FeatureStatistics(name, missing, fill_text=mode)
        for name, missing, mode in modes_df.collect()
    }
    statistics = [
        stats_by_feature.get(name, FeatureStatistics(name, 0)) for name in features
    ]
    return statistics, counts_df.filter(~is_missing).drop("count")
