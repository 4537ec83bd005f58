"""A trained model bundled with its preprocessing for persistence, registration and scoring."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.literals import to_aliased_columns, array_literal
from staywise.functions.probability import array_mean, calibrated
from staywise.ml.calibration import Sigmoid
from staywise.ml.linear import CategoryTerm, LinearModel, NumericTerm
from staywise.ml.preprocessing import FeatureEncoder, NumericInput, TextInput
from staywise.ml.training import (
    LinearMember,
    Member,
    PipelineMember,
    with_member_scores,
)
from staywise.operators.execution import with_column_barrier
from staywise.session import run_concurrently
from staywise.sources import files
from staywise.sources.tables import require_columns

MODEL_FILE = "model.json"

# Linear models with at most this many terms are scored with SQL expressions, avoiding vectors and Python UDFs.
_MAX_INLINE_TERMS = 1_000


@dataclass(frozen=True)
class ChurnModel:
    """A feature encoder and the ensemble members that score its vectors.

    With a calibrator per member, the model's output is the mean of the calibrated probabilities.
    Without calibrators it is the mean raw score, which may not be a probability.
    """

    encoder: FeatureEncoder
    members: Sequence[Member]
    calibrators: Sequence[Sigmoid] = ()
    metadata: Mapping[str, Any] = field(default_factory=dict)

    @property
    def feature_columns(self) -> list[str]:
        """The required input columns, in order."""
        return self.encoder.feature_columns

    @property
    def numeric_features(self) -> list[str]:
        """The names of the numeric features."""
        return [item.feature for item in self.encoder.numeric]

    @property
    def is_linear(self) -> bool:
        """Whether every member is linear, in which case scoring costs little more than a scan."""
        return all(isinstance(member, LinearMember) for member in self.members)

    def categories(self, feature: str) -> list[str]:
        """Return the model's known categories for a categorical feature."""
        return [
            value
            for item in self.encoder.text
            if item.feature == feature
            for value in item.categories
        ]

    def transform(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the prediction column. Raises a ``ValueError`` listing any missing feature columns."""
        require_columns(df, self.feature_columns, "The table to score")
        if self.is_linear and len(self.encoder.terms) <= _MAX_INLINE_TERMS:
            return self._transform_inline(df, output_col)
        # Nest the input columns in a struct to avoid name collisions with columns added by the members.
        scored_df = self.score_encoded(
            self.encoder.transform(df, F.struct("*").alias("row"))
        )
        return scored_df.select(
            F.col("row").withField(output_col, F.col("probability")).alias("row")
        ).select("row.*")

    def score_encoded(self, df: DataFrame) -> DataFrame:
        """Score an encoded DataFrame, replacing ``features`` with ``probability``."""
        scored_df = with_member_scores(df, self.members).withColumn(
            "probability", self.combined(F.col("scores"))
        )
        return scored_df.drop("features", "scores")

    def combined(self, scores: Column) -> Column:
        """Average an array of raw member scores, applying any calibrators first."""
        if not self.calibrators:
            return array_mean(scores)
        sigmoids = array_literal(
            map(Sigmoid._asdict, self.calibrators), "struct<slope:double,shift:double>"
        )
        return array_mean(F.zip_with(scores, sigmoids, calibrated))

    def linear_part(self) -> LinearModel:
        """Return the first member as a ``LinearModel`` with named terms, for explanations in margin units."""
        member = self.members[0]
        if not isinstance(member, LinearMember):
            raise TypeError(
                "This model is not linear; explain it with Shapley attributions instead"
            )
        weights = iter(member.weights)
        numeric_terms = [
            NumericTerm(*item, next(weights)) for item in self.encoder.numeric
        ]
        category_terms = [
            CategoryTerm(feature, fill_value, category, next(weights))
            for feature, fill_value, categories in self.encoder.text
            for category in categories
        ]
        calibrator = self.calibrators[0] if self.calibrators else Sigmoid(1.0, 0.0)
        return LinearModel(
            self.feature_columns,
            member.intercept,
            numeric_terms,
            category_terms,
            *calibrator,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write pipeline members to new subdirectories, then write the manifest that references them."""

        def save_member(member: Member) -> dict:
            if isinstance(member, LinearMember):
                return asdict(member)
            name = f"member-{uuid.uuid4().hex}"
            member.pipeline.write().session(spark).save(files.join(model_dir, name))
            return {"pipeline": name, "score_column": member.score_column}

        manifest = {
            "metadata": dict(self.metadata),
            "feature_columns": self.feature_columns,
            "high_charge": self.encoder.high_charge,
            "numeric_inputs": [item._asdict() for item in self.encoder.numeric],
            "text_inputs": [item._asdict() for item in self.encoder.text],
            "members": run_concurrently(
                spark, [partial(save_member, member) for member in self.members]
            ),
            "calibrators": [calibrator._asdict() for calibrator in self.calibrators],
        }
        files.write_json(spark, files.join(model_dir, MODEL_FILE), manifest)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ChurnModel:
        """Load a model written by ``save``."""

        def load_member(member: dict) -> Member:
            if "pipeline" not in member:
                return LinearMember(**member)
            return PipelineMember(
                PipelineModel.load(files.join(model_dir, member["pipeline"])),
                member["score_column"],
            )

        manifest = files.read_json(spark, files.join(model_dir, MODEL_FILE))
        encoder = FeatureEncoder(
            [NumericInput(**item) for item in manifest["numeric_inputs"]],
            [TextInput(**item) for item in manifest["text_inputs"]],
            manifest.get("high_charge"),
        )
        members = [load_member(member) for member in manifest["members"]]
        return cls(
            encoder,
            members,
            [Sigmoid(**item) for item in manifest["calibrators"]],
            manifest["metadata"],
        )

    def _transform_inline(self, df: DataFrame, output_col: str) -> DataFrame:
        input_exprs = self.encoder.compact_inputs(df)
        scored_df = df.select("*", *to_aliased_columns(input_exprs))
        margin_cols = []
        for index, member in enumerate(self.members):
            margin_cols.append(f"_margin_{index}")
            margin = F.expr(self.encoder.dot_product(member.weights)) + member.intercept
            scored_df = with_column_barrier(scored_df, margin_cols[-1], margin)
        return scored_df.withColumn(
            output_col, self.combined(F.array(*margin_cols))
        ).drop(*input_exprs, *margin_cols)
