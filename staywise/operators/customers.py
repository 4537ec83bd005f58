"""Validation rules for the wide customer export, and transforms that clean it into a numeric modelling table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staywise.functions.literals import to_aliased_columns, sql_list, sql_literal
from staywise.functions.parsing import (
    parse_number,
    churn_label,
    finite_or_null,
    number_text,
)
from staywise.operators.quantiles import compute_exact_quantiles
from staywise.sources.schemas import CUSTOMERS

# Identifier and label columns, which are never used as features.
NON_FEATURES = ("row_id", "customer_id", "msno", "churn", "is_churn")

FEATURES = tuple(name for name in CUSTOMERS.columns if name not in NON_FEATURES)
NUMERIC_FEATURES = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
TEXT_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

# The export's categorical columns and their allowed values. Contracts are ordered by duration.
YES_NO_COLUMNS = (
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
    "churn",
)
ADD_ONS = (
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
CONTRACTS = ("Month-to-month", "One year", "Two year")
AUTOMATIC_PAYMENTS = ("Bank transfer (automatic)", "Credit card (automatic)")
ALLOWED_VALUES = {
    **dict.fromkeys(YES_NO_COLUMNS, ("Yes", "No")),
    **dict.fromkeys(ADD_ONS, ("Yes", "No", "No internet service", "No phone service")),
    "contract": CONTRACTS,
    "payment_method": (*AUTOMATIC_PAYMENTS, "Electronic check", "Mailed check"),
}

# Maps each one-hot indicator to its source column and the value it encodes.
INDICATORS = {
    "gender_male": ("gender", "Male"),
    "internet_service_fiber": ("internet_service", "Fiber optic"),
    "internet_service_none": ("internet_service", "No"),
    "payment_credit_card": ("payment_method", "Credit card (automatic)"),
    "payment_electronic_check": ("payment_method", "Electronic check"),
    "payment_mailed_check": ("payment_method", "Mailed check"),
}

# In months: the inclusive upper bound of each tenure bin except the last, and the maximum plausible tenure.
TENURE_BIN_EDGES = (6, 12, 24, 36)
MAX_TENURE = 1000
NEW_CUSTOMER_MONTHS = 6
HIGH_CHARGE_QUANTILE = 0.75
PREDICTOR_COUNT = 32

# Customers who were never billed have a blank total, which is treated as 0.
_TOTAL_CHARGES_SQL = f"coalesce({number_text('total_charges')}, 0)"

# Maps each validated column to a SQL predicate that is true if and only if its value is valid.
VALIDATION_RULES = {
    **{
        name: f"{name} IN ({sql_list(values)})"
        for name, values in ALLOWED_VALUES.items()
    },
    "senior_citizen": "senior_citizen IN (0, 1)",
    "tenure": f"tenure BETWEEN 0 AND {MAX_TENURE}",
    "monthly_charges": f"{finite_or_null('monthly_charges')} >= 0",
    "total_charges": f"if(contains(total_charges, '-'), {_TOTAL_CHARGES_SQL} >= 0, true)",
}

# True if a row passes every rule; false or null otherwise.
IS_VALID_ROW = " AND ".join(f"({rule})" for rule in VALIDATION_RULES.values())
HAS_VALID_FEATURES = " AND ".join(
    f"({rule})" for name, rule in VALIDATION_RULES.items() if name in FEATURES
)

_ENCODING_EXPRS = {
    **{
        name: name for name in ("row_id", "senior_citizen", "tenure", "monthly_charges")
    },
    **{name: f"int({name} <=> 'Yes')" for name in (*YES_NO_COLUMNS, *ADD_ONS)},
    "contract": f"int(array_position(array({sql_list(CONTRACTS)}), contract) - 1)",
    "total_charges": _TOTAL_CHARGES_SQL,
}
_DERIVED_EXPRS = {
    **{
        indicator: f"int({name} <=> {sql_literal(value)})"
        for indicator, (name, value) in INDICATORS.items()
    },
    "auto_pay": f"int(payment_method IN ({sql_list(AUTOMATIC_PAYMENTS)}))",
    "num_services": " + ".join(
        _ENCODING_EXPRS[name] for name in ("phone_service", *ADD_ONS)
    ),
}
# These expressions require the encoded columns and a ``high_charge`` threshold column.
_ENGINEERED_EXPRS = {
    "tenure_bin": " + ".join(f"int(tenure > {edge})" for edge in TENURE_BIN_EDGES),
    "high_charge_flag": "int(monthly_charges > high_charge)",
    "contract_x_charge": "contract * monthly_charges",
    "fiber_x_charge": "internet_service_fiber * monthly_charges",
    "charges_per_tenure": "total_charges / (tenure + 1)",
    "log_monthly_charges": "log1p(monthly_charges)",
    "log_total_charges": "log1p(total_charges)",
    "is_new_customer": f"int(tenure <= {NEW_CUSTOMER_MONTHS})",
}


def get_labelled_rows(customers_df: DataFrame) -> DataFrame:
    """Return rows whose ``churn`` can be parsed, adding it as a binary ``label`` column."""
    return customers_df.withColumn("label", F.expr(churn_label("churn"))).filter(
        "label IS NOT NULL"
    )


def get_unlabelled_rows(customers_df: DataFrame) -> DataFrame:
    """Return rows whose ``churn`` is missing or cannot be parsed."""
    return customers_df.filter(f"{churn_label('churn')} IS NULL")


def split_features_by_type(customers_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical feature names of any customer table. Booleans are categorical."""
    feature_types = {
        field.name: field.dataType
        for field in customers_df.schema
        if field.name not in NON_FEATURES
    }
    numeric_features = [
        name
        for name in feature_types
        if name in NUMERIC_FEATURES or isinstance(feature_types[name], NumericType)
    ]
    return numeric_features, [
        name for name in feature_types if name not in numeric_features
    ]


def get_predictor_names(cleaned_df: DataFrame) -> list[str]:
    """Return the predictor names of a cleaned table, in column order."""
    return [name for name in cleaned_df.columns if name not in NON_FEATURES]


def needs_cleaning(features: Iterable[str]) -> bool:
    """Return whether any of a model's features exists only in the cleaned table."""
    return any(name in _DERIVED_EXPRS or name in _ENGINEERED_EXPRS for name in features)


def get_invalid_rows(customers_df: DataFrame) -> DataFrame:
    """Return rows that fail validation, with their original columns and a ``broken_rules`` array.

    Each element holds a ``column_name`` and its ``problem``, either 'missing' or 'invalid'.
    """

    def build_violation_sql(name: str) -> str:
        value_sql = (
            finite_or_null(name) if CUSTOMERS.columns[name] == "double" else name
        )
        details_sql = f"struct('{name}' AS column_name, if({value_sql} IS NULL, 'missing', 'invalid') AS problem)"
        return f"if({VALIDATION_RULES[name]}, NULL, {details_sql})"

    violations_sql = f"array_compact(array({', '.join(map(build_violation_sql, VALIDATION_RULES))})) AS broken_rules"
    return customers_df.filter(f"({IS_VALID_ROW}) IS NOT TRUE").selectExpr(
        "*", violations_sql
    )


def encode_valid_rows(customers_df: DataFrame) -> DataFrame:
    """Filter to valid rows and encode their string columns as numbers. Each row is encoded independently."""
    ordered_exprs = {
        name: _ENCODING_EXPRS[name]
        for name in CUSTOMERS.columns
        if name in _ENCODING_EXPRS
    }
    return customers_df.filter(IS_VALID_ROW).select(
        *to_aliased_columns(ordered_exprs | _DERIVED_EXPRS)
    )


def encode_features(customers_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and the encoded features. Rows must already be valid but need no label."""
    return customers_df.select(
        *passthrough_columns,
        *to_aliased_columns(
            {
                name: _ENCODING_EXPRS[name]
                for name in FEATURES
                if name in _ENCODING_EXPRS
            }
            | _DERIVED_EXPRS
        ),
    )


def compute_high_charge_threshold(encoded_df: DataFrame) -> float:
    """Return the exact upper quartile of monthly charges, or 0 if there are no rows."""
    quartiles = compute_exact_quantiles(
        encoded_df, {"monthly": "monthly_charges"}, [HIGH_CHARGE_QUANTILE]
    )
    return quartiles["monthly"][0] if quartiles else 0.0


def engineer_features(
    encoded_df: DataFrame, high_charge: float | None = None
) -> DataFrame:
    """Add engineered features to encoded rows, returning ``row_id``, ``churn`` and the 32 predictors.

    ``high_charge`` is the monthly charge above which a customer is flagged. It defaults to the upper
    quartile of the input; pass the training threshold to prepare new rows for a trained model. The threshold
    is stored in the flag column's metadata so that it is saved with every model trained on the table.
    """
    if high_charge is None:
        high_charge = compute_high_charge_threshold(encoded_df)
    with_threshold_df = encoded_df.withColumn("high_charge", F.lit(high_charge))
    features_df = with_threshold_df.select(
        *encoded_df.columns, *to_aliased_columns(_ENGINEERED_EXPRS)
    )
    return features_df.withMetadata(
        "high_charge_flag", {"high_charge": float(high_charge)}
    )


def get_stored_high_charge_threshold(df: DataFrame) -> float | None:
    """Return the ``high_charge`` threshold from column metadata, or ``None`` if it is not set."""
    return next(
        (
            field.metadata["high_charge"]
            for field in df.schema
            if "high_charge" in field.metadata
        ),
        None,
    )


def check_model_ready(df: DataFrame) -> None:
    """Raise ``ValueError`` unless the table has exactly 32 predictors, only numeric columns and no missing values."""
    predictors = get_predictor_names(df)
    if len(predictors) != PREDICTOR_COUNT:
        raise ValueError(
            f"Expected {PREDICTOR_COUNT} predictors, found {len(predictors)}: {predictors}"
        )
    non_numeric_columns = sorted(
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    )
    if non_numeric_columns:
        raise ValueError(f"Columns are not numeric: {non_numeric_columns}")
    has_missing = df.agg(
        *to_aliased_columns(
            {name: f"any({parse_number(df, name)} IS NULL)" for name in df.columns}
        )
    ).first()
    if any(has_missing):
        raise ValueError(
            f"Columns have missing values: {sorted(name for name in df.columns if has_missing[name])}"
        )
