"""Jobs that validate, clean and profile the wide customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators import customers, profiling, splits
from staywise.plans.inputs import load_engineered_customers
from staywise.session import run_concurrently
from staywise.sources.output import JobOutput
from staywise.sources.schemas import CUSTOMERS, HOLDOUT_ROWS
from staywise.sources.scratch import stage
from staywise.sources.tables import read_table, read_tables

CORE_VARIABLES = ("tenure", "monthly_charges", "total_charges", "num_services", "churn")
PREVIEW_ROWS = 5
TENURE_BINS = 24


def clean_customer_table(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    file_format: str = "parquet",
    high_charge: float | None = None,
) -> DataFrame:
    """Write the all-numeric feature table: 32 features and ``churn`` for each valid row.

    Invalid rows are written to ``quarantined_customers`` with their failure reasons. The table is checked
    for missing values, non-numeric columns and column count before it overwrites existing output. To
    prepare rows for a trained model, pass the ``high_charge`` threshold reported for its training table.
    """
    job = JobOutput(spark, output, "clean_customer_table")
    raw_df = read_table(spark, data, CUSTOMERS)

    def report_input_summary() -> None:
        preview = [
            row.asDict()
            for row in raw_df.orderBy("row_id").limit(PREVIEW_ROWS).collect()
        ]
        job.report(
            "input_summary",
            rows=raw_df.count(),
            columns=len(raw_df.columns),
            first_rows=preview,
        )

    def write_clean_rows() -> DataFrame:
        encoded_df = stage(customers.encode_valid_rows(raw_df))
        threshold = (
            customers.compute_high_charge_threshold(encoded_df)
            if high_charge is None
            else high_charge
        )
        features_df = customers.engineer_features(encoded_df, threshold)
        customers.check_model_ready(features_df)
        features_df = job.write("clean_customers", features_df, file_format)
        row_count, churn_rate = features_df.agg(F.count("*"), F.avg("churn")).first()
        job.report(
            "clean_summary",
            rows=row_count,
            columns=len(features_df.columns),
            churn_rate=churn_rate,
            high_charge=threshold,
        )
        return features_df

    def quarantine_invalid_rows() -> None:
        job.write("quarantined_customers", customers.get_invalid_rows(raw_df))

    return run_concurrently(
        spark, [write_clean_rows, report_input_summary, quarantine_invalid_rows]
    )[0]


def customer_rule_violations(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write one row, with the failure reason, for each value that excludes a customer from the feature table."""
    job = JobOutput(spark, output, "customer_rule_violations")
    invalid_df = customers.get_invalid_rows(read_table(spark, data, CUSTOMERS))
    violations_df = invalid_df.select(
        "row_id",
        F.inline_outer("broken_rules"),
        F.size("broken_rules").alias("violations"),
    )
    return job.write("rule_violations", violations_df)


def missing_value_audit(spark: SparkSession, data: str) -> DataFrame:
    """Rank the export's columns by null or blank values, with counts before and after cleaning."""
    return audit_of(read_table(spark, data, CUSTOMERS))


def class_balance(spark: SparkSession, data: str) -> DataFrame:
    """Compute the churn class distribution for the full dataset, the training set and the holdout set."""
    return balance_of(
        splits.with_saved_split(*read_tables(spark, data, CUSTOMERS, HOLDOUT_ROWS))
    )


def churn_rate_by_segment(spark: SparkSession, data: str) -> DataFrame:
    """Compute churn rates by contract type and every other categorical feature."""
    return profiling.segment_rates(
        customers.get_labelled_rows(read_table(spark, data, CUSTOMERS)),
        customers.TEXT_FEATURES,
    )


def correlation_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Compute pairwise correlations between tenure, charges, number of services and churn."""
    return profiling.correlation_matrix(
        customers.encode_valid_rows(read_table(spark, data, CUSTOMERS)), CORE_VARIABLES
    )


def top_churn_correlations(
    spark: SparkSession, data: str, output: str | None = None, *, top: int = 12
) -> DataFrame:
    """Find the engineered features most correlated with churn, and write their correlation matrix."""
    job = JobOutput(spark, output, "top_churn_correlations")
    features_df = load_engineered_customers(spark, data)
    correlations_df = profiling.get_top_correlations(
        features_df, customers.get_predictor_names(features_df), "churn", top
    )
    correlations_df = job.write("top_churn_correlations", correlations_df)
    top_features = [row.predictor for row in correlations_df.collect()]
    job.write(
        "top_correlation_matrix",
        profiling.correlation_matrix(features_df, [*top_features, "churn"]),
    )
    return correlations_df


def tenure_histogram(
    spark: SparkSession, data: str, *, bins: int = TENURE_BINS
) -> DataFrame:
    """Compute a tenure histogram per churn class, using equal-width bins over each class's own range."""
    encoded_df = stage(
        customers.encode_valid_rows(read_table(spark, data, CUSTOMERS)).select(
            "row_id", "churn", "tenure"
        )
    )
    return tenure_histogram_of(encoded_df, bins)


def charge_box_summary(spark: SparkSession, data: str) -> DataFrame:
    """Compute box plot statistics of monthly charges per churn class."""
    encoded_df = stage(
        customers.encode_valid_rows(read_table(spark, data, CUSTOMERS)).select(
            "churn", "monthly_charges"
        )
    )
    return profiling.box_summary(encoded_df, "monthly_charges", "churn")


def audit_of(export: DataFrame) -> DataFrame:
    """Compute ``missing_value_audit`` from a customer export DataFrame."""
    columns = [name for name in CUSTOMERS.columns if name != "row_id"]
    return profiling.profile_missing_values(export, columns, customers.IS_VALID_ROW)


def balance_of(export: DataFrame) -> DataFrame:
    """Compute ``class_balance`` from a customer export DataFrame with a ``data_split`` column."""
    population_filters = {
        "all": "true",
        "train": "data_split = 'train'",
        "holdout": "data_split = 'test'",
    }
    return profiling.compute_class_distribution(
        customers.get_labelled_rows(export), population_filters
    )


def tenure_histogram_of(recoded: DataFrame, bins: int = TENURE_BINS) -> DataFrame:
    """Compute ``tenure_histogram`` from a staged DataFrame of encoded rows."""
    with_range_df = profiling.with_value_range(recoded, ["churn"], "tenure", "row_id")
    histogram_df = profiling.compute_outcome_histogram(
        with_range_df, [], "tenure", "churn", bins
    )
    return histogram_df.filter(F.col("outcome_rows") > 0).select(
        "churn", "bin_no", "bin_low", "bin_high", "customers"
    )
