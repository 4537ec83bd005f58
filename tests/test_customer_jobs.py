"""Tests for cleaning, splitting, sampling and encoding the customer export."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staywise.ml import dummies
from staywise.ml.preprocessing import Preprocessing
from staywise.operators import splits
from staywise.operators.customers import (
    TEXT_FEATURES,
    check_model_ready,
    engineer_features,
    encode_valid_rows,
)
from staywise.plans import customers, preparation, preparation_sql
from staywise.sources.schemas import CUSTOMERS, HOLDOUT_ROWS
from staywise.sources.scratch import stage
from staywise.sources.tables import read_table, create_small_dataframe
from tests import made_up
from tests.helpers import (
    create_source_df,
    assert_tables_equal,
    read_input,
    read_output,
    read_report,
    run_sql,
    to_pandas,
)


def test_every_row_is_cleaned_or_quarantined(spark, awkward_data, tmp_path):
    clean = to_pandas(customers.clean_customer_table(spark, awkward_data, tmp_path))
    quarantined = read_output(tmp_path, "quarantined_customers")
    row_ids = read_input(awkward_data, CUSTOMERS).row_id
    assert sorted([*clean.row_id, *quarantined.row_id]) == sorted(row_ids)
    assert quarantined.broken_rules.map(len).min() >= 1

    input_summary = read_report(tmp_path, "input_summary")
    clean_summary = read_report(tmp_path, "clean_summary")
    assert (input_summary["rows"], input_summary["columns"]) == (len(row_ids), 22)
    assert [row["row_id"] for row in input_summary["first_rows"]] == sorted(row_ids)[:5]
    assert (clean_summary["rows"], clean_summary["churn_rate"]) == (
        len(clean),
        pytest.approx(clean.churn.mean()),
    )


def test_cleaned_csv_export_matches_cleaned_table(spark, tiny_data, tmp_path):
    read_input(tiny_data, CUSTOMERS).to_csv(tmp_path / "export.csv", index=False)
    customers.clean_customer_table(
        spark, tmp_path / "export.csv", tmp_path, file_format="csv"
    )
    actual = pd.concat(
        map(pd.read_csv, (tmp_path / "clean_customers.csv").glob("*.csv"))
    )
    expected = to_pandas(customers.clean_customer_table(spark, tiny_data), "row_id")
    pd.testing.assert_frame_equal(
        actual.sort_values("row_id", ignore_index=True), expected, check_dtype=False
    )


@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [
        ("extra", "1", "Expected 32 predictors"),
        ("tenure", "'ten'", r"not numeric: \['tenure'\]"),
        ("tenure", "int(NULL)", r"missing values: \['tenure'\]"),
        ("total_charges", "double('NaN')", r"missing values: \['total_charges'\]"),
    ],
)
def test_check_model_ready_rejects_invalid_table(spark, column, value, complaint):
    features_df = engineer_features(
        encode_valid_rows(
            create_source_df(spark, CUSTOMERS, [made_up.make_customer(1)])
        ),
        high_charge=80.0,
    )
    with pytest.raises(ValueError, match=complaint):
        check_model_ready(features_df.withColumn(column, F.expr(value)))


def test_writes_correlation_matrix_for_top_predictors(spark, tiny_data, tmp_path):
    columns = sorted(
        [
            *to_pandas(
                customers.top_churn_correlations(spark, tiny_data, tmp_path)
            ).predictor,
            "churn",
        ]
    )
    actual = read_output(tmp_path, "top_correlation_matrix").pivot(
        index="variable_a", columns="variable_b"
    )
    np.testing.assert_allclose(
        actual,
        to_pandas(customers.clean_customer_table(spark, tiny_data))[columns].corr(),
    )


def test_holdout_takes_exact_unbiased_fraction_of_each_class(
    spark, planted_data, tmp_path
):
    split = to_pandas(
        preparation.stratified_holdout(spark, planted_data, tmp_path), "row_id"
    )
    is_test = split.data_split == "test"
    for _, class_is_test in is_test.groupby(split.label):
        assert class_is_test.sum() == round(0.2 * len(class_is_test))
    assert np.abs(is_test.rolling(500).mean() - 0.2).max() < 2 / np.sqrt(500)
    assert read_report(tmp_path, "split_summary")["test"]["rows"] == is_test.sum()
    assert sorted(read_input(tmp_path, HOLDOUT_ROWS).row_id) == list(
        split.row_id[is_test]
    )


def test_folds_are_stratified_and_exclude_holdout(spark, planted_data):
    folds = to_pandas(preparation.stratified_folds(spark, planted_data))
    sizes = pd.crosstab(folds.fold, folds.label)
    assert list(sizes.index) == [0, 1, 2, 3, 4]
    assert (sizes.max() - sizes.min()).max() <= 1
    assert not set(folds.row_id) & set(read_input(planted_data, HOLDOUT_ROWS).row_id)


@pytest.mark.parametrize(("churners", "test_rows"), [(0, 0), (1, 0), (3, 1), (8, 2)])
def test_small_classes_use_same_split_rule(spark, churners, test_rows):
    df = spark.range(40).selectExpr("id AS row_id", f"int(id < {churners}) AS label")
    split = to_pandas(splits.with_split(df).where("label = 1"))
    assert (split.data_split == "test").sum() == split.fold.isna().sum() == test_rows
    assert split.fold.nunique() == min(churners - test_rows, 5)


@pytest.mark.parametrize(
    "draw",
    [
        splits.with_split,
        splits.with_folds,
        lambda df, seed: splits.sample_exactly(df, 30, seed),
    ],
    ids=["split", "folds", "sample"],
)
def test_sampling_depends_on_seed_not_partitioning_or_order(spark, draw):
    df = spark.range(-100, 200).selectExpr("id AS row_id", "int(id % 4 = 0) AS label")
    baseline = set(draw(df, seed=42).collect())
    assert (
        set(
            draw(
                df.repartition(7, "label").orderBy(F.desc("row_id")), seed=42
            ).collect()
        )
        == baseline
    )
    assert set(draw(df, seed=43).collect()) != baseline


def test_holdout_sample_returns_exact_size_or_all_rows(spark, planted_data):
    all_ids = to_pandas(
        preparation.holdout_sample(spark, planted_data, size=5000)
    ).row_id
    sample_ids = to_pandas(preparation.holdout_sample(spark, planted_data)).row_id
    assert sample_ids.nunique() == len(sample_ids) == 300
    assert (
        set(sample_ids)
        < set(all_ids)
        <= set(read_input(planted_data, HOLDOUT_ROWS).row_id)
    )
    assert 110 <= (sample_ids <= all_ids.median()).sum() <= 190


def test_saved_and_recomputed_statistics_produce_same_encoding(
    spark, awkward_data, tmp_path
):
    preparation.preprocessing_statistics(spark, awkward_data, tmp_path)
    statistics_path = str(tmp_path / "preprocessing_statistics.parquet")
    encoded_df = preparation.encoded_features(
        spark, awkward_data, statistics=statistics_path
    )
    assert_tables_equal(
        encoded_df.toArrow(), run_sql(awkward_data, preparation_sql.ENCODED_FEATURES)
    )


def test_encoder_imputes_scales_and_ignores_unseen_categories(spark):
    schema = "row_id int, `a.b` string, blank double, plan string, paperless boolean"
    train_df = create_small_dataframe(
        spark, [(0, "1", None, "it's", True), (1, "5", None, "gold", True)], schema
    )
    encoder = Preprocessing.fit(
        train_df, ["a.b", "blank"], ["plan", "paperless"]
    ).encoder()
    assert encoder.terms == ["a.b", "plan=gold", "plan=it's", "paperless=true"]

    unseen_df = create_small_dataframe(
        spark, [(0, "junk", 9.0, None, False), (1, "7", None, "tin", None)], schema
    )
    vectors = [
        list(row.features.toArray())
        for row in encoder.transform(unseen_df, "row_id").sort("row_id").collect()
    ]
    assert vectors == [[0, 1, 0, 0], [2, 0, 0, 1]]


def test_feature_list_matches_design_matrix_columns(spark, awkward_data, tmp_path):
    row = (
        preparation.dummy_design_matrix(spark, awkward_data, tmp_path)
        .where("row_id = 300")
        .first()
    )
    names = list(read_output(tmp_path, "feature_list").sort_values("position").name)
    assert len(names) == 4 + row.indicator_count
    expected = [f"{name}={made_up.make_customer(300)[name]}" for name in TEXT_FEATURES]
    assert [names[4 + index] for index in row.active_columns] == expected


def test_joined_indicators_match_inline_for_rare_categories(spark, awkward_data):
    raw_df = read_table(spark, awkward_data, CUSTOMERS).select("row_id", *TEXT_FEATURES)
    indicators_df = stage(dummies.build_indicator_index(raw_df, TEXT_FEATURES))
    inline_df, joined_df = (
        dummies.with_active_columns(raw_df, TEXT_FEATURES, indicators_df, limit)
        for limit in (1000, 6)
    )
    assert_tables_equal(joined_df.toArrow(), inline_df.toArrow())
