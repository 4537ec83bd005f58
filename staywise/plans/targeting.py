"""Jobs that compute contact decisions and their expected value from each model's saved test scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal
from staywise.operators import targeting
from staywise.operators.metrics import filter_valid_scores
from staywise.operators.targeting import BUDGET_PERCENT, COMPARED_BUDGETS, Economics
from staywise.session import run_concurrently
from staywise.sources.output import JobOutput
from staywise.sources.schemas import MODEL_SCORES
from staywise.sources.tables import read_table

_MODEL = ["model_name"]


def retention_targeting(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    budget_percent: float = BUDGET_PERCENT,
    economics: Economics = Economics(),
) -> DataFrame:
    """Estimate the retained customers and net value from contacting the highest-risk customers.

    The output includes the campaign assumptions.
    """
    job = JobOutput(spark, output, "retention_targeting")
    risk = F.col("risk")
    targeted_count = F.col("targeted")
    result = targeting.aggregate_risk_by_budget(
        _read_test_scores(spark, data), _MODEL, [budget_percent]
    ).select(
        *_MODEL,
        F.col("customers").alias("test_customers"),
        targeted_count,
        (targeted_count / F.col("customers")).alias("coverage"),
        economics.saved(risk).alias("expected_saved_customers"),
        economics.net_value(risk, targeted_count).alias("expected_net_value"),
        *[F.lit(float(value)).alias(name) for name, value in asdict(economics).items()],
    )
    result = job.write("retention_targeting", result)
    job.report_rows("retention_targeting", result)
    return result


def budget_policies(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    budget_percents: Sequence[float] = COMPARED_BUDGETS,
    economics: Economics = Economics(),
) -> DataFrame:
    """Write a comparison of contact budgets and the underlying risk concentration curve."""
    job = JobOutput(spark, output, "budget_policies")
    scores = _read_test_scores(spark, data)
    policies, _ = run_concurrently(
        spark,
        [
            lambda: job.write(
                "budget_policies",
                targeting.budget_policies(scores, _MODEL, budget_percents, economics),
            ),
            lambda: job.write(
                "risk_concentration",
                targeting.risk_concentration(scores, _MODEL, "account_id"),
            ),
        ],
    )
    return policies


def contact_list(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    budget_percent: float = BUDGET_PERCENT,
    economics: Economics = Economics(),
) -> DataFrame:
    """Write the customers within the budget, with their contact rank and expected net value."""
    job = JobOutput(spark, output, "contact_list")
    scores = _read_test_scores(spark, data).select(*_MODEL, "account_id", "probability")
    contacts = targeting.rank_by_risk(scores, _MODEL, "account_id").filter(
        targeting.within_budget(budget_percent)
    )
    contacts = contacts.select(
        *_MODEL,
        "account_id",
        F.col("position").alias("contact_rank"),
        "probability",
        economics.net_value(F.col("probability")).alias("expected_net_value"),
    )
    return job.write("contact_list", contacts)


def risk_concentration(spark: SparkSession, data: str) -> DataFrame:
    """Rank all test customers by risk and compute the cumulative share of predicted risk at each rank."""
    return targeting.risk_concentration(
        _read_test_scores(spark, data), _MODEL, "account_id"
    )


def gains_table(spark: SparkSession, data: str) -> DataFrame:
    """For each percent contacted, compare the share of predicted risk with the share of actual churners reached."""
    return targeting.compute_cumulative_gains(
        _read_test_scores(spark, data).filter(F.col("outcome").isin(0, 1)),
        _MODEL,
        "account_id",
    )


def net_value_curve(
    spark: SparkSession,
    data: str,
    *,
    chosen_percent: float = BUDGET_PERCENT,
    economics: Economics = Economics(),
) -> DataFrame:
    """Compute the campaign's expected net value for budgets from 1 to 80 percent, flagging ``chosen_percent``."""
    scores = _read_test_scores(spark, data)
    return targeting.net_value_curve(
        scores, _MODEL, chosen_percent=chosen_percent, economics=economics
    )


def risk_tiers(
    spark: SparkSession, data: str, *, economics: Economics = Economics()
) -> DataFrame:
    """Compute the customer count and expected net value for each of the three risk tiers, per model."""
    return targeting.tier_summary(_read_test_scores(spark, data), _MODEL, economics)


def economics_sensitivity(
    spark: SparkSession,
    data: str,
    *,
    budget_percents: Sequence[float] = COMPARED_BUDGETS,
    save_percents: Sequence[int] = (10, 25, 40),
    customer_values: Sequence[int] = (100, 200, 400),
    contact_costs: Sequence[int] = (2, 5, 15),
) -> DataFrame:
    """Compute net value and break-even save rate for every combination of budget and campaign assumptions."""
    assumption_names = ("save_percent", "customer_value", "contact_cost")
    scenarios = array_literal(
        (
            dict(zip(assumption_names, values))
            for values in product(save_percents, customer_values, contact_costs)
        ),
        "struct<save_percent:int,customer_value:int,contact_cost:int>",
    )
    at_risk_value = F.col("risk") * F.col("customer_value")
    campaign_cost = F.col("targeted") * F.col("contact_cost")
    return (
        targeting.aggregate_risk_by_budget(
            _read_test_scores(spark, data), _MODEL, budget_percents
        )
        .select("*", F.inline(scenarios))
        .select(
            *_MODEL,
            "budget_percent",
            *assumption_names,
            "targeted",
            (at_risk_value * F.col("save_percent") / 100 - campaign_cost).alias(
                "expected_net_value"
            ),
            F.try_divide(campaign_cost, at_risk_value).alias("break_even_save_rate"),
        )
    )


def _read_test_scores(spark: SparkSession, data: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data, MODEL_SCORES), "test")
