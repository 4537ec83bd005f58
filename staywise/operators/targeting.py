"""Select retention campaign targets from churn probabilities and estimate the campaign's value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal
from staywise.operators.quantiles import compute_order_statistics
from staywise.operators.ranking import with_running_totals

BUDGET_PERCENT = 20
COMPARED_BUDGETS = (5, 10, 20, 30, 40)

# Minimum churn probability for each risk tier.
RISK_TIER_THRESHOLDS = {"immediate": 0.50, "nurture": 0.30, "monitor": 0.0}

# Budgets are expressed in basis points so that cutoffs use only integer arithmetic.
_TOTAL_BASIS_POINTS = 10_000


@dataclass(frozen=True)
class Economics:
    """Cost and benefit assumptions for a retention campaign.

    Attributes:
        save_rate: fraction of contacted would-be churners who are retained.
        customer_value: value of one retained customer.
        contact_cost: cost per contact.
    """

    save_rate: float = 0.25
    customer_value: float = 200.0
    contact_cost: float = 5.0

    def saved(self, risk: Column) -> Column:
        """Return the expected number of saved customers, where ``risk`` is their summed churn probability."""
        return risk * float(self.save_rate)

    def cost(self, contacts: Column) -> Column:
        """Return the total cost of the given number of contacts."""
        return contacts * float(self.contact_cost)

    def net_value(self, risk: Column, contacts: Column | int = 1) -> Column:
        """Return the expected value of saved customers minus the contact cost."""
        return self.saved(risk) * float(self.customer_value) - self.cost(
            F.lit(contacts)
        )


def risk_tier(probability: Column) -> Column:
    """Return the highest risk tier whose threshold the probability meets."""
    return F.coalesce(
        *[
            F.when(probability >= threshold, tier)
            for tier, threshold in RISK_TIER_THRESHOLDS.items()
        ]
    )


def tier_summary(
    scores: DataFrame, by: Sequence[str], economics: Economics = Economics()
) -> DataFrame:
    """Return the size, mean probability and expected net value per group and tier, including empty tiers."""

    def aggregate_tier(tier: str) -> Column:
        tier_prob = F.when(F.col("tier") == tier, F.col("probability"))
        return F.struct(
            F.lit(tier).alias("risk_tier"),
            F.count(tier_prob).alias("customers"),
            F.try_divide(F.count(tier_prob), F.count("*")).alias("customer_share"),
            F.avg(tier_prob).alias("mean_probability"),
            economics.net_value(
                F.coalesce(F.sum(tier_prob), F.lit(0.0)), F.count(tier_prob)
            ).alias("expected_net_value"),
        )

    tiered_df = scores.withColumn("tier", risk_tier(F.col("probability")))
    return (
        tiered_df.groupBy(*by)
        .agg(F.array(*map(aggregate_tier, RISK_TIER_THRESHOLDS)).alias("tiers"))
        .select(*by, F.inline("tiers"))
    )


def rank_by_risk(
    scores: DataFrame, by: Sequence[str], id_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's rows by descending probability, breaking ties by lowest ``id_col``, and add running totals."""
    return with_running_totals(scores, by, [F.desc("probability"), id_col], sum_cols)


def within_budget(budget_percent: float) -> Column:
    """Return a predicate for the top ``budget_percent`` of each ranked group, matching at least one row per group."""
    return F.col("position") <= _contact_count(
        F.lit(_to_basis_points(budget_percent)), F.col("group_size")
    )


def within_budget_unranked(
    scores: DataFrame, id_col: str, budget_percent: float
) -> Column:
    """Return a predicate for the top ``budget_percent`` of a staged table by risk, without ranking the table.

    The cutoff probability is computed as an order statistic. Only rows tied at the cutoff may need sorting.
    """
    basis_points = _to_basis_points(budget_percent)
    risk = F.col("probability")

    def count_contacts(customer_count: int) -> int:
        return max(customer_count * basis_points // _TOTAL_BASIS_POINTS, 1)

    (stats,) = compute_order_statistics(
        scores, {"risk": "probability"}, lambda count: [count - count_contacts(count)]
    ).values()
    if not stats.count:
        return F.lit(False)
    (cutoff,) = stats.at.values()
    above_count, tied_count = scores.agg(
        F.count_if(risk > cutoff), F.count_if(risk == cutoff)
    ).first()
    tiebreaker = F.lit(True)
    if (remaining_contacts := count_contacts(stats.count) - above_count) < tied_count:
        ties_df = with_running_totals(
            scores.filter(risk == cutoff).select(id_col), [], [id_col]
        )
        tiebreaker = (
            F.col(id_col)
            <= ties_df.filter(F.col("position") == remaining_contacts).first()[id_col]
        )
    return risk.isNotNull() & ((risk > cutoff) | (risk == cutoff) & tiebreaker)


def aggregate_risk_by_budget(
    scores: DataFrame, by: Sequence[str], budget_percents: Sequence[float]
) -> DataFrame:
    """Return the total ``customers``, the number ``targeted`` and their summed ``risk`` per group and budget.

    Tie order does not affect the result, so only the distinct probabilities are sorted, and all
    budgets share one running total.
    """
    counts_df = scores.groupBy(*by, "probability").agg(F.count("*").alias("rows"))
    counts_df = counts_df.withColumn("risk", F.col("probability") * F.col("rows"))
    cumulative_df = with_running_totals(
        counts_df, by, [F.desc("probability")], ["rows", "risk"]
    )
    last_rank = F.col("running_rows")
    cutoffs_df = _explode_budget_cutoffs(
        cumulative_df,
        last_rank - F.col("rows") + 1,
        last_rank,
        F.col("total_rows"),
        budget_percents,
    )
    excess_risk = (last_rank - F.col("targeted")) * F.col("probability")
    return cutoffs_df.select(
        *by,
        "budget_percent",
        F.col("total_rows").alias("customers"),
        "targeted",
        (F.col("running_risk") - excess_risk).alias("risk"),
    )


def budget_policies(
    scores: DataFrame,
    by: Sequence[str],
    budget_percents: Sequence[float] = COMPARED_BUDGETS,
    economics: Economics = Economics(),
) -> DataFrame:
    """Return the expected saved customers, contact cost, protected value and net value per group and budget."""
    risk, targeted = F.col("risk"), F.col("targeted")
    return aggregate_risk_by_budget(scores, by, budget_percents).select(
        *by,
        "budget_percent",
        targeted.alias("targeted_customers"),
        economics.saved(risk).alias("expected_saved_customers"),
        economics.cost(targeted).alias("contact_cost"),
        (economics.saved(risk) * economics.customer_value).alias("protected_value"),
        economics.net_value(risk, targeted).alias("expected_net_value"),
    )


def net_value_curve(
    scores: DataFrame,
    by: Sequence[str],
    budget_percents: Sequence[int] = range(1, 81),
    chosen_percent: float = BUDGET_PERCENT,
    economics: Economics = Economics(),
) -> DataFrame:
    """Return the expected saved customers and net value per budget, flagging the one nearest ``chosen_percent``."""
    nearest_percent = min(
        budget_percents, key=lambda percent: abs(percent - chosen_percent)
    )
    return aggregate_risk_by_budget(scores, by, budget_percents).select(
        *by,
        "budget_percent",
        "targeted",
        economics.saved(F.col("risk")).alias("expected_saved"),
        economics.net_value(F.col("risk"), F.col("targeted")).alias(
            "expected_net_value"
        ),
        (F.col("budget_percent") == nearest_percent).alias("is_chosen"),
    )


def risk_concentration(scores: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """Return each customer's risk rank and the cumulative share of the group's risk at that rank."""
    ranked_df = rank_by_risk(
        scores.select(*by, id_col, "probability"), by, id_col, ["probability"]
    )
    return ranked_df.select(
        *by,
        id_col,
        F.col("position").alias("risk_rank"),
        F.col("running_probability").alias("cumulative_risk"),
        F.try_divide("running_probability", "total_probability").alias("risk_share"),
        (100 * F.col("position") / F.col("group_size")).alias("population_percent"),
    )


def compute_cumulative_gains(
    scores: DataFrame, by: Sequence[str], id_col: str
) -> DataFrame:
    """Return the cumulative shares of predicted risk and actual churners at each whole percent contacted."""
    sum_cols = ["probability", "outcome"]
    ranked_df = rank_by_risk(
        scores.select(*by, id_col, *sum_cols), by, id_col, sum_cols
    )
    return _explode_budget_cutoffs(
        ranked_df,
        F.col("position"),
        F.col("position"),
        F.col("group_size"),
        range(1, 101),
    ).select(
        *by,
        F.col("budget_percent").alias("population_percent"),
        F.col("targeted").alias("contacted"),
        F.try_divide("running_probability", "total_probability").alias("risk_share"),
        F.col("running_outcome").alias("churners_reached"),
        F.try_divide("running_outcome", "total_outcome").alias("churner_share"),
    )


def _to_basis_points(budget_percent: float) -> int:
    basis_points = round(budget_percent * _TOTAL_BASIS_POINTS / 100)
    if (
        not 0 <= basis_points <= _TOTAL_BASIS_POINTS
        or abs(basis_points * 100 / _TOTAL_BASIS_POINTS - budget_percent) > 1e-9
    ):
        raise ValueError(
            f"A budget is a percentage from 0 to 100 with at most two decimals, not {budget_percent}"
        )
    return basis_points


def _contact_count(basis_points: Column, customer_count: Column) -> Column:
    return F.greatest(
        F.call_function(
            "div", customer_count * basis_points, F.lit(_TOTAL_BASIS_POINTS)
        ),
        F.lit(1),
    )


def _explode_budget_cutoffs(
    ranges_df: DataFrame,
    first_rank: Column,
    last_rank: Column,
    customer_count: Column,
    budget_percents: Sequence[float],
) -> DataFrame:
    """Emit each row once per budget whose cutoff falls between its ``first_rank`` and ``last_rank``.

    Each rank range is converted to a basis-point range first, so rows that cannot contain a cutoff
    are filtered out before the explode.
    """

    def get_min_basis_points(rank: Column) -> Column:
        return F.call_function(
            "div", rank * _TOTAL_BASIS_POINTS + customer_count - 1, customer_count
        )

    lower_bound = F.when(first_rank == 1, 0).otherwise(get_min_basis_points(first_rank))
    upper_bound = get_min_basis_points(last_rank + 1) - 1
    distinct_percents = list(dict.fromkeys(budget_percents))
    percent_type = (
        "int"
        if all(isinstance(percent, int) for percent in distinct_percents)
        else "double"
    )
    budgets = array_literal(
        (
            {"budget_percent": percent, "steps": _to_basis_points(percent)}
            for percent in distinct_percents
        ),
        f"struct<budget_percent:{percent_type},steps:bigint>",
    )
    return (
        ranges_df.filter(lower_bound <= upper_bound)
        .select("*", F.inline(budgets))
        .filter(F.col("steps").between(lower_bound, upper_bound))
        .withColumn("targeted", _contact_count(F.col("steps"), customer_count))
    )
