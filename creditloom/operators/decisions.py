"""Lending decisions from risk probabilities, and reports on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.lending import (
    credit_score,
    loan_amount,
    loan_duration_months,
    risk_flag,
)
from creditloom.functions.numeric import number
from creditloom.operators.metrics import filter_valid_predictions

OFFER = ("credit_score", "recommended_amount", "recommended_duration_months")
DECISION = ("risk_probability", "is_high_risk", *OFFER)


def with_decision(scored: DataFrame) -> DataFrame:
    """Replace ``probability`` with the five ``DECISION`` columns, which are all null where it is missing."""
    probability = F.col("risk_probability")
    score = F.col("credit_score")
    loan_terms = {
        "recommended_amount": loan_amount(score),
        "recommended_duration_months": loan_duration_months(score),
    }
    return (
        scored.withColumn("risk_probability", number("probability"))
        .drop("probability")
        .withColumns(
            {
                "is_high_risk": risk_flag(probability),
                "credit_score": credit_score(probability),
            }
        )
        .withColumns(loan_terms)
    )


def loan_tier_outcomes(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Backtest the loan rule: report the amount offered per tier and how much goes to high-risk customers."""
    tiers = (
        with_decision(filter_valid_predictions(predictions))
        .groupBy(*group_columns, "recommended_amount", "recommended_duration_months")
        .agg(
            F.count("*").alias("offers"),
            F.avg("credit_score").alias("mean_score"),
            F.sum("actual").alias("high_risks"),
        )
    )
    offer_count = F.col("offers")
    high_risk_count = F.col("high_risks")
    amount = F.col("recommended_amount")
    return tiers.select(
        *group_columns,
        amount,
        "recommended_duration_months",
        offer_count,
        (
            offer_count / F.sum(offer_count).over(Window.partitionBy(*group_columns))
        ).alias("offer_share"),
        "mean_score",
        (high_risk_count / offer_count).alias("high_risk_rate"),
        (amount * offer_count).alias("total_amount"),
        (amount * high_risk_count).alias("high_risk_amount"),
    )


def offer_shift(
    scored: DataFrame, old_probability_column: str, new_probability_column: str
) -> DataFrame:
    """Report how requests move between loan amounts when one model's probabilities replace another's."""
    old_probability = F.col(old_probability_column)
    new_probability = F.col(new_probability_column)
    decisions = scored.select(
        credit_score(old_probability).alias("old_score"),
        credit_score(new_probability).alias("new_score"),
        (risk_flag(old_probability) != risk_flag(new_probability)).alias(
            "flag_changed"
        ),
    )
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    amounts = loan_amount(old_score).alias("old_amount"), loan_amount(new_score).alias(
        "new_amount"
    )
    return decisions.groupBy(*amounts).agg(
        F.count("*").alias("requests"),
        F.count_if("flag_changed").alias("flag_changes"),
        F.avg(new_score - old_score).alias("mean_score_change"),
        F.max(F.abs(new_score - old_score)).alias("max_score_change"),
    )
