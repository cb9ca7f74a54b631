"""Lending rules that map a risk probability to a risk flag, a credit score and loan terms."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

RISK_THRESHOLD = 0.5
MIN_SCORE = 300
MAX_SCORE = 850


class LoanTier(NamedTuple):
    min_score: int
    amount: int
    duration_months: int


# Loan terms for each credit score band, ordered from highest to lowest.
LOAN_TIERS = (
    LoanTier(700, 5000, 12),
    LoanTier(600, 3000, 6),
    LoanTier(MIN_SCORE, 1000, 3),
)


def risk_flag(probability: Column) -> Column:
    """Return 1 if the probability is strictly above the threshold, 0 if not, or null if it is missing."""
    return (F.nanvl(probability, F.lit(None)) > RISK_THRESHOLD).cast("bigint")


def credit_score(probability: Column) -> Column:
    """Map a probability to a score from 850 (no risk) to 300 (certain default), rounded down.

    A missing probability returns null. The explicit check is needed because ``least`` and ``greatest``
    skip nulls and would otherwise produce a score.
    """
    raw_score = MAX_SCORE - (MAX_SCORE - MIN_SCORE) * probability
    clipped_score = F.greatest(F.lit(MIN_SCORE), F.least(F.lit(MAX_SCORE), raw_score))
    return F.when(
        probability.isNotNull() & ~F.isnan(probability), F.floor(clipped_score)
    )


def _lookup_tier_value(score: Column, field: str) -> Column:
    tier_values = (
        F.when(score >= tier.min_score, getattr(tier, field)) for tier in LOAN_TIERS
    )
    return F.coalesce(*tier_values).cast("bigint")


def loan_amount(score: Column) -> Column:
    """Return the loan amount offered for a credit score."""
    return _lookup_tier_value(score, "amount")


def loan_duration_months(score: Column) -> Column:
    """Return the loan duration, in months, offered for a credit score."""
    return _lookup_tier_value(score, "duration_months")
