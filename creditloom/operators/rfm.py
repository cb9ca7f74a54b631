"""Per-customer recency, frequency and monetary (RFM) measures, 1-5 scores and the rule-based label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.money import cent_remainder, rounded_money_total, whole_cents
from creditloom.functions.numeric import map_bins_to_values, nested_literal
from creditloom.functions.temporal import whole_days_between
from creditloom.operators.binning import distinct_edges
from creditloom.operators.columns import with_bucket_index
from creditloom.operators.ordering import with_dense_ranks
from creditloom.operators.quantiles import (
    QuantileMethod,
    exact_quantiles,
    grouped_quantiles,
)
from creditloom.schema import CUSTOMER_KEY, RULE_LABEL
from creditloom.sources.storage import materialize

SCORE_LEVELS = 5
MIN_GOOD_RFM_SCORE = 9


def is_purchase() -> Column:
    """Check for a positive amount. NaN is excluded explicitly because Spark treats it as greater than 0."""
    return (F.col("amount") > 0) & ~F.isnan("amount")


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep only purchase transactions."""
    return transactions.filter(is_purchase())


def if_purchase(name: str) -> Column:
    """Return the column for purchases and null otherwise, for conditional aggregation over unfiltered rows."""
    return F.when(is_purchase(), F.col(name))


def rfm_totals() -> list[Column]:
    """Return the per-customer aggregate expressions required by ``rfm_values``."""
    amount = if_purchase("amount")
    purchase_time = if_purchase("start_time")
    return [
        F.count(purchase_time).alias("frequency"),
        F.max(purchase_time).alias("last_purchase_at"),
        F.sum(whole_cents(amount)).alias("cents"),
        F.sum(cent_remainder(amount)).alias("cent_remainder"),
    ]


def rfm_values(snapshot: Column) -> list[Column]:
    """Derive ``frequency``, ``recency`` (whole days before ``snapshot``) and ``monetary`` from ``rfm_totals``."""
    return [
        F.col("frequency"),
        whole_days_between("last_purchase_at", snapshot).alias("recency"),
        rounded_money_total(F.col("cents"), F.col("cent_remainder")).alias("monetary"),
    ]


def purchase_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate ``rfm_totals`` by customer for batch or streaming input. Null customer keys form their own group."""
    return filter_purchases(transactions).groupBy(CUSTOMER_KEY).agg(*rfm_totals())


def snapshot_time(totals_df: DataFrame) -> Column:
    """Return the latest purchase timestamp in the materialized ``totals_df``, including null customer keys.

    Recency is measured from this timestamp, so results do not depend on when the job runs.
    """
    return F.timestamp_micros(
        F.lit(totals_df.agg(F.unix_micros(F.max("last_purchase_at"))).first()[0]).cast(
            "bigint"
        )
    )


def rfm_from_totals(totals_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute each customer's RFM measures from materialized ``purchase_totals``, appending the ``keep`` columns."""
    return totals_df.filter(F.col(CUSTOMER_KEY).isNotNull()).select(
        CUSTOMER_KEY, *rfm_values(snapshot_time(totals_df)), *keep
    )


def customer_rfm(transactions: DataFrame) -> DataFrame:
    """Compute RFM measures in a single scan, returning one row per customer with a purchase.

    Recency is null if none of the customer's purchases has a timestamp.
    """
    return rfm_from_totals(materialize(purchase_totals(transactions)))


def with_rfm_ranks(rfm_df: DataFrame) -> DataFrame:
    """Add each measure's dense rank among all customers. The most engaged customers get the largest rank values."""
    measures = {
        "frequency_rank": F.col("frequency"),
        "recency_rank": -F.col("recency"),
        "monetary_rank": F.col("monetary"),
    }
    return with_dense_ranks(rfm_df, measures)


def _scored_measures() -> dict[str, Column]:
    """Map each score column to its measure, negating recency so that higher is always better."""
    return {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }


def _with_rule_label(scored_df: DataFrame) -> DataFrame:
    total_score_df = scored_df.withColumn(
        "rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score")
    )
    return total_score_df.withColumn(
        RULE_LABEL, (F.col("rfm_score") < MIN_GOOD_RFM_SCORE).cast("bigint")
    )


def with_rfm_scores(
    rfm_df: DataFrame, quantile_method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Add a quintile score (1-5) for each measure, their sum ``rfm_score`` and the rule-based label.

    A score is the quintile of the customer's dense rank. Ranking preserves order and ties, so values
    are binned directly on their quintile edges, without computing or joining ranks. Heavy ties
    merge quintiles and lower the maximum score. A missing or constant measure scores 1.
    """
    measures = _scored_measures()
    measures_df = rfm_df.withColumns(measures)
    edges = distinct_edges(quantile_method(measures_df, list(measures), SCORE_LEVELS))
    levels = range(1, SCORE_LEVELS + 1)
    scores = {
        name: map_bins_to_values(name, edges[name][1:-1], levels, missing=1).cast(
            "bigint"
        )
        for name in measures
    }
    return _with_rule_label(measures_df.withColumns(scores))


def with_grouped_rfm_scores(
    rfm_df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Add the same columns as ``with_rfm_scores``, computing quintiles separately for each group.

    ``group_col`` holds a 0-based group index. ``num_groups`` is expected to be small.
    """
    measures = _scored_measures()
    scored_df = rfm_df.withColumns(measures)
    edges = list(
        map(
            distinct_edges,
            grouped_quantiles(
                scored_df, group_col, num_groups, list(measures), SCORE_LEVELS
            ),
        )
    )
    for name in measures:
        group_edges = F.get(
            nested_literal(
                [by_measure[name][1:-1] for by_measure in edges], "array<array<double>>"
            ),
            group_col,
        )
        scored_df = with_bucket_index(
            scored_df, "_below", F.col(name), group_edges, SCORE_LEVELS - 1
        )
        scored_df = scored_df.withColumn(name, F.col("_below").cast("bigint") + 1).drop(
            "_below"
        )
    return _with_rule_label(scored_df)


def mean_measures() -> list[Column]:
    """Return aggregate expressions for the customer count and the mean of each RFM measure."""
    means = (
        F.avg(name).alias(f"mean_{name}")
        for name in ("recency", "frequency", "monetary")
    )
    return [F.count("*").alias("customers"), *means]


def score_profile(features_df: DataFrame) -> DataFrame:
    """Summarize customer count, share and mean measures per RFM score, to assess the label threshold."""
    total_customers = features_df.agg(F.count("*")).scalar()
    summary_df = features_df.groupBy("rfm_score", RULE_LABEL).agg(
        *mean_measures(), F.avg("fraud_rate").alias("mean_fraud_rate")
    )
    mean_columns = [name for name in summary_df.columns if name.startswith("mean_")]
    customer_share = (F.col("customers") / total_customers).alias("customer_share")
    return summary_df.select(
        "rfm_score", RULE_LABEL, "customers", customer_share, *mean_columns
    )
