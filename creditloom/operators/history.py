"""Point-in-time customer features as of each month end, computed for any number of months at once.

Recomputing each month separately would rescan earlier transactions. Instead, transactions are aggregated
by customer and month, then accumulated with running totals. Each window partition holds one row per
month for one customer, so even a customer with a third of all payments does not become a hot key.
"""

from collections.abc import Collection
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.functions.temporal import MICROS_PER_DAY, utc_month_start
from creditloom.operators.columns import with_bucket_index
from creditloom.operators.customers import (
    DISTINCT_COUNTS,
    FEATURE_TABLE_COLUMNS,
    NON_ADDITIVE_AGGREGATES,
    mean_amount,
    mergeable_totals,
    unscored_features,
    stack_counted_values,
)
from creditloom.operators.rfm import with_grouped_rfm_scores
from creditloom.schema import CUSTOMER_KEY
from creditloom.sources.storage import materialize

MONTH = "month_start"


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate totals per customer and active UTC month. A distinct value counts in the month it is first seen."""
    timestamped = transactions.filter(F.col("start_time").isNotNull()).withColumn(
        MONTH, utc_month_start("start_time")
    )
    first_seen = (
        stack_counted_values(timestamped, [MONTH])
        .groupBy(CUSTOMER_KEY, "slot", "value")
        .agg(F.min(MONTH).alias(MONTH))
    )
    new_value_counts = (
        F.count_if(F.col("slot") == slot).alias(name)
        for slot, name in enumerate(DISTINCT_COUNTS)
    )
    keys = [CUSTOMER_KEY, MONTH]
    totals = (
        timestamped.groupBy(keys)
        .agg(*mergeable_totals())
        .join(first_seen.groupBy(keys).agg(*new_value_counts), keys, "left")
    )
    return totals.fillna(0, list(DISTINCT_COUNTS))


def cumulative_totals(monthly: DataFrame) -> DataFrame:
    """Convert ``monthly_totals`` to running totals, each valid until the customer's ``next_month``."""
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy(MONTH)
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_columns = [
        name for name in monthly.columns if name not in (CUSTOMER_KEY, MONTH)
    ]
    running_totals = {
        name: NON_ADDITIVE_AGGREGATES.get(name, F.sum)(name).over(running_window)
        for name in total_columns
    }

    # Centre on the first month's mean to keep the between-month variance sums small and numerically stable.
    with_deltas = monthly.withColumn(
        "gap",
        mean_amount() - F.first(mean_amount(), ignorenulls=True).over(running_window),
    )
    delta = F.col("gap")
    purchases = F.col("purchases")
    delta_sum = F.sum(purchases * delta).over(running_window)
    squared_delta_sum = F.sum(purchases * delta * delta).over(running_window)
    between_month_squares = squared_delta_sum - delta_sum * F.try_divide(
        delta_sum, running_totals["purchases"]
    )
    running_totals["squared_deviations"] += F.greatest(
        between_month_squares, F.lit(0.0)
    )
    return with_deltas.withColumns(
        {**running_totals, "next_month": F.lead(MONTH).over(customer_window)}
    ).drop("gap")


def _get_monthly_snapshot_times(totals: DataFrame) -> dict[date, int]:
    """Return the latest purchase time, in microseconds, as of each month with a payment from the first purchase on."""
    by_month = sorted(
        totals.groupBy(MONTH).agg(F.unix_micros(F.max("last_purchase_at"))).collect()
    )
    running_max = accumulate(
        ([] if latest is None else [latest] for _, latest in by_month), max
    )
    return {
        month: latest[0] for (month, _), latest in zip(by_month, running_max) if latest
    }


def feature_history(
    transactions: DataFrame, months: Collection[date] | None = None
) -> DataFrame:
    """Compute ``customer_features`` for each ``month_start`` from all payments in that UTC month or earlier.

    Covers every month with a payment, optionally filtered to ``months``, given as month start dates.
    A customer appears from their first purchase on, including inactive months. Recency is relative to the
    latest purchase as of month end, and scores rank that month's customers, so later payments do not leak
    into earlier months. Payments without a timestamp are excluded.
    """
    if months:
        cutoff_micros = (
            F.unix_date(F.add_months(F.lit(max(months)), 1)) * MICROS_PER_DAY
        )
        transactions = transactions.filter(
            F.col("start_time") < F.timestamp_micros(cutoff_micros)
        )
    totals = materialize(cumulative_totals(monthly_totals(transactions)))
    snapshots = {
        month: latest
        for month, latest in _get_monthly_snapshot_times(totals).items()
        if months is None or month in months
    }

    month_starts = nested_literal(
        [month.isoformat() for month in snapshots], "array<date>"
    )
    for name, month in {
        "first": F.col(MONTH),
        "end": F.coalesce("next_month", F.lit(date.max)),
    }.items():
        totals = with_bucket_index(totals, name, month, month_starts, len(snapshots))
    month_indices = F.explode(F.sequence("first", F.col("end") - 1))
    forward_filled = totals.filter(F.col("first") < F.col("end")).withColumn(
        "month_no", month_indices
    )

    snapshot = F.timestamp_micros(
        F.get(nested_literal(list(snapshots.values()), "array<bigint>"), "month_no")
    )
    scored = with_grouped_rfm_scores(
        unscored_features(forward_filled, snapshot, ["month_no"]),
        "month_no",
        len(snapshots),
    )
    return scored.select(
        F.get(month_starts, "month_no").alias(MONTH), *FEATURE_TABLE_COLUMNS
    )
