"""Behavioural features per customer, and the full customer feature table.

Each feature group has two parts: totals, which are fixed-size mergeable aggregates, and the
features derived from them. Totals are partially aggregated before the shuffle, so a skewed customer
with a third of all rows costs one row per task. Distinct counts never collect a customer's values:
the values are deduplicated on a key that includes the value, and then counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.money import money_total
from creditloom.functions.numeric import round_half_even
from creditloom.functions.temporal import utc_date, utc_hour
from creditloom.operators.rfm import (
    if_purchase,
    filter_purchases,
    rfm_totals,
    rfm_values,
    snapshot_time,
    with_rfm_scores,
)
from creditloom.schema import (
    BEHAVIOUR_FEATURES,
    CUSTOMER_KEY,
    RFM_MEASURES,
    RFM_SCORES,
    RULE_LABEL,
)
from creditloom.sources.storage import materialize

# Defaults for features that cannot be computed from a customer's rows: no fraud, zero variance, noon, mid-month.
FEATURE_DEFAULTS = {
    "fraud_rate": 0.0,
    "amount_std": 0.0,
    "avg_hour": 12.0,
    "avg_day": 15.0,
}

PURCHASE_VARIETY = {
    "unique_products": "product_id",
    "unique_channels": "channel_id",
    "unique_categories": "product_category",
}
DISTINCT_COUNTS = (*PURCHASE_VARIETY, "unique_years")
# Merge functions for the totals that cannot be summed.
NON_ADDITIVE_AGGREGATES = {
    "last_purchase_at": F.max,
    "min_amount": F.min,
    "max_amount": F.max,
    "month_bits": F.bit_or,
}
FEATURE_TABLE_COLUMNS = (
    CUSTOMER_KEY,
    *RFM_MEASURES,
    *RFM_SCORES,
    RULE_LABEL,
    *BEHAVIOUR_FEATURES,
)

MODELLING_DECIMALS = 6

# Years tracked in a 64-bit bitmask. Other years are deduplicated and counted the same way as products.
_BITMASK_YEARS = range(2000, 2064)


def _fraud_totals() -> list[Column]:
    fraud_flag = F.col("fraud_result").cast("double")
    return [F.count(fraud_flag).alias("total_trans"), F.sum(fraud_flag).alias("frauds")]


def _fraud_feature_columns() -> list[Column]:
    return [
        F.try_divide("frauds", "total_trans").alias("fraud_rate"),
        F.col("total_trans"),
    ]


def _volatility_totals() -> list[Column]:
    amount = if_purchase("amount").cast("double")
    return [
        F.count(amount).alias("purchases"),
        (F.var_pop(amount) * F.count(amount)).alias("squared_deviations"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    ]


def mean_amount() -> Column:
    """Return the mean purchase amount for a row of totals."""
    return F.try_divide(
        money_total(F.col("cents"), F.col("cent_remainder")), "purchases"
    )


def _volatility_feature_columns() -> list[Column]:
    all_equal = F.col("min_amount") == F.col("max_amount")
    squared_deviations = F.when(all_equal, 0.0).otherwise(F.col("squared_deviations"))
    return [
        F.when(all_equal, F.col("min_amount"))
        .otherwise(mean_amount())
        .alias("avg_amount"),
        F.sqrt(F.try_divide(squared_deviations, F.col("purchases") - 1)).alias(
            "amount_std"
        ),
    ]


def _time_totals() -> list[Column]:
    date = utc_date("start_time")
    return [
        F.count("start_time").alias("timed_rows"),
        F.sum(utc_hour("start_time")).alias("hour_sum"),
        F.sum(F.dayofmonth(date)).alias("day_sum"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.month(date))).alias(
            "month_bits"
        ),
    ]


def _time_feature_columns() -> list[Column]:
    return [
        round_half_even(F.try_divide("hour_sum", "timed_rows"), 2).alias("avg_hour"),
        round_half_even(F.try_divide("day_sum", "timed_rows"), 2).alias("avg_day"),
        F.coalesce(F.bit_count("month_bits"), F.lit(0))
        .cast("bigint")
        .alias("unique_months"),
    ]


def _drop_null_customers(df: DataFrame) -> DataFrame:
    return df.filter(F.col(CUSTOMER_KEY).isNotNull())


def _distinct_count_input(name: str) -> Column:
    """Return the input expression for one of the ``DISTINCT_COUNTS``."""
    return (
        F.year(utc_date("start_time"))
        if name == "unique_years"
        else if_purchase(PURCHASE_VARIETY[name])
    )


def stack_counted_values(
    transactions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null distinct-count inputs to one row per occurrence.

    Each row has the customer key, ``keep``, ``slot`` (the index in ``DISTINCT_COUNTS``) and ``value``.
    """
    inputs = (_distinct_count_input(name).cast("string") for name in DISTINCT_COUNTS)
    stacked = F.posexplode(F.array(*inputs)).alias("slot", "value")
    return (
        _drop_null_customers(transactions)
        .select(CUSTOMER_KEY, *keep, stacked)
        .filter(F.col("value").isNotNull())
    )


def distinct_values(transactions: DataFrame) -> DataFrame:
    """Deduplicate ``stack_counted_values`` to one row per customer, ``slot`` and ``value``."""
    return stack_counted_values(transactions).distinct()


def _count_values_by_slot(values: DataFrame, count_names: Sequence[str]) -> DataFrame:
    slot_counts = (
        F.count_if(F.col("slot") == slot).alias(name)
        for slot, name in enumerate(count_names)
    )
    return values.groupBy(CUSTOMER_KEY).agg(*slot_counts)


def _distinct_count(name: str) -> Column:
    return F.count_distinct(_distinct_count_input(name)).alias(name)


def mergeable_totals() -> list[Column]:
    """Return the aggregates needed to derive all features except the ``DISTINCT_COUNTS``."""
    return [*rfm_totals(), *_fraud_totals(), *_volatility_totals(), *_time_totals()]


def fraud_stats(transactions: DataFrame) -> DataFrame:
    """Compute each customer's fraud rate and number of payments with a fraud result."""
    totals = (
        _drop_null_customers(transactions).groupBy(CUSTOMER_KEY).agg(*_fraud_totals())
    )
    return totals.select(CUSTOMER_KEY, *_fraud_feature_columns())


def amount_volatility(transactions: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each customer's purchase amounts."""
    purchases = _drop_null_customers(filter_purchases(transactions))
    totals = purchases.groupBy(CUSTOMER_KEY).agg(*rfm_totals(), *_volatility_totals())
    return totals.select(CUSTOMER_KEY, "purchases", *_volatility_feature_columns())


def purchase_diversity(transactions: DataFrame) -> DataFrame:
    """Compute exact distinct counts of the products, channels and categories in each customer's purchases."""
    # Nulls are kept but not counted, so a customer whose values are all null still gets a row.
    stacked = F.posexplode(F.array(*PURCHASE_VARIETY.values())).alias("slot", "value")
    values = (
        _drop_null_customers(filter_purchases(transactions))
        .select(CUSTOMER_KEY, stacked)
        .distinct()
    )
    masked_values = values.withColumn(
        "slot", F.when(F.col("value").isNotNull(), F.col("slot"))
    )
    return _count_values_by_slot(masked_values, list(PURCHASE_VARIETY))


def time_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's mean payment hour and day of month, and distinct month and year counts."""
    totals = (
        _drop_null_customers(transactions)
        .groupBy(CUSTOMER_KEY)
        .agg(*_time_totals(), _distinct_count("unique_years"))
    )
    return totals.select(CUSTOMER_KEY, *_time_feature_columns(), "unique_years")


def customer_totals(transactions: DataFrame, values: DataFrame) -> DataFrame:
    """Aggregate all totals per customer and join the distinct counts from ``values`` (see ``distinct_values``).

    Customers without a purchase are kept, since they may buy later. Payments without a customer
    are kept under a null key, since their purchases affect the snapshot time.
    """
    totals = transactions.groupBy(CUSTOMER_KEY).agg(*mergeable_totals())
    return totals.join(
        _count_values_by_slot(values, DISTINCT_COUNTS), CUSTOMER_KEY, "left"
    ).fillna(0, list(DISTINCT_COUNTS))


def _explode_distinct_inputs(transactions: DataFrame) -> DataFrame:
    """Explode each payment into a row with a null ``slot``, plus a row with null measures per value to deduplicate."""
    has_customer = F.col(CUSTOMER_KEY).isNotNull()
    year = F.when(has_customer, _distinct_count_input("unique_years"))
    is_bitmask_year = year.between(_BITMASK_YEARS[0], _BITMASK_YEARS[-1])
    values = [
        *map(_distinct_count_input, PURCHASE_VARIETY),
        F.when(~is_bitmask_year, year),
        F.lit(None),
    ]
    measures = {name: F.col(name) for name in ("amount", "start_time", "fraud_result")}
    measures["year_bit"] = F.when(
        is_bitmask_year,
        F.call_function("shiftleft", F.lit(1).cast("bigint"), year % 64),
    )

    stacked = F.posexplode(F.array(*(value.cast("string") for value in values))).alias(
        "slot", "value"
    )
    is_payment = F.col("slot") == len(DISTINCT_COUNTS)
    exploded = transactions.select(
        CUSTOMER_KEY,
        *(measure.alias(name) for name, measure in measures.items()),
        stacked,
    )
    return exploded.filter(
        is_payment | (has_customer & F.col("value").isNotNull())
    ).select(
        CUSTOMER_KEY,
        F.when(~is_payment, F.col("slot")).alias("slot"),
        "value",
        *(F.when(is_payment, F.col(name)).alias(name) for name in measures),
    )


def totals_in_one_scan(transactions: DataFrame) -> DataFrame:
    """Compute ``customer_totals`` in a single scan, for callers that do not need the distinct values.

    Built-in distinct aggregates would expand every payment into five rows. Here a purchase expands into four,
    minus one for each null value, and any other payment stays one row.
    """
    grouped = _explode_distinct_inputs(transactions).groupBy(
        CUSTOMER_KEY, "slot", "value"
    )
    by_value = grouped.agg(*mergeable_totals(), F.bit_or("year_bit").alias("year_bits"))
    total_columns = by_value.drop(CUSTOMER_KEY, "slot", "value", "year_bits").columns
    totals = {
        name: F.max(F.when(F.col("slot").isNull(), F.col(name)))
        for name in total_columns
    }
    totals |= {
        name: F.count_if(F.col("slot") == slot)
        for slot, name in enumerate(DISTINCT_COUNTS)
    }
    totals["unique_years"] += F.coalesce(F.bit_count(F.bit_or("year_bits")), F.lit(0))
    return by_value.groupBy(CUSTOMER_KEY).agg(
        *(total.alias(name) for name, total in totals.items())
    )


def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two ``customer_totals`` results. ``incoming`` must count only values not counted in ``existing``."""
    mean_delta = F.max(mean_amount()) - F.min(mean_amount())
    pair_weight = F.try_divide(F.min("purchases"), F.sum("purchases")) * F.max(
        "purchases"
    )
    non_additive = {
        name: agg_func(name) for name, agg_func in NON_ADDITIVE_AGGREGATES.items()
    }
    # Pairwise variance update (Chan, Golub and LeVeque).
    non_additive["squared_deviations"] = (
        F.sum("squared_deviations") + mean_delta * mean_delta * pair_weight
    )
    total_columns = [name for name in existing.columns if name != CUSTOMER_KEY]
    aggregates = (
        non_additive.get(name, F.sum(name)).alias(name) for name in total_columns
    )
    return existing.unionByName(incoming).groupBy(CUSTOMER_KEY).agg(*aggregates)


def unscored_features(
    totals: DataFrame, snapshot: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive each purchasing customer's features from their own ``totals``, passing through the ``keep`` columns."""
    features = (
        *rfm_values(snapshot),
        *_fraud_feature_columns(),
        *_volatility_feature_columns(),
        *_time_feature_columns(),
        *DISTINCT_COUNTS,
    )
    buyers = _drop_null_customers(totals).filter(F.col("purchases") > 0)
    return buyers.select(CUSTOMER_KEY, *features, *keep).fillna(FEATURE_DEFAULTS)


def features_from_totals(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the feature table with the ``keep`` columns appended. ``totals`` is scanned several times."""
    return with_rfm_scores(
        unscored_features(totals, snapshot_time(totals), keep)
    ).select(*FEATURE_TABLE_COLUMNS, *keep)


def customer_features(transactions: DataFrame) -> DataFrame:
    """Build one row per purchasing customer with RFM values and scores, the rule label and behavioural features.

    The totals are materialized so that computing the quintiles does not rescan the transactions.
    """
    return features_from_totals(materialize(totals_in_one_scan(transactions)))


def round_features(features: DataFrame) -> DataFrame:
    """Round the amount statistics in ``customer_features`` so floating-point noise does not split tied values."""
    return features.withColumns(
        {
            name: round_half_even(F.col(name), MODELLING_DECIMALS)
            for name in ("amount_std", "avg_amount")
        }
    )


def modelling_features(transactions: DataFrame) -> DataFrame:
    """Compute ``customer_features``, apply ``round_features`` and materialize the result for model fitting."""
    return materialize(round_features(customer_features(transactions)))
