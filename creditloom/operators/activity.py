"""Daily and per-customer transaction aggregates and fraud statistics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import flush_to_zero, number, percent
from creditloom.functions.temporal import utc_date
from creditloom.operators.columns import count_rows
from creditloom.schema import CUSTOMER_KEY
from creditloom.sources.tables import literal_table

DENSITY_POINTS = 200


def _debit_credit_counts(transactions: DataFrame) -> list[Column]:
    amount = number("amount")
    return [
        count_rows(transactions, amount > 0).alias("debits"),
        count_rows(transactions, amount < 0).alias("credits"),
    ]


def amount_sign_counts(transactions: DataFrame) -> DataFrame:
    """Return a single row with the counts of positive, negative, zero and missing amounts."""
    amount = number("amount")
    zero_count = count_rows(transactions, amount == 0)
    missing_count = count_rows(transactions, amount.isNull())
    return transactions.agg(
        *_debit_credit_counts(transactions),
        zero_count.alias("zeros"),
        missing_count.alias("missing")
    )


def _aggregate_by_date(transactions: DataFrame, *aggregates: Column) -> DataFrame:
    timestamped = transactions.filter(F.col("start_time").isNotNull())
    grouped_by_date = timestamped.groupBy(utc_date("start_time").alias("txn_date"))
    return grouped_by_date.agg(count_rows(transactions).alias("row_count"), *aggregates)


def daily_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per UTC date. Dates with no transactions are omitted."""
    return _aggregate_by_date(transactions)


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Return ``daily_counts`` plus debit and credit counts and the fraud percentage, in batch or streaming."""
    return _aggregate_by_date(
        transactions,
        *_debit_credit_counts(transactions),
        (F.avg("fraud_result") * 100).alias("fraud_pct")
    )


def activity_levels(transactions: DataFrame) -> DataFrame:
    """Build a histogram of ``customers`` by ``activity`` (transactions per customer).

    The distinct activity values sum to at most the n transactions, so the result has fewer than sqrt(2n) rows.
    """
    valid_transactions = transactions.filter(F.col(CUSTOMER_KEY).isNotNull())
    per_customer = valid_transactions.groupBy(CUSTOMER_KEY).agg(
        count_rows(valid_transactions).alias("activity")
    )
    return per_customer.groupBy("activity").agg(F.count("*").alias("customers"))


def customer_activity(histogram: DataFrame) -> DataFrame:
    """Add the exact median and mean activity across all customers to the output of ``activity_levels``."""
    overall_stats = F.struct(
        F.percentile("activity", 0.5, F.col("customers")).alias("median_activity"),
        F.try_divide(
            F.sum(F.col("activity") * F.col("customers")), F.sum("customers")
        ).alias("mean_activity"),
    )
    return histogram.withColumn(
        "overall", histogram.agg(overall_stats).scalar()
    ).select(*histogram.columns, "overall.*")


def activity_density(
    histogram: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of ``activity_levels`` on a uniform grid, using Scott's rule.

    Customers with equal activity share a kernel, so one term per activity value and grid point is exact.
    The result is empty if there are fewer than two distinct values. ``histogram`` is scanned twice.
    """
    activity = F.col("activity")
    weight = F.col("customers")
    weighted_activity = (activity * weight).cast("decimal(18,0)")
    num_customers, total, sum_of_squares, min_activity, max_activity = histogram.agg(
        F.sum(weight),
        F.sum(weighted_activity),
        F.sum(weighted_activity * activity.cast("decimal(18,0)")),
        F.min(activity),
        F.max(activity),
    ).first()
    if min_activity == max_activity:
        return literal_table(
            histogram.sparkSession,
            [],
            "point_no bigint, activity double, density double",
        )

    variance = (num_customers * int(sum_of_squares) - int(total) ** 2) / (
        num_customers * (num_customers - 1)
    )
    bandwidth = math.sqrt(variance) * num_customers**-0.2
    grid = min_activity + F.col("point_no") * (max_activity - min_activity) / (
        num_points - 1
    )
    distance = (grid - activity) / bandwidth
    kernel_sum = F.sum(weight * F.exp(-0.5 * distance * distance))
    return (
        histogram.withColumn(
            "point_no",
            F.explode(F.sequence(F.lit(0), F.lit(num_points - 1).cast("bigint"))),
        )
        .groupBy("point_no")
        .agg(
            flush_to_zero(
                kernel_sum / (num_customers * bandwidth * math.sqrt(math.tau))
            ).alias("density")
        )
        .select("point_no", grid.alias("activity"), "density")
    )


def fraud_balance(transactions: DataFrame) -> DataFrame:
    """Return the row count and percentage for each fraud label, plus the overall fraud percentage."""
    fraud_label = F.col("fraud_result")
    row_count = F.col("row_count")
    counts = (
        transactions.filter(fraud_label.isNotNull())
        .groupBy(fraud_label)
        .agg(count_rows(transactions).alias("row_count"))
    )
    labelled_count = counts.agg(F.sum(row_count)).scalar()
    fraud_count = counts.agg(F.sum(fraud_label.cast("double") * row_count)).scalar()
    return counts.withColumns(
        {
            "row_pct": percent(row_count, labelled_count),
            "fraud_pct": percent(fraud_count, labelled_count),
        }
    )


def fraud_by_category(transactions: DataFrame) -> DataFrame:
    """Count rows by product category and fraud label, with each count's percentage of the category total."""
    keys = ["product_category", "fraud_result"]
    valid_transactions = transactions.filter(
        F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    )
    counts = valid_transactions.groupBy(*keys).agg(F.count("*").alias("row_count"))
    category_total = F.sum("row_count").over(Window.partitionBy("product_category"))
    return counts.withColumn(
        "category_pct", percent(F.col("row_count"), category_total)
    )
