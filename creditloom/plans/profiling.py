"""Queries that profile the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import profiling as profiling_job
from creditloom.operators import (
    activity,
    correlation,
    distributions,
    profiling,
    sketches,
)
from creditloom.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_KEY,
    DISCRETE_COLUMNS,
    GROUP_ID_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
)
from creditloom.sources.storage import materialize, new_output_folder
from creditloom.sources.tables import read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports and return the profile of each column."""
    output_dir = new_output_folder(spark, "profile")
    return profiling_job.profile_transactions(
        spark, _read_transactions(spark, data_dir), output_dir
    )["column_profile"]


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its count and percentage of missing values."""
    return profiling.missing_values(_read_transactions(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of columns with missing values."""
    return profiling.missing_patterns(_read_transactions(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column, with exact quartiles."""
    transactions = _read_transactions(spark, data_dir)
    quartiles = distributions.quartiles_of(transactions, NUMERIC_COLUMNS)
    return distributions.describe_numeric(transactions, quartiles)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column in a single pass, with approximate quartiles."""
    return distributions.approximate_describe_numeric(
        _read_transactions(spark, data_dir), NUMERIC_COLUMNS
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and the most frequent value of each ID and categorical column."""
    counts = profiling.value_counts(
        _read_transactions(spark, data_dir), DISCRETE_COLUMNS
    )
    return profiling.describe_values(counts, DISCRETE_COLUMNS)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each ID and categorical column."""
    return sketches.approximate_cardinality(
        _read_transactions(spark, data_dir), DISCRETE_COLUMNS
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column."""
    return profiling.top_categories(
        profiling.value_counts(_read_transactions(spark, data_dir), CATEGORY_COLUMNS)
    )


def id_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions for each batch, account and subscription."""
    counts = profiling.value_counts(
        _read_transactions(spark, data_dir), GROUP_ID_COLUMNS
    )
    return counts.withColumnRenamed("value", "id_value")


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, batches, accounts and subscriptions have over 1% of transactions."""
    columns = [CUSTOMER_KEY, *GROUP_ID_COLUMNS]
    return sketches.approximate_frequent_values(
        _read_transactions(spark, data_dir), columns
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the amounts and gross values."""
    return distributions.histogram(_read_transactions(spark, data_dir), MONEY_COLUMNS)


def amount_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count debits and credits."""
    return activity.amount_sign_counts(_read_transactions(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the amounts and gross values."""
    transactions = _read_transactions(spark, data_dir)
    return distributions.box_stats(
        transactions, distributions.quartiles_of(transactions, MONEY_COLUMNS)
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount falls outside the interquartile range (IQR) fences."""
    amounts = _read_transactions(spark, data_dir).select(
        "transaction_id", CUSTOMER_KEY, "amount"
    )
    return distributions.iqr_outliers(amounts, "amount")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return correlation.correlation_matrix(
        _read_transactions(spark, data_dir), NUMERIC_COLUMNS
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per day."""
    return activity.daily_counts(_read_transactions(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of transaction counts per customer."""
    return activity.customer_activity(
        activity.activity_levels(_read_transactions(spark, data_dir))
    )


def activity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of transaction counts per customer."""
    return activity.activity_density(
        materialize(activity.activity_levels(_read_transactions(spark, data_dir)))
    )


def fraud_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall fraud rate and the row count of each class."""
    return activity.fraud_balance(_read_transactions(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and non-fraudulent transactions per product category."""
    return activity.fraud_by_category(_read_transactions(spark, data_dir))
