"""Queries for sampling, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import sampling
from creditloom.schema import CUSTOMER_KEY, RISK_LABEL
from creditloom.sources.tables import read_table

SAMPLE_ROWS = 10_000
SAMPLE_FRACTION = 0.1


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_customers").select(
        CUSTOMER_KEY, RISK_LABEL
    )


def sample_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 10,000 transactions."""
    return sampling.sample_by_count(
        read_table(spark, data_dir, "transactions"), SAMPLE_ROWS
    )


def sample_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 10% of the transactions."""
    return sampling.sample_by_fraction(
        read_table(spark, data_dir, "transactions"), SAMPLE_FRACTION
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 80/20 train/test split of the labeled customers."""
    return sampling.stratified_split(_labels(spark, data_dir), CUSTOMER_KEY, RISK_LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labeled customers to five stratified folds."""
    return sampling.stratified_folds(_labels(spark, data_dir), CUSTOMER_KEY, RISK_LABEL)
