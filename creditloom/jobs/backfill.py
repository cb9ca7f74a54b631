"""Backfill each customer's features, rule label and offer as of every month end, for backtests and audits."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.scoring import compute_decisions
from creditloom.models.risk_model import Scorer
from creditloom.operators.history import MONTH, feature_history
from creditloom.sources.storage import exists
from creditloom.sources.tables import Source, open_transactions, overwrite_writer


def backfill_credit_history(
    spark: SparkSession,
    model: Scorer,
    transactions: Source,
    output: str,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Score ``feature_history`` with ``model``, write the result to ``history`` and return the full table.

    The table is partitioned by month and fully overwritten by default. If ``months`` is given (any date within
    each month), only those partitions are overwritten; a requested month with no payments is emptied.
    A late-arriving payment affects its own month and every later month, so all of those need a backfill.
    """
    path = f"{output}/history"
    target_months = None if months is None else {day.replace(day=1) for day in months}
    features = feature_history(open_transactions(spark, transactions), target_months)
    history = compute_decisions(model, features, features.columns)

    writer = overwrite_writer(history, path).partitionBy(MONTH)
    if target_months is None:
        writer.parquet(path)
    else:
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)
        for month in target_months - {
            row[MONTH] for row in features.select(MONTH).distinct().collect()
        }:
            if exists(spark, partition_path := f"{path}/{MONTH}={month}"):
                overwrite_writer(history.drop(MONTH).limit(0), partition_path).parquet(
                    partition_path
                )
    return spark.read.schema(history.schema).parquet(path).select(history.columns)
