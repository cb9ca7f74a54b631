"""Rank logged training runs and sync the winners to the model registry."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.registry import ModelRegistry, leaderboard
from creditloom.sources.tables import Source, open_table, write_table


def publish_leaderboard(
    spark: SparkSession, runs: Source, predictions: Source, output: str
) -> DataFrame:
    """Write all runs and their metrics to ``leaderboard`` and register any winners not already registered."""
    ranked_df = leaderboard(open_table(spark, runs), open_table(spark, predictions))
    published_df = write_table(ranked_df, f"{output}/leaderboard")
    ModelRegistry(spark, output).register(published_df.filter("is_winner"))
    return published_df
