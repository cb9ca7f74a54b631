"""Queries that evaluate logged predictions and stored models."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.leaderboard import publish_leaderboard
from creditloom.models.evaluation import evaluate_models
from creditloom.models.scorecard import load_scorecards
from creditloom.operators import decisions, metrics
from creditloom.schema import CUSTOMER_KEY, RISK_LABEL
from creditloom.sources.storage import new_output_folder
from creditloom.sources.tables import read_table

RUN_KEY = ["run_id"]


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix counts, accuracy, precision, recall and F1."""
    return metrics.binary_metrics(_read_predictions(spark, data_dir), RUN_KEY)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, with macro and weighted averages."""
    return metrics.class_report(_read_predictions(spark, data_dir), RUN_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run."""
    return metrics.roc_curve(_read_predictions(spark, data_dir), RUN_KEY).drop(
        "positives", "negatives"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return metrics.roc_auc(_read_predictions(spark, data_dir), RUN_KEY)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a downsampled ROC curve for each run, suitable for plotting."""
    return metrics.approximate_roc_curve(_read_predictions(spark, data_dir), RUN_KEY)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metrics for all runs, marking each session's best run and its registered model version."""
    runs = read_table(spark, data_dir, "training_runs")
    output_dir = new_output_folder(spark, "leaderboard")
    leaderboard = publish_leaderboard(
        spark, runs, _read_predictions(spark, data_dir), output_dir
    )
    return leaderboard.drop("started_at")


def credit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the risk flag, credit score and loan terms for each logged prediction."""
    decisions_df = decisions.with_decision(_read_predictions(spark, data_dir))
    return decisions_df.select(*RUN_KEY, CUSTOMER_KEY, *decisions.DECISION)


def loan_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total recommended loan amount and high-risk exposure per run and loan tier."""
    return decisions.loan_tier_outcomes(_read_predictions(spark, data_dir), RUN_KEY)


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model on the labeled customers."""
    labeled_df = read_table(spark, data_dir, "labeled_customers")
    return evaluate_models(load_scorecards(spark, data_dir), labeled_df, RISK_LABEL)
