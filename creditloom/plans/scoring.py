"""Scoring queries that use the stored models."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import backfill, monitoring
from creditloom.jobs.scoring import compute_decisions, score_table
from creditloom.models.scorecard import load_scorecard, load_terms
from creditloom.operators.columns import align_features
from creditloom.operators.customers import customer_features
from creditloom.schema import CUSTOMER_KEY
from creditloom.sources.requests import request_values
from creditloom.sources.storage import new_output_folder
from creditloom.sources.tables import read_table
from creditloom.streaming.scoring import replay_requests

BATCH_MODEL = "baseline"
SERVED_MODEL = "tuned_v1"
NEXT_MODEL = "tuned_v2"


def aligned_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot applications to one row per batch model feature, filling absent feature columns with 0."""
    features = load_scorecard(spark, data_dir, BATCH_MODEL).features
    aligned = align_features(read_table(spark, data_dir, "applicants"), features)
    return aligned.unpivot("application_id", features, "feature", "feature_value")


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's risk probability, score and offer, or nulls if a required value is missing."""
    model = load_scorecard(spark, data_dir, BATCH_MODEL)
    applicants = read_table(spark, data_dir, "applicants")
    output_dir = new_output_folder(spark, "decisions")
    return score_table(
        spark, model, applicants, output_dir, ["application_id"], fill_missing=False
    ).drop("is_high_risk")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's credit decision for every customer with a purchase."""
    features = customer_features(read_table(spark, data_dir, "transactions"))
    return compute_decisions(
        load_scorecard(spark, data_dir, SERVED_MODEL), features, [CUSTOMER_KEY]
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed values for the served model's features, or its validation error."""
    features = [
        term.feature for term in load_terms(spark, data_dir, SERVED_MODEL)[SERVED_MODEL]
    ]
    return request_values(read_table(spark, data_dir, "score_requests"), features)


def model_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged requests to compare offers between the served model and the next version."""
    served_model, next_model = (
        load_scorecard(spark, data_dir, name) for name in (SERVED_MODEL, NEXT_MODEL)
    )
    return replay_requests(
        served_model, next_model, read_table(spark, data_dir, "score_requests")
    )


def backfill_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's month-end features, rule label and offer using the served model."""
    model = load_scorecard(spark, data_dir, SERVED_MODEL)
    transactions = read_table(spark, data_dir, "transactions")
    return backfill.backfill_credit_history(
        spark, model, transactions, new_output_folder(spark, "backfill")
    )


def monitor_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the served model's daily feature and score drift against the training data."""
    requests, training_data = (
        read_table(spark, data_dir, name)
        for name in ("score_requests", "labeled_customers")
    )
    model = load_scorecard(spark, data_dir, SERVED_MODEL)
    output_dir = new_output_folder(spark, "monitoring")
    return monitoring.monitor_request_drift(
        spark, model, requests, output_dir, training_data
    )
