"""Queries that run a streaming job over a table's files and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.scorecard import load_scorecard
from creditloom.plans.scoring import SERVED_MODEL
from creditloom.sources.exports import build_file_report
from creditloom.sources.storage import new_output_folder
from creditloom.sources.tables import table_path
from creditloom.streaming import ingest, scoring, transactions
from creditloom.streaming.runner import FileStreamSource


def _table_stream_source(data_dir: str, table: str) -> FileStreamSource:
    """Create a file stream source for a table.

    File streams require a directory or glob pattern. The braces make the path a glob, so a single
    file also works.
    """
    return FileStreamSource(table_path(data_dir, "{" + table + "}"))


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports as a stream and return a per-file ingestion report."""
    output_dir = new_output_folder(spark, "export_stream")
    ingest.start_export_ingest(
        spark, _table_stream_source(data_dir, "export_lines"), output_dir
    ).awaitTermination()
    return build_file_report(ingest.read_ingested_records(spark, output_dir))


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's recency, frequency and monetary value (RFM) from the transaction stream."""
    output_dir = new_output_folder(spark, "rfm_stream")
    transactions.start_customer_rfm(
        spark, _table_stream_source(data_dir, "transactions"), output_dir
    ).awaitTermination()
    return transactions.current_customer_rfm(spark, output_dir)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume and fraud rate from the transaction stream."""
    output_dir = new_output_folder(spark, "daily_stream")
    transactions.start_daily_activity(
        spark, _table_stream_source(data_dir, "transactions"), output_dir
    ).awaitTermination()
    return transactions.current_daily_activity(spark, output_dir)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the served model, returning one decision or error per request."""
    model = load_scorecard(spark, data_dir, SERVED_MODEL)
    output_dir = new_output_folder(spark, "answer_stream")
    scoring.start_scoring(
        spark, model, _table_stream_source(data_dir, "score_requests"), output_dir
    ).awaitTermination()
    return scoring.read_responses(spark, output_dir).drop("received_at")


def stream_decision_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly request, error and offer totals from the request stream."""
    model = load_scorecard(spark, data_dir, SERVED_MODEL)
    output_dir = new_output_folder(spark, "hourly_stream")
    request_source = _table_stream_source(data_dir, "score_requests")
    scoring.start_decision_totals(
        spark, model, request_source, output_dir
    ).awaitTermination()
    return scoring.current_decision_totals(spark, output_dir)
