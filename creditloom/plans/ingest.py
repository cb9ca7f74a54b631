"""Queries on the raw payment exports."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.ingest import ingest_exports
from creditloom.sources import exports
from creditloom.sources.storage import new_output_folder
from creditloom.sources.tables import read_table


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, quarantine invalid records and return the typed transaction table."""
    return ingest_exports(
        spark, _read_export_lines(spark, data_dir), new_output_folder(spark, "ingest")
    ).transactions


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected record with its rejection reason."""
    return exports.get_rejected_records(
        exports.parse_lines(_read_export_lines(spark, data_dir))
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each export column and count the values matching each type."""
    return exports.infer_schema(_read_export_lines(spark, data_dir))
