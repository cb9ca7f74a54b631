"""Aggregate tables maintained incrementally from a transaction stream.

CSV files first go through the standard export ingest, into ``exports`` under the output directory.
Use ``ingest.read_ingested_records`` on that path to inspect quarantined records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.operators.activity import daily_activity
from creditloom.operators.rfm import purchase_totals, rfm_from_totals
from creditloom.schema import CUSTOMER_KEY, TRANSACTIONS
from creditloom.sources.keyed_table import KeyedTable
from creditloom.streaming.ingest import accepted_records_source, start_export_ingest
from creditloom.streaming.runner import FileStreamSource, upsert_writer


def _rfm_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/rfm_totals", CUSTOMER_KEY)


def _daily_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/daily_activity", "txn_date")


def _start_aggregation_stream(
    transactions: FileStreamSource,
    aggregate: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    output: str,
) -> StreamingQuery:
    spark = table.spark
    ingest_dir = f"{output}/exports"
    if transactions.format != "csv":
        return transactions.start(
            spark,
            upsert_writer(aggregate(transactions.read(spark, TRANSACTIONS)), table),
            output,
        )

    def aggregate_new_records() -> None:
        _start_aggregation_stream(
            accepted_records_source(ingest_dir), aggregate, table, output
        ).awaitTermination()

    return start_export_ingest(spark, transactions, ingest_dir, aggregate_new_records)


def start_customer_rfm(
    spark: SparkSession, transactions: FileStreamSource, output: str
) -> StreamingQuery:
    """Incrementally upsert purchase totals per customer. Read them with ``current_customer_rfm``."""
    return _start_aggregation_stream(
        transactions, purchase_totals, _rfm_table(spark, output), output
    )


def current_customer_rfm(spark: SparkSession, output: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) as of the latest purchase in the stream.

    A new purchase shifts every customer's recency, so recency is computed on read rather than stored.
    """
    return rfm_from_totals(_rfm_table(spark, output).read(), keep=["last_purchase_at"])


def start_daily_activity(
    spark: SparkSession, transactions: FileStreamSource, output: str
) -> StreamingQuery:
    """Incrementally upsert daily volume and fraud metrics, updating past days for late-arriving rows."""
    return _start_aggregation_stream(
        transactions, daily_activity, _daily_table(spark, output), output
    )


def current_daily_activity(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily metrics maintained by ``start_daily_activity``."""
    return _daily_table(spark, output).read()
