"""Load raw payment exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.exports import (
    get_accepted_records,
    open_export_lines,
    get_rejected_records,
    write_records,
)
from creditloom.sources.tables import Source


class LoadedExports(NamedTuple):
    transactions: DataFrame
    quarantine: DataFrame


def ingest_exports(spark: SparkSession, exports: Source, output: str) -> LoadedExports:
    """Validate and load ``exports``, either a table of export lines or a directory of CSV files with headers.

    Valid records are written to ``records/status=accepted``. Invalid records are quarantined in
    ``records/status=rejected`` with their source file and rejection reason. Reruns overwrite both
    partitions. Downstream jobs accept ``records`` as their transactions input.
    """
    records = write_records(open_export_lines(spark, exports), f"{output}/records")
    return LoadedExports(get_accepted_records(records), get_rejected_records(records))
