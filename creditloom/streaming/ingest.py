"""Incrementally ingest payment exports as they arrive."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.schema import EXPORT_LINES
from creditloom.sources.exports import (
    assign_line_numbers,
    read_records,
    with_file_position,
    write_records,
)
from creditloom.sources.storage import exists, new_scratch_folder, write_file
from creditloom.streaming.runner import FileStreamSource

LINE_IDS_PER_BATCH = 2**40
_LOADED_MARKER = "_LOADED"


def start_export_ingest(
    spark: SparkSession,
    source: FileStreamSource,
    output: str,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Append valid records to the transaction table and quarantine invalid ones (see ``write_records``).

    With the "text" or "csv" format, ``source`` contains raw CSV files with headers; otherwise its files
    use the ``EXPORT_LINES`` schema. Each micro-batch writes its own partition. A replay only overwrites
    an incomplete partition, so ``after_batch`` never sees the same records in a second file.
    """
    is_raw = source.format in ("text", "csv")
    if is_raw:
        lines = with_file_position(
            replace(source, format="text").read(spark, "value string")
        )
    else:
        lines = source.read(spark, EXPORT_LINES)
    scratch_dir = new_scratch_folder(spark)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = f"{output}/records/batch={batch_id}"
        if not exists(spark, f"{partition_path}/{_LOADED_MARKER}"):
            write_records(
                (
                    assign_line_numbers(
                        batch_df, scratch_dir, batch_id * LINE_IDS_PER_BATCH
                    )
                    if is_raw
                    else batch_df
                ),
                partition_path,
            )
            write_file(spark, f"{partition_path}/{_LOADED_MARKER}", b"")
        after_batch()

    return source.start(spark, lines.writeStream.foreachBatch(ingest_batch), output)


def accepted_records_source(output: str) -> FileStreamSource:
    """Return a streaming source over the accepted records written by ``start_export_ingest``."""
    return FileStreamSource(f"{output}/records/batch=*/status=accepted")


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Read all ingested records; split them with ``exports.get_accepted_records`` and ``exports.get_rejected_records``."""
    return read_records(spark, f"{output}/records")
