"""File sources, triggers and the upsert sink shared by the streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from creditloom.schema import TEXT
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.storage import setting_in_force
from creditloom.sources.tables import CSV_DIALECT, parse_or_fail

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming file source: an input directory or glob pattern, plus read and trigger options.

    With an ``interval`` such as "30 seconds", the query keeps running on a processing-time trigger.
    Without one, it processes the available files and stops, so a scheduler can restart it later.
    """

    path: str
    format: str = "parquet"
    max_files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the source as a streaming DataFrame with the given ``schema``.

        CSV parsing is strict: a header mismatch, malformed record or unparseable value fails the query.
        """
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.format(self.format).options(
            timeZone="UTC", maxFileAge="36500d", mode="FAILFAST"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if self.format != "csv":
            return reader.schema(schema).load(self.path)
        string_schema = StructType([StructField(field.name, TEXT) for field in schema])
        raw_df = reader.schema(string_schema).load(
            self.path, enforceSchema=False, **CSV_DIALECT
        )
        return raw_df.withColumns(
            {field.name: parse_or_fail(field.name, field.dataType) for field in schema}
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output: str
    ) -> StreamingQuery:
        """Start ``writer``, checkpointing under ``output`` to keep progress and results together.

        Per-customer state is too large for the heap, so RocksDB is used unless the session configures
        another state store. The query gets a copy of the config; the session's config is left unchanged.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with setting_in_force(
            spark,
            _STATE_STORE_PROVIDER_CONF,
            spark.conf.get(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER),
        ):
            return (
                writer.option("checkpointLocation", f"{output}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the groups updated by each micro-batch.

    Rows hold totals rather than deltas, so replays are idempotent. There is no watermark because
    late data must always be counted. The state holds one fixed-size row per key.
    """
    return aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
