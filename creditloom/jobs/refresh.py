"""Incrementally refresh the customer feature table from new export files, without rereading the history."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.customers import (
    customer_totals,
    distinct_values,
    features_from_totals,
    merge_totals,
)
from creditloom.scale import broadcast_stored_if_small, join_lookup
from creditloom.schema import CUSTOMER_KEY
from creditloom.sources.exports import (
    get_accepted_records,
    open_export_lines,
    read_records,
    get_rejected_records,
    write_records,
)
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.storage import Store, exists, working_tables
from creditloom.sources.tables import Source, open_transactions, write_table

HISTORY_DELIVERY_ID = 0
_FILE_KEY_COLUMNS = ("file_name", "fingerprint")


def _deduplicate_files(lines_df: DataFrame) -> DataFrame:
    """Return one ``file_path`` per file name and content fingerprint, computed from the numbered lines."""
    fingerprint = F.sum(F.xxhash64("line_no", "raw_line").cast("decimal(28,0)")).alias(
        "fingerprint"
    )
    files_df = lines_df.groupBy("file_path", "file_name").agg(fingerprint)
    return files_df.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.min("file_path").alias("file_path")
    )


@dataclass(frozen=True)
class CustomerState:
    """Per-customer running totals, persisted under ``folder``. Supports only one writer at a time.

    The history is delivery 0. Each later delivery adds a ``delivery=N`` partition to three tables:
    ``files`` (names and fingerprints), ``records`` (including quarantined ones) and ``values`` (each
    customer's first-seen values, which keep distinct counts exact). A delivery is committed only by
    its final step, the upsert into ``totals``. Partitions left by an interrupted delivery are
    ignored, then overwritten by the next delivery.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/totals", CUSTOMER_KEY)

    def _partition(self, table_name: str, delivery: int) -> str:
        return f"{self.folder}/{table_name}/delivery={delivery}"

    def _unseen(
        self,
        table_name: str,
        rows: DataFrame,
        keys: Sequence[str],
        delivery: int,
        store: Store,
    ) -> DataFrame:
        """Return the ``rows`` whose ``keys`` were not written to ``table_name`` by an earlier delivery.

        The stored table is pre-filtered at scan time by a semi-join on the first key column, so the
        shuffle size scales with the delivery rather than the history.
        """
        if not exists(self.spark, self._partition(table_name, delivery - 1)):
            return rows
        rows = store(rows)
        stored_df = self.spark.read.schema(rows.schema).parquet(
            f"{self.folder}/{table_name}"
        )
        incoming_keys_df = broadcast_stored_if_small(
            store(rows.select(keys[0]).distinct())
        )
        existing_df = stored_df.filter(F.col("delivery") < delivery).join(
            incoming_keys_df, keys[0], "left_semi"
        )
        return rows.join(existing_df, list(keys), "left_anti")

    def _totals_of(self, transactions: DataFrame, delivery: int) -> DataFrame:
        values_df = distinct_values(transactions)
        with working_tables(self.spark) as store:
            unseen_df = self._unseen(
                "values", values_df, values_df.columns, delivery, store
            )
            new_values_df = write_table(unseen_df, self._partition("values", delivery))
        is_history = delivery == HISTORY_DELIVERY_ID
        lineage_columns = {
            "history_purchases": (
                F.col("purchases") if is_history else F.lit(0).cast("bigint")
            ),
            "deliveries": F.lit(0 if is_history else 1).cast("bigint"),
        }
        return customer_totals(transactions, new_values_df).withColumns(lineage_columns)

    def _last_delivery(self) -> int:
        last_commit = self._totals.last_commit()
        if last_commit is None:
            raise FileNotFoundError(
                f"{self.folder} holds no state yet; build it from the history first."
            )
        return last_commit

    def build(self, history: Source) -> None:
        """Initialize the state from the full transaction history. No-op if the state already exists."""
        if self._totals.last_commit() is None:
            self._totals.upsert(
                self._totals_of(
                    open_transactions(self.spark, history), HISTORY_DELIVERY_ID
                ),
                HISTORY_DELIVERY_ID,
            )

    def merge(self, exports: Source) -> bool:
        """Merge whole export files, skipping duplicates by name and content. Return False if no file is new."""
        delivery = self._last_delivery() + 1
        lines_df = open_export_lines(self.spark, exports)
        if "file_path" not in lines_df.columns:
            lines_df = lines_df.withColumn("file_path", F.col("file_name"))
        with working_tables(self.spark) as store:
            unseen_df = self._unseen(
                "files",
                _deduplicate_files(lines_df),
                _FILE_KEY_COLUMNS,
                delivery,
                store,
            )
            new_files_df = write_table(unseen_df, self._partition("files", delivery))
            if new_files_df.isEmpty():
                return False

            new_lines_df = join_lookup(
                lines_df, new_files_df.select("file_path"), "file_path", "left_semi"
            )
            records_df = write_records(
                new_lines_df, self._partition("records", delivery)
            )
            increments_df = store(
                self._totals_of(get_accepted_records(records_df), delivery)
            )
            keys_df = broadcast_stored_if_small(
                increments_df.select(F.col(CUSTOMER_KEY).alias("touched"))
            )
            existing_df = self._totals.read().join(
                keys_df, F.col(CUSTOMER_KEY).eqNullSafe(F.col("touched")), "left_semi"
            )
            self._totals.upsert(merge_totals(existing_df, increments_df), delivery)
        return True

    def publish(self, output: str) -> DataFrame:
        """Overwrite the feature table at ``output`` and return it.

        All customers are rewritten, since new rows shift the snapshot and the quintiles for everyone.
        ``merge_action`` describes each row relative to a table built from the history alone.
        """
        features_df = features_from_totals(
            self._totals.read(), keep=["history_purchases", "deliveries"]
        )
        action = (
            F.when(F.col("history_purchases") == 0, "inserted")
            .when(F.col("deliveries") > 0, "updated")
            .otherwise("carried")
        )
        return write_table(
            features_df.withColumn("merge_action", action).drop(
                "history_purchases", "deliveries"
            ),
            output,
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records from all committed deliveries."""
        records_df = read_records(self.spark, f"{self.folder}/records")
        return get_rejected_records(
            records_df.filter(F.col("delivery") <= self._last_delivery())
        )


def refresh_customer_features(
    spark: SparkSession, history: Source, deliveries: list[Source], output: str
) -> DataFrame:
    """Merge ``deliveries`` into ``output/state`` and republish ``output/features``.

    ``history`` is read only by the first run, which builds the state.
    """
    state = CustomerState(spark, f"{output}/state")
    state.build(history)
    for exports in deliveries:
        state.merge(exports)
    return state.publish(f"{output}/features")
