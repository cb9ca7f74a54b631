"""Assign consecutive 0-based row numbers without a window function, regardless of table size or ties."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.scale import get_shuffle_partitions
from creditloom.sources.storage import materialize, working_tables

# monotonically_increasing_id() stores the per-partition row number in these low bits and the partition id above them.
_ROW_BITS = 33


def materialize_with_row_numbers(
    rows: DataFrame, name: str, **options: str
) -> DataFrame:
    """Materialize ``rows`` with consecutive row numbers in column ``name``, in partition order.

    Collects one row count per partition to the driver.
    """
    materialized = materialize(
        rows.withColumn(name, F.monotonically_increasing_id()), **options
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    return materialized.withColumn(
        name,
        F.get(nested_literal(offsets, "array<bigint>"), partition_id)
        + F.col(name) % 2**_ROW_BITS,
    )


def materialize_with_ordered_row_numbers(
    rows: DataFrame, name: str, *order_by: Column
) -> DataFrame:
    """Sort by ``order_by`` and apply ``materialize_with_row_numbers``.

    Tied rows keep their input order and may span multiple partitions.
    """
    sort_keys = (*order_by, F.col(name))
    spark = rows.sparkSession
    with working_tables(spark) as store:
        # Materialize the tiebreaker so that a retried task sends every row to the same range partition.
        with_tiebreaker = store(rows.withColumn(name, F.monotonically_increasing_id()))
        partitioned = with_tiebreaker.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        )
        return materialize_with_row_numbers(
            partitioned.sortWithinPartitions(*sort_keys), name
        )
