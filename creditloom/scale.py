"""Scalability helpers for broadcasts, skewed joins, partition sizing and wide DataFrames."""

from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 * 2**20
MIN_HOT_KEY_ROWS = 100
SKETCH_TASK_BYTES = 2 * 2**30
MAX_TASKS_PER_SPLIT = 32
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_METHOD_BYTES = 8000

_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"

Job = TypeVar("Job", bound=Callable)


def with_short_methods(job: Job) -> Job:
    """Decorate a job on wide DataFrames to limit the size of generated methods.

    With dozens of columns, whole-stage codegen can produce methods too large to JIT-compile. While ``job``
    runs, Spark skips whole-stage codegen for those stages. A limit already set on the session takes
    precedence. ``job`` must take a SparkSession or DataFrame argument.
    """

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        spark_or_df = next(
            arg
            for arg in (*args, *kwargs.values())
            if isinstance(arg, (SparkSession, DataFrame))
        )
        conf = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        ).conf
        if conf.get(_HUGE_METHOD_LIMIT_CONF, None) is not None:
            return job(*args, **kwargs)
        conf.set(_HUGE_METHOD_LIMIT_CONF, MAX_METHOD_BYTES)
        try:
            return job(*args, **kwargs)
        finally:
            conf.unset(_HUGE_METHOD_LIMIT_CONF)

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which indicates the desired parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(lookup_df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``lookup_df`` is small enough, to avoid shuffling the large side of a join.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup_df) if size_in_bytes <= MAX_BROADCAST_BYTES else lookup_df


def broadcast_stored_if_small(materialized_df: DataFrame) -> DataFrame:
    """Apply ``broadcast_if_small`` to a materialized table, using its JSON-serialized size as the estimate."""
    size_in_bytes = materialized_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    return broadcast_if_small(materialized_df, size_in_bytes or 0)


def find_hot_keys(counts_df: DataFrame, key: str, rows: str = "count") -> list:
    """Return the keys whose ``rows`` count exceeds both the average shuffle partition and ``MIN_HOT_KEY_ROWS``.

    There are always fewer hot keys than partitions, so they are safe to collect.
    """
    avg_partition_rows = counts_df.agg(F.sum(rows)).scalar() / get_shuffle_partitions(
        counts_df.sparkSession
    )
    hot_keys_df = counts_df.filter(
        F.col(rows) > F.greatest(avg_partition_rows, F.lit(MIN_HOT_KEY_ROWS))
    )
    return [row[0] for row in hot_keys_df.select(key).collect()]


def has_hot_key(key: str, hot: Sequence) -> Column:
    """Return a predicate that is true when ``key`` is null or in ``hot``."""
    return F.col(key).isNull() | F.col(key).isin(
        [value for value in hot if value is not None]
    )


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table of any size with one narrow row per ``key``.

    Rows with a ``hot`` key use a broadcast join against their few matching lookup rows; only the
    rest are shuffled. Hot keys are detected if not provided. Both inputs may be scanned twice.
    """
    hot = find_hot_keys(rows.groupBy(key).count(), key) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, key, how)
    is_hot = has_hot_key(key, hot)
    hot_joined_df = rows.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), key, how
    )
    return rows.filter(~is_hot).join(lookup_df, key, how).union(hot_joined_df)


def join_lookup(
    rows: DataFrame, materialized_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table with one row per ``key``, using a broadcast join if small and a skew join otherwise."""
    lookup_df = broadcast_stored_if_small(materialized_df)
    return skew_join(
        rows, lookup_df, key, None if lookup_df is materialized_df else [], how
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_partition_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate how many partitions ``df`` needs at ``bytes_per_task`` each.

    The result is capped at a multiple of the input split count, since size estimates can be far too high.
    """
    num_partitions = _estimate_size_bytes(df) // bytes_per_task + 1
    return (
        1
        if num_partitions == 1
        else min(
            num_partitions, MAX_TASKS_PER_SPLIT * max(df.rdd.getNumPartitions(), 1)
        )
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce input splits to reduce the number of sketches to merge, while keeping tasks small enough to retry."""
    spark = df.sparkSession
    size_in_bytes = _estimate_size_bytes(df)
    num_partitions = min(size_in_bytes // SKETCH_TASK_BYTES, 2**31 - 1)
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark),
            num_partitions,
        )
    )
