"""Single-pass profiling of ID columns. Each task emits a fixed-size sketch instead of shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.profiling import summarize_columns
from creditloom.scale import coalesce_for_sketching

# 2^14 registers give a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14
FREQUENT_VALUE_THRESHOLD = 0.01


def approximate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def build_aggs(name: str) -> dict[str, Column]:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LOG_REGISTERS))
        return {"value_count": F.count(name), "distinct_estimate": estimate}

    return summarize_columns(
        coalesce_for_sketching(df), {name: build_aggs(name) for name in columns}
    )


def approximate_frequent_values(
    df: DataFrame, columns: Sequence[str], threshold: float = FREQUENT_VALUE_THRESHOLD
) -> DataFrame:
    """Return all values whose share of a column's non-null rows exceeds ``threshold``, and none below half of it.

    The sketch has enough counters to keep its error well below ``threshold / 4``. A value is
    reported when its estimated share is at least ``0.75 * threshold``.
    """
    max_items = round(2 / threshold)

    def build_aggs(name: str) -> dict[str, Column]:
        top_k = F.expr(
            f"approx_top_k(CAST(`{name}` AS STRING), {max_items}, {10 * max_items}) "
            f"FILTER (WHERE `{name}` IS NOT NULL)"
        )
        return {"value_count": F.count(name), "leaders": top_k}

    sketches = summarize_columns(
        coalesce_for_sketching(df), {name: build_aggs(name) for name in columns}
    )
    top_values = sketches.select(
        "column_name",
        F.inline("leaders").alias("id_value", "estimated_rows"),
        "value_count",
    )
    return top_values.filter(
        F.col("estimated_rows") >= 0.75 * threshold * F.col("value_count")
    )
