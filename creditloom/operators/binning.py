"""Equal-frequency and equal-width binning with right-closed intervals.

Spark's built-ins have different semantics: ``ntile`` splits ties, and ``Bucketizer`` and ``width_bucket``
assign a value that lies on an edge to the upper bin.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import number
from creditloom.operators.columns import (
    lookup_by_slot,
    stack_numeric_columns,
    with_bucket_index,
)
from creditloom.operators.quantiles import Quantiles, exact_quantiles

# Maps each column to its bin edges, from minimum to maximum. A column with fewer than two edges has no bins.
BinEdges = Mapping[str, Sequence[float]]


def distinct_edges(quantiles: Quantiles) -> BinEdges:
    """Deduplicate quantiles into sorted bin edges. Columns with many ties get fewer bins."""
    return {name: sorted(set(values)) for name, values in quantiles.items()}


def equal_width_edges(df: DataFrame, columns: Sequence[str], num_bins: int) -> BinEdges:
    """Compute ``num_bins + 1`` evenly spaced edges per column. A constant column's edges are all equal."""
    bounds = df.agg(
        *(F.array(F.min(number(name)), F.max(number(name))) for name in columns)
    ).first()
    return {
        name: (
            []
            if low is None
            else [*(low + i * ((high - low) / num_bins) for i in range(num_bins)), high]
        )
        for name, (low, high) in zip(columns, bounds)
    }


def stack_bins(
    df: DataFrame,
    edges: BinEdges,
    passthrough_cols: Sequence[str | Column] = (),
    *,
    left_closed: bool = False
) -> DataFrame:
    """Unpivot the columns in ``edges`` and add ``bin``, which is null for missing values or columns without bins.

    The outer bins are unbounded, so out-of-range values fall into the first or last bin.
    """
    value = F.col("value")
    inner_edges = [column_edges[1:-1] for column_edges in edges.values()]
    max_edges = max(map(len, inner_edges), default=0)
    stacked = stack_numeric_columns(df, list(edges), passthrough_cols)
    stacked = with_bucket_index(
        stacked,
        "bin",
        value,
        lookup_by_slot(inner_edges, "array<double>"),
        max_edges,
        or_equal=left_closed,
    )
    has_bins = lookup_by_slot(
        [len(column_edges) > 1 for column_edges in edges.values()], "boolean"
    )
    return stacked.withColumn("bin", F.when(value.isNotNull() & has_bins, F.col("bin")))


def bin_columns(edges: BinEdges, name_col: str = "feature") -> list[Column]:
    """Build ``name_col``, ``bin``, ``lower_edge`` and ``upper_edge`` from a row's ``slot`` and ``bin``."""
    column_edges = lookup_by_slot(list(edges.values()), "array<double>")
    return [
        lookup_by_slot(list(edges), "string").alias(name_col),
        F.col("bin").cast("bigint").alias("bin"),
        F.get(column_edges, "bin").alias("lower_edge"),
        F.get(column_edges, F.col("bin") + 1).alias("upper_edge"),
    ]


def quantile_bins(
    df: DataFrame, key: str, columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Return the equal-frequency bin for each key and feature. Ties share a bin; constant columns get null."""
    edges = distinct_edges(exact_quantiles(df, columns, num_bins))
    return stack_bins(df, edges, [key]).select(key, *bin_columns(edges))


def equal_width_bins(
    df: DataFrame, key: str, columns: Sequence[str], num_bins: int = 5
) -> DataFrame:
    """Return the equal-width bin for each key and feature. Constant columns get the middle bin."""
    edges = equal_width_edges(df, columns, num_bins)
    is_constant = lookup_by_slot(
        [len(set(column_edges)) == 1 for column_edges in edges.values()], "boolean"
    )
    bin_index = F.when(
        is_constant & F.col("bin").isNotNull(), (num_bins - 1) // 2
    ).otherwise(F.col("bin"))
    return stack_bins(df, edges, [key]).select(
        key,
        lookup_by_slot(columns, "string").alias("feature"),
        bin_index.cast("bigint").alias("bin"),
    )
