"""Population stability index (PSI): how far a measure's distribution has drifted from a baseline.

Both datasets are aggregated to bin counts before the shuffle. The result has one row per
period, measure and bin, regardless of input size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.columns import (
    lookup_by_slot,
    stack_numeric_columns,
    with_bucket_index,
)
from creditloom.operators.quantiles import exact_quantiles

DRIFT_BINS = 10
# Pseudocount added to every bin of both distributions, so empty bins have a non-zero share.
SMOOTHING = 0.5


class Baseline(NamedTuple):
    """Right-closed bin ``edges`` and bin counts (``rows``) per measure. The last bin holds missing values."""

    edges: dict[str, list[float]]
    rows: dict[str, list[int]]


def _assign_bins(
    df: DataFrame, edges: dict[str, list[float]], keep: Sequence[str | Column] = ()
) -> DataFrame:
    measure_edges = lookup_by_slot(list(edges.values()), "array<double>")
    value = F.col("value")
    max_edge_count = max(map(len, edges.values()))
    stacked = with_bucket_index(
        stack_numeric_columns(df, list(edges), keep),
        "bin",
        value,
        measure_edges,
        max_edge_count,
    )
    return stacked.withColumn(
        "bin", F.when(value.isNull(), F.size(measure_edges) + 1).otherwise(F.col("bin"))
    )


def fit_baseline(
    df: DataFrame, measures: Sequence[str], bins: int = DRIFT_BINS
) -> Baseline:
    """Bin each measure at its exact quantiles. The edges are observed values, so ties are never split.

    Heavy ties give fewer bins. An all-null measure has one bin plus the missing-value bin.
    """
    quantiles = exact_quantiles(df, measures, bins, interpolate=False)
    edges = {name: sorted(set(quantiles[name][1:-1])) for name in measures}
    bin_counts = {name: [0] * (len(edges[name]) + 2) for name in measures}
    for slot, bin_index, count in (
        _assign_bins(df, edges).groupBy("slot", "bin").count().collect()
    ):
        bin_counts[measures[slot]][bin_index] = count
    return Baseline(edges, bin_counts)


def population_stability_index(
    df: DataFrame,
    baseline: Baseline,
    period_column: str,
    absent_flags_column: str | None = None,
) -> DataFrame:
    """Compute the ``psi`` and the number of ``rows`` and ``bins`` for each period and ``measure``.

    ``psi`` sums (r - b) * ln(r / b) over all bins, where r is the period's smoothed share and b the baseline's.
    Under 0.1 is commonly read as stable, and over 0.25 as a shift that calls for retraining.
    ``absent_flags_column`` names a boolean array in measure order; ``absent_values`` counts the flags that are set.
    """
    flags = (
        F.col(absent_flags_column)
        if absent_flags_column
        else F.array().cast("array<boolean>")
    )
    bin_counts = (
        _assign_bins(df, baseline.edges, [period_column, flags.alias("flags")])
        .groupBy(period_column, "slot", "bin")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.get("flags", "slot")).alias("absent_values"),
        )
    )
    histograms = bin_counts.groupBy(period_column, "slot").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("by_bin"),
        *(F.sum(name).alias(name) for name in ("rows", "absent_values")),
    )

    def compute_smoothed_share(
        count: Column | int, total: Column | int, bins: Column | int
    ) -> Column | float:
        return (count + SMOOTHING) / (total + SMOOTHING * bins)

    def compute_psi_term(expected: Column, bin_index: Column) -> Column:
        actual = compute_smoothed_share(
            F.coalesce(F.try_element_at("by_bin", bin_index), F.lit(0)),
            F.col("rows"),
            F.size(baseline_shares),
        )
        return (actual - expected) * F.log(actual / expected)

    shares_by_measure = [
        [compute_smoothed_share(count, sum(counts), len(counts)) for count in counts]
        for counts in baseline.rows.values()
    ]
    baseline_shares = lookup_by_slot(shares_by_measure, "array<double>")
    return histograms.select(
        period_column,
        lookup_by_slot(list(baseline.edges), "string").alias("measure"),
        "rows",
        "absent_values",
        F.size(baseline_shares).cast("bigint").alias("bins"),
        F.aggregate(
            F.transform(baseline_shares, compute_psi_term),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ).alias("psi"),
    )
