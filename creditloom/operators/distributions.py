"""Distributions of numeric columns: summary statistics, histograms, box plots and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal, number, percent, sample_stddev
from creditloom.operators.binning import bin_columns, equal_width_edges, stack_bins
from creditloom.operators.columns import count_rows, row_weight
from creditloom.operators.profiling import summarize_columns
from creditloom.operators.quantiles import SKETCH_ACCURACY, Quantiles, exact_quantiles
from creditloom.scale import coalesce_for_sketching
from creditloom.sources.tables import literal_table

HISTOGRAM_BINS = 50
FENCE_IQRS = 1.5
QUARTILES = ("p25", "p50", "p75")


def quartiles_of(df: DataFrame, columns: Sequence[str]) -> Quantiles:
    """Compute the minimum, exact quartiles and maximum of each column, for reuse across reports."""
    return exact_quantiles(df, columns, 4)


def _summary_aggregates(
    df: DataFrame, name: str, quartiles: Column, stddev: Column
) -> dict[str, Column]:
    value = number(name)
    return {
        "value_count": count_rows(df, value.isNotNull()),
        "mean": F.try_divide(
            F.sum(value * row_weight(df)), count_rows(df, value.isNotNull())
        ),
        "std": stddev,
        "min_value": F.min(value),
        **{quartile: F.get(quartiles, i) for i, quartile in enumerate(QUARTILES)},
        "max_value": F.max(value),
    }


def describe_numeric(df: DataFrame, quartiles: Quantiles) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of the columns in ``quartiles``."""

    def build_summary(name: str) -> dict[str, Column]:
        quartile_array = nested_literal(quartiles[name][1:-1], "array<double>")
        # The median is within one standard deviation of the mean, so centring on it avoids precision loss.
        delta = number(name) - F.get(quartile_array, 1)
        value_count = count_rows(df, delta.isNotNull())
        delta_sum = F.sum(delta * row_weight(df))
        squared_deviations = F.sum(
            delta * delta * row_weight(df)
        ) - delta_sum * F.try_divide(delta_sum, value_count)
        return _summary_aggregates(
            df,
            name,
            quartile_array,
            F.sqrt(F.try_divide(squared_deviations, value_count - 1)),
        )

    return summarize_columns(df, {name: build_summary(name) for name in quartiles})


def approximate_describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``describe_numeric`` in a single pass over unweighted rows. Only the quartiles are approximate."""
    sketches = {
        name: F.percentile_approx(number(name), [0.25, 0.5, 0.75], SKETCH_ACCURACY)
        for name in columns
    }
    summaries = {
        name: _summary_aggregates(df, name, sketches[name], sample_stddev(number(name)))
        for name in columns
    }
    return summarize_columns(coalesce_for_sketching(df), summaries)


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows per equal-width, left-closed bin, including empty bins. A constant column has one bin."""
    edges = {
        name: column_edges[:2] if len(set(column_edges)) == 1 else column_edges
        for name, column_edges in equal_width_edges(df, columns, bins).items()
    }
    all_bins = [
        {"slot": slot, "bin": bin_index, "rows": 0}
        for slot, column_edges in enumerate(edges.values())
        for bin_index in range(len(column_edges) - 1)
    ]
    counts = (
        stack_bins(df, edges, [row_weight(df).alias("rows")], left_closed=True)
        .unionByName(
            literal_table(
                df.sparkSession,
                all_bins,
                "slot int, value double, bin int, rows bigint",
            )
        )
        .filter(F.col("bin").isNotNull())
        .groupBy("slot", "bin")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts.select(*bin_columns(edges, "column_name"), "row_count")


def _iqr_fences(p25: float, p75: float) -> tuple[float, float]:
    margin = FENCE_IQRS * (p75 - p25)
    return p25 - margin, p75 + margin


def box_stats(df: DataFrame, quartiles: Quantiles) -> DataFrame:
    """Return quartiles, whiskers and outlier counts per non-empty column. ``outlier_pct`` is relative to all rows."""

    def build_box_aggregates(name: str) -> dict[str, Column]:
        value = number(name)
        p25, p50, p75 = quartiles[name][1:-1] or (0.0, 0.0, 0.0)
        lower, upper = _iqr_fences(p25, p75)
        low_outliers = count_rows(df, value < lower)
        high_outliers = count_rows(df, value > upper)
        return {
            **dict(zip(QUARTILES, map(F.lit, (p25, p50, p75)))),
            "lower_whisker": F.least(F.min(F.when(value >= lower, value)), F.lit(p25)),
            "upper_whisker": F.greatest(
                F.max(F.when(value <= upper, value)), F.lit(p75)
            ),
            "low_outliers": low_outliers,
            "high_outliers": high_outliers,
            "outlier_pct": percent(low_outliers + high_outliers, count_rows(df)),
        }

    non_empty_columns = [name for name, values in quartiles.items() if values]
    stats = summarize_columns(
        df, {name: build_box_aggregates(name) for name in quartiles}
    )
    return stats.filter(F.col("column_name").isin(non_empty_columns))


def iqr_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return rows strictly outside the IQR fences of ``column``, with their side, count and percentage of all rows."""
    p25, _, p75 = quartiles_of(df, [column])[column][1:-1] or (0.0, 0.0, 0.0)
    lower, upper = _iqr_fences(p25, p75)
    value = F.col(column)
    is_outlier = ((value < lower) | (value > upper)) & ~F.isnan(value)
    outlier_count, row_count = df.agg(F.count_if(is_outlier), F.count("*")).first()
    return df.filter(is_outlier).withColumns(
        {
            "side": F.when(value < lower, "low").otherwise("high"),
            "lower_fence": F.lit(lower),
            "upper_fence": F.lit(upper),
            "outlier_count": F.lit(outlier_count).cast("bigint"),
            "outlier_pct": percent(F.lit(outlier_count), F.lit(row_count)),
        }
    )
