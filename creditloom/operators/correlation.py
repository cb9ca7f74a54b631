"""Pearson correlations between columns, using pairwise-complete observations.

``pyspark.ml.stat.Correlation`` does not support pairwise deletion of missing values, and ``corr`` fails
on a constant column in ANSI mode. This module returns null for undefined correlations.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal, number, round_for_comparison
from creditloom.operators.ordering import with_global_row_number

MIN_SELECTED_CORRELATION = 0.1
HIGH_CORRELATION = 0.5


def _correlate_pairs(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pairs`` and ``correlation`` for each column pair in a single scan.

    Each task keeps one set of running moments per column pair, so only partial aggregates are shuffled.
    """
    names = list(dict.fromkeys(name for pair in column_pairs for name in pair))
    index_pairs = [{"a": names.index(a), "b": names.index(b)} for a, b in column_pairs]
    # Add a null row so that every pair appears in the result even when the input is empty.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("array<double>")
    )
    rows = df.select(F.array(*map(number, names)).alias("values")).union(null_row)
    paired = rows.select(
        "values", F.inline(nested_literal(index_pairs, "array<struct<a int, b int>>"))
    )

    x, y = F.get("values", "a"), F.get("values", "b")
    pairwise_complete = paired.select(
        "a",
        "b",
        F.when(y.isNotNull(), x).alias("x"),
        F.when(x.isNotNull(), y).alias("y"),
    )
    both_non_constant = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    correlations = pairwise_complete.groupBy("a", "b").agg(
        F.count("x").alias("pairs"),
        F.when(both_non_constant, F.nanvl(clamped, F.lit(None))).alias("correlation"),
    )
    names_array = nested_literal(names, "array<string>")
    return correlations.select(
        F.get(names_array, "a").alias("column_a"),
        F.get(names_array, "b").alias("column_b"),
        "pairs",
        "correlation",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Return one row per ordered column pair. ``is_high`` flags highly correlated off-diagonal pairs."""
    upper_triangle = _correlate_pairs(
        df, list(combinations_with_replacement(columns, 2))
    )
    ordered_pairs = F.array_distinct(
        F.array(
            F.struct("column_a", "column_b"),
            F.struct(
                F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b")
            ),
        )
    )
    is_high = (F.col("column_a") != F.col("column_b")) & (
        F.abs("correlation") > threshold
    )
    matrix = upper_triangle.select(F.inline(ordered_pairs), "pairs", "correlation")
    return matrix.withColumn("is_high", F.coalesce(is_high, F.lit(False)))


def target_correlation(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    threshold: float = MIN_SELECTED_CORRELATION,
) -> DataFrame:
    """Correlate each feature with the label. ``is_selected`` flags absolute correlations above ``threshold``."""
    return _correlate_pairs(df, [(name, label_col) for name in features]).select(
        F.col("column_a").alias("feature"),
        "pairs",
        "correlation",
        F.coalesce(F.abs("correlation") > threshold, F.lit(False)).alias("is_selected"),
    )


def top_correlated(
    df: DataFrame, features: Sequence[str], label_col: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` features by absolute correlation with the label, breaking ties by name."""
    correlations = target_correlation(df, features, label_col).filter(
        F.col("correlation").isNotNull()
    )
    ranked = with_global_row_number(
        correlations,
        "rank_no",
        [-round_for_comparison(F.abs("correlation")), "feature"],
    )
    return ranked.filter(F.col("rank_no") <= top_n).select(
        "rank_no", "feature", "correlation"
    )
