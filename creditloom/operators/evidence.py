"""Weight of evidence (WoE) and information value (IV) of binned features against a 0/1 label.

An event is a row with label 1. All features are counted in one aggregation, which returns one
row per feature and bin regardless of input size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal, round_for_comparison
from creditloom.operators.binning import (
    BinEdges,
    bin_columns,
    distinct_edges,
    stack_bins,
)
from creditloom.operators.columns import lookup_by_slot
from creditloom.operators.ordering import with_global_row_number
from creditloom.operators.quantiles import Quantiles
from creditloom.sources.tables import literal_table

WOE_BINS = 5
IV_BINS = 10
MIN_SELECTED_IV = 0.01
MIN_USEFUL_IV = 0.02


def _compute_woe_bins(df: DataFrame, edges: BinEdges, label: str) -> DataFrame:
    """Compute counts, shares and WoE for every bin, including empty bins and each feature's null bin."""
    class_indicators = [
        (F.col(label) == 1).cast("int").alias("events"),
        (F.col(label) == 0).cast("int").alias("non_events"),
    ]
    all_bins = [
        {"slot": slot, "bin": bin_index, "events": 0, "non_events": 0}
        for slot, column_edges in enumerate(edges.values())
        for bin_index in (None, *range(len(column_edges) - 1))
    ]
    zero_counts = literal_table(
        df.sparkSession, all_bins, "slot int, bin int, events int, non_events int"
    )
    counts = (
        stack_bins(df, edges, class_indicators)
        .drop("value")
        .unionByName(zero_counts)
        .groupBy("slot", "bin")
        .agg(F.sum("events").alias("events"), F.sum("non_events").alias("non_events"))
    )
    feature_window = Window.partitionBy("slot")
    shares = {
        "event_share": F.try_divide("events", F.sum("events").over(feature_window)),
        "non_event_share": F.try_divide(
            "non_events", F.sum("non_events").over(feature_window)
        ),
        "is_mixed": F.col("bin").isNotNull() & (F.least("events", "non_events") > 0),
    }
    woe = F.when(
        F.col("is_mixed"), F.log(F.try_divide("non_event_share", "event_share"))
    ).otherwise(0.0)
    return counts.withColumns(shares).withColumn("woe", woe)


def weight_of_evidence(df: DataFrame, quantiles: Quantiles, label: str) -> DataFrame:
    """Compute WoE per feature and quantile bin: ln(share of non-events / share of events).

    Shares are relative to the whole table, including rows where the feature is missing. A bin
    without both classes has a WoE of 0, and a constant feature has no bins.
    """
    edges = distinct_edges(quantiles)
    bins = _compute_woe_bins(df, edges, label).filter(F.col("bin").isNotNull())
    return bins.select(*bin_columns(edges), "events", "non_events", "woe")


def information_value(
    df: DataFrame, quantiles: Quantiles, label: str, threshold: float = MIN_SELECTED_IV
) -> DataFrame:
    """Return one row per feature with two measures of how well its bins separate the classes.

    ``iv_standard`` is the standard sum of (difference of shares) * WoE. ``iv`` uses the absolute
    difference, so its terms keep the sign of the WoE and can cancel; feature selection uses ``iv``.
    ``is_selected`` marks the features above ``threshold``, or all features if none exceeds it.
    """
    share_delta = F.when(
        F.col("is_mixed"), F.col("non_event_share") - F.col("event_share")
    ).otherwise(0.0)
    iv_df = (
        _compute_woe_bins(df, distinct_edges(quantiles), label)
        .groupBy("slot")
        .agg(
            F.count_if("is_mixed").alias("bins_used"),
            F.abs(F.sum(F.abs(share_delta) * F.col("woe"))).alias("iv"),
            F.sum(share_delta * F.col("woe")).alias("iv_standard"),
        )
    )
    none_above_threshold = iv_df.agg(F.max("iv") <= threshold).scalar()
    return iv_df.select(
        lookup_by_slot(list(quantiles), "string").alias("feature"),
        "bins_used",
        "iv",
        "iv_standard",
        ((F.col("iv") > threshold) | none_above_threshold).alias("is_selected"),
    )


def select_features_by_iv(df: DataFrame, quantiles: Quantiles, label: str) -> DataFrame:
    """Return the features selected by ``information_value``, numbered in input order."""
    selected = information_value(df, quantiles, label).filter("is_selected")
    input_order = F.array_position(
        nested_literal(list(quantiles), "array<string>"), F.col("feature")
    )
    is_fallback = (F.col("iv") <= MIN_SELECTED_IV).alias("is_fallback")
    numbered = with_global_row_number(selected, "feature_no", [input_order])
    return numbered.select("feature", "feature_no", "iv", "iv_standard", is_fallback)


def information_value_ranking(
    df: DataFrame, quantiles: Quantiles, label: str
) -> DataFrame:
    """Rank features by ascending IV and flag those above ``MIN_USEFUL_IV`` as useful for modelling."""
    iv_df = information_value(df, quantiles, label).select("feature", "iv")
    ranked = with_global_row_number(
        iv_df, "iv_rank", [round_for_comparison(F.col("iv")), "feature"]
    )
    return ranked.withColumn("is_useful", F.col("iv") > MIN_USEFUL_IV)
