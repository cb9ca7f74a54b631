"""Binary classification metrics for risk predictions, computed for multiple models at once.

Input DataFrames have the columns ``actual`` (0 or 1) and ``probability``, plus the grouping
columns ``by`` that identify a model or run. Rows with a missing label or probability are ignored.
Curves and AUCs are exact unless noted, and no task ever holds all predictions for one model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.lending import RISK_THRESHOLD
from creditloom.functions.numeric import nested_literal, ratio_or_zero
from creditloom.operators.columns import with_bucket_index
from creditloom.operators.ordering import (
    RANGE,
    range_boundaries,
    running_totals,
    with_range,
)
from creditloom.operators.quantiles import SKETCH_ACCURACY
from creditloom.scale import coalesce_for_sketching, join_lookup
from creditloom.sources.storage import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
RATE_COLUMNS = ("accuracy", "precision", "recall", "f1")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a probability that is neither null nor NaN."""
    has_probability = F.col("probability").isNotNull() & ~F.isnan("probability")
    return predictions.filter(F.col("actual").isin(0, 1) & has_probability)


def _class_counts() -> list[Column]:
    actual = F.col("actual")
    return [
        F.count_if(actual == 1).alias("positives"),
        F.count_if(actual == 0).alias("negatives"),
    ]


def _class_rates(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _with_rates(confusion_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    accuracy = ratio_or_zero(tp + tn, tp + fp + fn + tn)
    return confusion_df.withColumns({"accuracy": accuracy, **_class_rates(tp, fp, fn)})


def binary_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, and class 1 precision, recall and F1. Division by zero yields 0."""
    is_positive = F.col("actual") == 1
    predicted_positive = F.col("probability") > RISK_THRESHOLD
    confusion_df = (
        filter_valid_predictions(predictions)
        .groupBy(*by)
        .agg(
            F.count_if(is_positive & predicted_positive).alias("tp"),
            F.count_if(~is_positive & predicted_positive).alias("fp"),
            F.count_if(is_positive & ~predicted_positive).alias("fn"),
            F.count_if(~is_positive & ~predicted_positive).alias("tn"),
        )
    )
    return _with_rates(confusion_df)


def class_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support per actual or predicted class, with macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    neg_rates = _class_rates(tn, fn, fp)
    pos_rates = _class_rates(tp, fp, fn)
    num_neg, num_pos = tn + fp, tp + fn
    has_neg_class = num_neg + fn > 0
    has_pos_class = num_pos + fp > 0
    # An absent class has rates of 0, so it contributes nothing to either average.
    num_classes = has_neg_class.cast("int") + has_pos_class.cast("int")
    macro_avg = {
        name: (neg_rates[name] + pos_rates[name]) / num_classes for name in pos_rates
    }
    weighted_avg = {
        name: (neg_rates[name] * num_neg + pos_rates[name] * num_pos)
        / (num_neg + num_pos)
        for name in pos_rates
    }

    def build_report_row(
        item: str, rates: dict[str, Column], support: Column
    ) -> Column:
        rate_columns = (rate.alias(name) for name, rate in rates.items())
        return F.struct(
            F.lit(item).alias("item"), *rate_columns, support.alias("support")
        )

    report_rows = F.array(
        F.when(has_neg_class, build_report_row("0", neg_rates, num_neg)),
        F.when(has_pos_class, build_report_row("1", pos_rates, num_pos)),
        build_report_row("macro", macro_avg, num_neg + num_pos),
        build_report_row("weighted", weighted_avg, num_neg + num_pos),
    )
    return binary_metrics(predictions, by).select(
        *by, F.inline(F.array_compact(report_rows)), "accuracy"
    )


def roc_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve: the origin and one point per distinct probability, each with the class totals."""
    valid_df = filter_valid_predictions(predictions)
    counts_df = valid_df.groupBy(*by, "probability").agg(
        *_class_counts(), F.lit(1).alias("points")
    )
    measures = ["points", "positives", "negatives"]
    boundaries = range_boundaries(valid_df, "probability")
    cumulative_df = running_totals(
        counts_df, by, "probability", measures, boundaries, descending=True
    )

    def build_point(*values: Column) -> Column:
        return F.struct(
            *map(Column.alias, values, ("point_no", "threshold", "tp", "fp"))
        )

    zero = F.lit(0).cast("bigint")
    origin = build_point(zero, F.lit(None).cast("double"), zero, zero)
    current_point = build_point(
        *map(F.col, ("points", "probability", "positives", "negatives"))
    )
    curve_df = cumulative_df.select(
        *by,
        F.inline(
            F.when(F.col("points") == 1, F.array(origin, current_point)).otherwise(
                F.array(current_point)
            )
        ),
        F.col("all_positives").alias("positives"),
        F.col("all_negatives").alias("negatives"),
    )
    rates = F.try_divide("tp", "positives").alias("tpr"), F.try_divide(
        "fp", "negatives"
    ).alias("fpr")
    return curve_df.select(
        *by, "point_no", "threshold", "tp", "fp", *rates, "positives", "negatives"
    )


def _exact_product(left: Column, right: Column) -> Column:
    """Multiply as decimals, since pair counts overflow 64-bit integers at a few billion rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``binary_metrics`` and ``auc`` together. AUC is null unless both classes are present.

    AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counting as
    half. Pairs are counted from running totals, first within each probability range and then
    across ranges. A concordant pair scores 2 and a tie scores 1, so all counts remain integers.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")

    def count_positives_above(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(F.desc(order_by))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(positives).over(window) - positives

    def sum_above_threshold(count: Column) -> Column:
        return F.sum(F.when(F.col("probability") > RISK_THRESHOLD, count).otherwise(0))

    valid_df = filter_valid_predictions(predictions)
    counts_df = valid_df.groupBy(*by, "probability").agg(*_class_counts())
    range_totals_df = (
        with_range(counts_df, "probability", range_boundaries(valid_df, "probability"))
        .withColumn("above", count_positives_above([*by, RANGE], "probability"))
        .groupBy(*by, RANGE)
        .agg(
            F.sum(_exact_product(negatives, 2 * F.col("above") + positives)).alias(
                "score"
            ),
            sum_above_threshold(positives).alias("tp"),
            sum_above_threshold(negatives).alias("fp"),
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
        )
    )
    pair_score = F.sum("score") + F.sum(_exact_product(negatives, 2 * F.col("above")))
    max_pair_score = _exact_product(F.sum(negatives), 2 * F.sum(positives))
    totals_df = (
        range_totals_df.withColumn("above", count_positives_above(by, RANGE))
        .groupBy(*by)
        .agg(
            F.sum("tp").alias("tp"),
            F.sum("fp").alias("fp"),
            F.sum(positives - F.col("tp")).alias("fn"),
            F.sum(negatives - F.col("fp")).alias("tn"),
            F.try_divide(
                pair_score.cast("double"), max_pair_score.cast("double")
            ).alias("auc"),
        )
    )
    return _with_rates(totals_df).select(*by, *CONFUSION_COLUMNS, *RATE_COLUMNS, "auc")


def roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count for each class and the area under the ROC curve."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    class_counts = (tp + fn).alias("positives"), (fp + tn).alias("negatives")
    return evaluate(predictions, by).select(*by, *class_counts, "auc")


def approximate_roc_curve(
    predictions: DataFrame, by: Sequence[str], max_points: int = 1000
) -> DataFrame:
    """Downsample each ROC curve to the origin plus at most ``max_points`` exact points, and compute their AUC.

    A quantile sketch splits each class of each model into equal-frequency buckets. Each boundary and
    each interval between boundaries yields a point, which preserves steps caused by tied probabilities.
    Only the sketches and per-point counts are shuffled. Models missing either class produce no rows.
    """
    valid_df = filter_valid_predictions(predictions)
    probability = F.col("probability")
    num_buckets = max_points // 4
    quantile_levels = nested_literal(
        [i / num_buckets for i in range(1, num_buckets)], "array<double>"
    )
    class_quantiles = (
        F.percentile_approx(
            F.when(F.col("actual") == actual, probability),
            quantile_levels,
            SKETCH_ACCURACY,
        )
        for actual in (0, 1)
    )
    valid_df = valid_df.dropna(subset=list(by)).withColumn("model_key", F.xxhash64(*by))
    boundaries_df = (
        coalesce_for_sketching(valid_df)
        .groupBy("model_key")
        .agg(F.sort_array(F.array_union(*class_quantiles)).alias("cuts"))
    )
    bucketed_df = join_lookup(
        valid_df,
        materialize(boundaries_df.filter(F.col("cuts").isNotNull())),
        "model_key",
    )
    bucketed_df = with_bucket_index(
        bucketed_df, "cuts_below", probability, F.col("cuts"), 2 * (num_buckets - 1)
    )
    is_boundary = probability.eqNullSafe(F.get("cuts", "cuts_below"))
    bucket_counts_df = bucketed_df.groupBy(*by, "cuts_below", is_boundary).agg(
        F.min(probability).alias("threshold"), *_class_counts()
    )

    threshold_window = Window.partitionBy(*by).orderBy(F.desc("threshold"))
    full_window = threshold_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points_df = bucket_counts_df.select(
        *by,
        F.row_number().over(threshold_window).cast("bigint").alias("point_no"),
        "threshold",
        (
            F.sum("positives").over(threshold_window)
            / F.sum("positives").over(full_window)
        ).alias("tpr"),
        (
            F.sum("negatives").over(threshold_window)
            / F.sum("negatives").over(full_window)
        ).alias("fpr"),
    )
    width = F.col("fpr") - F.lag("fpr", default=0.0).over(threshold_window)
    height = (F.col("tpr") + F.lag("tpr", default=0.0).over(threshold_window)) / 2
    points_df = points_df.withColumn("area", width * height).withColumn(
        "auc", F.sum("area").over(full_window)
    )

    current_point = F.struct("point_no", "threshold", "tpr", "fpr")
    origin = nested_literal(
        {"point_no": 0, "tpr": 0, "fpr": 0},
        "point_no bigint, threshold double, tpr double, fpr double",
    )
    curve_points = F.when(
        F.col("point_no") == 1, F.array(origin, current_point)
    ).otherwise(F.array(current_point))
    return points_df.select(*by, F.inline(curve_points), "auc")
