import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.operators import metrics
from creditloom.sources.tables import read_table
from tests.support import collect_by_key, make_df


def run(spark, *rows):
    return make_df(
        spark,
        [(1, *row) for row in rows],
        "run_id bigint, actual bigint, probability double",
    )


def test_auc_gives_tied_pairs_half_weight(spark):
    predictions = run(spark, (1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1))
    assert tuple(metrics.roc_auc(predictions, ["run_id"]).first()) == (1, 2, 2, 0.875)
    points = [
        (row.threshold, row.tpr, row.fpr)
        for row in sorted(metrics.roc_curve(predictions, ["run_id"]).collect())
    ]
    assert points == [(None, 0, 0), (0.9, 0.5, 0), (0.5, 1, 0.5), (0.1, 1, 1)]


def test_auc_without_grouping_keys(spark):
    assert (
        metrics.roc_auc(run(spark, (1, 0.2), (0, 0.7), (0, 0.1)), []).first().auc == 0.5
    )


def test_single_class_run_has_null_auc_and_zero_precision_and_recall(spark):
    predictions = run(spark, (0, 0.5), (0, 0.2))
    result = metrics.evaluate(predictions, ["run_id"]).first()
    assert (
        result.tn,
        result.accuracy,
        result.precision,
        result.recall,
        result.f1,
        result.auc,
    ) == (2, 1, 0, 0, 0, None)
    report = collect_by_key(metrics.class_report(predictions, ["run_id"]), "item")
    assert {item: row["f1"] for item, row in report.items()} == {
        "0": 1,
        "macro": 1,
        "weighted": 1,
    }


def assert_close_to_exact_curves(predictions):
    exact_curves = (
        metrics.roc_curve(predictions, ["run_id"])
        .dropna(subset=["tpr", "fpr"])
        .toArrow()
        .to_pandas()
    )
    approx_curves = (
        metrics.approximate_roc_curve(predictions, ["run_id"])
        .toPandas()
        .sort_values("point_no")
    )
    assert set(approx_curves.run_id) == set(exact_curves.run_id)
    for run_id, approx in approx_curves.groupby("run_id"):
        exact = exact_curves[exact_curves.run_id == run_id].sort_values("point_no")
        assert list(approx.point_no) == list(range(len(approx))) and len(approx) <= 1001
        assert (
            approx.threshold.iloc[1:].is_monotonic_decreasing
            and approx.threshold.is_unique
        )
        assert (approx.tpr.iloc[-1], approx.fpr.iloc[-1]) == (1, 1)
        assert len(approx.merge(exact, on=["threshold", "tpr", "fpr"])) == len(approx)

        assert list(approx.auc) == pytest.approx(
            [np.trapezoid(approx.tpr, approx.fpr)] * len(approx)
        )
        assert approx.auc.iloc[0] == pytest.approx(
            np.trapezoid(exact.tpr, exact.fpr), abs=0.002
        )
        prev_idx = (
            np.searchsorted(
                approx.tpr + approx.fpr, exact.tpr + exact.fpr, side="right"
            )
            - 1
        )
        assert (
            np.abs(
                exact[["tpr", "fpr"]].to_numpy()
                - approx[["tpr", "fpr"]].to_numpy()[prev_idx]
            ).max()
            <= 0.02
        )


def test_approximate_roc_is_close_to_exact_on_holdout_predictions(spark, any_dir):
    assert_close_to_exact_curves(read_table(spark, any_dir, "holdout_predictions"))


def test_approximate_roc_handles_clustered_scores_ties_and_class_imbalance(spark):
    df = spark.range(120_000).select(
        (F.col("id") % 3).alias("run_id"), F.rand(1).alias("u"), F.rand(2).alias("v")
    )
    actual = F.expr("CAST(v < IF(run_id = 2, u * u / 100, u) AS BIGINT)").alias(
        "actual"
    )
    probability = F.expr(
        "array(0.5 + u * 1e-9, IF(u > 0.3 AND u < 0.8, 0.5, u), u)[run_id]"
    )
    assert_close_to_exact_curves(
        df.select("run_id", actual, probability.alias("probability"))
    )
