import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from creditloom.models.preprocessing import (
    FeatureList,
    MedianImputer,
    PopulationScaler,
    WoeEncoder,
)
from creditloom.operators import correlation, evidence
from creditloom.operators.columns import numeric_columns
from creditloom.operators.quantiles import exact_quantiles
from creditloom.plans import customers as customer_queries
from creditloom.plans import encoding as queries
from creditloom.schema import FEATURES, FEATURES_WITH_SCORES
from tests import brute_force
from tests.support import NAN, collect_by_key, collect_column, make_df


def make_labeled_df(spark, values, labels):
    rows = [
        (i, None if x is None else float(x), y)
        for i, (x, y) in enumerate(zip(values, labels))
    ]
    return make_df(spark, rows, "id bigint, x double, y bigint")


def compute_information_value(df):
    return evidence.information_value(df, exact_quantiles(df, ["x"], 10), "y").first()


def test_single_class_bins_have_zero_iv(spark):
    result = compute_information_value(
        make_labeled_df(spark, [1, 2, 3, 4, 5], [0, 0, 1, 1, 0])
    )
    assert (result.bins_used, result.iv, result.iv_standard) == (0, 0.0, 0.0)


def test_iv_terms_can_cancel_unlike_standard_iv(spark):
    result = compute_information_value(
        make_labeled_df(spark, [1, 1, 1, 1, 2, 2, 2, 2], [1, 1, 1, 0, 1, 0, 0, 0])
    )
    assert (result.iv, result.iv_standard) == pytest.approx((0, math.log(3)))


def test_selection_falls_back_to_all_features_when_none_is_informative(spark):
    df = make_labeled_df(spark, [1, 2, 3, 4], [1, 1, 1, 1])
    selected = collect_by_key(
        evidence.select_features_by_iv(df, exact_quantiles(df, ["x", "id"], 10), "y"),
        "feature_no",
    )
    assert [
        (row["feature"], row["is_fallback"]) for _, row in sorted(selected.items())
    ] == [("x", True), ("id", True)]


def test_frozen_and_rebinned_woe_differ_when_ties_merge_bins(spark):
    df = make_labeled_df(
        spark, [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6], [1, 1, 1, 1, 0, 0, 0, 1, 0, 0, 0]
    )
    encoder = WoeEncoder(inputCols=["x"], labelCol="y").fit(df)
    low_bin_woe, middle_bin_woe = -0.470004, -0.182322
    frozen = collect_column(encoder.transform(df), "x_woe", "id")
    rebinned = collect_column(
        encoder.transform(df, {encoder.rebin: True}), "x_woe", "id"
    )
    assert frozen == pytest.approx(
        [low_bin_woe] * 7 + [middle_bin_woe] * 2 + [0, 0], abs=1e-6
    )
    assert rebinned == pytest.approx([low_bin_woe] * 7 + [middle_bin_woe] * 4, abs=1e-6)

    unseen_df = make_labeled_df(spark, [-50, 50, None, NAN], [0] * 4)
    assert collect_column(encoder.transform(unseen_df), "x_woe", "id") == pytest.approx(
        [low_bin_woe, 0, 0, 0], abs=1e-6
    )


def test_single_class_label_gives_zero_woe(spark):
    df = make_labeled_df(spark, [1, 2, 3, 4], [0, 0, 0, 0])
    assert (
        collect_column(
            WoeEncoder(inputCols=["x"], labelCol="y").fit(df).transform(df),
            "x_woe",
            "id",
        )
        == [0.0] * 4
    )


def test_imputer_interpolates_median_and_scaler_uses_population_stddev(spark):
    df = make_labeled_df(spark, [1, 2, 3, 10, None], [0] * 5)
    imputed_df = MedianImputer(inputCols=["x"]).fit(df).transform(df)
    assert collect_column(imputed_df, "x", "id") == [1, 2, 3, 10, 2.5]
    scaled_df = PopulationScaler(inputCols=["x"]).fit(imputed_df).transform(imputed_df)
    assert collect_column(scaled_df, "x", "id") == pytest.approx(
        [(x - 3.7) / 3.218695 for x in (1, 2, 3, 10, 2.5)]
    )


def test_alignment_zero_fills_missing_columns_and_converts_nan_to_null(spark):
    aligned_df = FeatureList(inputCols=["x", "absent"]).transform(
        make_labeled_df(spark, [1, NAN], [0, 0])
    )
    assert [(row.x, row.absent) for row in aligned_df.orderBy("id").collect()] == [
        (1.0, 0.0),
        (None, 0.0),
    ]


def test_numeric_columns_raises_without_numeric_features(spark):
    df = make_df(spark, [], "name string, x float, y bigint")
    assert numeric_columns(df, exclude=["y"]) == ["x"]
    with pytest.raises(ValueError, match="no numeric"):
        numeric_columns(df, exclude=["x", "y"])


def test_correlation_is_numerically_stable_with_large_offset(spark):
    df = spark.range(1000, numPartitions=7).select(
        (F.col("id") + 1e12).alias("x"), (-F.col("id")).alias("y")
    )
    assert correlation.target_correlation(
        df, ["x"], "y"
    ).first().correlation == pytest.approx(-1, abs=1e-9)


def assert_matrix_was_fitted_on(matrix_pdf, features_pdf, train_labels):
    train_pdf = features_pdf.loc[train_labels.index]
    selected_cols = [
        name
        for name in features_pdf
        if brute_force.information_value(train_pdf[name], train_labels) > 0.01
    ]
    scaled_pdf, woe_pdf = (
        matrix_pdf.pivot(index="customer_id", columns="feature", values=name)
        for name in ("scaled", "woe")
    )
    assert sorted(scaled_pdf.columns) == sorted(selected_cols)
    assert list(scaled_pdf.index) == list(features_pdf.index)
    np.testing.assert_allclose(
        scaled_pdf[selected_cols],
        brute_force.standardise(train_pdf, features_pdf)[selected_cols],
        atol=1e-7,
    )
    for name in selected_cols:
        expected = brute_force.woe_encode(
            train_pdf[name], train_labels, features_pdf[name]
        )
        np.testing.assert_allclose(woe_pdf[name], expected, atol=1e-9)


def test_holdout_matrix_is_fitted_on_training_rows_only(spark, any_dir):
    matrix_pdf = queries.holdout_model_matrix(spark, any_dir).toPandas()
    customers_pdf = brute_force.labeled_customers(any_dir)
    split = matrix_pdf.groupby("customer_id").split.first()
    brute_force.assert_is_stratified(customers_pdf.is_high_risk, split)
    assert_matrix_was_fitted_on(
        matrix_pdf,
        customers_pdf[list(FEATURES)],
        customers_pdf.is_high_risk[split == "train"],
    )


def test_cluster_matrix_is_fitted_on_cluster_labels(spark, any_dir):
    matrix_pdf = queries.build_cluster_model_matrix(spark, any_dir).toPandas()
    customers_pdf = (
        customer_queries.customer_features(spark, any_dir)
        .where(F.col("recency").isNotNull())
        .toPandas()
    )
    features_pdf = (
        customers_pdf.set_index("customer_id")
        .sort_index()[list(FEATURES_WITH_SCORES)]
        .astype(float)
    )
    labels_pdf = matrix_pdf.groupby("customer_id")[["cluster", "is_high_risk"]].first()
    clusters_pdf = (
        customer_queries.rfm_clusters(spark, any_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert labels_pdf.equals(clusters_pdf[["cluster", "is_high_risk"]])
    assert_matrix_was_fitted_on(
        matrix_pdf,
        features_pdf.round({"amount_std": 6, "avg_amount": 6}),
        labels_pdf.is_high_risk,
    )


def test_approx_woe_bins_have_near_quintile_edges_and_exact_counts(spark, any_dir):
    woe_pdf = queries.approx_woe_fit(spark, any_dir).toPandas().sort_values("bin")
    customers_pdf = brute_force.labeled_customers(any_dir)
    assert set(woe_pdf.feature) == {
        name for name in FEATURES if customers_pdf[name].nunique() > 1
    }
    for name, bins_pdf in woe_pdf.groupby("feature"):
        values, edges = customers_pdf[name].dropna(), [
            bins_pdf.lower_edge.iloc[0],
            *bins_pdf.upper_edge,
        ]
        assert (edges[0], edges[-1], edges[:-1]) == (
            values.min(),
            values.max(),
            list(bins_pdf.lower_edge),
        )
        tolerance = 0.005 + 1 / len(values)
        for quantile in (0.2, 0.4, 0.6, 0.8):
            assert any(
                (values < e).mean() <= quantile + tolerance
                and (values <= e).mean() >= quantile - tolerance
                for e in edges
            )
        bin_counts = (
            brute_force.bins(values, edges)
            .value_counts()
            .reindex(bins_pdf.bin, fill_value=0)
        )
        assert list(bins_pdf.events + bins_pdf.non_events) == list(bin_counts)
        expected = brute_force.compute_woe_table(
            customers_pdf[name], customers_pdf.is_high_risk, edges
        ).woe
        np.testing.assert_allclose(
            bins_pdf.woe, expected.reindex(bins_pdf.bin, fill_value=0), atol=1e-12
        )
