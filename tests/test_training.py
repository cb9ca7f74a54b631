import json
import subprocess
import sys
import threading
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from creditloom.operators.sampling import stratified_folds
from creditloom.plans import customers as customer_queries
from creditloom.plans import sampling as sampling_queries
from creditloom.plans import training as queries
from creditloom.schema import (
    APPLICANT_FEATURES,
    BASIC_FEATURES,
    BEHAVIOUR_FEATURES,
    FEATURES,
    FEATURES_WITH_SCORES,
)
from tests import brute_force
from tests.support import make_df


def to_indexed_pandas(df, key="customer_id"):
    return df.toArrow().to_pandas().set_index(key).sort_index()


def compute_min_auc(data_dir, num_test_rows):
    """Return the minimum acceptable AUC: the best single-feature AUC minus a tolerance."""
    customers = brute_force.labeled_customers(data_dir)
    return (
        brute_force.best_single_feature_auc(
            customers[list(FEATURES)], customers.is_high_risk
        )
        - 0.02
        - num_test_rows**-0.5
    )


def assert_evaluated_on_valid_split(predictions, labels):
    brute_force.assert_is_stratified(labels, predictions.split)
    is_test = predictions.split == "test"
    np.testing.assert_allclose(
        predictions.test_auc,
        brute_force.auc(labels[is_test], predictions.probability[is_test]),
    )


def assert_near_optimum(predictions, features, labels, tolerance):
    is_training = predictions.split == "train"
    expected_probs = brute_force.fit_predict_probabilities(
        features[is_training], labels[is_training], features
    )
    assert np.abs(predictions.probability - expected_probs).mean() < tolerance


def test_logistic_regression_minimises_objective(spark, any_dir):
    terms = to_indexed_pandas(queries.train_logistic(spark, any_dir), "term").loc[
        [*FEATURES, "intercept"]
    ]
    customers = brute_force.labeled_customers(any_dir)
    features = customers[list(FEATURES)]
    labels = customers.is_high_risk
    scaled = brute_force.standardise(features, features)
    min_loss = brute_force.logistic_objective(
        scaled, labels, brute_force.fit_logistic_newton(scaled, labels)
    )
    assert brute_force.logistic_objective(
        scaled, labels, terms.coefficient.to_numpy()
    ) <= min_loss * (1 + 1e-5)

    medians = features.dropna(axis="columns", how="all").median().reindex(FEATURES)
    imputed = features.fillna(medians)
    expected = pd.DataFrame(
        {
            "fill_value": medians,
            "center": imputed.mean(),
            "spread": imputed.std(ddof=0).fillna(0),
        }
    )
    np.testing.assert_allclose(
        terms[expected.columns], expected.reindex(terms.index), atol=1e-12
    )
    assert (
        terms.coefficient[terms.spread == 0].eq(0).all()
        and terms.spread["unique_years"] == 0
    )


def test_baseline_model_fits_label_correlated_features_on_training_set(spark, any_dir):
    actual = to_indexed_pandas(queries.train_baseline_model(spark, any_dir))
    customers = brute_force.labeled_customers(any_dir)
    labels = customers.is_high_risk
    selected_features = [
        name for name in BASIC_FEATURES if abs(customers[name].corr(labels)) > 0.1
    ]
    assert set(actual.features) == {",".join(selected_features)}
    assert (actual.is_high_risk == labels).all() and (
        actual.predicted == (actual.probability > 0.5)
    ).all()
    assert_evaluated_on_valid_split(actual, labels)
    assert_near_optimum(actual, customers[selected_features], labels, 0.001)


def test_random_forest_meets_single_feature_auc_baseline_on_test_set(spark, any_dir):
    actual = to_indexed_pandas(queries.train_forest(spark, any_dir))
    assert_evaluated_on_valid_split(
        actual, brute_force.labeled_customers(any_dir).is_high_risk
    )
    assert (
        actual.probability.between(0, 1).all()
        and (actual.predicted == (actual.probability > 0.5)).all()
    )
    assert actual.test_auc.iloc[0] >= compute_min_auc(
        any_dir, actual.split.eq("test").sum()
    )


TWO_CORE_FOREST_SCRIPT = """
import json
from pyspark.sql import SparkSession
from tests.test_training import forest_probabilities

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print(json.dumps(forest_probabilities(spark)))
"""


def assert_valid_tuning_report(report, param_cols, params_by_complexity, num_rows):
    by_params = report.groupby(param_cols)
    assert by_params.fold.apply(sorted).tolist() == [[0, 1, 2, 3, 4]] * len(
        params_by_complexity
    )
    assert (
        by_params.fold_rows.sum().eq(num_rows).all()
        and report.total_rows.eq(num_rows).all()
    )
    np.testing.assert_allclose(report.mean_auc, by_params.fold_auc.transform("mean"))
    best_params = by_params.mean_auc.first().loc[params_by_complexity].idxmax()
    assert by_params.is_best.sum().to_dict() == {
        params: 5 * (params == best_params) for params in params_by_complexity
    }


def test_logistic_cross_validation_auc_matches_reference_per_fold(spark, any_dir):
    report = queries.tune_logistic(spark, any_dir).toPandas()
    customers = brute_force.labeled_customers(any_dir)
    assert_valid_tuning_report(report, "c", [0.1, 1.0, 10.0], len(customers))
    folds = to_indexed_pandas(sampling_queries.stratified_folds(spark, any_dir)).fold
    features = customers[list(FEATURES)]
    labels = customers.is_high_risk
    for row in report.itertuples():
        held_out = folds == row.fold
        expected_probs = brute_force.fit_predict_probabilities(
            features[~held_out], labels[~held_out], features[held_out], row.c
        )
        assert row.fold_auc == pytest.approx(
            brute_force.auc(labels[held_out], expected_probs), abs=0.001
        )


def test_registers_model_with_highest_auc(spark, data_dir):
    runs = to_indexed_pandas(
        queries.train_and_register_model(spark, data_dir), "model_type"
    )
    test_labels = (
        to_indexed_pandas(sampling_queries.stratified_split(spark, data_dir))
        .query("split == 'test'")
        .is_high_risk
    )
    logistic = runs.loc["logistic_regression"]
    forest = runs.loc["random_forest"]

    assert (
        logistic.c in (0.1, 1, 10)
        and np.isnan([logistic.trees, logistic.max_depth, forest.c]).all()
    )
    assert forest.trees in (50, 100) and forest.max_depth in (3, 5, 0)
    assert (
        runs.test_rows.eq(len(test_labels)).all()
        and (runs.tp + runs.fn).eq(test_labels.sum()).all()
    )
    np.testing.assert_allclose(runs.accuracy, (runs.tp + runs.tn) / runs.test_rows)
    assert runs[["auc", "cv_auc"]].min(axis=None) >= compute_min_auc(
        data_dir, len(test_labels)
    )
    assert list(runs.index[runs.is_registered]) == [runs.auc.idxmax()]


def test_roc_comparison_uses_same_test_set_for_both_models(spark, any_dir):
    curves = (
        queries.compare_model_roc(spark, any_dir).toPandas().sort_values("point_no")
    )
    labels = (
        to_indexed_pandas(sampling_queries.stratified_split(spark, any_dir))
        .query("split == 'test'")
        .is_high_risk
    )
    assert set(curves.model_type) == {"logistic_regression", "random_forest"}
    assert (
        curves.positives.eq(labels.sum()).all()
        and curves.negatives.eq((1 - labels).sum()).all()
    )
    for _, curve in curves.groupby("model_type"):
        assert ((curve.tp + curve.fp).diff().dropna() > 0).all()
        assert curve[["tpr", "fpr"]].iloc[[0, -1]].to_numpy().tolist() == [
            [0, 0],
            [1, 1],
        ]
        np.testing.assert_allclose(curve.auc, np.trapezoid(curve.tpr, curve.fpr))
        assert curve.auc.iloc[0] >= compute_min_auc(any_dir, len(labels))


def test_rfm_features_leak_rule_based_label(spark, any_dir):
    actual = to_indexed_pandas(
        queries.label_leakage_check(spark, any_dir), ["variant", "customer_id"]
    )
    customers = to_indexed_pandas(
        customer_queries.customer_features(spark, any_dir)
    ).astype(float)
    assert actual.loc["all"].split.equals(actual.loc["without_rfm"].split)
    for variant, feature_cols in {
        "all": FEATURES_WITH_SCORES,
        "without_rfm": BEHAVIOUR_FEATURES,
    }.items():
        assert_evaluated_on_valid_split(actual.loc[variant], customers.default_proxy)
        assert_near_optimum(
            actual.loc[variant],
            customers[list(feature_cols)],
            customers.default_proxy,
            0.002,
        )
    assert actual.loc["all"].test_auc.iloc[0] >= max(
        0.99, actual.loc["without_rfm"].test_auc.iloc[0]
    )


def test_reloaded_model_matches_original_scores_on_raw_applications(spark, any_dir):
    actual = to_indexed_pandas(
        queries.saved_model_scoring(spark, any_dir), "application_id"
    )
    customers = brute_force.labeled_customers(any_dir)
    applicants = (
        brute_force.load(any_dir, "applicants").set_index("application_id").sort_index()
    )

    def build_features(df):
        raw = df[list(APPLICANT_FEATURES)].astype(float)
        labels = customers.is_high_risk
        woe_columns = {
            f"{name}_woe": brute_force.woe_encode(customers[name], labels, raw[name])
            for name in raw
        }
        return raw.assign(**woe_columns)

    expected_probs = brute_force.fit_predict_probabilities(
        build_features(customers), customers.is_high_risk, build_features(applicants)
    )
    assert actual.notna().all(axis=None)
    assert (actual.fitted_probability - actual.risk_probability).abs().max() <= 1e-12
    assert np.abs(actual.risk_probability - expected_probs).mean() < 0.001
    assert (actual.credit_score == np.floor(850 - 550 * actual.risk_probability)).all()


def test_end_to_end_pipeline_predicts_cluster_label(spark, small_data_dir):
    actual = to_indexed_pandas(queries.transactions_to_decisions(spark, small_data_dir))
    clusters = to_indexed_pandas(customer_queries.rfm_clusters(spark, small_data_dir))
    common_cols = ["frequency", "recency", "monetary", "cluster"]
    assert (
        actual[common_cols].equals(clusters[common_cols])
        and (actual.proxy_label == clusters.is_high_risk).all()
    )
    brute_force.assert_is_stratified(actual.proxy_label, actual.split)
    assert (
        actual.model_type.nunique() == 1
        and (actual.is_high_risk == (actual.risk_probability > 0.5)).all()
    )
    assert brute_force.auc(actual.proxy_label, actual.risk_probability) >= 0.97
