"""Tests for the training and reporting jobs that read a saved model matrix."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from creditloom.jobs import lending_chain
from creditloom.jobs.feature_reports import report_on_features
from creditloom.models.registry import ModelRegistry
from creditloom.models.risk_model import RiskModel
from creditloom.plans import customers_sql
from creditloom.plans import training as queries
from creditloom.sources.tables import open_features, write_csv
from tests import brute_force
from tests.support import (
    assert_follows_loan_rule,
    assert_same_rows,
    run_sql,
    run_with_output,
    make_df,
)

MODEL_FAMILIES = ["logistic_regression", "random_forest"]


def read_saved_matrix(output_dir):
    parts = (
        pd.read_csv(file, float_precision="round_trip")
        for file in (output_dir / "matrix").glob("*.csv")
    )
    return pd.concat(parts).set_index("customer_id").sort_index()


def compute_min_auc(matrix, label_col, num_test_rows):
    scaled_cols = [name for name in matrix if f"{name}_woe" in matrix]
    return (
        brute_force.best_single_feature_auc(matrix[scaled_cols], matrix[label_col])
        - 0.02
        - num_test_rows**-0.5
    )


def extract_stage_params(stages):
    return [
        {param.name: value for param, value in stage.extractParamMap().items()}
        for stage in stages
    ]


@pytest.fixture(scope="module")
def chain(spark, small_data_dir, tmp_path_factory):
    return run_with_output(
        spark,
        queries.saved_matrix_to_decisions,
        small_data_dir,
        tmp_path_factory.mktemp("chain"),
    )


@pytest.fixture(scope="module")
def reported(spark, small_data_dir, tmp_path_factory):
    return run_with_output(
        spark,
        queries.report_saved_matrix,
        small_data_dir,
        tmp_path_factory.mktemp("reports"),
    )


def test_raw_feature_scores_match_matrix_scores_and_all_customers_get_offers(
    chain, small_data_dir
):
    actual = chain.result.toPandas().set_index("customer_id").sort_index()
    matrix = read_saved_matrix(chain.folder)
    customers = (
        run_sql(customers_sql.CUSTOMER_RFM, small_data_dir)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert (
        actual.index.equals(customers.index) and actual.risk_probability.notna().all()
    )
    for name in ("cluster", "proxy_label", "split", "matrix_probability"):
        assert actual[name].isna().equals(customers.recency.isna())
    assert_follows_loan_rule(actual)

    matched = actual.loc[matrix.index]
    assert (matched.proxy_label == matrix.is_high_risk).all() and (
        matched.proxy_label == (matched.cluster == 0)
    ).all()
    np.testing.assert_allclose(
        matched.risk_probability, matched.matrix_probability, atol=1e-9, rtol=0
    )
    brute_force.assert_is_stratified(matched.proxy_label, matched.split)
    test_set = matched[matched.split == "test"]
    min_auc = compute_min_auc(matrix, "is_high_risk", len(test_set))
    assert brute_force.auc(test_set.proxy_label, test_set.matrix_probability) >= min_auc


def test_registry_records_both_model_families_with_saved_encoding_and_all_features(
    spark, chain
):
    registry = ModelRegistry(spark, str(chain.folder / "registry"))
    runs = registry.runs().toPandas()
    encoding = PipelineModel.load(str(chain.folder / "encoding")).stages
    assert (
        sorted(runs.model_type) == MODEL_FAMILIES
        and runs.is_tuned.all()
        and runs.auc.notna().all()
    )
    assert spark.read.parquet(f"{registry.folder}/class_reports").count() == 2 * 4
    best_run = runs.sort_values(["auc", "run_id"], ascending=[False, True]).iloc[0]
    assert (registry.entry()["run_id"], chain.result.first().model_type) == (
        best_run.run_id,
        best_run.model_type,
    )
    for model in (
        RiskModel.load(registry.model_path(run_id)) for run_id in runs.run_id
    ):
        assert extract_stage_params(
            model.pipeline.stages[: len(encoding)]
        ) == extract_stage_params(encoding)
        assert model.for_matrix_rows().features == list(
            read_saved_matrix(chain.folder).columns[:-1]
        )


def test_matrix_round_trip_preserves_ids_and_values(spark, tmp_path):
    ids = [
        "",
        "NULL",
        "n/a",
        " a ",
        "007",
        'two\nlines, "quoted"',
        "carriage\rreturn",
        "back\\slash",
    ]
    rows = [(customer_id, i / 3 or None, -i / 7) for i, customer_id in enumerate(ids)]
    matrix_df = make_df(
        spark, rows, "customer_id string, recency double, recency_woe double"
    )
    write_csv(matrix_df, str(tmp_path))
    assert_same_rows(open_features(spark, str(tmp_path)), matrix_df, tolerance=0)


def test_scoring_resumes_without_reading_transactions(spark, chain, tmp_path):
    shutil.copytree(chain.folder, tmp_path / "copy")
    resumed_df = lending_chain.run_matrix_chain(
        spark, "not read again", str(tmp_path / "copy"), "scoring"
    )
    assert_same_rows(resumed_df, chain.result)


def test_summary_ranks_all_features_by_information_value(reported):
    summary = reported.result.toPandas()
    matrix = read_saved_matrix(reported.folder)
    ranking = summary[summary.report == "iv"].sort_values("iv_rank")
    columns = {
        name: matrix[name].round(9) if name.endswith("_woe") else matrix[name]
        for name in matrix.columns[:-1]
    }
    expected_iv = {
        name: brute_force.information_value(column, matrix.default_proxy)
        for name, column in columns.items()
    }
    assert ranking["item"].tolist() == sorted(
        expected_iv, key=lambda name: (round(expected_iv[name], 9), name)
    )
    np.testing.assert_allclose(ranking.iv, ranking["item"].map(expected_iv), atol=1e-12)
    assert (ranking.is_useful == (ranking.iv > 0.02)).all() and summary.rows_used.eq(
        len(matrix)
    ).all()
    assert summary.notna().sum(axis=1).groupby(summary.report).max().to_dict() == {
        "cluster": 8,
        "iv": 6,
        "model": 6,
    }


def test_cluster_profiles_use_matrix_units(spark, reported):
    clusters = reported.result.where("report = 'cluster'").sort("item").toPandas()
    matrix = read_saved_matrix(reported.folder)
    rfm_features = matrix.reindex(
        columns=["recency", "frequency", "monetary"], fill_value=0.0
    )
    centroids = clusters[[f"mean_{name}" for name in rfm_features]].to_numpy()
    assignments = brute_force.squared_distances(
        rfm_features.to_numpy(), centroids
    ).argmin(axis=1)
    assert (
        clusters["item"].tolist() == ["0", "1", "2"]
        and clusters.mean_frequency.is_monotonic_increasing
    )
    assert clusters.customers.tolist() == np.bincount(assignments).tolist()
    np.testing.assert_allclose(
        centroids, rfm_features.groupby(assignments).mean(), atol=1e-9
    )
    np.testing.assert_allclose(
        clusters.high_risk_rate, matrix.default_proxy.groupby(assignments).mean()
    )

    scatter_points = pd.read_parquet(reported.folder / "reports" / "cluster_scatter")
    assert (
        scatter_points.groupby("cluster").customers.sum().tolist()
        == clusters.customers.tolist()
    )


def test_full_roc_curves_are_written_and_summarised_for_both_models(reported):
    models = reported.result.where("report = 'model'").toPandas().set_index("item")
    curves = pd.read_parquet(reported.folder / "reports" / "model_roc").sort_values(
        "point_no"
    )
    matrix = read_saved_matrix(reported.folder)
    assert sorted(models.index) == MODEL_FAMILIES
    for model_type, curve in curves.groupby("model_type"):
        metrics = models.loc[model_type]
        assert (curve.tp.iloc[-1], curve.fp.iloc[-1]) == (
            metrics.positives,
            metrics.negatives,
        )
        assert metrics.auc == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))
        assert metrics.auc >= compute_min_auc(
            matrix, "default_proxy", metrics.positives + metrics.negatives
        )


def test_reports_run_on_standalone_matrix_with_missing_rfm_columns(
    spark, reported, tmp_path
):
    partial_matrix = read_saved_matrix(reported.folder)[
        ["monetary", "monetary_woe", "default_proxy"]
    ]
    partial_matrix.rename(columns={"default_proxy": "outcome"}).to_csv(
        tmp_path / "matrix.csv"
    )
    reports = report_on_features(
        spark, str(tmp_path / "matrix.csv"), str(tmp_path / "reports"), "outcome"
    )
    assert reports["summary"].count() == 2 + 3 + 2
    assert (
        reports["cluster_profile"]
        .where("mean_recency = 0 AND mean_frequency = 0")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="_woe column"):
        report_on_features(
            spark, spark.range(1).toDF("default_proxy"), str(tmp_path / "reports")
        )
