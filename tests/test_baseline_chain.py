import numpy as np
import pandas as pd
import pytest

from creditloom.cli import main
from creditloom.models.risk_model import RiskModel
from creditloom.plans import customers_sql
from creditloom.plans.training import exports_to_baseline_decisions
from creditloom.schema import BASIC_FEATURES
from creditloom.sources.tables import table_path
from tests import brute_force
from tests.support import assert_follows_loan_rule, run_sql, run_with_output


@pytest.fixture(scope="module")
def chain(spark, data_dir, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("chain")
    decisions_df, output_dir = run_with_output(
        spark, exports_to_baseline_decisions, data_dir, output_root
    )
    return (
        decisions_df.toPandas().set_index(["kind", "subject_id"]).sort_index(),
        output_dir,
    )


def test_customer_and_applicant_scores_match_reference_model(chain, data_dir):
    decisions_pdf, _ = chain
    customers_pdf = (
        run_sql(customers_sql.CREDIT_FEATURES, data_dir)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    applicants_pdf = (
        brute_force.load(data_dir, "applicants")
        .astype({"application_id": str})
        .set_index("application_id")
    )
    labels = customers_pdf.default_proxy
    split = decisions_pdf.loc["customer"].split
    selected_cols = [
        name for name in BASIC_FEATURES if abs(customers_pdf[name].corr(labels)) > 0.1
    ]
    assert (
        set(decisions_pdf.features) == {",".join(selected_cols)}
        and (decisions_pdf.loc["customer"].default_proxy == labels).all()
    )
    assert (
        decisions_pdf.loc["applicant"][["default_proxy", "split"]].isna().all(axis=None)
    )
    brute_force.assert_is_stratified(labels, split)

    def predict_reference(pdf):
        return brute_force.fit_predict_probabilities(
            customers_pdf[selected_cols][split == "train"],
            labels[split == "train"],
            pdf,
        )

    aligned_pdf = applicants_pdf.sort_index().reindex(
        columns=selected_cols, fill_value=0
    )
    has_nulls = aligned_pdf.isna().any(axis=1)
    assert has_nulls.any() and not set(selected_cols) <= set(applicants_pdf.columns)
    np.testing.assert_allclose(
        decisions_pdf.loc["customer"].risk_probability,
        predict_reference(customers_pdf[selected_cols]),
        atol=0.005,
    )
    assert decisions_pdf.loc["applicant"].risk_probability.isna().equals(has_nulls)
    assert (
        np.abs(
            decisions_pdf.loc["applicant"].risk_probability
            - predict_reference(aligned_pdf)
        ).mean()
        < 0.001
    )
    assert_follows_loan_rule(decisions_pdf)


def test_run_metadata_is_saved_with_model(spark, chain):
    decisions_pdf, output_dir = chain
    run = spark.read.parquet(f"{output_dir}/baseline/run").first()
    test_pdf = decisions_pdf[decisions_pdf.split == "test"]
    assert set(decisions_pdf.test_auc) == {run.test_auc}
    assert run.test_auc == pytest.approx(
        brute_force.auc(test_pdf.default_proxy, test_pdf.risk_probability)
    )
    assert (run.min_score, run.max_score, len(run.loan_tiers)) == (300, 850, 3)
    assert RiskModel.load(
        f"{output_dir}/baseline/model"
    ).features == run.features.split(",")
    assert spark.read.parquet(f"{output_dir}/baseline/class_report").count() == 4


def test_cli_retrains_from_saved_features_with_excluded_columns(
    chain, data_dir, tmp_path
):
    (tmp_path / "features").symlink_to(chain[1] / "features")
    options = (
        "--applications",
        table_path(data_dir, "applicants"),
        "--start-at",
        "training",
        "--exclude",
        "recency",
    )
    main(["baseline-chain", "not read again", str(tmp_path), *options])
    (features,) = pd.read_parquet(tmp_path / "decisions").features.unique()
    assert "rfm_score" in features and "recency" not in features
