"""Queries that fit and tune risk models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import training
from creditloom.jobs.feature_reports import report_on_features
from creditloom.jobs.features import build_rule_model_matrix
from creditloom.jobs.lending_chain import (
    run_baseline_chain,
    run_lending_chain,
    run_matrix_chain,
)
from creditloom.models import classifiers, evaluation
from creditloom.models.families import Family, ForestFamily, LogisticFamily
from creditloom.models.preprocessing import FeatureList, WoeEncoder, woe_name
from creditloom.models.risk_model import RiskModel
from creditloom.models.scorecard import Scorecard
from creditloom.models.tuning import tune
from creditloom.operators.customers import modelling_features
from creditloom.operators.decisions import OFFER, with_decision
from creditloom.operators.sampling import stratified_split, get_train_rows
from creditloom.schema import (
    APPLICANT_FEATURES,
    BEHAVIOUR_FEATURES,
    CUSTOMER_KEY,
    FEATURES,
    FEATURES_WITH_SCORES,
    RISK_LABEL,
    RULE_LABEL,
)
from creditloom.sources.storage import new_output_folder
from creditloom.sources.tables import read_table


def _read_labeled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_customers")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's row count and the weight that corrects for class imbalance."""
    return classifiers.class_weights(
        _read_labeled_customers(spark, data_dir), RISK_LABEL
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression on all customers, save it and return its coefficients."""
    model = LogisticFamily(FEATURES).fit(_read_labeled_customers(spark, data_dir))
    model.save(new_output_folder(spark, "logistic"))
    return Scorecard.from_model(model).coefficients(spark)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted random forest on the training set, save it and score all customers."""
    split = stratified_split(
        _read_labeled_customers(spark, data_dir), CUSTOMER_KEY, RISK_LABEL
    )
    model = ForestFamily(FEATURES).fit(get_train_rows(split))
    model.save(new_output_folder(spark, "forest"))
    predictions = evaluation.with_test_auc(
        evaluation.predict({ForestFamily.name: model}, split, RISK_LABEL)
    )
    return predictions.drop("model").withColumnRenamed("actual", RISK_LABEL)


def _run_tuning(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    tuning_result = tune(family, _read_labeled_customers(spark, data_dir))
    tuning_result.model.save(new_output_folder(spark, family.name))
    return tuning_result.report


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic regression penalty, and save the best model refitted on all customers."""
    return _run_tuning(spark, data_dir, LogisticFamily(FEATURES))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree count and depth, and save the best random forest refitted on all customers."""
    return _run_tuning(spark, data_dir, ForestFamily(FEATURES))


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline training job and return every customer's prediction."""
    output_dir = new_output_folder(spark, "baseline")
    return training.train_baseline_model(
        spark, _read_labeled_customers(spark, data_dir), output_dir
    )


def train_and_register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tuning job and return each model family's best hyperparameters and test metrics."""
    output_dir = new_output_folder(spark, "registry")
    runs = training.train_and_register_model(
        spark, _read_labeled_customers(spark, data_dir), output_dir
    )
    return runs.drop(
        "run_id", "session_id", "started_at", "is_tuned", "min_leaf_share", "partitions"
    )


def transactions_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from transactions to an offer for every customer."""
    transactions = read_table(spark, data_dir, "transactions")
    return run_lending_chain(
        spark, transactions, new_output_folder(spark, "lending_chain")
    )


def saved_matrix_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and train on the cluster-label matrix, then generate offers from raw features with the registered model."""
    transactions = read_table(spark, data_dir, "transactions")
    return run_matrix_chain(
        spark, transactions, new_output_folder(spark, "matrix_chain")
    )


def exports_to_baseline_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline model from raw exports and return its decisions for customers and applications."""
    exports, applicants = (
        read_table(spark, data_dir, name) for name in ("export_lines", "applicants")
    )
    return run_baseline_chain(
        spark, exports, applicants, new_output_folder(spark, "baseline_chain")
    )


def report_saved_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rule-label matrix, write feature reports from the saved file and return their summary."""
    output_dir = new_output_folder(spark, "matrix_reports")
    build_rule_model_matrix(
        spark, read_table(spark, data_dir, "transactions"), output_dir
    )
    return report_on_features(
        spark, f"{output_dir}/matrix", f"{output_dir}/reports", RULE_LABEL
    )["summary"]


def compare_model_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out ROC curves for untuned logistic regression and random forest models."""
    return evaluation.compare_roc_curves(
        _read_labeled_customers(spark, data_dir), FEATURES, RISK_LABEL
    )


def label_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for label leakage by training with and without the RFM columns used to derive the rule label."""
    customers = modelling_features(read_table(spark, data_dir, "transactions"))
    feature_sets = {"all": FEATURES_WITH_SCORES, "without_rfm": BEHAVIOUR_FEATURES}
    return evaluation.compare_feature_sets(customers, feature_sets, RULE_LABEL)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw applications with a model before and after a save/load round trip."""
    labeled_customers = _read_labeled_customers(spark, data_dir)
    woe_model = WoeEncoder(inputCols=APPLICANT_FEATURES, labelCol=RISK_LABEL).fit(
        labeled_customers
    )
    family = LogisticFamily([*APPLICANT_FEATURES, *map(woe_name, APPLICANT_FEATURES)])
    preprocessor = PipelineModel([FeatureList(inputCols=APPLICANT_FEATURES), woe_model])
    fitted_model = family.fit(preprocessor.transform(labeled_customers)).behind(
        preprocessor
    )

    model_dir = new_output_folder(spark, "applicant_model")
    fitted_model.save(model_dir)
    scored = fitted_model.score(read_table(spark, data_dir, "applicants"))
    rescored = RiskModel.load(model_dir).score(
        scored.withColumnRenamed("probability", "fitted_probability")
    )
    return with_decision(rescored).select(
        "application_id", "fitted_probability", "risk_probability", *OFFER
    )
