"""End-to-end pipelines that label customers, train a model and generate loan offers.

Stages exchange data only through the files saved in ``output``. To resume an interrupted run, set
``start_at`` to the stage that did not finish.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.jobs.features import (
    build_cluster_labels,
    build_cluster_model_matrix,
    build_credit_features,
)
from creditloom.jobs.scoring import compute_decisions, score_table
from creditloom.jobs.training import (
    train_and_register_model,
    train_baseline_model,
    train_on_matrix,
)
from creditloom.models.families import Setting
from creditloom.models.registry import ModelRegistry
from creditloom.models.risk_model import RiskModel
from creditloom.operators.decisions import OFFER
from creditloom.operators.sampling import stratified_split
from creditloom.scale import with_short_methods
from creditloom.schema import (
    BASIC_BEHAVIOUR_FEATURES,
    CUSTOMER_KEY,
    FEATURES_WITH_SCORES,
    RFM_MEASURES,
    RFM_SCORES,
    RISK_LABEL,
    RULE_LABEL,
)
from creditloom.sources.tables import Source, open_features, write_table

STAGES = ("features", "training", "scoring")


def _get_stages_from(start_at: str) -> Sequence[str]:
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}.")
    return STAGES[STAGES.index(start_at) :]


@with_short_methods
def run_lending_chain(
    spark: SparkSession,
    transactions: Source,
    output: str,
    start_at: str = STAGES[0],
    param_grids: Mapping[str, Sequence[Setting]] | None = None,
    **training: Any,
) -> DataFrame:
    """Write ``customers``, ``registry`` and ``decisions`` in order, and return the decisions.

    Feature selection and encoding are fitted on training rows only. ``param_grids`` and ``training`` are
    passed to ``train_and_register_model``.
    """
    stages = _get_stages_from(start_at)
    customers_path = f"{output}/customers"
    registry = ModelRegistry(spark, f"{output}/registry")

    if "features" in stages:
        build_cluster_labels(spark, transactions, output)
    if "training" in stages:
        train_and_register_model(
            spark,
            customers_path,
            registry.folder,
            RISK_LABEL,
            FEATURES_WITH_SCORES,
            param_grids,
            **training,
        )

    latest_entry = registry.entry()
    customers = (
        stratified_split(spark.read.parquet(customers_path), CUSTOMER_KEY, RISK_LABEL)
        .withColumnRenamed(RISK_LABEL, "proxy_label")
        .withColumn("model_type", F.lit(latest_entry["model_type"]))
    )
    passthrough_cols = (
        CUSTOMER_KEY,
        *RFM_MEASURES,
        "cluster",
        "proxy_label",
        "split",
        "model_type",
    )
    return score_table(
        spark,
        registry.load(latest_entry["model_version"]),
        customers,
        output,
        passthrough_cols,
    )


@with_short_methods
def run_matrix_chain(
    spark: SparkSession,
    transactions: Source,
    output: str,
    start_at: str = STAGES[0],
    **training: Any,
) -> DataFrame:
    """Save the cluster ``matrix``, train on it, add the model to ``registry``, and write and return ``decisions``.

    ``training`` is passed to ``train_on_matrix``. Every customer with a purchase gets an offer based on raw
    features, including those excluded from the matrix for missing recency. Customers in the matrix also get
    ``cluster``, ``proxy_label``, ``split`` and ``matrix_probability``, the prediction for their saved row. It equals
    ``risk_probability`` as long as there is no training-serving skew in the feature encoding.
    """
    stages = _get_stages_from(start_at)
    registry = ModelRegistry(spark, f"{output}/registry")

    if "features" in stages:
        build_cluster_model_matrix(spark, transactions, output)
    matrix_df = open_features(spark, f"{output}/matrix")
    if "training" in stages:
        training["encoding"] = training.get("encoding") or f"{output}/encoding"
        train_on_matrix(spark, matrix_df, registry.folder, RISK_LABEL, **training)

    latest_entry = registry.entry()
    model = registry.load(latest_entry["model_version"])
    split_df = stratified_split(matrix_df, CUSTOMER_KEY, RISK_LABEL)
    matrix_predictions = (
        model.for_matrix_rows()
        .score(split_df)
        .select(
            CUSTOMER_KEY,
            F.col(RISK_LABEL).alias("proxy_label"),
            "split",
            F.col("probability").alias("matrix_probability"),
        )
    )
    customers = (
        spark.read.parquet(f"{output}/features")
        .join(
            spark.read.parquet(f"{output}/customers").select(CUSTOMER_KEY, "cluster"),
            CUSTOMER_KEY,
            "left",
        )
        .join(matrix_predictions, CUSTOMER_KEY, "left")
        .withColumn("model_type", F.lit(latest_entry["model_type"]))
    )
    passthrough_cols = (
        CUSTOMER_KEY,
        "cluster",
        "proxy_label",
        "split",
        "model_type",
        "matrix_probability",
    )
    return score_table(spark, model, customers, output, passthrough_cols)


def run_baseline_chain(
    spark: SparkSession,
    exports: Source,
    applications: Source,
    output: str,
    start_at: str = STAGES[0],
    label: str = RULE_LABEL,
    exclude: Sequence[str] = RFM_SCORES,
) -> DataFrame:
    """Build the ``features`` CSV from raw exports, train a ``baseline`` model, and write and return ``decisions``.

    RFM scores are excluded from training by default to avoid target leakage, as the rule label is derived from
    their sum. Decisions are keyed by ``kind`` ('customer' or 'applicant') and ``subject_id``. Missing customer
    values are imputed with the training median. An application missing a required value gets no decision, but
    a feature column that is absent from ``applications`` altogether defaults to 0.
    """
    stages = _get_stages_from(start_at)
    features_path = f"{output}/features"
    baseline_path = f"{output}/baseline"

    if "features" in stages:
        build_credit_features(spark, exports, output)
    if "training" in stages:
        candidate_features = *RFM_MEASURES, *RFM_SCORES, *BASIC_BEHAVIOUR_FEATURES
        train_baseline_model(
            spark, features_path, baseline_path, label, candidate_features, exclude
        )

    model = RiskModel.load(f"{baseline_path}/model")
    training_run = spark.read.parquet(f"{baseline_path}/run").first()

    def build_decisions(
        kind: str, df: DataFrame, key_col: str, *passthrough_cols: str
    ) -> DataFrame:
        decisions = compute_decisions(
            model, df, [key_col, *passthrough_cols], fill_missing=kind == "customer"
        )
        subject_cols = F.lit(kind).alias("kind"), F.col(key_col).cast("string").alias(
            "subject_id"
        )
        metadata_cols = F.lit(training_run.features).alias("features"), F.lit(
            training_run.test_auc
        ).alias("test_auc")
        return decisions.select(
            *subject_cols, *passthrough_cols, *metadata_cols, "risk_probability", *OFFER
        )

    split_df = stratified_split(
        open_features(spark, features_path), CUSTOMER_KEY, label
    )
    customer_decisions = build_decisions(
        "customer", split_df, CUSTOMER_KEY, label, "split"
    )
    applicant_decisions = build_decisions(
        "applicant", open_features(spark, applications), "application_id"
    )
    return write_table(
        customer_decisions.unionByName(applicant_decisions, allowMissingColumns=True),
        f"{output}/decisions",
    )
