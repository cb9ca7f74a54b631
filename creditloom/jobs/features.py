"""Build the customer table and the model matrix. Reruns overwrite the previous output."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.jobs.ingest import ingest_exports
from creditloom.models.matrix import MatrixEncoding, fit_matrix_encoding
from creditloom.models.segmentation import (
    cluster_profile,
    segment_customers,
    with_cluster_label,
)
from creditloom.models.stage import save_pipeline
from creditloom.operators.correlation import top_correlated
from creditloom.operators.customers import (
    customer_features,
    modelling_features,
    round_features,
)
from creditloom.schema import (
    BASIC_BEHAVIOUR_FEATURES,
    BASIC_FEATURES,
    CUSTOMER_KEY,
    FEATURES_WITH_SCORES,
    RFM_MEASURES,
    RFM_SCORES,
    RISK_LABEL,
    RULE_LABEL,
)
from creditloom.sources.tables import Source, open_transactions, write_csv, write_table


class ModelMatrix(NamedTuple):
    customers: DataFrame
    encoding: MatrixEncoding


def build_credit_features(
    spark: SparkSession, exports: Source, output: str
) -> DataFrame:
    """Build the basic customer table from raw exports: RFM, scores, rule label, fraud, spending and diversity.

    Writes the table to ``features`` as CSV, the validated exports to ``records`` and the features
    most correlated with the label to ``top_correlated``. Returns the table as written.
    """
    transactions = ingest_exports(spark, exports, output).transactions
    columns = (
        CUSTOMER_KEY,
        *RFM_MEASURES,
        *RFM_SCORES,
        RULE_LABEL,
        *BASIC_BEHAVIOUR_FEATURES,
    )
    features = customer_features(transactions).select(*columns)
    correlations = top_correlated(features, [*BASIC_FEATURES, *RFM_SCORES], RULE_LABEL)
    saved_features, _ = run_concurrently(
        spark,
        lambda: write_csv(features, f"{output}/features"),
        lambda: write_table(correlations, f"{output}/top_correlated"),
    )
    return saved_features


def build_cluster_labels(
    spark: SparkSession, transactions: Source, output: str
) -> DataFrame:
    """Write each customer's features, cluster and cluster label to ``customers`` and return the table.

    Also writes per-cluster means and the high-risk flag to ``clusters``, and raw features to ``features``.
    The latter covers all customers, including those who cannot be clustered because their recency is missing.
    """
    features = round_features(customer_features(open_transactions(spark, transactions)))
    segmented_df = segment_customers(write_table(features, f"{output}/features"))
    customers = write_table(
        with_cluster_label(segmented_df).drop("distance"), f"{output}/customers"
    )
    report = cluster_profile(customers).withColumn(
        RISK_LABEL, F.col("high_risk_rate").cast("bigint")
    )
    write_table(report.drop("high_risk_rate"), f"{output}/clusters")
    return customers


def _write_matrix(customers: DataFrame, label: str, output: str) -> ModelMatrix:
    def write_encoded_matrix() -> MatrixEncoding:
        encoding = fit_matrix_encoding(customers, FEATURES_WITH_SCORES, label)
        run_concurrently(
            customers.sparkSession,
            lambda: write_csv(
                encoding.wide(customers, [CUSTOMER_KEY, label]), f"{output}/matrix"
            ),
            lambda: save_pipeline(encoding.pipeline, f"{output}/encoding"),
            lambda: write_table(
                encoding.information_values, f"{output}/information_value"
            ),
        )
        return encoding

    def write_top_correlated() -> None:
        write_table(
            top_correlated(customers, FEATURES_WITH_SCORES, label),
            f"{output}/top_correlated",
        )

    encoding, _ = run_concurrently(
        customers.sparkSession, write_encoded_matrix, write_top_correlated
    )
    return ModelMatrix(customers, encoding)


def build_rule_model_matrix(
    spark: SparkSession, transactions: Source, output: str
) -> ModelMatrix:
    """Build the model matrix for the rule label from transactions.

    Writes ``matrix`` as CSV, the fitted ``encoding`` for downstream jobs, and the
    ``information_value`` and ``top_correlated`` reports.
    """
    return _write_matrix(
        modelling_features(open_transactions(spark, transactions)), RULE_LABEL, output
    )


def build_cluster_model_matrix(
    spark: SparkSession, transactions: Source, output: str
) -> ModelMatrix:
    """Run ``build_cluster_labels``, then write the ``build_rule_model_matrix`` outputs using the cluster label."""
    return _write_matrix(
        build_cluster_labels(spark, transactions, output), RISK_LABEL, output
    )
