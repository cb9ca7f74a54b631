"""Queries that profile, score and segment customers from their transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.jobs import features, refresh
from creditloom.models import segmentation
from creditloom.operators import customers, rfm
from creditloom.operators.quantiles import approximate_quantiles
from creditloom.sources.storage import new_output_folder
from creditloom.sources.tables import read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return rfm.customer_rfm(_read_transactions(spark, data_dir))


def rfm_dense_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's global dense rank on the three RFM metrics."""
    return rfm.with_rfm_ranks(customer_rfm(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM scores (1-5) and rule-based label."""
    return rfm.with_rfm_scores(customer_rfm(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``rfm_scores`` using approximate quintiles from a single-pass sketch."""
    return rfm.with_rfm_scores(customer_rfm(spark, data_dir), approximate_quantiles)


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each customer's transactions flagged as fraud."""
    return customers.fraud_stats(_read_transactions(spark, data_dir))


def amount_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each customer's purchase amounts."""
    return customers.amount_volatility(_read_transactions(spark, data_dir))


def purchase_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products, channels and categories in each customer's purchases."""
    return customers.purchase_diversity(_read_transactions(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date and time features from each customer's transaction timestamps."""
    return customers.time_features(_read_transactions(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer feature table."""
    return customers.customer_features(_read_transactions(spark, data_dir))


def rfm_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers by total RFM score."""
    return rfm.score_profile(customer_features(spark, data_dir))


def build_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base customer features from the raw exports and return the saved table."""
    exports = read_table(spark, data_dir, "export_lines")
    return features.build_credit_features(
        spark, exports, new_output_folder(spark, "credit_features")
    )


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize state from transactions, merge the export backlog and then the last file, and publish features."""
    lines = read_table(spark, data_dir, "export_lines")
    file_name = F.col("file_name")
    last_file = lines.agg(F.max(file_name)).first()[0]
    batches = [
        lines.filter(file_name < last_file),
        lines.filter(file_name == last_file),
    ]
    output_dir = new_output_folder(spark, "refresh")
    return refresh.refresh_customer_features(
        spark, _read_transactions(spark, data_dir), batches, output_dir
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments and label the least engaged as high risk."""
    return segmentation.with_cluster_label(
        segmentation.segment_customers(customer_rfm(spark, data_dir))
    )


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agreement between the rule-based and cluster-based labels."""
    return segmentation.label_agreement(
        segmentation.segment_customers(rfm_scores(spark, data_dir))
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the labeled customers and profile each cluster, including its high-risk rate."""
    labeled_df = read_table(spark, data_dir, "labeled_customers")
    return segmentation.cluster_profile(segmentation.segment_customers(labeled_df))


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data showing the labeled customers' clusters and high-risk distribution."""
    labeled_df = read_table(spark, data_dir, "labeled_customers")
    return segmentation.cluster_scatter(segmentation.segment_customers(labeled_df))
