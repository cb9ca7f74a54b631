"""Queries for feature imputation, scaling, binning, weight of evidence (WoE) encoding and selection."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import features
from creditloom.models.matrix import fit_matrix_encoding, rank_matrix_columns
from creditloom.models.preprocessing import (
    MedianImputer,
    PopulationScaler,
    WoeEncoder,
    woe_name,
)
from creditloom.models.stage import save_pipeline
from creditloom.operators import binning, correlation, evidence
from creditloom.operators.customers import customer_features, modelling_features
from creditloom.operators.quantiles import approximate_quantiles, exact_quantiles
from creditloom.operators.sampling import stratified_split, get_train_rows
from creditloom.schema import (
    APPLICANT_FEATURES,
    CUSTOMER_KEY,
    FEATURES,
    FEATURES_WITH_SCORES,
    RISK_LABEL,
    RULE_LABEL,
)
from creditloom.sources.storage import new_output_folder
from creditloom.sources.tables import read_table, write_table


def _read_labeled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_customers")


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing training feature values with the median and save the fitted imputer."""
    labeled_df = _read_labeled_customers(spark, data_dir)
    imputer = MedianImputer(inputCols=FEATURES).fit(labeled_df)
    imputer.save(new_output_folder(spark, "medians"))
    with_filled_count = labeled_df.withColumn("filled_count", imputer.filled_count())
    return imputer.transform(with_filled_count).select(
        CUSTOMER_KEY, *FEATURES, "filled_count"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the training features, and save the fitted pipeline."""
    labeled_df = _read_labeled_customers(spark, data_dir)
    stages = [MedianImputer(inputCols=FEATURES), PopulationScaler(inputCols=FEATURES)]
    pipeline_model = Pipeline(stages=stages).fit(labeled_df)
    save_pipeline(pipeline_model, new_output_folder(spark, "scaling"))
    return pipeline_model.transform(labeled_df).select(CUSTOMER_KEY, *FEATURES)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer's feature values to decile bins."""
    return binning.quantile_bins(
        _read_labeled_customers(spark, data_dir), CUSTOMER_KEY, FEATURES
    )


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer's feature values to five equal-width bins."""
    return binning.equal_width_bins(
        _read_labeled_customers(spark, data_dir), CUSTOMER_KEY, FEATURES
    )


def woe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE per feature and quintile, and save the table for downstream jobs."""
    labeled_df = _read_labeled_customers(spark, data_dir)
    quintiles = exact_quantiles(labeled_df, FEATURES, evidence.WOE_BINS)
    return write_table(
        evidence.weight_of_evidence(labeled_df, quintiles, RISK_LABEL),
        new_output_folder(spark, "woe"),
    )


def approx_woe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``woe_fit`` table with bin edges from a single-pass sketch. Counts are exact for those edges."""
    labeled_df = _read_labeled_customers(spark, data_dir)
    quintiles = approximate_quantiles(labeled_df, FEATURES, evidence.WOE_BINS)
    return evidence.weight_of_evidence(labeled_df, quintiles, RISK_LABEL)


def _encode_applicants(spark: SparkSession, data_dir: str, rebin: bool) -> DataFrame:
    encoder = WoeEncoder(inputCols=APPLICANT_FEATURES, labelCol=RISK_LABEL).fit(
        _read_labeled_customers(spark, data_dir)
    )
    encoded_df = encoder.transform(
        read_table(spark, data_dir, "applicants"), {encoder.rebin: rebin}
    )
    return encoded_df.select("application_id", *map(woe_name, APPLICANT_FEATURES))


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode applications using the bins and WoE values fitted on the training data."""
    return _encode_applicants(spark, data_dir, rebin=False)


def woe_transform_rebinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebin applications on their own quantiles and encode them with the training WoE values."""
    return _encode_applicants(spark, data_dir, rebin=True)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training feature's information value (IV) and flag the selected features."""
    labeled_df = _read_labeled_customers(spark, data_dir)
    deciles = exact_quantiles(labeled_df, FEATURES, evidence.IV_BINS)
    return evidence.information_value(labeled_df, deciles, RISK_LABEL)


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customer features by IV against the rule-based label and save the ordered list."""
    customers = modelling_features(_read_transactions(spark, data_dir))
    deciles = exact_quantiles(customers, FEATURES_WITH_SCORES, evidence.IV_BINS)
    selected_features = evidence.select_features_by_iv(customers, deciles, RULE_LABEL)
    return write_table(selected_features, new_output_folder(spark, "selected_features"))


def iv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all model matrix columns by information value."""
    labeled_df = _read_labeled_customers(spark, data_dir)
    encoding = fit_matrix_encoding(labeled_df, FEATURES, RISK_LABEL)
    return rank_matrix_columns(
        encoding.wide(labeled_df, [RISK_LABEL]), encoding.features, RISK_LABEL
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training feature's correlation with the label and flag the selected features."""
    return correlation.target_correlation(
        _read_labeled_customers(spark, data_dir), FEATURES, RISK_LABEL
    )


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customer features with the highest absolute correlation with the rule-based label."""
    customers = customer_features(_read_transactions(spark, data_dir))
    return correlation.top_correlated(customers, FEATURES_WITH_SCORES, RULE_LABEL)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the training features and label to identify redundant features."""
    return correlation.correlation_matrix(
        _read_labeled_customers(spark, data_dir), [*FEATURES, RISK_LABEL]
    )


def holdout_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding on the training split only, save it, and return the model matrix for all customers."""
    split_df = stratified_split(
        _read_labeled_customers(spark, data_dir), CUSTOMER_KEY, RISK_LABEL
    )
    encoding = fit_matrix_encoding(get_train_rows(split_df), FEATURES, RISK_LABEL)
    save_pipeline(encoding.pipeline, new_output_folder(spark, "encoding"))
    long_df = encoding.long(split_df, [CUSTOMER_KEY, RISK_LABEL, "split"])
    return long_df.select(CUSTOMER_KEY, "feature", RISK_LABEL, "split", "scaled", "woe")


def build_rule_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the matrix for the rule-based label; return one row per customer and selected feature."""
    output_dir = new_output_folder(spark, "rule_matrix")
    customers, encoding = features.build_rule_model_matrix(
        spark, _read_transactions(spark, data_dir), output_dir
    )
    long_df = encoding.long(customers, [CUSTOMER_KEY, RULE_LABEL])
    return long_df.select(CUSTOMER_KEY, "feature", "scaled", "woe", RULE_LABEL)


def build_cluster_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the matrix for the cluster-based label; return one row per customer and selected feature."""
    output_dir = new_output_folder(spark, "cluster_matrix")
    customers, encoding = features.build_cluster_model_matrix(
        spark, _read_transactions(spark, data_dir), output_dir
    )
    long_df = encoding.long(customers, [CUSTOMER_KEY, "cluster", RISK_LABEL])
    return long_df.select(
        CUSTOMER_KEY, "feature", "scaled", "woe", "cluster", RISK_LABEL
    )
