"""Check each query with a deterministic result against its reference SQL."""

import pytest

from creditloom.plans import (
    customers,
    customers_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, run_sql

CASES = [
    (ingest.ingest_transactions, ingest_sql.ACCEPTED_TRANSACTIONS),
    (ingest.ingest_rejects, ingest_sql.REJECTED_RECORDS),
    (ingest.infer_export_schema, ingest_sql.INFERRED_EXPORT_SCHEMA),
    (customers.customer_rfm, customers_sql.CUSTOMER_RFM),
    (customers.rfm_dense_ranks, customers_sql.RFM_DENSE_RANKS),
    (customers.rfm_scores, customers_sql.RFM_SCORES),
    (customers.fraud_stats, customers_sql.FRAUD_STATS),
    (customers.amount_volatility, customers_sql.AMOUNT_VOLATILITY),
    (customers.purchase_diversity, customers_sql.PURCHASE_DIVERSITY),
    (customers.time_features, customers_sql.TIME_FEATURES),
    (customers.customer_features, customers_sql.CUSTOMER_FEATURES),
    (customers.rfm_score_profile, customers_sql.RFM_SCORE_PROFILE),
    (customers.build_credit_features, customers_sql.CREDIT_FEATURES),
    (customers.refresh_customer_features, customers_sql.REFRESHED_CUSTOMER_FEATURES),
    (encoding.median_impute, encoding_sql.MEDIAN_IMPUTED),
    (encoding.standard_scale, encoding_sql.STANDARD_SCALED),
    (encoding.quantile_bins, encoding_sql.QUANTILE_BINS),
    (encoding.equal_width_bins, encoding_sql.EQUAL_WIDTH_BINS),
    (encoding.woe_fit, encoding_sql.WEIGHTS_OF_EVIDENCE),
    (encoding.woe_transform, encoding_sql.APPLICANT_WEIGHTS),
    (encoding.woe_transform_rebinned, encoding_sql.REBINNED_APPLICANT_WEIGHTS),
    (encoding.information_value, encoding_sql.INFORMATION_VALUES),
    (encoding.select_by_iv, encoding_sql.FEATURES_SELECTED_BY_IV),
    (encoding.iv_ranking, encoding_sql.IV_RANKING),
    (encoding.target_correlation, encoding_sql.TARGET_CORRELATIONS),
    (encoding.top_correlated, encoding_sql.TOP_CORRELATED),
    (encoding.feature_correlation_matrix, encoding_sql.FEATURE_CORRELATION_MATRIX),
    (encoding.build_rule_model_matrix, encoding_sql.RULE_MODEL_MATRIX),
    (training.class_weights, training_sql.CLASS_WEIGHTS),
    (evaluation.binary_metrics, evaluation_sql.BINARY_METRICS),
    (evaluation.class_report, evaluation_sql.CLASS_REPORT),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.model_leaderboard, evaluation_sql.MODEL_LEADERBOARD),
    (evaluation.credit_decisions, evaluation_sql.CREDIT_DECISIONS),
    (evaluation.loan_tier_outcomes, evaluation_sql.LOAN_TIER_OUTCOMES),
    (evaluation.evaluate_stored_models, evaluation_sql.STORED_MODEL_METRICS),
    (scoring.aligned_applicants, scoring_sql.ALIGNED_APPLICANTS),
    (scoring.score_applicants, scoring_sql.APPLICANT_OFFERS),
    (scoring.score_customers, scoring_sql.CUSTOMER_DECISIONS),
    (scoring.validate_requests, scoring_sql.REQUEST_VALUES),
    (scoring.model_version_shift, scoring_sql.MODEL_VERSION_SHIFT),
    (scoring.backfill_credit_history, scoring_sql.CREDIT_HISTORY),
    (scoring.monitor_request_drift, scoring_sql.REQUEST_DRIFT),
    (streams.stream_ingest_exports, streams_sql.EXPORT_FILE_REPORT),
    (streams.stream_customer_rfm, streams_sql.CURRENT_CUSTOMER_RFM),
    (streams.stream_daily_counts, streams_sql.DAILY_ACTIVITY),
    (streams.score_request_stream, streams_sql.REQUEST_RESPONSES),
    (streams.stream_decision_totals, streams_sql.HOURLY_DECISION_TOTALS),
    (profiling.profile_transactions, profiling_sql.COLUMN_PROFILE),
    (profiling.missing_values, profiling_sql.MISSING_VALUES),
    (profiling.missing_patterns, profiling_sql.MISSING_PATTERNS),
    (profiling.describe_numeric, profiling_sql.NUMERIC_SUMMARY),
    (profiling.describe_categorical, profiling_sql.CATEGORICAL_SUMMARY),
    (profiling.top_categories, profiling_sql.TOP_CATEGORIES),
    (profiling.id_value_counts, profiling_sql.ID_VALUE_COUNTS),
    (profiling.amount_histogram, profiling_sql.AMOUNT_HISTOGRAM),
    (profiling.amount_sign_counts, profiling_sql.AMOUNT_SIGN_COUNTS),
    (profiling.box_stats, profiling_sql.BOX_STATS),
    (profiling.iqr_outliers, profiling_sql.IQR_OUTLIERS),
    (profiling.correlation_matrix, profiling_sql.CORRELATION_MATRIX),
    (profiling.daily_counts, profiling_sql.DAILY_COUNTS),
    (profiling.customer_activity, profiling_sql.CUSTOMER_ACTIVITY),
    (profiling.activity_density, profiling_sql.ACTIVITY_DENSITY),
    (profiling.fraud_balance, profiling_sql.FRAUD_BALANCE),
    (profiling.fraud_by_category, profiling_sql.FRAUD_BY_CATEGORY),
]
parametrize_cases = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_cases
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


@parametrize_cases
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(
    spark, awkward_dir, far_time_zone, query, sql
):
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))


@parametrize_cases
def test_matches_sql_on_tables_without_values(spark, bare_dir, query, sql):
    assert_same_rows(query(spark, bare_dir), run_sql(sql, bare_dir))
