"""Input table schemas and column name constants."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

CUSTOMER_KEY = "customer_id"
WOE_SUFFIX = "_woe"
RISK_LABEL = "is_high_risk"
RULE_LABEL = "default_proxy"

RFM_MEASURES = ("frequency", "recency", "monetary")
RFM_SCORES = ("r_score", "f_score", "m_score", "rfm_score")
BASIC_BEHAVIOUR_FEATURES = (
    "fraud_rate",
    "total_trans",
    "amount_std",
    "avg_amount",
    "unique_products",
    "unique_channels",
)
BEHAVIOUR_FEATURES = (
    *BASIC_BEHAVIOUR_FEATURES,
    "unique_categories",
    "avg_hour",
    "avg_day",
    "unique_months",
    "unique_years",
)

BASIC_FEATURES = (*RFM_MEASURES, *BASIC_BEHAVIOUR_FEATURES)
FEATURES = (*RFM_MEASURES, *BEHAVIOUR_FEATURES)
FEATURES_WITH_SCORES = (*RFM_MEASURES, *RFM_SCORES, *BEHAVIOUR_FEATURES)
APPLICANT_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "fraud_rate",
    "amount_std",
    "avg_amount",
    "unique_products",
    "unique_channels",
)

# Transaction columns grouped by how they are profiled. Numeric codes also count as categorical.
MONEY_COLUMNS = ("amount", "gross_value")
NUMERIC_COLUMNS = ("country_code", *MONEY_COLUMNS, "pricing_strategy", "fraud_result")
GROUP_ID_COLUMNS = ("batch_id", "account_id", "subscription_id")
CATEGORY_COLUMNS = (
    "currency_code",
    "country_code",
    "provider_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
)
DISCRETE_COLUMNS = (
    "transaction_id",
    *GROUP_ID_COLUMNS,
    CUSTOMER_KEY,
    "product_id",
    *CATEGORY_COLUMNS,
)


def _struct(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSACTIONS = _struct(
    transaction_id=TEXT,
    batch_id=TEXT,
    account_id=TEXT,
    subscription_id=TEXT,
    customer_id=TEXT,
    currency_code=TEXT,
    country_code=BIGINT,
    provider_id=TEXT,
    product_id=TEXT,
    product_category=TEXT,
    channel_id=TEXT,
    amount=DOUBLE,
    gross_value=DOUBLE,
    start_time=TIMESTAMP,
    pricing_strategy=BIGINT,
    fraud_result=BIGINT,
)

EXPORT_LINES = _struct(line_id=BIGINT, file_name=TEXT, line_no=BIGINT, raw_line=TEXT)
EXPORT_VALIDATION_RESULT = _struct(
    reason=TEXT, column_name=TEXT, bad_value=TEXT, status=TEXT
)
EXPORT_RECORDS = StructType([*EXPORT_LINES, *TRANSACTIONS, *EXPORT_VALIDATION_RESULT])

SCORE_REQUESTS = _struct(request_id=BIGINT, received_at=TIMESTAMP, body=TEXT)

TABLES = {
    "transactions": TRANSACTIONS,
    "export_lines": EXPORT_LINES,
    "score_requests": SCORE_REQUESTS,
    "labeled_customers": _struct(
        customer_id=TEXT,
        frequency=BIGINT,
        recency=BIGINT,
        monetary=DOUBLE,
        fraud_rate=DOUBLE,
        total_trans=BIGINT,
        amount_std=DOUBLE,
        avg_amount=DOUBLE,
        unique_products=BIGINT,
        unique_channels=BIGINT,
        unique_categories=BIGINT,
        avg_hour=DOUBLE,
        avg_day=DOUBLE,
        unique_months=BIGINT,
        unique_years=BIGINT,
        is_high_risk=BIGINT,
    ),
    "applicants": _struct(
        application_id=BIGINT,
        recency=DOUBLE,
        frequency=BIGINT,
        monetary=DOUBLE,
        fraud_rate=DOUBLE,
        amount_std=DOUBLE,
        avg_amount=DOUBLE,
        unique_products=BIGINT,
        unique_channels=BIGINT,
        remark=TEXT,
    ),
    "holdout_predictions": _struct(
        run_id=BIGINT, customer_id=TEXT, actual=BIGINT, probability=DOUBLE
    ),
    "training_runs": _struct(
        run_id=BIGINT,
        session_id=BIGINT,
        model_type=TEXT,
        settings=TEXT,
        started_at=TIMESTAMP,
    ),
    "risk_models": _struct(model_name=TEXT, intercept=DOUBLE),
    "risk_model_terms": _struct(
        model_name=TEXT,
        term_no=BIGINT,
        feature=TEXT,
        fill_value=DOUBLE,
        center=DOUBLE,
        spread=DOUBLE,
        coefficient=DOUBLE,
        woe_edges=ArrayType(DOUBLE),
        woe_weights=ArrayType(DOUBLE),
        woe_coefficient=DOUBLE,
    ),
}
