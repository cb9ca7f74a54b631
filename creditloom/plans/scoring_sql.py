"""DuckDB reference queries for ``plans.scoring``."""

from creditloom.plans.customers_sql import CUSTOMER_FEATURES, FEATURE_HISTORY
from creditloom.plans.sql_parts import (
    credit_decisions_sql,
    unpivot_sql,
    stored_model_probabilities_sql,
    utc_sql,
)
from creditloom.schema import APPLICANT_FEATURES, FEATURES


def _request_values_sql(model_name: str) -> str:
    """Build SQL that parses and validates each request's feature values for a stored model.

    DuckDB accepts NaN, infinities and trailing commas as valid JSON, so the query explicitly rejects
    them outside string literals.
    """
    return rf"""
    WITH bodies AS (
        SELECT request_id,
               CASE WHEN json_valid(body) AND NOT regexp_matches(
                        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
                    THEN body::JSON END AS document
        FROM score_requests
    ), objects AS (
        SELECT request_id,
               json_extract(document, '$.*')[-list_position(list_reverse(json_keys(document)), 'features')] AS object
        FROM bodies
    ), members AS (
        SELECT request_id, feature, coalesce(json_type(object) = 'OBJECT', false) AS is_object,
               -list_position(list_reverse(json_keys(object)), feature) AS place,
               json_extract_string(object, '$.*')[place] AS content,
               CASE WHEN regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND isfinite(try_cast(content AS DOUBLE)) THEN try_cast(content AS DOUBLE) END AS x
        FROM (SELECT *, unnest((SELECT list(feature) FROM risk_model_terms WHERE model_name = '{model_name}')) AS feature
              FROM objects)
    ), checked AS (
        SELECT *, CASE WHEN NOT is_object THEN 'bad_body'
                       WHEN bool_or(content IS NOT NULL AND x IS NULL) OVER (PARTITION BY request_id)
                       THEN 'bad_value' END AS error
        FROM members
    )
    SELECT request_id, feature, CASE WHEN error IS NULL THEN if(place IS NULL, 0, x) END AS feature_value,
           CASE WHEN error IS NULL THEN place IS NULL END AS is_absent, error
    FROM checked
    """


def request_responses_sql(model_name: str) -> str:
    """Build SQL that returns a stored model's credit decision or a validation error for each request."""
    valid_values_sql = (
        "SELECT request_id, feature, feature_value AS x FROM given WHERE error IS NULL"
    )
    return credit_decisions_sql(f"""
    WITH given AS MATERIALIZED ({_request_values_sql(model_name)})
    SELECT request_id, error, risk_probability
    FROM (SELECT DISTINCT request_id, error FROM given)
    LEFT JOIN (FROM ({stored_model_probabilities_sql(valid_values_sql, "request_id")}) WHERE model_name = '{model_name}')
    USING (request_id)
    """)


REQUEST_VALUES = _request_values_sql("tuned_v1")

ALIGNED_APPLICANTS = f"""
SELECT application_id, feature, if(feature IN {APPLICANT_FEATURES}, x, 0) AS feature_value
FROM (SELECT application_id,
             unnest((SELECT list(feature) FROM risk_model_terms WHERE model_name = 'baseline')) AS feature
      FROM applicants)
LEFT JOIN ({unpivot_sql("applicants", APPLICANT_FEATURES, "application_id")}) USING (application_id, feature)
"""

APPLICANT_OFFERS = f"""
WITH terms AS (
    SELECT application_id, intercept, coefficient * (feature_value - center) / spread AS term
    FROM ({ALIGNED_APPLICANTS}) JOIN risk_model_terms USING (feature) JOIN risk_models USING (model_name)
    WHERE model_name = 'baseline'
), scored AS (
    SELECT application_id,
           if(count(term) = count(*), 1 / (1 + exp(least(700, -(max(intercept) + fsum(term))))), NULL) AS p
    FROM terms GROUP BY application_id
)
SELECT * EXCLUDE (is_high_risk)
FROM ({credit_decisions_sql("SELECT application_id, if(p < 1e-200, 0, p) AS risk_probability FROM scored")})
"""

CUSTOMER_DECISIONS = credit_decisions_sql(f"""
WITH customers AS MATERIALIZED ({CUSTOMER_FEATURES})
SELECT customer_id, risk_probability
FROM ({stored_model_probabilities_sql(unpivot_sql("customers", FEATURES, "customer_id"), "customer_id")})
WHERE model_name = 'tuned_v1'
""")

MODEL_VERSION_SHIFT = f"""
SELECT a.recommended_amount AS old_amount, b.recommended_amount AS new_amount, count(*) AS requests,
       count(*) FILTER (a.is_high_risk <> b.is_high_risk) AS flag_changes,
       avg(b.credit_score - a.credit_score) AS mean_score_change,
       max(abs(b.credit_score - a.credit_score)) AS max_score_change
FROM ({request_responses_sql("tuned_v1")}) a JOIN ({request_responses_sql("tuned_v2")}) b USING (request_id)
WHERE a.error IS NULL AND b.error IS NULL GROUP BY ALL
"""

_HISTORY_KEY = "month_start, customer_id"

CREDIT_HISTORY = credit_decisions_sql(f"""
WITH history AS MATERIALIZED ({FEATURE_HISTORY})
SELECT history.*, risk_probability
FROM history JOIN ({stored_model_probabilities_sql(unpivot_sql("history", FEATURES, _HISTORY_KEY), _HISTORY_KEY)})
USING ({_HISTORY_KEY})
WHERE model_name = 'tuned_v1'
""")

_TRAINING_VALUES = unpivot_sql(
    "(SELECT *, row_number() OVER () AS row_no FROM labeled_customers)",
    FEATURES,
    "row_no",
)

REQUEST_DRIFT = f"""
WITH training AS MATERIALIZED ({_TRAINING_VALUES}),
baseline AS MATERIALIZED (
    SELECT feature AS measure, x FROM training
    WHERE feature IN (SELECT feature FROM risk_model_terms WHERE model_name = 'tuned_v1')
    UNION ALL
    SELECT 'credit_score', credit_score FROM ({credit_decisions_sql(stored_model_probabilities_sql("FROM training", "row_no"))})
    WHERE model_name = 'tuned_v1'
), served AS (
    SELECT {utc_sql("received_at")}::DATE AS request_date, measure, x, is_absent
    FROM (SELECT request_id, feature AS measure, feature_value AS x, is_absent, error FROM ({REQUEST_VALUES})
          UNION ALL
          SELECT request_id, 'credit_score', credit_score, false, error FROM ({request_responses_sql("tuned_v1")}))
    JOIN score_requests USING (request_id) WHERE error IS NULL
), cuts AS (
    SELECT measure, coalesce(list_distinct([xs[(len(xs) - 1) * i // 10 + 1] FOR i IN range(1, 10)]), []) AS edges
    FROM (SELECT measure, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs FROM baseline GROUP BY measure)
), sides AS (
    SELECT request_date, measure, count(*) AS requests, count(*) FILTER (is_absent) AS absent_values,
           len(edges) + 2 AS bins,
           histogram(if(x IS NULL, len(edges) + 1, len(list_filter(edges, lambda e: e < x)))) AS by_bin
    FROM (FROM served UNION ALL BY NAME FROM baseline) JOIN cuts USING (measure)
    GROUP BY request_date, measure, edges
), shares AS MATERIALIZED (
    SELECT *, (coalesce(by_bin[bin], 0) + 0.5::DOUBLE) / (requests + bins / 2) AS share
    FROM (SELECT *, unnest(range(bins)) AS bin FROM sides)
)
SELECT r.request_date, measure, r.requests, r.absent_values, r.bins,
       fsum((r.share - b.share) * ln(r.share / b.share)) AS psi
FROM shares r JOIN shares b USING (measure, bin)
WHERE r.request_date IS NOT NULL AND b.request_date IS NULL GROUP BY ALL
"""
