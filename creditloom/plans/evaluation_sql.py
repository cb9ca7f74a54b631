"""DuckDB reference queries for ``plans.evaluation``."""

from creditloom.plans.sql_parts import (
    credit_decisions_sql,
    number,
    unpivot_sql,
    stored_model_probabilities_sql,
)
from creditloom.schema import FEATURES

_VALID_PREDICTIONS = (
    "(FROM holdout_predictions WHERE actual IN (0, 1) AND NOT isnan(probability))"
)


def _binary_metrics_sql(predictions: str, group_key: str) -> str:
    return f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT {group_key}, count(*) FILTER (actual = 1 AND probability > 0.5) AS tp,
                 count(*) FILTER (actual = 0 AND probability > 0.5) AS fp,
                 count(*) FILTER (actual = 1 AND probability <= 0.5) AS fn,
                 count(*) FILTER (actual = 0 AND probability <= 0.5) AS tn
          FROM {predictions} GROUP BY {group_key})
    """


def _roc_auc_sql(predictions: str, group_key: str) -> str:
    """Build SQL for ROC AUC using the Mann-Whitney U statistic over the mid-ranks of the positives."""
    return f"""
    SELECT {group_key}, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
           (sum(mid_rank) FILTER (actual = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY probability)
                    + (count(*) OVER (PARTITION BY {group_key}, probability) - 1) / 2 AS mid_rank
          FROM {predictions})
    GROUP BY {group_key}
    """


BINARY_METRICS = _binary_metrics_sql(_VALID_PREDICTIONS, "run_id")

ROC_AUC = _roc_auc_sql(_VALID_PREDICTIONS, "run_id")

CLASS_REPORT = f"""
WITH judged AS (
    SELECT run_id, actual, (probability > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {_VALID_PREDICTIONS}
), classes AS (
    SELECT run_id, class::VARCHAR AS item,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS p,
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
           count(*) FILTER (actual = class) AS support, avg((actual = predicted)::INT) AS accuracy
    FROM judged GROUP BY run_id, class HAVING bool_or(class IN (actual, predicted))
)
SELECT run_id, item, p AS "precision", r AS recall, f1, support, accuracy FROM classes
UNION ALL
SELECT run_id, 'macro', avg(p), avg(r), avg(f1), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT run_id, probability AS threshold, sum(actual) AS ones, sum(1 - actual) AS zeros
    FROM {_VALID_PREDICTIONS} GROUP BY ALL
    UNION ALL SELECT DISTINCT run_id, NULL::DOUBLE, 0, 0 FROM {_VALID_PREDICTIONS}
)
SELECT run_id, row_number() OVER falling - 1 AS point_no, threshold,
       (sum(ones) OVER falling)::BIGINT AS tp, (sum(zeros) OVER falling)::BIGINT AS fp,
       sum(ones) OVER falling / nullif(sum(ones) OVER whole, 0) AS tpr,
       sum(zeros) OVER falling / nullif(sum(zeros) OVER whole, 0) AS fpr
FROM steps
WINDOW whole AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY threshold DESC NULLS FIRST)
"""

MODEL_LEADERBOARD = f"""
WITH judged AS (
    SELECT run_id, session_id, model_type, settings, coalesce(positives + negatives, 0) AS test_rows,
           accuracy, "precision", recall, f1, auc, started_at,
           coalesce(auc > 0, false) AND row_number() OVER (
               PARTITION BY session_id ORDER BY auc DESC NULLS LAST, started_at, run_id) = 1 AS is_winner
    FROM training_runs LEFT JOIN ({BINARY_METRICS}) USING (run_id) LEFT JOIN ({ROC_AUC}) USING (run_id)
)
SELECT * EXCLUDE (started_at),
       if(is_winner, count(*) FILTER (is_winner) OVER (ORDER BY started_at, run_id), NULL) AS model_version
FROM judged
"""

CREDIT_DECISIONS = credit_decisions_sql(
    f"SELECT run_id, customer_id, {number('probability')} AS risk_probability FROM holdout_predictions"
)

LOAN_TIER_OUTCOMES = f"""
SELECT run_id, recommended_amount, recommended_duration_months, count(*) AS offers,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS offer_share,
       avg(credit_score) AS mean_score, avg(actual) AS high_risk_rate,
       sum(recommended_amount)::BIGINT AS total_amount,
       sum(recommended_amount * actual)::BIGINT AS high_risk_amount
FROM ({credit_decisions_sql(f"SELECT run_id, actual, probability AS risk_probability FROM {_VALID_PREDICTIONS}")})
GROUP BY run_id, recommended_amount, recommended_duration_months
"""

_LABELED_CELLS = unpivot_sql(
    "labeled_customers", FEATURES, "customer_id, is_high_risk AS actual"
)

STORED_MODEL_METRICS = f"""
WITH scored AS MATERIALIZED (
    SELECT model_name, actual, round(risk_probability, 9) AS probability
    FROM ({stored_model_probabilities_sql(_LABELED_CELLS, "customer_id, actual")})
)
SELECT * EXCLUDE (positives, negatives)
FROM ({_binary_metrics_sql("scored", "model_name")}) JOIN ({_roc_auc_sql("scored", "model_name")}) USING (model_name)
"""
