"""DuckDB reference queries for ``plans.customers``."""

from creditloom.plans.ingest_sql import ACCEPTED_TRANSACTIONS
from creditloom.plans.sql_parts import quantile_bins_sql, round_half_even_sql, utc_sql

_IS_PURCHASE = "amount > 0 AND NOT isnan(amount)"


def _rfm_sql(source: str) -> str:
    return f"""
    SELECT customer_id, count(start_time) AS frequency,
           ((SELECT epoch_us(max(start_time)) FROM {source} WHERE {_IS_PURCHASE})
            - epoch_us(max(start_time))) // 86400000000 AS recency,
           round_even((sum(amount::DECIMAL(35, 9)) * 100)::DOUBLE, 0) / 100 AS monetary
    FROM {source} WHERE {_IS_PURCHASE} AND customer_id IS NOT NULL GROUP BY customer_id
    """


def _rfm_ranks_sql(source: str) -> str:
    return f"""
    SELECT *, dense_rank() OVER (ORDER BY frequency) AS frequency_rank,
           if(recency IS NULL, NULL, dense_rank() OVER (ORDER BY recency DESC NULLS LAST)) AS recency_rank,
           dense_rank() OVER (ORDER BY monetary) AS monetary_rank
    FROM ({_rfm_sql(source)})
    """


def _rfm_scores_sql(source: str) -> str:
    return f"""
    WITH ranked AS ({_rfm_ranks_sql(source)}),
    ranks AS (
        SELECT customer_id, unnest(['r', 'f', 'm']) AS feature,
               unnest([recency_rank, frequency_rank, monetary_rank])::DOUBLE AS x
        FROM ranked
    ), scores AS (
        SELECT customer_id, 1 + coalesce(max(bin) FILTER (feature = 'r'), 0) AS r_score,
               1 + coalesce(max(bin) FILTER (feature = 'f'), 0) AS f_score,
               1 + coalesce(max(bin) FILTER (feature = 'm'), 0) AS m_score
        FROM ({quantile_bins_sql("ranks", 5)}) GROUP BY customer_id
    )
    SELECT customer_id, frequency, recency, monetary, r_score, f_score, m_score,
           r_score + f_score + m_score AS rfm_score, (r_score + f_score + m_score < 9)::BIGINT AS default_proxy
    FROM ranked JOIN scores USING (customer_id)
    """


def _fraud_stats_sql(source: str) -> str:
    return f"""
    SELECT customer_id, avg(fraud_result) AS fraud_rate, count(fraud_result) AS total_trans
    FROM {source} WHERE customer_id IS NOT NULL GROUP BY customer_id
    """


def _amount_volatility_sql(source: str) -> str:
    return f"""
    SELECT customer_id, count(*) AS purchases, favg(amount) AS avg_amount,
           if(count(*) > 1 AND min(amount) = max(amount), 0, stddev_samp(amount)) AS amount_std
    FROM {source} WHERE {_IS_PURCHASE} AND customer_id IS NOT NULL GROUP BY customer_id
    """


def _purchase_diversity_sql(source: str) -> str:
    return f"""
    SELECT customer_id, count(DISTINCT product_id) AS unique_products,
           count(DISTINCT channel_id) AS unique_channels, count(DISTINCT product_category) AS unique_categories
    FROM {source} WHERE {_IS_PURCHASE} AND customer_id IS NOT NULL GROUP BY customer_id
    """


def _time_features_sql(source: str) -> str:
    return f"""
    SELECT customer_id, {round_half_even_sql("sum(hour(t))::DOUBLE / count(t)", 2)} AS avg_hour,
           {round_half_even_sql("sum(day(t))::DOUBLE / count(t)", 2)} AS avg_day,
           count(DISTINCT month(t)) AS unique_months, count(DISTINCT year(t)) AS unique_years
    FROM (SELECT customer_id, {utc_sql("start_time")} AS t FROM {source})
    WHERE customer_id IS NOT NULL GROUP BY customer_id
    """


def _customer_features_sql(source: str) -> str:
    return f"""
    SELECT scores.*, coalesce(fraud_rate, 0) AS fraud_rate, total_trans, coalesce(amount_std, 0) AS amount_std,
           avg_amount, unique_products, unique_channels, unique_categories,
           coalesce(avg_hour, 12) AS avg_hour, coalesce(avg_day, 15) AS avg_day, unique_months, unique_years
    FROM ({_rfm_scores_sql(source)}) scores
    JOIN ({_fraud_stats_sql(source)}) USING (customer_id)
    JOIN ({_amount_volatility_sql(source)}) USING (customer_id)
    JOIN ({_purchase_diversity_sql(source)}) USING (customer_id)
    JOIN ({_time_features_sql(source)}) USING (customer_id)
    """


CUSTOMER_RFM = _rfm_sql("transactions")
RFM_DENSE_RANKS = _rfm_ranks_sql("transactions")
RFM_SCORES = _rfm_scores_sql("transactions")
FRAUD_STATS = _fraud_stats_sql("transactions")
AMOUNT_VOLATILITY = _amount_volatility_sql("transactions")
PURCHASE_DIVERSITY = _purchase_diversity_sql("transactions")
TIME_FEATURES = _time_features_sql("transactions")
CUSTOMER_FEATURES = _customer_features_sql("transactions")

RFM_SCORE_PROFILE = f"""
SELECT rfm_score, default_proxy, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
       avg(fraud_rate) AS mean_fraud_rate
FROM ({CUSTOMER_FEATURES}) GROUP BY rfm_score, default_proxy
"""

CREDIT_FEATURES = f"""
WITH loaded AS MATERIALIZED ({ACCEPTED_TRANSACTIONS})
SELECT * EXCLUDE (unique_categories, avg_hour, avg_day, unique_months, unique_years)
FROM ({_customer_features_sql("loaded")})
"""

REFRESHED_CUSTOMER_FEATURES = f"""
WITH loaded AS MATERIALIZED ({ACCEPTED_TRANSACTIONS}),
everything AS MATERIALIZED (
    SELECT * REPLACE ({utc_sql("start_time")} AS start_time) FROM transactions
    UNION ALL SELECT * EXCLUDE (line_id) FROM loaded
)
SELECT *,
       CASE WHEN NOT EXISTS (FROM transactions t WHERE t.customer_id = f.customer_id AND {_IS_PURCHASE})
            THEN 'inserted'
            WHEN EXISTS (FROM loaded l WHERE l.customer_id = f.customer_id) THEN 'updated'
            ELSE 'carried' END AS merge_action
FROM ({_customer_features_sql("everything")}) f
"""

# Join each transaction to its own month and all later months, then recompute each month's features from scratch.
FEATURE_HISTORY = f"""
WITH timed AS (
    SELECT *, {utc_sql("start_time")} AS t, date_trunc('month', t)::DATE AS own_month, {_IS_PURCHASE} AS bought
    FROM transactions WHERE start_time IS NOT NULL
), histories AS (
    SELECT *, max(t) FILTER (bought) OVER (PARTITION BY month_start) AS snapshot
    FROM timed JOIN (SELECT DISTINCT own_month AS month_start FROM timed) ON own_month <= month_start
), customers AS MATERIALIZED (
    SELECT month_start, customer_id, count(*) FILTER (bought) AS frequency,
           (epoch_us(max(snapshot)) - epoch_us(max(t) FILTER (bought))) // 86400000000 AS recency,
           round_even((sum(if(bought, amount, 0)::DECIMAL(35, 9)) * 100)::DOUBLE, 0) / 100 AS monetary,
           coalesce(avg(fraud_result), 0) AS fraud_rate, count(fraud_result) AS total_trans,
           if(count(DISTINCT amount) FILTER (bought) > 1, stddev_samp(amount) FILTER (bought), 0) AS amount_std,
           favg(amount) FILTER (bought) AS avg_amount,
           count(DISTINCT product_id) FILTER (bought) AS unique_products,
           count(DISTINCT channel_id) FILTER (bought) AS unique_channels,
           count(DISTINCT product_category) FILTER (bought) AS unique_categories,
           {round_half_even_sql("sum(hour(t))::DOUBLE / count(t)", 2)} AS avg_hour,
           {round_half_even_sql("sum(day(t))::DOUBLE / count(t)", 2)} AS avg_day,
           count(DISTINCT month(t)) AS unique_months, count(DISTINCT year(t)) AS unique_years
    FROM histories WHERE customer_id IS NOT NULL GROUP BY month_start, customer_id HAVING bool_or(bought)
), ranks AS MATERIALIZED (
    SELECT month_start, customer_id, measure, concat(month_start, measure) AS feature,
           dense_rank() OVER (PARTITION BY month_start, measure ORDER BY engagement)::DOUBLE AS x
    FROM (SELECT *, unnest(['r', 'f', 'm']) AS measure, unnest([-recency, frequency, monetary]) AS engagement
          FROM customers)
), scores AS (
    SELECT month_start, customer_id, 1 + coalesce(max(bin) FILTER (measure = 'r'), 0) AS r_score,
           1 + coalesce(max(bin) FILTER (measure = 'f'), 0) AS f_score,
           1 + coalesce(max(bin) FILTER (measure = 'm'), 0) AS m_score
    FROM ({quantile_bins_sql("ranks", 5)}) GROUP BY month_start, customer_id
)
SELECT month_start, customer_id, frequency, recency, monetary, r_score, f_score, m_score,
       r_score + f_score + m_score AS rfm_score, (rfm_score < 9)::BIGINT AS default_proxy,
       customers.* EXCLUDE (month_start, customer_id, frequency, recency, monetary)
FROM customers JOIN scores USING (month_start, customer_id)
"""
