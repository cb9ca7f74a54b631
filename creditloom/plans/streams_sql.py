"""DuckDB reference queries for the final results of ``plans.streams``."""

from creditloom.plans.customers_sql import CUSTOMER_RFM
from creditloom.plans.ingest_sql import ACCEPTED_TRANSACTIONS, REJECTED_RECORDS
from creditloom.plans.scoring_sql import request_responses_sql
from creditloom.plans.sql_parts import number, utc_sql

EXPORT_FILE_REPORT = f"""
SELECT l.file_name, count(*) AS line_count,
       count(*) FILTER (l.line_no = 1 OR trim(l.raw_line, ' ') = '') AS skipped,
       count(a.line_id) AS accepted, count(r.line_id) AS rejected,
       coalesce(fsum(amount) FILTER (amount > 0), 0) AS purchase_total,
       min(start_time) AS first_time, max(start_time) AS last_time
FROM export_lines l
LEFT JOIN ({ACCEPTED_TRANSACTIONS}) a ON l.line_id = a.line_id
LEFT JOIN ({REJECTED_RECORDS}) r ON l.line_id = r.line_id
GROUP BY l.file_name
"""

CURRENT_CUSTOMER_RFM = f"""
FROM ({CUSTOMER_RFM})
JOIN (SELECT customer_id, {utc_sql("max(start_time)")} AS last_purchase_at
      FROM transactions WHERE {number("amount")} > 0 GROUP BY customer_id) USING (customer_id)
"""

DAILY_ACTIVITY = f"""
SELECT {utc_sql("start_time")}::DATE AS txn_date, count(*) AS row_count,
       count(*) FILTER ({number("amount")} > 0) AS debits, count(*) FILTER (amount < 0) AS credits,
       100 * avg(fraud_result) AS fraud_pct
FROM transactions WHERE start_time IS NOT NULL GROUP BY txn_date
"""

REQUEST_RESPONSES = request_responses_sql("tuned_v1")

HOURLY_DECISION_TOTALS = f"""
SELECT date_trunc('hour', {utc_sql("received_at")}) AS hour_start, count(*) AS requests,
       count(*) FILTER (error = 'bad_body') AS bad_bodies, count(*) FILTER (error = 'bad_value') AS bad_values,
       count(*) FILTER (is_high_risk = 1) AS high_risk,
       coalesce(sum(recommended_amount), 0)::BIGINT AS total_amount, avg(credit_score) AS mean_score
FROM score_requests JOIN ({REQUEST_RESPONSES}) USING (request_id) GROUP BY hour_start
"""
