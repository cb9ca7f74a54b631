"""DuckDB reference queries for ``plans.profiling``."""

from collections.abc import Sequence

from creditloom.plans.sql_parts import (
    correlation_matrix_sql,
    number,
    unpivot_sql,
    utc_sql,
)
from creditloom.schema import (
    CATEGORY_COLUMNS,
    DISCRETE_COLUMNS,
    DOUBLE,
    GROUP_ID_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    TRANSACTIONS,
)

_COLUMN_EXPRS = {
    f.name: number(f.name) if f.dataType == DOUBLE else f.name for f in TRANSACTIONS
}

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{f.name}' AS column_name, {position}::BIGINT AS column_no,
               '{f.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count({_COLUMN_EXPRS[f.name]}) AS present_count, count(DISTINCT {_COLUMN_EXPRS[f.name]}) AS distinct_count
        FROM transactions""" for position, f in enumerate(TRANSACTIONS, start=1)
)


def _value_counts_sql(columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS v, count(*) AS row_count
            FROM transactions WHERE {name} IS NOT NULL GROUP BY {name}"""
        for name in columns
    )


MISSING_VALUES = f"""
SELECT * EXCLUDE (distinct_count), row_count - present_count AS missing_count,
       100 * missing_count / nullif(row_count, 0) AS missing_pct
FROM ({_COLUMN_COUNTS})
"""

_MISSING_COLUMN_EXPRS = ", ".join(
    f"if({expr} IS NULL, '{name}', NULL)" for name, expr in _COLUMN_EXPRS.items()
)

MISSING_PATTERNS = f"""
SELECT pattern, missing_columns, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_pct
FROM (SELECT concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS pattern, list_count([{_MISSING_COLUMN_EXPRS}]) AS missing_columns FROM transactions)
GROUP BY pattern, missing_columns
"""

NUMERIC_SUMMARY = f"""
SELECT feature AS column_name, count(x) AS value_count, favg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS feature)
LEFT JOIN ({unpivot_sql("transactions", NUMERIC_COLUMNS)}) USING (feature) GROUP BY feature
"""

CATEGORICAL_SUMMARY = f"""
SELECT column_name, coalesce(sum(row_count), 0)::BIGINT AS value_count, count(v) AS distinct_count,
       first(v ORDER BY row_count DESC, v) AS top_value, max(row_count) AS top_count
FROM (SELECT unnest({list(DISCRETE_COLUMNS)}) AS column_name)
LEFT JOIN ({_value_counts_sql(DISCRETE_COLUMNS)}) USING (column_name) GROUP BY column_name
"""

COLUMN_PROFILE = f"""
SELECT column_name, data_type, row_count, row_count - present_count AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_pct, c.distinct_count,
       if(data_type = 'string', top_value, NULL) AS top_value,
       if(data_type = 'string', top_count, NULL) AS top_count, mean, std, min_value, p25, p50, p75, max_value
FROM ({_COLUMN_COUNTS}) c
LEFT JOIN ({CATEGORICAL_SUMMARY}) USING (column_name) LEFT JOIN ({NUMERIC_SUMMARY}) USING (column_name)
"""

TOP_CATEGORIES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, v) AS rank_no,
       v AS category, row_count, count(*) OVER (PARTITION BY column_name) AS distinct_count
FROM ({_value_counts_sql(CATEGORY_COLUMNS)}) QUALIFY rank_no <= 10
"""

ID_VALUE_COUNTS = f"SELECT column_name, v AS id_value, row_count FROM ({_value_counts_sql(GROUP_ID_COLUMNS)})"

AMOUNT_HISTOGRAM = f"""
WITH cells AS (FROM ({unpivot_sql("transactions", MONEY_COLUMNS)}) WHERE x IS NOT NULL),
bins AS (
    SELECT feature, bin, low = high OR bin = 49 AS is_last, low + bin * ((high - low) / 50) AS lower_edge,
           if(bin = 49, high, low + (bin + 1) * ((high - low) / 50)) AS upper_edge
    FROM (SELECT feature, min(x) AS low, max(x) AS high, unnest(range(if(min(x) = max(x), 1, 50))) AS bin
          FROM cells GROUP BY feature)
)
SELECT b.feature AS column_name, bin, lower_edge, upper_edge, count(x) AS row_count
FROM bins b LEFT JOIN cells c ON b.feature = c.feature AND x >= lower_edge AND (x < upper_edge OR is_last)
GROUP BY ALL
"""

AMOUNT_SIGN_COUNTS = f"""
SELECT count(*) FILTER (x > 0) AS debits, count(*) FILTER (x < 0) AS credits,
       count(*) FILTER (x = 0) AS zeros, count(*) FILTER (x IS NULL) AS missing
FROM (SELECT {number("amount")} AS x FROM transactions)
"""

_WITH_IQR_FENCES = f"""
SELECT *, quantile_cont(x, 0.25) OVER own AS p25, quantile_cont(x, 0.5) OVER own AS p50,
       quantile_cont(x, 0.75) OVER own AS p75, count(*) OVER own AS table_rows,
       p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
FROM ({unpivot_sql("transactions", MONEY_COLUMNS, "transaction_id, customer_id")})
WINDOW own AS (PARTITION BY feature)
"""

BOX_STATS = f"""
SELECT feature AS column_name, p25, p50, p75, least(p25, min(x) FILTER (x >= lower_fence)) AS lower_whisker,
       greatest(p75, max(x) FILTER (x <= upper_fence)) AS upper_whisker,
       count(*) FILTER (x < lower_fence) AS low_outliers, count(*) FILTER (x > upper_fence) AS high_outliers,
       100 * (low_outliers + high_outliers) / count(*) AS outlier_pct
FROM ({_WITH_IQR_FENCES}) WHERE p50 IS NOT NULL GROUP BY feature, p25, p50, p75
"""

IQR_OUTLIERS = f"""
SELECT transaction_id, customer_id, x AS amount, if(x < lower_fence, 'low', 'high') AS side,
       lower_fence, upper_fence, count(*) OVER () AS outlier_count,
       100 * count(*) OVER () / table_rows AS outlier_pct
FROM ({_WITH_IQR_FENCES}) WHERE feature = 'amount' AND (x < lower_fence OR x > upper_fence)
"""

CORRELATION_MATRIX = correlation_matrix_sql("transactions", NUMERIC_COLUMNS)

DAILY_COUNTS = f"""
SELECT {utc_sql("start_time")}::DATE AS txn_date, count(*) AS row_count
FROM transactions WHERE start_time IS NOT NULL GROUP BY txn_date
"""

_CUSTOMER_TRANSACTION_COUNTS = "SELECT count(*) AS a FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id"

CUSTOMER_ACTIVITY = f"""
WITH activities AS ({_CUSTOMER_TRANSACTION_COUNTS})
SELECT a AS activity, count(*) AS customers, (SELECT median(a::DOUBLE) FROM activities) AS median_activity,
       (SELECT avg(a) FROM activities) AS mean_activity
FROM activities GROUP BY a
"""

ACTIVITY_DENSITY = f"""
WITH grid AS (
    SELECT list(a) AS activities, stddev_samp(a) * pow(count(*), -0.2) AS h, min(a) AS low, max(a) AS high,
           unnest(range(200)) AS point_no
    FROM ({_CUSTOMER_TRANSACTION_COUNTS}) HAVING min(a) < max(a)
), curve AS (
    SELECT point_no, activity,
           list_avg(list_transform(activities, lambda a: exp(-0.5 * pow((activity - a) / h, 2))))
           / (h * sqrt(2 * pi())) AS d
    FROM (SELECT *, low + point_no * (high - low) / 199 AS activity FROM grid)
)
SELECT point_no, activity, if(d < 1e-200, 0, d) AS density FROM curve
"""

FRAUD_BALANCE = """
SELECT fraud_result, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_pct,
       (SELECT 100 * avg(fraud_result) FROM transactions) AS fraud_pct
FROM transactions WHERE fraud_result IS NOT NULL GROUP BY fraud_result
"""

FRAUD_BY_CATEGORY = """
SELECT product_category, fraud_result, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS category_pct
FROM transactions WHERE product_category IS NOT NULL AND fraud_result IS NOT NULL
GROUP BY product_category, fraud_result
"""
