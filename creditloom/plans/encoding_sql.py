"""DuckDB reference queries for ``plans.encoding``."""

from creditloom.plans.customers_sql import CUSTOMER_FEATURES
from creditloom.plans.sql_parts import (
    quantile_bins_sql,
    correlation_matrix_sql,
    correlations_sql,
    round_half_even_sql,
    unpivot_sql,
)
from creditloom.schema import APPLICANT_FEATURES, FEATURES, FEATURES_WITH_SCORES

# Shared CTEs: ``names`` lists the features and ``cells`` holds the unpivoted rows (customer_id, y, feature, x).
_LABELED_CTES = f"""
names AS (SELECT unnest({list(FEATURES)}) AS feature),
cells AS MATERIALIZED ({unpivot_sql("labeled_customers", FEATURES, "customer_id, is_high_risk AS y")})
"""
_TRANSACTION_CTES = f"""
names AS (SELECT unnest({list(FEATURES_WITH_SCORES)}) AS feature),
customers AS MATERIALIZED (
    SELECT * REPLACE ({round_half_even_sql("amount_std", 6)} AS amount_std, {round_half_even_sql("avg_amount", 6)} AS avg_amount)
    FROM ({CUSTOMER_FEATURES})
), cells AS MATERIALIZED ({unpivot_sql("customers", FEATURES_WITH_SCORES, "customer_id, default_proxy AS y")})
"""

_IMPUTED = (
    "SELECT *, coalesce(x, median(x) OVER (PARTITION BY feature)) AS filled FROM cells"
)

_SCALED = f"""
SELECT *, CASE WHEN min(filled) OVER own < max(filled) OVER own
               THEN (filled - favg(filled) OVER own) / stddev_pop(filled) OVER own ELSE 0 END AS scaled
FROM ({_IMPUTED}) WINDOW own AS (PARTITION BY feature)
"""


def _pivot_columns_sql(
    value_expr: str, features: tuple[str, ...], suffix: str = ""
) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}{suffix}"
        for name in features
    )


def _woe_sql(source: str, num_bins: int) -> str:
    return f"""
    WITH placed AS MATERIALIZED ({quantile_bins_sql(source, num_bins)}),
    features AS (
        SELECT feature, any_value(edges) AS edges, sum(y) AS all_events, sum(1 - y) AS all_non_events
        FROM placed GROUP BY feature
    ), counts AS (
        SELECT feature, bin, count(*) FILTER (y = 1) AS e, count(*) FILTER (y = 0) AS n FROM placed GROUP BY ALL
    )
    SELECT feature, bin, edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge,
           coalesce(e, 0) AS events, coalesce(n, 0) AS non_events,
           CASE WHEN e > 0 AND n > 0 THEN ln((n / all_non_events) / (e / all_events)) ELSE 0 END AS woe,
           CASE WHEN e > 0 AND n > 0 THEN n / all_non_events - e / all_events END AS gap
    FROM (SELECT *, unnest(range(len(edges) - 1)) AS bin FROM features) LEFT JOIN counts USING (feature, bin)
    """


def _information_value_sql(source: str = "cells", names_table: str = "names") -> str:
    return f"""
    SELECT *, iv > 0.01 OR max(iv) OVER () <= 0.01 AS is_selected
    FROM (SELECT feature, count(gap) AS bins_used, coalesce(abs(sum(abs(gap) * woe)), 0) AS iv,
                 coalesce(sum(gap * woe), 0) AS iv_standard
          FROM {names_table} LEFT JOIN ({_woe_sql(source, 10)}) USING (feature)
          GROUP BY feature)
    """


_MODEL_MATRIX = f"""
SELECT customer_id, feature, scaled, coalesce(woe, 0) AS woe, y
FROM ({_SCALED})
JOIN (SELECT customer_id, feature, bin FROM ({quantile_bins_sql("cells", 5)})) USING (customer_id, feature)
LEFT JOIN ({_woe_sql("cells", 5)}) USING (feature, bin)
WHERE feature IN (SELECT feature FROM ({_information_value_sql()}) WHERE is_selected)
"""

MEDIAN_IMPUTED = f"""
WITH {_LABELED_CTES}
SELECT customer_id, {_pivot_columns_sql("filled", FEATURES)}, count(filled) - count(x) AS filled_count
FROM ({_IMPUTED}) GROUP BY customer_id
"""

STANDARD_SCALED = f"""
WITH {_LABELED_CTES} SELECT customer_id, {_pivot_columns_sql("scaled", FEATURES)} FROM ({_SCALED}) GROUP BY customer_id
"""

QUANTILE_BINS = f"""
WITH {_LABELED_CTES}
SELECT customer_id, feature, bin, edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge
FROM ({quantile_bins_sql("cells", 10)})
"""

EQUAL_WIDTH_BINS = f"""
WITH {_LABELED_CTES}
SELECT customer_id, feature,
       CASE WHEN x IS NULL THEN NULL WHEN low = high THEN 2
            ELSE len(list_filter([1, 2, 3, 4], lambda i: low + i * ((high - low) / 5) < x)) END AS bin
FROM cells JOIN (SELECT feature, min(x) AS low, max(x) AS high FROM cells GROUP BY feature) USING (feature)
"""

WEIGHTS_OF_EVIDENCE = (
    f"WITH {_LABELED_CTES} SELECT * EXCLUDE (gap) FROM ({_woe_sql('cells', 5)})"
)

_APPLICANT_CELLS = unpivot_sql("applicants", APPLICANT_FEATURES, "application_id")

APPLICANT_WEIGHTS = f"""
WITH fitted AS MATERIALIZED ({WEIGHTS_OF_EVIDENCE}),
located AS (
    SELECT application_id, a.feature, if(x IS NULL, NULL, count(f.bin)) AS bin
    FROM ({_APPLICANT_CELLS}) a LEFT JOIN fitted f ON a.feature = f.feature AND f.bin > 0 AND lower_edge < x
    GROUP BY application_id, a.feature, x
)
SELECT application_id, {_pivot_columns_sql("coalesce(woe, 0)", APPLICANT_FEATURES, "_woe")}
FROM located LEFT JOIN fitted USING (feature, bin) GROUP BY application_id
"""

REBINNED_APPLICANT_WEIGHTS = f"""
WITH fitted AS MATERIALIZED ({WEIGHTS_OF_EVIDENCE}),
batch AS (
    FROM ({_APPLICANT_CELLS})
    LEFT JOIN (SELECT feature, count(*) AS k FROM fitted WHERE events + non_events > 0 GROUP BY feature)
    USING (feature)
), located AS (
    SELECT application_id, feature, if(k = 1 AND x IS NOT NULL, 0, bin) AS bin FROM ({quantile_bins_sql("batch", "k")})
)
SELECT application_id, {_pivot_columns_sql("coalesce(woe, 0)", APPLICANT_FEATURES, "_woe")}
FROM located LEFT JOIN fitted USING (feature, bin) GROUP BY application_id
"""

INFORMATION_VALUES = f"WITH {_LABELED_CTES} {_information_value_sql()}"

FEATURES_SELECTED_BY_IV = f"""
WITH {_TRANSACTION_CTES}
SELECT feature, row_number() OVER (ORDER BY list_position({list(FEATURES_WITH_SCORES)}, feature)) AS feature_no,
       iv, iv_standard, max(iv) OVER () <= 0.01 AS is_fallback
FROM ({_information_value_sql()}) WHERE is_selected
"""

IV_RANKING = f"""
WITH {_LABELED_CTES}, matrix AS MATERIALIZED ({_MODEL_MATRIX}),
matrix_cells AS MATERIALIZED (
    SELECT feature, scaled AS x, y FROM matrix UNION ALL SELECT feature || '_woe', round(woe, 9), y FROM matrix
), matrix_names AS (
    SELECT unnest([i.feature, i.feature || '_woe']) AS feature FROM ({_information_value_sql()}) i WHERE is_selected
)
SELECT feature, iv, row_number() OVER (ORDER BY round(iv, 9), feature) AS iv_rank, iv > 0.02 AS is_useful
FROM ({_information_value_sql("matrix_cells", "matrix_names")})
"""

RULE_MODEL_MATRIX = f"WITH {_TRANSACTION_CTES} SELECT * RENAME (y AS default_proxy) FROM ({_MODEL_MATRIX})"

TARGET_CORRELATIONS = f"""
SELECT column_a AS feature, pairs, correlation, coalesce(abs(correlation) > 0.1, false) AS is_selected
FROM ({correlations_sql("labeled_customers", [(name, "is_high_risk") for name in FEATURES])})
"""

TOP_CORRELATED = f"""
WITH customers AS MATERIALIZED ({CUSTOMER_FEATURES})
SELECT row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, column_a) AS rank_no,
       column_a AS feature, correlation
FROM ({correlations_sql("customers", [(name, "default_proxy") for name in FEATURES_WITH_SCORES])})
WHERE correlation IS NOT NULL QUALIFY rank_no <= 5
"""

FEATURE_CORRELATION_MATRIX = correlation_matrix_sql(
    "labeled_customers", [*FEATURES, "is_high_risk"]
)
