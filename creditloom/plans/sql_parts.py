"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability over performance and deliberately duplicate constants so that they
validate the Spark code independently.
"""

from collections.abc import Sequence


def number(column: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def utc_sql(column: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def round_half_even_sql(expr: str, scale: int) -> str:
    """Build SQL that rounds a double to ``scale`` decimal places using half-even rounding."""
    return f"round_even(({expr}) * 1e{scale}, 0) / 1e{scale}"


def unpivot_sql(table: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Build SQL that unpivots numeric columns into (``feature``, ``x``) rows, retaining ``id_columns``."""
    select_prefix = f"{id_columns}, " if id_columns else ""
    return " UNION ALL ".join(
        f"SELECT {select_prefix}'{name}' AS feature, {number(name)} AS x FROM {table}"
        for name in columns
    )


def quantile_bins_sql(unpivoted_table: str, num_bins: int | str) -> str:
    """Build SQL that adds each feature's distinct quantile ``edges`` and each row's ``bin`` to ``unpivoted_table``."""
    return f"""
    WITH sorted AS (
        SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS last, any_value({num_bins})::BIGINT AS q
        FROM {unpivoted_table} WHERE x IS NOT NULL GROUP BY feature
    ), positions AS (
        SELECT feature, xs[last * i // q + 1] AS below, xs[last * i // q + 2] AS above, last * i % q AS step, q
        FROM (SELECT *, unnest(range(q + 1)) AS i FROM sorted)
    ), cuts AS (
        SELECT feature,
               list_sort(list(DISTINCT if(step = 0, below, below + (above - below) * step / q))) AS edges
        FROM positions GROUP BY feature
    )
    SELECT v.*, edges,
           CASE WHEN x IS NOT NULL AND len(edges) > 1
                THEN len(list_filter(edges[2:-2], lambda e: e < x)) END AS bin
    FROM {unpivoted_table} v LEFT JOIN cuts USING (feature)
    """


def correlations_sql(table: str, column_pairs: Sequence[tuple[str, str]]) -> str:
    """Build SQL that computes each column pair's correlation over rows where both values are present.

    The query returns ``column_a``, ``column_b``, ``pairs`` and ``correlation``.
    """
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pairs,
                   CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
            FROM (SELECT {number(a)} AS x, {number(b)} AS y FROM {table}) WHERE x + y IS NOT NULL"""
        for a, b in column_pairs
    )


def correlation_matrix_sql(table: str, columns: Sequence[str]) -> str:
    """Build SQL that applies ``correlations_sql`` to all ordered column pairs and adds an ``is_high`` flag."""
    return f"""
    SELECT *, coalesce(column_a <> column_b AND abs(correlation) > 0.5, false) AS is_high
    FROM ({correlations_sql(table, [(a, b) for a in columns for b in columns])})
    """


def credit_decisions_sql(scored_sql: str) -> str:
    """Build SQL that adds the risk flag, credit score and loan terms from ``risk_probability`` in ``scored_sql``."""
    return f"""
    SELECT *,
           (CASE WHEN credit_score >= 700 THEN 5000 WHEN credit_score >= 600 THEN 3000
                 WHEN credit_score < 600 THEN 1000 END)::BIGINT AS recommended_amount,
           (CASE WHEN credit_score >= 700 THEN 12 WHEN credit_score >= 600 THEN 6
                 WHEN credit_score < 600 THEN 3 END)::BIGINT AS recommended_duration_months
    FROM (SELECT *, (risk_probability > 0.5)::BIGINT AS is_high_risk,
                 CASE WHEN risk_probability IS NOT NULL
                      THEN floor(greatest(300, least(850, 850 - 550 * risk_probability)))::BIGINT
                 END AS credit_score
          FROM ({scored_sql}))
    """


def stored_model_probabilities_sql(unpivoted_sql: str, key_columns: str) -> str:
    """Build SQL that scores unpivoted feature values with each stored model.

    The query returns the key columns, ``model_name`` and ``risk_probability``.
    """
    return f"""
    SELECT {key_columns}, model_name, if(p < 1e-200, 0, p) AS risk_probability
    FROM (
        SELECT {key_columns}, model_name,
               1 / (1 + exp(least(700, -(any_value(intercept) + fsum(
                   coefficient * (filled - center) / spread
                   + woe_coefficient * woe_weights[len(list_filter(woe_edges, lambda e: e < filled)) + 1]
               ))))) AS p
        FROM (SELECT *, coalesce(x, fill_value) AS filled
              FROM ({unpivoted_sql}) JOIN risk_model_terms USING (feature) JOIN risk_models USING (model_name))
        GROUP BY ALL
    )
    """
