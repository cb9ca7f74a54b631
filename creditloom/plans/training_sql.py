"""DuckDB reference queries for the deterministic results of ``plans.training``."""

CLASS_WEIGHTS = """
SELECT is_high_risk, count(*) AS class_rows, sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM labeled_customers GROUP BY is_high_risk
"""
