import math
from datetime import date

from pyspark.sql import functions as F

from creditloom.cli import main
from creditloom.jobs.backfill import backfill_credit_history
from creditloom.jobs.monitoring import monitor_request_drift
from creditloom.models.scorecard import Scorecard, Term
from creditloom.operators.customers import customer_features
from creditloom.operators.drift import fit_baseline, population_stability_index
from creditloom.operators.history import feature_history
from creditloom.operators.quantiles import grouped_quantiles
from creditloom.plans import scoring_sql
from creditloom.schema import SCORE_REQUESTS
from creditloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    parse_utc,
    collect_by_key,
    make_transactions_df,
    run_sql,
    make_df,
)

MODEL = Scorecard(
    0.0, [Term("recency", fill_value=5.0, center=0.0, spread=10.0, coefficient=1.0)]
)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def test_monthly_snapshot_matches_features_as_of_month_end(spark, small_data_dir):
    transactions = read_table(spark, small_data_dir, "transactions")
    history = feature_history(transactions)
    month = sorted(history.select("month_start").distinct().collect())[7].month_start
    expected = customer_features(
        transactions.where(F.col("start_time") < F.add_months(F.lit(month), 1))
    ).toArrow()
    assert_same_rows(
        history.where(F.col("month_start") == month).drop("month_start"), expected
    )
    assert_same_rows(
        feature_history(transactions, [month]).drop("month_start"), expected
    )


def test_inactive_customers_are_retained_and_null_customer_purchases_advance_snapshot(
    spark, far_time_zone
):
    rows = [
        ("early credit", -5.0, "2023-12-01T00:00"),
        ("a", 1e9 + 1, "2024-01-31T23:59:59"),
        ("a", 99.0, None),
        (None, 1.0, "2024-02-11T00:00"),
        ("a", 1e9 + 3, "2024-04-01T00:00"),
        ("a", -7.0, "2025-04-30T12:00"),
    ]
    rows_by_month = collect_by_key(
        feature_history(make_transactions_df(spark, *rows)), "month_start"
    )
    columns = "frequency", "recency", "amount_std", "unique_months", "unique_years"
    assert {
        month: [row[column] for column in columns]
        for month, row in rows_by_month.items()
    } == {
        JANUARY: [1, 0, 0, 1, 1],
        FEBRUARY: [1, 10, 0, 1, 1],
        APRIL: [2, 0, math.sqrt(2), 2, 1],
        date(2025, 4, 1): [2, 0, math.sqrt(2), 2, 2],
    }


def test_backfill_overwrites_only_selected_months(spark, tmp_path):
    def backfill_monetary(rows, months=None):
        history = backfill_credit_history(
            spark, MODEL, make_transactions_df(spark, *rows), str(tmp_path), months
        )
        return {
            month: row["monetary"]
            for month, row in collect_by_key(history, "month_start").items()
        }

    monthly_rows = [("a", 1.0, f"2024-0{month}-15T00:00") for month in range(1, 5)]
    assert backfill_monetary(monthly_rows) == {
        JANUARY: 1,
        FEBRUARY: 2,
        MARCH: 3,
        APRIL: 4,
    }
    corrected_rows = [
        *monthly_rows[:2],
        monthly_rows[3],
        ("a", 10.0, "2024-01-02T00:00"),
    ]
    assert backfill_monetary(corrected_rows, [date(2024, 2, 29), MARCH]) == {
        JANUARY: 1,
        FEBRUARY: 12,
        APRIL: 4,
    }
    assert backfill_monetary(corrected_rows[:1]) == {JANUARY: 1}


def test_grouped_quantiles_match_brute_force_per_group(spark):
    exprs = (
        "int(id % 3) * 2 AS g",
        "1000 + sin(id) AS x",
        "IF(id % 3 = 1, NULL, id % 7) AS y",
    )
    df = spark.range(9000).selectExpr(*exprs)
    actual = grouped_quantiles(df, "g", 5, ["x", "y"], 5)
    pdf = df.toPandas()
    assert actual == [
        {column: brute_force.quantiles(pdf[column][pdf.g == g], 5) for column in "xy"}
        for g in range(5)
    ]


def test_baseline_uses_observed_values_as_edges_and_bins_missing_values_separately(
    spark,
):
    rows = [(x, None) for x in (1.0, 1.0, 1.0, 1.0, 2.0, 5.0, 9.0, None, NAN)]
    training_df = make_df(spark, rows, "x double, empty double")
    baseline = fit_baseline(training_df, ["x", "empty"])
    assert baseline == (
        {"x": [1, 2, 5], "empty": []},
        {"x": [4, 1, 1, 1, 2], "empty": [0, 9]},
    )
    psi_df = population_stability_index(
        training_df.withColumn("day", F.lit(1)), baseline, "day"
    )
    assert sorted(map(tuple, psi_df.collect())) == [
        (1, "empty", 9, 0, 2, 0),
        (1, "x", 9, 0, 5, 0),
    ]


def test_detects_drift_on_day_with_missing_feature(spark, tmp_path, far_time_zone):
    # Synthetic request bodies, keyed by day of month.
    bodies = {
        1: ['{"features": {"recency": 3}}', '{"features": {"recency": "9"}}'],
        2: ['{"features": {}}'] * 2,
        3: [],
    }
    requests = [
        (0, parse_utc(f"2024-03-0{day}T23:59"), body)
        for day, day_bodies in bodies.items()
        for body in (*day_bodies, "{cut", None)
    ]
    training_df = make_df(spark, [(3,), (9,)], "recency bigint")
    report = monitor_request_drift(
        spark,
        MODEL,
        make_df(spark, requests, SCORE_REQUESTS),
        str(tmp_path),
        training_df,
    )
    expected_psi = (math.log(2.5 / 1.5) - math.log(0.5 / 1.5)) / 3.5
    expected = [
        (date(2024, 3, 1), "recency", 2, 0, 3, 0.0),
        (date(2024, 3, 1), "credit_score", 2, 0, 3, 0.0),
        (date(2024, 3, 2), "recency", 2, 2, 3, expected_psi),
        (date(2024, 3, 2), "credit_score", 2, 0, 3, expected_psi),
    ]
    assert_same_rows(report, make_df(spark, expected, report.schema))


def test_cli_commands_overwrite_existing_output(spark, awkward_dir, tmp_path):
    model_args = ("--scorecard", awkward_dir, "tuned_v1")
    output_dir = str(tmp_path)
    spark.range(3).write.parquet(f"{output_dir}/drift")
    training_args = "--training", table_path(awkward_dir, "labeled_customers")
    main(
        [
            "drift",
            table_path(awkward_dir, "score_requests"),
            output_dir,
            *model_args,
            *training_args,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/drift"),
        run_sql(scoring_sql.REQUEST_DRIFT, awkward_dir),
    )

    expected = run_sql(
        f"FROM ({scoring_sql.CREDIT_HISTORY}) QUALIFY month_start = max(month_start) OVER ()",
        awkward_dir,
    )
    month_args = "--months", f"{expected['month_start'][0].as_py():%Y-%m}"
    main(
        [
            "backfill",
            table_path(awkward_dir, "transactions"),
            output_dir,
            *model_args,
            *month_args,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/history").select(expected.column_names),
        expected,
    )
