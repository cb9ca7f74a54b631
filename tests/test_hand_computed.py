"""Test queries on small tables against hand-computed results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from creditloom.models.scorecard import load_scorecard
from creditloom.operators.evidence import information_value_ranking
from creditloom.plans import (
    customers,
    encoding,
    evaluation,
    ingest,
    profiling,
    scoring,
    streams,
)
from creditloom.schema import TABLES, TRANSACTIONS
from creditloom.sources.tables import table_path
from tests.support import (
    HEADER,
    NAN,
    make_arrow_table,
    assert_same_rows,
    parse_utc,
    make_export_record,
    make_df,
)

LN3 = math.log(3)
# For frequencies 1, 2 and 3, baseline (via its coefficient) and tuned_v1 (via its WoE bins) predict
# probabilities of 1/4, 1/2 and 3/4. tuned_v2 predicts 3/4, 1/2 and 1/4.
MODELS = {
    "risk_models": [(name, 0.0) for name in ("baseline", "tuned_v1", "tuned_v2")],
    "risk_model_terms": [
        ("baseline", 1, "frequency", 1.0, 2.0, 2.0, 2 * LN3, [], [0.0], 0.0),
        (
            "tuned_v1",
            1,
            "frequency",
            3.0,
            0.0,
            1.0,
            0.0,
            [1.0, 2.0],
            [-1.0, 0.0, 1.0],
            LN3,
        ),
        ("tuned_v2", 1, "frequency", 2.0, 2.0, 1.0, -LN3, [], [0.0], 0.0),
    ],
}
LOW = (0.25, 0, 712, 5000, 12)
EVEN = (0.5, 0, 575, 1000, 3)
HIGH = (0.75, 1, 437, 1000, 3)
NOON = parse_utc("2024-03-01T12:00:00")

# Synthetic request payloads, two of which are deliberately invalid.
REQUESTS = [
    (1, parse_utc("2024-03-01T10:00:00"), '{"features": {"frequency": 1}}'),
    (2, parse_utc("2024-03-01T10:59:59.999999"), '{"features": {"frequency": 2}}'),
    (3, parse_utc("2024-03-01T11:00:00"), '{"features": {"frequency": "many"}}'),
    (4, parse_utc("2024-03-01T10:30:00"), '{"features": {"frequency": null}}'),
    (5, parse_utc("2024-03-01T11:30:00"), "{"),
]
# Customer n makes n purchases of 10, the latest 5 - n days before the snapshot, so all three RFM scores equal n.
FIVE_CUSTOMERS = [
    {
        "customer_id": f"c{n}",
        "amount": 10.0,
        "start_time": parse_utc(f"2024-03-0{n}T12:00:00"),
        "fraud_result": int(i == 1),
    }
    for n in range(1, 6)
    for i in range(n)
]


@pytest.fixture
def folder(tmp_path):
    def write_tables(**tables):
        for name, rows in {**MODELS, **tables}.items():
            pq.write_table(
                make_arrow_table(rows, TABLES[name]), table_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_tables


def assert_rows_equal(actual_df, *expected_rows):
    assert_same_rows(
        actual_df,
        make_df(actual_df.sparkSession, expected_rows, actual_df.schema.toNullable()),
    )


def make_payment_overrides(column, values):
    return [{column: value} for value in values]


def test_scorecard_uses_right_closed_bins_imputes_nulls_and_zero_fills_missing_columns(
    spark, folder
):
    model = load_scorecard(spark, folder(), "tuned_v1")
    df = make_df(
        spark,
        list(enumerate([1.0, 1.0001, 2.0, 2.0001, None, NAN])),
        "id int, frequency double",
    )
    assert_rows_equal(
        model.score(df).drop("frequency"),
        *enumerate([0.25, 0.5, 0.5, 0.75, 0.75, 0.75]),
    )
    assert_rows_equal(model.score(df.select("id").limit(1)), (0, 0.25))


def test_score_applicants(spark, folder):
    applicants = [
        {"application_id": i, "frequency": value}
        for i, value in enumerate([1, 2, 3, None])
    ]
    offers = [
        (i, probability, *offer)
        for i, (probability, _, *offer) in enumerate([LOW, EVEN, HIGH])
    ]
    assert_rows_equal(
        scoring.score_applicants(spark, folder(applicants=applicants)),
        *offers,
        (3, None, None, None, None),
    )


def test_score_customers(spark, folder):
    transactions = [
        *FIVE_CUSTOMERS[:6],
        {"customer_id": "only credits", "amount": -1.0, "start_time": NOON},
    ]
    decisions_df = scoring.score_customers(spark, folder(transactions=transactions))
    assert_rows_equal(decisions_df, ("c1", *LOW), ("c2", *EVEN), ("c3", *HIGH))


def test_evaluate_stored_models(spark, folder):
    cases = [(1, 0), (2, 0), (2, 1), (3, 1), (None, 1)]
    labeled_rows = [
        {"frequency": value, "is_high_risk": label} for value, label in cases
    ]
    assert_rows_equal(
        evaluation.evaluate_stored_models(
            spark, folder(labeled_customers=labeled_rows)
        ),
        ("baseline", 1, 0, 2, 2, 3 / 5, 1.0, 1 / 3, 1 / 2, 4 / 6),
        ("tuned_v1", 2, 0, 1, 2, 4 / 5, 1.0, 2 / 3, 4 / 5, 5.5 / 6),
        ("tuned_v2", 0, 1, 3, 1, 1 / 5, 0.0, 0.0, 0.0, 1 / 6),
    )


def test_model_version_shift(spark, folder):
    shift_df = scoring.model_version_shift(spark, folder(score_requests=REQUESTS))
    assert_rows_equal(
        shift_df, (5000, 1000, 1, 1, -275.0, 275), (1000, 1000, 2, 1, 138 / 2, 138)
    )


def test_stream_decision_totals(spark, folder):
    assert_rows_equal(
        streams.stream_decision_totals(spark, folder(score_requests=REQUESTS)),
        (parse_utc("2024-03-01T10:00:00"), 3, 0, 0, 1, 7000, (712 + 575 + 437) / 3),
        (parse_utc("2024-03-01T11:00:00"), 2, 1, 1, 0, 0, None),
    )


def test_loan_tier_outcomes(spark, folder):
    # These probabilities map to credit scores of 700, 699, 600 and 599.
    predictions = [
        (1, "a", 0, 0.272),
        (1, "b", 1, 0.273),
        (1, "c", 0, 0.454),
        (1, "d", 1, 0.455),
        (1, "e", 1, NAN),
    ]
    assert_rows_equal(
        evaluation.loan_tier_outcomes(spark, folder(holdout_predictions=predictions)),
        (1, 5000, 12, 1, 0.25, 700.0, 0.0, 5000, 0),
        (1, 3000, 6, 2, 0.5, 649.5, 0.5, 6000, 3000),
        (1, 1000, 3, 1, 0.25, 599.0, 1.0, 1000, 1000),
    )


def test_model_leaderboard(spark, folder):
    run_specs = {
        1: (1, 5),
        2: (1, 4),
        3: (1, 4),
        4: (2, 1),
        5: (2, 2),
        6: (3, 1),
        7: (3, 2),
    }
    runs = [
        (run_id, session, "m", "s", parse_utc(f"2024-01-0{day}T00:00:00"))
        for run_id, (session, day) in run_specs.items()
    ]
    positive_probs = {1: 0.9, 2: 0.9, 3: 0.9, 4: 0.4, 5: 0.9, 6: 0.1}
    predictions = [
        row
        for run_id, prob in positive_probs.items()
        for row in ((run_id, "a", 1, prob), (run_id, "b", 0, 0.4))
    ]
    leaderboard_df = evaluation.model_leaderboard(
        spark, folder(training_runs=runs, holdout_predictions=predictions)
    )
    aucs = [1.0, 1.0, 1.0, 0.5, 1.0, 0.0, None]
    versions = {5: 1, 2: 2}
    expected = [
        (run_id, auc, run_id in versions, versions.get(run_id))
        for run_id, auc in enumerate(aucs, start=1)
    ]
    assert_rows_equal(
        leaderboard_df.select("run_id", "auc", "is_winner", "model_version"), *expected
    )


def test_iv_ranking(spark, folder):
    # The proportions of non-events and events are 3/4 and 1/3 at frequency 1, and 1/4 and 2/3 at frequency 2.
    labels = [0, 0, 0, 1, 1, 0, 1, 1, 1, 1]
    labeled_rows = [
        {"frequency": 1 + i // 5, "recency": 7, "is_high_risk": label}
        for i, label in enumerate(labels)
    ]
    expected_iv = abs(5 / 12 * math.log(9 / 4) + 5 / 12 * math.log(3 / 8))
    ranking_df = encoding.iv_ranking(spark, folder(labeled_customers=labeled_rows))
    # The median separates the two frequencies, but no quintile does, so all WoE values are 0.
    assert_rows_equal(
        ranking_df,
        ("frequency_woe", 0.0, 1, False),
        ("frequency", expected_iv, 2, True),
    )
    duplicate_features_df = make_df(
        spark, labeled_rows, TABLES["labeled_customers"]
    ).selectExpr("frequency AS b", "frequency AS a", "*")
    tied_ranking_df = information_value_ranking(
        duplicate_features_df, dict.fromkeys("ba", [1, 1.5, 2]), "is_high_risk"
    )
    assert_rows_equal(
        tied_ranking_df, ("a", expected_iv, 1, True), ("b", expected_iv, 2, True)
    )


def test_top_correlated(spark, folder):
    # Eight features are linear in the customer number, so their correlations tie and they are ranked by name.
    names = ["avg_day", "f_score", "frequency", "m_score", "monetary"]
    top_features_df = encoding.top_correlated(
        spark, folder(transactions=FIVE_CUSTOMERS)
    )
    assert_rows_equal(
        top_features_df,
        *((rank, name, -math.sqrt(3) / 2) for rank, name in enumerate(names, start=1)),
    )


def test_rfm_score_profile(spark, folder):
    expected = [
        (3 * n, int(n < 3), 1, 0.2, 5.0 - n, n, 10.0 * n, (n > 1) / n)
        for n in range(1, 6)
    ]
    assert_rows_equal(
        customers.rfm_score_profile(spark, folder(transactions=FIVE_CUSTOMERS)),
        *expected,
    )


def test_large_amounts_do_not_overflow(spark, folder):
    transactions = [
        {"customer_id": "a", "amount": amount, "start_time": NOON}
        for amount in (1e307, 1.5)
    ]
    assert_rows_equal(
        customers.customer_rfm(spark, folder(transactions=transactions)),
        ("a", 2, 0, 1e307),
    )


def test_infer_export_schema(spark, folder):
    records = [
        make_export_record(batch_id="", amount="1", fraud_result="no"),
        make_export_record(batch_id="NA", amount="1.0"),
    ]
    lines = [
        (i, "a.csv", i, line)
        for i, line in enumerate([HEADER, *records, HEADER, "cut,short"], start=1)
    ]
    assert_rows_equal(
        ingest.infer_export_schema(spark, folder(export_lines=lines)).filter(
            "column_no IN (2, 7, 12, 14, 16)"
        ),
        (2, "batch_id", 2, 0, 0, 0, 0, None, None),
        (7, "country_code", 0, 2, 0, 0, 0, "bigint", "bigint"),
        (12, "amount", 0, 1, 1, 0, 0, "double", "bigint"),
        (14, "start_time", 0, 0, 0, 2, 0, "string", "timestamp"),
        (16, "fraud_result", 0, 1, 0, 0, 1, "string", "bigint"),
    )


def test_top_categories(spark, folder):
    transactions = make_payment_overrides(
        "channel_id", [*"zzjihgfedcbaB", None, None, None]
    )
    expected = [
        ("channel_id", rank, name, 1 + (name == "z"), 12)
        for rank, name in enumerate("zBabcdefgh", start=1)
    ]
    assert_rows_equal(
        profiling.top_categories(spark, folder(transactions=transactions)), *expected
    )


def test_missing_patterns(spark, folder):
    defaults_by_type = {"string": "", "bigint": 0, "double": 0.0, "timestamp": NOON}
    complete_row = {
        field.name: defaults_by_type[field.dataType.simpleString()]
        for field in TRANSACTIONS
    }
    transactions = [
        complete_row,
        *(
            complete_row | {"amount": missing, "batch_id": None}
            for missing in (None, NAN, NAN)
        ),
    ]
    patterns_df = profiling.missing_patterns(spark, folder(transactions=transactions))
    assert_rows_equal(patterns_df, ("", 0, 1, 25.0), ("batch_id,amount", 2, 3, 75.0))


def test_customer_activity_and_density(spark, folder):
    data_dir = folder(
        transactions=make_payment_overrides("customer_id", [*"abccdddd", None])
    )
    assert_rows_equal(
        profiling.customer_activity(spark, data_dir),
        (1, 2, 1.5, 2.0),
        (2, 1, 1.5, 2.0),
        (4, 1, 1.5, 2.0),
    )

    bandwidth = math.sqrt(2) * 4**-0.2
    kernel_sums = {
        x: sum(math.exp(-(((x - n) / bandwidth) ** 2) / 2) for n in (1, 1, 2, 4))
        for x in (1.0, 4.0)
    }
    endpoints = [
        (point, x, kernel_sums[x] / (4 * bandwidth * math.sqrt(math.tau)))
        for point, x in ((0, 1.0), (199, 4.0))
    ]
    assert_rows_equal(
        profiling.activity_density(spark, data_dir).filter(
            "point_no NOT BETWEEN 1 AND 198"
        ),
        *endpoints,
    )


def test_amount_sign_counts(spark, folder):
    transactions = make_payment_overrides(
        "amount", [1e-300, -1.0, -1.0, 0.0, -0.0, 0.0, None, NAN, NAN, None]
    )
    assert_rows_equal(
        profiling.amount_sign_counts(spark, folder(transactions=transactions)),
        (1, 2, 3, 4),
    )


def test_daily_counts(spark, folder, far_time_zone):
    timestamps = [
        parse_utc("2024-02-28T23:59:59.999999"),
        parse_utc("2024-03-01T00:00:00"),
        NOON,
        None,
    ]
    counts_df = profiling.daily_counts(
        spark, folder(transactions=make_payment_overrides("start_time", timestamps))
    )
    assert_rows_equal(counts_df, (date(2024, 2, 28), 1), (date(2024, 3, 1), 2))


def test_fraud_balance_and_by_category(spark, folder):
    fraud_labels = [
        ("food", 0),
        ("food", 0),
        ("food", 0),
        ("food", 1),
        (None, 1),
        ("rent", None),
    ]
    data_dir = folder(
        transactions=[
            {"product_category": category, "fraud_result": label}
            for category, label in fraud_labels
        ]
    )
    assert_rows_equal(
        profiling.fraud_balance(spark, data_dir), (0, 3, 60.0, 40.0), (1, 2, 40.0, 40.0)
    )
    assert_rows_equal(
        profiling.fraud_by_category(spark, data_dir),
        ("food", 0, 3, 75.0),
        ("food", 1, 1, 25.0),
    )
