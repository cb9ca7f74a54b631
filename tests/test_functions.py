from datetime import date

import pytest
from pyspark.sql import functions as F

from creditloom.functions import money, numeric, parsing, temporal
from creditloom.operators.decisions import with_decision
from tests.support import NAN, parse_utc, collect_column, make_df


def evaluate(spark, column_fn, values, data_type):
    df = make_df(spark, list(enumerate(values)), f"id bigint, x {data_type}")
    return collect_column(
        df.withColumn("result", column_fn(F.col("x"))), "result", "id"
    )


def test_decisions_at_tier_boundaries(spark):
    probabilities = [0.0, 0.2727, 0.273, 0.4545, 0.455, 0.5, 1.0, -0.5, 1.5, None, NAN]
    decisions_df = with_decision(
        make_df(spark, list(enumerate(probabilities)), "id bigint, probability double")
    )
    nulls = [None, None]
    assert collect_column(decisions_df, "credit_score", "id") == [
        850,
        700,
        699,
        600,
        599,
        575,
        300,
        850,
        300,
        *nulls,
    ]
    assert collect_column(decisions_df, "is_high_risk", "id") == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        0,
        1,
        *nulls,
    ]
    assert collect_column(decisions_df, "recommended_duration_months", "id") == [
        12,
        12,
        6,
        6,
        3,
        3,
        3,
        12,
        3,
        *nulls,
    ]
    expected_amounts = [5000, 5000, 3000, 3000, 1000, 1000, 1000, 5000, 1000, *nulls]
    assert collect_column(decisions_df, "recommended_amount", "id") == expected_amounts


def test_credit_score_never_increases_with_probability(spark):
    probabilities_df = spark.range(10_001).withColumn(
        "probability", F.col("id") / 10_000
    )
    scores = collect_column(with_decision(probabilities_df), "credit_score", "id")
    assert scores == sorted(scores, reverse=True)


def test_rounds_half_to_even(spark):
    rounded = evaluate(
        spark,
        lambda x: numeric.round_half_even(x, 2),
        [0.125, 0.375, -0.125, None],
        "double",
    )
    assert rounded == [0.12, 0.38, -0.12, None]


def test_sigmoid_handles_extreme_log_odds(spark):
    actual = evaluate(
        spark,
        lambda x: numeric.flush_to_zero(numeric.sigmoid(x)),
        [-1e9, -500.0, 0.0, 1e9],
        "double",
    )
    assert actual == [0.0, 0.0, 0.5, 1.0]


@pytest.mark.parametrize(
    ("edges", "expected"), [([-1e-7, 2.0], [0, 0, 1, 2]), ([], [0, 0, 0, 0])]
)
def test_boundary_value_maps_to_lower_bin(spark, edges, expected):
    values = [-9.0, -1e-7, 2.0, 2.5, None, NAN]
    actual = evaluate(
        spark,
        lambda _: numeric.map_bins_to_values("x", edges, range(3), missing=-1),
        values,
        "double",
    )
    assert actual == [*expected, -1, -1]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1] * 10, 1.0),
        ([1.005], 1.0),
        ([1.015], 1.02),
        ([0.004] * 1000, 4.0),
        ([9e12, 0.01, 0.02], 9e12 + 0.03),
    ],
)
def test_money_total_matches_decimal_arithmetic(spark, amounts, total):
    amount = F.col("amount")
    total_expr = money.rounded_money_total(
        F.sum(money.whole_cents(amount)), F.sum(money.cent_remainder(amount))
    )
    assert (
        make_df(spark, [(value,) for value in amounts], "amount double")
        .agg(total_expr)
        .first()[0]
        == total
    )


def test_date_and_hour_functions_use_utc(spark, far_time_zone):
    timestamps = [
        parse_utc("2023-12-31T23:59:59.999999"),
        parse_utc("1969-12-31T23:30:00"),
        None,
    ]
    assert evaluate(spark, temporal.utc_date, timestamps, "timestamp") == [
        date(2023, 12, 31),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate(spark, temporal.utc_hour, timestamps, "timestamp") == [23, 23, None]
    hour_starts = [
        parse_utc("2023-12-31T23:00:00"),
        parse_utc("1969-12-31T23:00:00"),
        None,
    ]
    assert (
        evaluate(spark, temporal.utc_hour_start, timestamps, "timestamp") == hour_starts
    )


def test_integers_are_parsed_strictly(spark):
    valid = {"7": 7, "+007": 7, "-9223372036854775808": -(2**63)}
    invalid = ["9223372036854775808", "1.0", " 1", "1\n", "1L", "٣", "+", ""]
    assert evaluate(spark, parsing.parse_bigint, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_doubles_are_parsed_strictly(spark):
    valid = {"5.": 5.0, "-.5": -0.5, "+2.5E+4": 25000.0, "1e-999": 0.0}
    invalid = [
        "1e999",
        "300d",
        "0x1F",
        "1,500",
        "NaN",
        "Infinity",
        ".",
        "1e",
        "--5",
        "5 ",
    ]
    assert evaluate(spark, parsing.parse_double, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_timestamps_are_parsed_strictly_and_default_to_utc(spark, far_time_zone):
    valid = {
        "2024-02-29": parse_utc("2024-02-29"),
        "2024-09-29 02:50:00": parse_utc("2024-09-29T02:50:00"),
        "2024-03-01T10:00:00.5Z": parse_utc("2024-03-01T10:00:00.500000"),
        "2024-03-01T01:00:00+03:00": parse_utc("2024-02-29T22:00:00"),
        "2024-03-01T23:45:00.000001-00:30": parse_utc("2024-03-02T00:15:00.000001"),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024",
        "2024-3-1",
        "2024-03-01T24:00:00",
        "2024-03-01T10:00:60",
        "1733220000",
    ]
    assert evaluate(spark, parsing.parse_timestamp, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]
