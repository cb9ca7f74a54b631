import pytest
from pyspark.sql import functions as F

from creditloom.operators import (
    activity,
    correlation,
    distributions,
    profiling,
    sketches,
)
from creditloom.plans import profiling as queries
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    collect_by_key,
    collect_column,
    make_transactions_df,
    make_df,
)


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark):
    df = make_df(
        spark,
        [(x, 7.0, NAN) for x in (0.0, 1.0, 1.0, 4.0)],
        "x double, constant double, empty double",
    )
    histogram = collect_by_key(
        distributions.histogram(df, df.columns, bins=4), "column_name", "bin"
    )
    counts = {key: row["row_count"] for key, row in histogram.items()}
    assert counts == {
        ("x", 0): 1,
        ("x", 1): 2,
        ("x", 2): 0,
        ("x", 3): 1,
        ("constant", 0): 4,
    }


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = make_df(
        spark,
        [(x, None) for x in (-1.0, 2.0, 3.0, 4.0, 7.5, NAN)],
        "x double, empty double",
    )
    box_stats = distributions.box_stats(
        df, distributions.quartiles_of(df, df.columns)
    ).collect()
    assert list(map(tuple, box_stats)) == [("x", 2, 3, 4, -1, 4, 0, 1, 100 / 6)]
    assert collect_column(distributions.iqr_outliers(df, "x"), "side", "x") == ["high"]
    assert distributions.iqr_outliers(df, "empty").count() == 0


def test_empty_table_profile_has_one_row_per_column(spark):
    empty_df = make_df(spark, [], "name string, x double")
    assert collect_column(
        profiling.missing_values(empty_df), "missing_pct", "column_no"
    ) == [None, None]
    categorical_summary = profiling.describe_values(
        profiling.value_counts(empty_df, ["name"]), ["name"]
    )
    assert tuple(categorical_summary.first()) == ("name", 0, 0, None, None)
    numeric_summary = distributions.describe_numeric(
        empty_df, distributions.quartiles_of(empty_df, ["x"])
    )
    assert tuple(numeric_summary.first()) == ("x", 0, *[None] * 7)
    assert tuple(correlation.correlation_matrix(empty_df, ["x"]).first()) == (
        "x",
        "x",
        0,
        None,
        False,
    )
    assert tuple(sketches.approximate_cardinality(empty_df, ["name"]).first()) == (
        "name",
        0,
        0,
    )
    assert sketches.approximate_frequent_values(empty_df, ["name"]).count() == 0


@pytest.mark.parametrize("customers", ["", "a", "aabb"])
def test_activity_density_is_empty_without_variance(spark, customers):
    levels = activity.activity_levels(
        make_transactions_df(
            spark, *((customer_id, 1.0, None) for customer_id in customers)
        )
    )
    density = activity.activity_density(levels)
    assert (density.columns, density.count()) == (
        ["point_no", "activity", "density"],
        0,
    )


def test_approximate_quartiles_are_within_rank_error_tolerance(spark, any_dir):
    approx = queries.approx_describe_numeric(spark, any_dir)
    exact = queries.describe_numeric(spark, any_dir)
    assert_same_rows(approx.drop("p25", "p50", "p75"), exact.drop("p25", "p50", "p75"))
    transactions = brute_force.load(any_dir, "transactions")
    for column, row in collect_by_key(approx, "column_name").items():
        values = transactions[column].dropna()
        for probability, estimate in {
            0.25: row["p25"],
            0.5: row["p50"],
            0.75: row["p75"],
        }.items():
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approximate_cardinality_is_within_five_percent(spark, any_dir):
    exact = collect_by_key(queries.describe_categorical(spark, any_dir), "column_name")
    approx = collect_by_key(queries.approx_cardinality(spark, any_dir), "column_name")
    assert approx.keys() == exact.keys()
    for column, row in approx.items():
        assert row["value_count"] == exact[column]["value_count"]
        assert row["distinct_estimate"] == pytest.approx(
            exact[column]["distinct_count"], rel=0.05
        )


def assert_reports_frequent_values(result_df, source_pdf):
    reported = collect_by_key(result_df, "column_name", "id_value")
    for column, values in source_pdf.items():
        counts, total = values.value_counts(), values.count()
        assert {
            (column, value) for value in counts[counts > 0.01 * total].index
        } <= reported.keys()
        for row in (row for row in reported.values() if row["column_name"] == column):
            assert row["value_count"] == total
            assert counts[row["id_value"]] >= 0.005 * total
            assert row["estimated_rows"] == pytest.approx(
                counts[row["id_value"]], abs=0.005 * total
            )


def test_detects_frequent_ids(spark, any_dir):
    ids_pdf = brute_force.load(any_dir, "transactions")[
        ["customer_id", "account_id", "subscription_id", "batch_id"]
    ]
    assert_reports_frequent_values(queries.approx_frequent_ids(spark, any_dir), ids_pdf)


def test_detects_frequent_ids_among_unique_ids_and_nulls(spark):
    id_expr = F.expr(
        "CASE WHEN id < 700 THEN 'early' WHEN id % 300 = 0 THEN '' WHEN id % 4 = 0 THEN string(id) END"
    )
    df = spark.range(240_000, numPartitions=12).select(id_expr.alias("x"))
    result_df = sketches.approximate_frequent_values(df, ["x"])
    assert result_df.count() == 2
    assert_reports_frequent_values(result_df, df.toArrow().to_pandas())
