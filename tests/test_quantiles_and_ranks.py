import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.operators import binning, quantiles
from creditloom.operators.ordering import running_totals, with_dense_ranks
from creditloom.operators.quantiles import approximate_quantiles, exact_quantiles
from tests import brute_force
from tests.support import NAN, collect_by_key, collect_column, make_df

VALUE_LISTS = st.lists(
    st.one_of(
        st.none(),
        st.just(NAN),
        st.integers(-3, 3).map(float),
        st.floats(1000, 1000.001),
        st.floats(-1e300, 1e300),
    ),
    max_size=60,
)
hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def make_values_df(spark, values):
    return make_df(spark, list(enumerate(values)), "id bigint, x double")


@hypothesis_settings
@given(values=VALUE_LISTS, parts=st.integers(1, 10), partitions=st.integers(1, 5))
def test_exact_quantiles_match_brute_force(spark, values, parts, partitions):
    actual = exact_quantiles(
        make_values_df(spark, values).repartition(partitions), ["x"], parts
    )["x"]
    assert actual == pytest.approx(
        brute_force.quantiles(values, parts), rel=1e-14, abs=0
    )


def test_exact_quantiles_resolve_clustered_values_over_multiple_passes(spark):
    rng = np.random.default_rng(1)
    num_rows = 5 * quantiles.SMALL_CELL_ROWS
    pdf = pd.DataFrame(
        {
            "crowded": np.append(1e9 + rng.random(num_rows - 1), 1e9 + 1e6),
            "hot": np.where(
                rng.random(num_rows) < 0.6, 500.0, 500 + rng.normal(size=num_rows)
            ),
            "spread": rng.standard_cauchy(num_rows)
            * 10.0 ** rng.integers(-300, 290, num_rows),
        }
    )
    actual = exact_quantiles(spark.createDataFrame(pdf), list(pdf), 10)
    for column, values in pdf.items():
        assert actual[column] == pytest.approx(
            brute_force.quantiles(values, 10), rel=1e-15, abs=0
        )


def test_exact_quantiles_support_per_column_bin_counts(spark):
    df = spark.range(5).select(F.col("id").alias("a"), F.col("id").alias("b"))
    assert exact_quantiles(df, ["a", "b"], {"a": 1, "b": 4}) == {
        "a": [0, 4],
        "b": [0, 1, 2, 3, 4],
    }


@pytest.mark.parametrize("method", [exact_quantiles, approximate_quantiles])
@pytest.mark.parametrize("values", [[], [None, NAN]])
def test_empty_or_all_missing_column_has_no_quantiles(spark, method, values):
    assert method(make_values_df(spark, values), ["x"], 4) == {"x": []}


def test_quantile_positions_use_exact_fractions(spark):
    row = collect_by_key(
        binning.quantile_bins(
            spark.range(91).withColumn("x", F.col("id")), "id", ["x"]
        ),
        "id",
    )[63]
    assert (row["bin"], row["lower_edge"], row["upper_edge"]) == (6, 54.0, 63.0)


def test_constant_column_gets_null_quantile_bin_and_middle_equal_width_bin(spark):
    df = make_values_df(spark, [4.0, 4.0, None])
    assert collect_column(binning.quantile_bins(df, "id", ["x"]), "bin", "id") == [
        None,
        None,
        None,
    ]
    assert collect_column(binning.equal_width_bins(df, "id", ["x"]), "bin", "id") == [
        2,
        2,
        None,
    ]


def test_equal_width_bins_are_right_closed(spark):
    binned_df = binning.equal_width_bins(
        make_values_df(spark, [0.0, 2.0, 2.1, 8.0, 10.0, NAN]), "id", ["x"]
    )
    assert collect_column(binned_df, "bin", "id") == [0, 0, 1, 3, 4, None]


@hypothesis_settings
@given(values=VALUE_LISTS, partitions=st.integers(1, 5))
def test_dense_ranks_match_positions_in_sorted_distinct_values(
    spark, values, partitions
):
    df = make_values_df(spark, values).repartition(partitions)
    ranks_by_id = collect_by_key(
        with_dense_ranks(df, {"up": F.col("x"), "down": -F.col("x")}), "id"
    )
    distinct_values = sorted(
        {value for value in values if value is not None and value == value}
    )
    assert len(ranks_by_id) == len(values)
    for row_id, value in enumerate(values):
        num_smaller = distinct_values.index(value) if value in distinct_values else None
        expected = (
            (None, None)
            if num_smaller is None
            else (num_smaller + 1, len(distinct_values) - num_smaller)
        )
        assert (ranks_by_id[row_id]["up"], ranks_by_id[row_id]["down"]) == expected


def test_dense_ranks_handle_skew_with_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_expr = F.when(F.col("id") % 3 == 0, 100).when(
        F.col("id") % 3 == 1, F.col("id")
    )
    ranked_pdf = with_dense_ranks(
        spark.range(9000).withColumn("x", skewed_expr), {"rank": F.col("x")}
    ).toPandas()
    assert len(ranked_pdf) == 9000
    assert ranked_pdf["rank"].equals(ranked_pdf.x.rank(method="dense").rename("rank"))


@pytest.mark.parametrize("boundaries", [[], [2.0], [0.0, 1.0, 1.0, 2.5, 99.0]])
def test_running_totals_are_independent_of_range_boundaries(spark, boundaries):
    rows = [("a", 1.0, 5), ("a", 2.0, 1), ("a", 3.0, 2), (None, 1.0, 7), (None, 3.0, 4)]
    counts_df = make_df(spark, rows, "name string, x double, n bigint")
    totals = collect_by_key(
        running_totals(counts_df, ["name"], "x", ["n"], boundaries, descending=True),
        "name",
        "x",
    )
    assert [
        (totals[name, x]["n"], totals[name, x]["all_n"]) for name, x, _ in rows
    ] == [
        (8, 8),
        (3, 8),
        (2, 8),
        (11, 11),
        (4, 11),
    ]
