from functools import reduce
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.mixing import (
    assign_round_robin_weights,
    fit_budget,
    explode_copies,
    compute_source_targets,
    with_mix_copies,
)
from creditloom.llm.texts import word_count
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df


def test_small_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 40, "c": 150, None: 100, "unweighted": 100}
    weights = {"a": 3, "b": 3, "c": 1, None: 1}
    assert compute_source_targets(sizes, weights, 0.75, 2) == {
        "a": 20,
        "b": 80,
        "c": 100,
        None: 100,
        "unweighted": 0,
    }
    assert compute_source_targets({"a": 10, "b": 0}, {"a": 1, "b": 1}, 5, 2) == {
        "a": 20,
        "b": 0,
    }


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, [(source,) for source in ("b", None, "é", "B", "", "b")], "source string"
    )
    assert assign_round_robin_weights(docs, (3, 1, 2)) == {
        "": 3,
        "B": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 90), st.integers(1, 5), min_size=1, max_size=4),
    st.integers(0, 600),
)
def test_fit_budget_finds_nearest_feasible_sum(histogram, budget):
    lengths, counts = np.array(sorted(histogram.items())).T
    selected_counts = fit_budget(lengths, counts, budget)
    feasible_sums = (
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    )
    assert lengths @ selected_counts == min(
        feasible_sums, key=lambda total: (abs(total - budget), total)
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_large_budget_is_met_exactly_with_uniform_sampling_rate_across_lengths():
    lengths = np.arange(3, 20_000)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    np.testing.assert_allclose(selected_counts / counts, 1 / 3, atol=0.02)


def test_mix_meets_budgets_with_skew_and_duplicates_regardless_of_partitioning(spark):
    docs = spark.range(6000).selectExpr(
        "IF(id % 3 = 2, -1, id) AS doc_id",
        "element_at(array('hot', NULL, 'same'), int(id % 3) + 1) AS source",
    )
    size = F.when(F.col("source").isNull(), F.col("doc_id") % 97).otherwise(10)

    def mix(df, seed=1):
        return with_mix_copies(df, size, {"hot": 1, None: 2, "same": 1}, 0.8, 2, seed)

    baseline_df = mix(docs)
    assert "Window" not in baseline_df._jdf.queryExecution().executedPlan().toString()
    by_source = (
        baseline_df.toPandas()
        .eval("taken = copies * size")
        .groupby("source", dropna=False)
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs() <= [5, 5, 0.5]
    ).all()
    assert by_source.copies.agg(set).tolist() == [{1, 2}, {1, 2}, {0, 1}]
    expected = sort_rows(zip(by_source.obj.doc_id, by_source.obj.copies))
    assert collect_sorted_rows(mix(docs.repartition(3)), "doc_id", "copies") == expected
    assert collect_sorted_rows(mix(docs, seed=2), "doc_id", "copies") != expected


def test_edge_case_rows_are_mixed_and_upsampled(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "stratum", "copies", "cut"
    )
    mixed_df = with_mix_copies(
        docs.withColumn("source", F.lit(None)),
        word_count("text"),
        {None: 1},
        2,
        max_epochs=3,
    )
    expected = [
        (doc_id, len(words_of(text)), "mine") for doc_id, text in EDGE_CASE_ROWS
    ] * 2
    assert collect_sorted_rows(
        explode_copies(mixed_df), "doc_id", "size", "cut"
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]], ids=["no rows", "no tokens"])
def test_empty_or_zero_token_input_yields_no_copies(spark, rows):
    mixed_df = with_mix_copies(
        make_df(spark, rows, "doc_id bigint, source string, n int"),
        F.col("n"),
        {"a": 1},
    )
    assert collect_sorted_rows(mixed_df, "size", "source_size", "target", "copies") == [
        (0, 0, 0.0, 0)
    ] * len(rows)


def test_source_mix_query_meets_each_source_target(spark, data_dir):
    result = (
        queries.source_mix(spark, data_dir)
        .toPandas()
        .merge(brute_force.load(data_dir, "documents"), on="doc_id")
    )
    assert result["size"].tolist() == [len(words_of(text)) for text in result.text]
    assert (result.taken % result["size"] == 0).all() and (
        result.taken <= 2 * result["size"]
    ).all()
    sources = result.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "first", "target": "first"}
    )
    assert sources["size"].equals(sources.source_size)
    for name, source in sources.iterrows():
        subset_sum_bitset = reduce(
            lambda acc, size: acc | acc << size,
            result["size"][result.source == name].tolist(),
            1,
        )
        remainder = round(source.target) % source["size"]
        min_error = min(
            abs(total - remainder)
            for total in range(subset_sum_bitset.bit_length())
            if subset_sum_bitset >> total & 1
        )
        assert abs(source.taken - round(source.target)) == min_error
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    weights = np.resize([3, 1, 2], len(sources))
    target_per_weight = (sources.target / weights).max()
    np.testing.assert_allclose(
        sources.target, np.minimum(target_per_weight * weights, 2 * sources["size"])
    )
