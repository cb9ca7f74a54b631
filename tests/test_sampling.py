from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom import scale
from creditloom.operators import sampling
from creditloom.plans import sampling as queries
from creditloom.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, make_df


def make_binary_label_df(spark, zeros, ones):
    return spark.range(zeros + ones).withColumn(
        "y", (F.col("id") >= zeros).cast("bigint")
    )


def to_row_multiset(df):
    return Counter(repr(row) for row in df.toArrow().to_pylist())


@pytest.mark.parametrize(
    ("zeros", "ones"), [(0, 0), (1, 0), (0, 7), (2, 2), (3, 8), (61, 38), (200_000, 3)]
)
def test_stratified_split_assigns_exact_test_row_count_per_class(spark, zeros, ones):
    split_pdf = (
        sampling.stratified_split(make_binary_label_df(spark, zeros, ones), "id", "y")
        .toArrow()
        .to_pandas()
    )
    assert len(split_pdf) == zeros + ones
    if len(split_pdf):
        brute_force.assert_is_stratified(split_pdf.y, split_pdf.split)
        assert split_pdf.class_rows.equals(
            split_pdf.groupby("y").y.transform("size").rename("class_rows")
        )
        assert (
            split_pdf.class_test_rows
            == split_pdf.split.eq("test").groupby(split_pdf.y).transform("sum")
        ).all()


def test_stratified_split_is_independent_of_bits_per_pass(spark, monkeypatch):
    df = make_binary_label_df(spark, 300, 200)
    expected_df = sampling.stratified_split(df, "id", "y")
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 2)
    assert_same_rows(sampling.stratified_split(df, "id", "y"), expected_df)


@pytest.mark.parametrize(("zeros", "ones"), [(3, 0), (7, 7), (14, 9), (50_001, 1_003)])
def test_fold_sizes_differ_by_at_most_one_row(spark, zeros, ones):
    folds_pdf = (
        sampling.stratified_folds(make_binary_label_df(spark, zeros, ones), "id", "y")
        .toArrow()
        .to_pandas()
    )
    fold_sizes = pd.crosstab(folds_pdf.fold, folds_pdf.y, margins=True).reindex(
        range(5), fill_value=0
    )
    assert fold_sizes.All.sum() == zeros + ones
    assert (fold_sizes.max() - fold_sizes.min() <= 1).all()


@pytest.mark.parametrize(
    "assign", [sampling.stratified_split, sampling.stratified_folds]
)
def test_assignments_depend_on_seed_but_not_partitioning_or_row_order(spark, assign):
    df = make_binary_label_df(spark, 600, 400)
    assert_same_rows(
        assign(df.repartition(5).sortWithinPartitions(F.desc("id")), "id", "y"),
        assign(df, "id", "y"),
    )
    assert to_row_multiset(assign(df, "id", "y", seed=1)) != to_row_multiset(
        assign(df, "id", "y")
    )


def test_stratified_split_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="neither in 2 rows"):
        sampling.stratified_split(
            make_df(spark, [(1, 0), (2, None), (3, 2)], "id bigint, y bigint"),
            "id",
            "y",
        )


def test_split_is_independent_of_ids_features_and_folds(spark, data_dir):
    split_pdf, folds_pdf = (
        query(spark, data_dir).toPandas().set_index("customer_id").sort_index()
        for query in (queries.stratified_split, queries.stratified_folds)
    )
    customers = brute_force.labeled_customers(data_dir)
    brute_force.assert_is_stratified(customers.is_high_risk, split_pdf.split)
    for values in (range(len(customers)), customers.recency.fillna(0), folds_pdf.fold):
        assert brute_force.auc(split_pdf.split == "test", values) == pytest.approx(
            0.5, abs=0.04
        )


@pytest.mark.parametrize(
    ("rows", "drawn"), [(0, 0), (4, 0), (5, 0), (15, 2), (25, 2), (26, 3)]
)
def test_sample_by_fraction_rounds_size_half_to_even(spark, rows, drawn):
    assert sampling.sample_by_fraction(spark.range(rows), 0.1).count() == drawn


@pytest.mark.parametrize("query", [queries.sample_by_count, queries.sample_by_fraction])
def test_samples_have_exact_size_and_preserve_source_distribution(
    spark, any_dir, query
):
    transactions = read_table(spark, any_dir, "transactions")
    sample_df = query(spark, any_dir)
    num_rows = transactions.count()
    sample_size = (
        min(10_000, num_rows)
        if query is queries.sample_by_count
        else round(num_rows / 10)
    )
    assert sample_df.count() == sample_size
    assert not to_row_multiset(sample_df) - to_row_multiset(transactions)
    for condition in (
        "month(start_time) < 4",
        "amount < 0",
        "customer_id IN ('cu-77', 'c1')",
    ):
        proportion = transactions.where(condition).count() / num_rows
        assert sample_df.where(condition).count() / sample_size == pytest.approx(
            proportion, abs=2.5 / sample_size**0.5
        )


def test_duplicate_rows_are_sampled_individually_regardless_of_partitioning(
    spark, monkeypatch
):
    num_duplicates = 2 * sampling.COPIES_PER_TASK + 17
    df = spark.range(3 * num_duplicates).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("x")
    )
    sample_df = sampling.sample_by_count(df, 9000)
    assert sample_df.count() == 9000
    assert sample_df.where("x IS NULL").count() == pytest.approx(3000, abs=200)

    monkeypatch.setattr(scale, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(sampling.sample_by_count(df.repartition(3), 9000), sample_df)


def test_duplicates_do_not_skew_partitions_when_over_broadcast_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scale, "MAX_BROADCAST_BYTES", 0)
    shuffle_inputs = []
    original_number_copies = sampling._number_copies
    monkeypatch.setattr(
        sampling,
        "_number_copies",
        lambda df: shuffle_inputs.append(df) or original_number_copies(df),
    )
    sampling.sample_by_count(
        spark.range(9000, numPartitions=6).selectExpr("IF(id % 3 = 0, -1, id) AS x"), 90
    )
    partition_sizes = (
        shuffle_inputs[-1].where("x = -1").groupBy(F.spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_sizes.collect()] == [500] * 6


def test_only_candidates_and_their_duplicates_are_shuffled_with_all_columns(
    spark, data_dir, monkeypatch
):
    shuffle_inputs = []
    original_number_copies = sampling._number_copies
    monkeypatch.setattr(
        sampling,
        "_number_copies",
        lambda df: shuffle_inputs.append(df) or original_number_copies(df),
    )
    sample_size = queries.sample_by_fraction(spark, data_dir).count()
    fingerprints_df, candidates_df = shuffle_inputs
    assert (
        fingerprints_df.columns == ["_fingerprint"]
        and candidates_df.count() < 1.5 * sample_size
    )
    assert (
        "Exchange hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )
