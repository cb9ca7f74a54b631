"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from creditloom import scale
from creditloom.jobs import refresh
from creditloom.jobs.profiling import profile_transactions
from creditloom.models.scorecard import load_scorecard
from creditloom.operators.customers import customer_features, totals_in_one_scan
from creditloom.operators.rfm import customer_rfm, purchase_totals
from creditloom.plans import (
    customers,
    encoding,
    evaluation,
    ingest,
    ingest_sql,
    profiling,
    sampling,
    scoring,
)
from creditloom.sources.tables import read_table
from creditloom.streaming.scoring import score_request_rows
from tests.support import assert_same_rows, run_sql

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def static_plans(configure):
    """Disable adaptive query execution so plans show reused exchanges and generated code before they run."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "1000")


def request_answers(spark, data_dir):
    return score_request_rows(
        load_scorecard(spark, data_dir, "tuned_v1"),
        read_table(spark, data_dir, "score_requests"),
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.ingest_rejects,
        customers.rfm_scores,
        encoding.quantile_bins,
        encoding.woe_transform,
        sampling.stratified_split,
        sampling.stratified_folds,
        evaluation.credit_decisions,
        scoring.validate_requests,
        scoring.score_customers,
        request_answers,
    ],
)
def test_fitted_transforms_run_in_single_jit_compilable_stage(
    spark, small_data_dir, static_plans, explain, query
):
    result_df = query(spark, small_data_dir)
    assert not re.search("Exchange|Join|Python|Pandas", explain(result_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_rfm_uses_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, static_plans, explain
):
    plan = explain(purchase_totals(read_table(spark, small_data_dir, "transactions")))
    assert (
        "GreaterThan(amount,0.0)" in plan
        and "partial_sum" in plan
        and "Join" not in plan
    )
    assert (
        "ReadSchema: struct<customer_id:string,amount:double,start_time:timestamp>"
        in plan
    )


def test_distinct_counts_and_totals_share_hash_aggregation(
    spark, small_data_dir, static_plans, explain
):
    totals = totals_in_one_scan(read_table(spark, small_data_dir, "transactions"))
    plan = explain(totals)
    assert plan.count("FileScan") == 1 and not re.search(
        "Expand|Join|SortAggregate|ObjectHashAggregate", plan
    )
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(totals, "codegen")))
        )
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "query", [customers.rfm_dense_ranks, evaluation.roc_curve, evaluation.roc_auc]
)
def test_global_ordering_avoids_single_partition(
    spark, small_data_dir, static_plans, explain, query
):
    plan = explain(query(spark, small_data_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
    assert all(
        "value_range" in line
        for line in plan.splitlines()
        if "windowspecdefinition" in line
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.time_features,
        encoding.information_value,
        encoding.feature_correlation_matrix,
        evaluation.roc_curve,
        profiling.top_categories,
        profiling.missing_patterns,
        profiling.customer_activity,
        profiling.fraud_balance,
    ],
)
def test_totals_reuse_detail_shuffle(
    spark, small_data_dir, static_plans, explain, query
):
    assert explain(query(spark, small_data_dir)).count("FileScan") == 1


def test_filter_on_validation_result_does_not_repeat_parsing(
    spark, small_data_dir, static_plans, explain
):
    assert (
        explain(ingest.ingest_rejects(spark, small_data_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )
    unfiltered_parse_count = explain(
        scoring.validate_requests(spark, small_data_dir)
    ).count("from_json")
    assert (
        explain(scoring.model_version_shift(spark, small_data_dir)).count("from_json")
        == unfiltered_parse_count
    )


def test_top_categories_applies_group_limit_before_shuffle(
    spark, small_data_dir, explain
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain(profiling.top_categories(spark, small_data_dir)),
    )


def test_lookup_over_broadcast_limit_falls_back_to_shuffle_join(
    spark, awkward_dir, configure, explain, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in explain(
        ingest.infer_export_schema(spark, awkward_dir)
    )
    monkeypatch.setattr(scale, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = ingest.infer_export_schema(spark, awkward_dir)
    assert "Broadcast" not in explain(shuffle_join_df)
    assert_same_rows(
        shuffle_join_df, run_sql(ingest_sql.INFERRED_EXPORT_SCHEMA, awkward_dir)
    )


def test_sketch_count_is_independent_of_input_partition_count(spark):
    partition_ids = (
        scale.coalesce_for_sketching(spark.range(5000, numPartitions=5000))
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids.count() == max(
        spark.sparkContext.defaultParallelism, scale.get_shuffle_partitions(spark)
    )


def test_sketch_task_input_size_is_bounded(spark, explain):
    num_rows = 1000 * scale.SKETCH_TASK_BYTES // 8
    assert "Coalesce 1000" in explain(
        scale.coalesce_for_sketching(spark.range(num_rows, numPartitions=50_000))
    )


def test_transaction_scan_counts_for_rfm_profiling_and_features(
    spark, small_data_dir, tmp_path
):
    transactions = read_table(spark, small_data_dir, "transactions")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = transactions.mapInArrow(count_rows, transactions.schema)
    customer_rfm(instrumented_df).collect()
    assert rows_read.value == transactions.count()
    profile_transactions(spark, instrumented_df, str(tmp_path))
    assert rows_read.value == (1 + 4) * transactions.count()
    customer_features(instrumented_df).collect()
    assert rows_read.value == (1 + 4 + 1) * transactions.count()


def test_refresh_filters_stored_values_before_shuffle(
    spark, awkward_dir, tmp_path, static_plans, configure, explain, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = {}
    original_write_table = refresh.write_table

    def explain_and_write(df, path):
        plans[path] = explain(df)
        return original_write_table(df, path)

    monkeypatch.setattr(refresh, "write_table", explain_and_write)
    state = refresh.CustomerState(spark, str(tmp_path))
    state.build(read_table(spark, awkward_dir, "transactions"))
    state.merge(read_table(spark, awkward_dir, "export_lines"))
    plan_above_scan, _ = plans[f"{tmp_path}/values/delivery=1"].split(
        f"{tmp_path}/values"
    )
    assert re.search(
        "BroadcastHashJoin .* LeftSemi",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join_with_hot_keys(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    assert set(scale.find_hot_keys(skewed_df.groupBy("key").count(), "key")) == {
        7,
        None,
    }
    assert_same_rows(
        scale.skew_join(skewed_df, lookup_df, "key", how=how),
        skewed_df.join(lookup_df, "key", how),
    )
