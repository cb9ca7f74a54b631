import random
import re
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from creditloom.llm import queries, sharding
from creditloom.llm.sharding import build_group_edges, shard_manifest, with_shards
from creditloom.sources.storage import materialize
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import make_df

LINKS_SCHEMA = "doc_id bigint, linked_id bigint"


def assert_slots_are_contiguous(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_label_propagation_cuts_fewer_edges_than_hashing_and_stays_balanced(spark):
    rng = random.Random(1)
    edges = [
        (i, i // 12 * 12 + rng.randrange(12)) for i in range(600) for _ in range(4)
    ]
    docs = spark.range(602).toDF("doc_id")

    def count_cut_edges(rounds):
        result = (
            with_shards(docs, make_df(spark, edges, LINKS_SCHEMA), 4, rounds=rounds)
            .toPandas()
            .set_index("doc_id")
        )
        assert sorted(result.shard.value_counts()) == [150, 150, 151, 151]
        assert_slots_are_contiguous(result)
        return sum(result.shard[a] != result.shard[b] for a, b in edges)

    assert count_cut_edges(4) < 0.4 * count_cut_edges(0)


def test_small_groups_are_colocated_when_every_document_is_linked(spark):
    text_expr = "repeat(concat(id % 1200, ' '), int(id % 1200 % 7) + 9) AS text"
    result = shard_manifest(
        spark.range(12_000).selectExpr("id AS doc_id", text_expr), 24
    ).toPandas()
    assert (result.groupby("text_crc32").shard.nunique() > 1).sum() <= 23
    sizes = result.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 24 and (sizes - sizes.mean()).abs().max() <= result["size"].max()
    )
    assert_slots_are_contiguous(result)


def test_oversized_group_splits_few_small_groups(spark):
    text_expr = "CASE id % 3 WHEN 0 THEN 'hot text' WHEN 1 THEN concat('group ', id % 600) ELSE string(id) END AS text"
    result = shard_manifest(
        spark.range(6000).selectExpr("id AS doc_id", text_expr), 8
    ).toPandas()
    shards_by_group = (
        result[result.doc_id % 3 == 1].groupby("text_crc32").shard.nunique()
    )
    assert len(shards_by_group) == 200 and (shards_by_group > 1).sum() <= 7


def test_finds_minimum_bisection_of_small_graph(spark):
    clique_edges = [
        pair
        for start in range(0, 16, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    edges = [*clique_edges, (3, 4), (7, 8), (11, 12), (15, 0)]

    def count_cut_edges(partition):
        return sum((a in partition) != (b in partition) for a, b in edges)

    result = with_shards(
        spark.range(16).toDF("doc_id"), make_df(spark, edges, LINKS_SCHEMA), 2
    ).toPandas()
    assert result.shard.sum() == 8
    assert count_cut_edges(set(result.doc_id[result.shard == 0])) == min(
        map(count_cut_edges, combinations(range(16), 8))
    )


def test_oversized_document_is_not_split(spark):
    result = shard_manifest(
        documents(spark, ["x" * 5000, *(f"text {i}" for i in range(200))]), 8
    ).toPandas()
    sizes = result.groupby("shard")["size"].sum().reindex(range(8), fill_value=0)
    assert len(result) == 201 and (sizes - sizes.mean()).abs().max() <= 5008
    assert (sizes > sizes.mean() + 16).sum() == 1
    assert_slots_are_contiguous(result)


def test_oversized_group_forms_star_graph_and_is_split_across_shards(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, -1, id) AS key",
        "IF(id % 3 = 0, 9, id % 20) AS n",
    )
    edges = build_group_edges(docs, "key")
    assert collect_sorted_rows(edges, "doc_id", "linked_id") == sort_rows(
        (doc_id, 0) for doc_id in range(3, 3000, 3)
    )
    sharded = with_shards(docs, edges, 8, F.col("n"))
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        sharded._jdf.queryExecution().executedPlan().toString(),
    )

    result = sharded.toPandas()
    sizes = result.n.clip(lower=1).groupby(result.shard).sum()
    assert len(sizes) == 8 and (sizes - sizes.mean()).abs().max() <= 19
    assert (
        result[result.key == -1].shard.value_counts().max() * 9 >= 0.95 * sizes.mean()
    )
    assert_slots_are_contiguous(result)


def test_duplicate_and_null_ids_do_not_skew_partitions(spark, monkeypatch):
    partition_sizes = []

    def materialize_spy(df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return materialize(df)

    monkeypatch.setattr(sharding, "materialize", materialize_spy)
    docs = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id"
    )
    result = with_shards(
        docs, make_df(spark, [(0, 1)], LINKS_SCHEMA), 4, rounds=1
    ).toPandas()
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 500
    assert result.shard.value_counts().tolist() == [750] * 4
    assert result[result.doc_id == 0].shard.value_counts().max() >= 749
    assert_slots_are_contiguous(result)


def test_handles_edge_case_rows_and_links(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "shard", "home", "salt"
    )
    edges = make_df(spark, [(1, 1), (1, None), (2, 404), (3, 4), (3, 4)], LINKS_SCHEMA)
    result = with_shards(docs, edges, 2, F.when(F.col("text") != "", 1)).toPandas()
    assert sorted(result.shard.value_counts()) == [4, 5] and set(result.home) == set(
        result["odd.name"]
    ) == {"mine"}
    assert result[result.doc_id.isin([3, 4])].shard.nunique() == 1
    assert_slots_are_contiguous(result)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_manifest_has_size_and_checksum_for_every_row(spark, rows):
    manifest = shard_manifest(with_conflicting_columns(documents(spark, rows)), 24)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert collect_sorted_rows(manifest, "doc_id", "size", "text_crc32") == sort_rows(
        expected
    )
    assert_slots_are_contiguous(manifest.toPandas())


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, data_dir):
    result = (
        queries.balanced_shards(spark, data_dir)
        .toPandas()
        .merge(brute_force.load(data_dir, "documents"))
    )
    sizes = result.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(24))
        and (sizes - sizes.mean()).abs().max() <= result["size"].max()
    )
    assert (
        result.text.duplicated().any()
        and (result.groupby("text").shard.nunique() == 1).all()
    )
    assert set(result.law) == {"bytes"} and result.grown_shard.isna().all()
    assert_slots_are_contiguous(result)
