import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creditloom import scale
from creditloom.llm import near_duplicates
from creditloom.llm.components import connected_components
from creditloom.llm.minhash import MinHash
from creditloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from creditloom.llm.shingles import shingle_sets
from creditloom.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df


def shingles(text):
    words = words_of(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts, threshold_pct):
    shingles_by_id = dict(enumerate(map(shingles, texts)))
    pairs = combinations(shingles_by_id.items(), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return sort_rows(
        (i, len(shingles_by_id[i]), root, i == root)
        for i, root in find_component_roots(shingles_by_id, edges).items()
    )


def collect_duplicate_groups(docs, *args):
    return collect_sorted_rows(
        find_near_duplicate_groups(docs, *args),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_shingle_set_sizes_match_reference():
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a b c d",
        "a b c d e",
        "A a a a a a a",
        "a b a b a b a b",
    ]
    assert np.diff(shingle_sets(pa.array(texts)).offsets).tolist() == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(0.8, bits=bits)
    texts = [
        make_numbered_text(1000 * pair + shift, 1000 * pair + shift + 94)
        for shift in (0, 10)
        for pair in range(300)
    ]
    signatures, _ = minhash.sketch(shingle_sets(pa.array(texts)))
    assert signatures[0].nbytes == minhash.permutations * bits // 8
    estimates = minhash.estimates(signatures[:300], signatures[300:])
    assert estimates.diagonal().mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.diagonal().min() >= minhash.lowest_estimate > 0.5
    assert np.triu(estimates, 1).mean() == pytest.approx(0, abs=0.005)


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    at_threshold = [make_numbered_text(0, 104), make_numbered_text(0, 89)]
    below_threshold = [make_numbered_text(200, 304), make_numbered_text(200, 288)]
    chain = [
        make_numbered_text(1000 + 7 * step, 1104 + 7 * step)
        for step in (3, 0, 4, 1, 5, 2)
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        "Short TEXT",
        "short\ttext ",
        "short text too",
        "É",
        "é",
    ]
    result = collect_duplicate_groups(documents(spark, texts), MinHash(0.85))
    assert (
        result == brute_force(texts, 85) and sum(is_kept for *_, is_kept in result) == 8
    )


def test_groups_larger_than_tiles_and_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(scale, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(2)
    shared_prefix = generate_text("passage", 70)
    texts = [
        apply_random_edits(generate_text(group, 130), rng.randint(1, 3), rng)
        for group in range(3)
        for _ in range(30 * 2**group)
    ]
    texts += [
        f"{shared_prefix} {make_numbered_text(100 * i, 100 * i + rng.randint(3, 15))}"
        for i in range(60)
    ]
    texts += [generate_text("hot", 40)] * 150
    rng.shuffle(texts)
    assert collect_duplicate_groups(
        documents(spark, texts), MinHash(0.85), 6
    ) == brute_force(texts, 85)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("crowd", [0, 3000], ids=["even buckets", "a hot bucket"])
def test_bucketing_avoids_sort_merge_join_and_broadcasts_hot_band_keys(
    spark, configure, crowd
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(1, 10, [7, 8]), (2, 5000, [7, 9]), (3, 1, [5, 6]), (3, 1, [6, 4])]
    rows += [(100 + i, 1, [0, 100 + i]) for i in range(crowd)]
    entries = make_df(spark, rows, "id bigint, size bigint, bands array<bigint>")
    entries = materialize(
        entries.selectExpr("*", "unhex(sha(string(bands))) AS set_key")
    )
    members = near_duplicates._get_bucket_members(entries, store=lambda df: df)
    assert "SortMergeJoin" not in get_executed_plan(members) and (
        "BroadcastHashJoin" in get_executed_plan(members)
    ) == bool(crowd)
    expected = [
        (7, 1, 4),
        (7, 2, 4),
        (6, 3, 2),
        (6, 3, 2),
        *((0, 100 + i, crowd) for i in range(crowd)),
    ]
    assert collect_sorted_rows(members, "bucket", "id", "load") == sort_rows(expected)


def test_shingle_sets_are_routed_to_tiles_without_a_join(spark, monkeypatch):
    plans = []
    original_map_groups = near_duplicates.map_groups
    monkeypatch.setattr(
        near_duplicates,
        "map_groups",
        lambda *args: plans.append(get_executed_plan(args[0]))
        or original_map_groups(*args),
    )
    # doc_id 2 has a text in each group, which merges the two groups into one component.
    rows = [
        (1, make_numbered_text(0, 100)),
        (2, make_numbered_text(0, 99)),
        (2, make_numbered_text(500, 600)),
        (3, make_numbered_text(500, 599)),
    ]
    result = collect_duplicate_groups(
        documents(spark, [*rows, rows[3], (4, None), (None, make_numbered_text(0, 98))])
    )
    component_rows = [
        (1, 96, 1, True),
        (2, 95, 1, False),
        (2, 96, 1, False),
        (3, 95, 1, False),
        (3, 95, 1, False),
    ]
    assert result == sort_rows(
        [*component_rows, (4, 0, 4, True), (None, 94, None, True)]
    )
    assert "Join" not in plans[0] and "LeftSemi" in plans[-1]


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (6, None),
        (7, "ONE"),
        (8, "a row without an id"),
        (9, generate_text("long", 29_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component", "kept")
    roots = {7: 4, 2**63 - 1: 9}
    expected = [
        (doc_id, len(shingles(text)), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, text in rows
    ]
    assert collect_duplicate_groups(docs) == sort_rows(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        {row for row in rows if row[0] not in roots}
    )


def test_grouping_preserves_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "the same words"),
        *[(2, "the same words"), (None, "the same words")] * 200,
    ]
    expected = [(1, 1, 1, True), *[(2, 1, 1, False), (None, 1, None, True)] * 200]
    assert collect_duplicate_groups(documents(spark, rows)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_finds_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 450)),
        (900, 901),
        (901, 900),
        (7, 7),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    result = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), materialize, links_per_task=50
    )
    assert dict(result.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
