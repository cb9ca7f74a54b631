"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents are initially hash-partitioned. In each round, nodes count their neighbours per shard and propose
a move to a shard with more of them; inter-shard quotas, which allow some slack, determine the accepted moves.
Stable neighbours in the same shard are then contracted into one weighted node that moves as a unit. A node with
no remaining edges is a finished group. It is removed from the graph, which frees its capacity for other nodes.

Finally, each shard evicts the whole groups that exceed its capacity. Evicted groups and unlinked documents
fill the remaining capacity group by group, so rebalancing splits at most one group per shard.

Only built-in DataFrame operations are used, and only a few aggregates per shard are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.samples import SEED, sampling_hash
from creditloom.operators.columns import with_bucket_index
from creditloom.scale import (
    MIN_HOT_KEY_ROWS,
    has_hot_key,
    find_hot_keys,
    skew_join,
    get_shuffle_partitions,
)
from creditloom.sources.storage import Store, materialize, working_tables

RECORD_OVERHEAD = 8
MAX_ROUNDS = 8
# Fraction by which a shard may exceed its capacity during label propagation.
SLACK = 0.25

_NODE_COLUMNS = ["id", "weight", "rows", "draw", "degree", "shard"]


def build_group_edges(docs: DataFrame, key: str) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same ``key``, forming a star graph instead of a clique.

    Rows with a null key or ID produce no edges. ``docs`` is scanned multiple times.
    """
    members = docs.select("doc_id", F.col(key).alias("key")).dropna()
    groups = members.groupBy("key").agg(
        F.min("doc_id").alias("linked_id"), F.count("*").alias("count")
    )
    groups = materialize(groups.filter(F.col("count") > 1))
    edges = skew_join(members, groups, "key", find_hot_keys(groups, "key"))
    return edges.filter(F.col("doc_id") != F.col("linked_id")).select(
        "doc_id", "linked_id"
    )


def _weight_and_count_aggs() -> list[Column]:
    return [F.sum("weight").alias("weight"), F.count("*").alias("rows")]


def _with_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive running totals ``weight_ahead`` and ``rows_ahead`` within each group.

    Rows are ordered by ``order_cols``, with ties broken by hash. Each group is salted into one bucket per
    shuffle partition. Windows run over bucket totals and within a bucket, never over a whole group.
    Each bucket starts with an offset row holding the totals of all preceding buckets.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket_cols = [*group_cols, *order_cols, "salt"]
    rows = rows.withColumns(
        {"salt": F.pmod("draw", F.lit(num_partitions)).cast("int"), "rows": F.lit(1)}
    )

    def prefix_sums(window: WindowSpec, suffix: str) -> list[Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, 0)
        return [
            (F.sum(name).over(frame) - F.col(name)).alias(name + suffix)
            for name in ("weight", "rows")
        ]

    totals = rows.groupBy(*bucket_cols).agg(*_weight_and_count_aggs())
    offsets = totals.select(
        *bucket_cols,
        *prefix_sums(Window.partitionBy(*group_cols).orderBy(*order_cols, "salt"), ""),
    )
    salted = rows.unionByName(offsets, allowMissingColumns=True).repartitionById(
        num_partitions, "salt"
    )
    result = salted.select(
        "*",
        *prefix_sums(
            Window.partitionBy(*bucket_cols).orderBy("draw", "id", "weight"), "_ahead"
        ),
    )
    return result.filter(F.col("draw").isNotNull()).drop("rows")


class _Graph(NamedTuple):
    """A materialized graph built by ``_build_graph_with_votes``.

    ``arcs`` holds each edge in both directions, weighted by ``links``. ``hubs`` lists the high-degree node IDs.
    """

    nodes: DataFrame
    arcs: DataFrame
    hubs: list


class _NodeMerges(NamedTuple):
    """Mapping from each merged node's ``id`` to its ``anchor``. ``hubs`` lists the hot keys for joins on ``anchor``."""

    members: DataFrame
    hubs: list


def _with_degrees(nodes: DataFrame, edges: DataFrame, how: str) -> DataFrame:
    return nodes.join(edges.groupBy("id").agg(F.count("*").alias("degree")), "id", how)


def _degree_rank() -> Column:
    return F.col("degree") + F.col("draw") / 2.0**63


def _build_graph_with_votes(
    nodes: DataFrame, edges: DataFrame, hub_ids: list, store: Store
) -> _Graph:
    """Build a graph whose nodes have ``votes``, one per shard containing a neighbour.

    ``at_home`` is the node's intra-shard link count, and ``closest`` is the same-shard neighbour
    to which it has the most links.
    """
    labels = nodes.select(
        F.col("id").alias("neighbour"),
        F.col("shard").alias("target"),
        _degree_rank().alias("rank"),
    )
    vote = F.struct(
        F.sum("links").alias("links"),
        F.max("rank").alias("top_rank"),
        F.min("rank").alias("bottom_rank"),
        F.max(F.struct("links", "rank", "neighbour")).alias("closest"),
        "target",
    )
    votes = (
        skew_join(edges, labels, "neighbour", hub_ids)
        .groupBy("id", "target")
        .agg(vote.alias("vote"))
    )
    node_votes = nodes.join(
        votes.groupBy("id").agg(F.collect_list("vote").alias("votes")), "id", "left"
    )
    local_vote = F.get(F.filter("votes", lambda vote: vote.target == F.col("shard")), 0)
    result = node_votes.withColumns(
        {
            "at_home": F.coalesce(local_vote.links, F.lit(0)),
            "closest": local_vote.closest,
        }
    )
    return _Graph(store(result), edges, hub_ids)


def _build_initial_graph(
    sizes: DataFrame, links: DataFrame, num_shards: int, store: Store
) -> _Graph:
    id_cols = F.col("doc_id"), F.col("linked_id")
    directions = (
        F.struct(src.alias("id"), dst.alias("neighbour"))
        for src, dst in (id_cols, id_cols[::-1])
    )
    edges = store(
        links.filter(id_cols[0] != id_cols[1]).select(
            F.inline(F.array(*directions)), F.lit(1).alias("links")
        )
    )
    nodes = store(
        _with_degrees(sizes, edges, "inner").withColumn(
            "shard", F.pmod(F.hash("draw"), F.lit(num_shards))
        )
    )
    return _build_graph_with_votes(
        nodes, edges, find_hot_keys(nodes, "id", "degree"), store
    )


def _propose_moves(graph: _Graph, to_higher_rank: bool) -> DataFrame:
    """Return each node with its proposed ``target`` shard, if any, and the ``gain`` in intra-shard links.

    A node only moves towards neighbours of higher degree rank or, in alternate rounds, lower degree rank.
    This prevents two neighbours from swapping shards by following each other.
    ``crowd`` is the floored log2 of the highest degree among its neighbours in the target shard.
    """
    eligible = F.filter(
        "votes",
        lambda vote: (
            vote.top_rank > _degree_rank()
            if to_higher_rank
            else vote.bottom_rank < _degree_rank()
        ),
    )
    best = F.array_max(eligible)
    gain = F.when(best.links > F.col("at_home"), best.links - F.col("at_home"))
    log_degree = F.floor(F.log2(best.top_rank))
    target = F.when(gain > 0, best.target)
    return graph.nodes.select(
        *_NODE_COLUMNS,
        target.alias("target"),
        gain.alias("gain"),
        log_degree.alias("crowd"),
    )


def _select_moves_within_quota(
    proposals: DataFrame, capacities: Sequence[float]
) -> DataFrame | None:
    """Select the moves that fit the quotas, highest gain first. Return ``None`` if no moves are proposed.

    Two shards may always swap equal weights. Beyond that, a shard's free capacity is divided among the
    source shards in proportion to their demand. Ties in gain go to the smaller ``crowd`` (neighbour degree),
    so that a group too large to fit anyway does not split other groups.
    """
    entries = F.array(
        F.struct("shard", F.col("weight").alias("load"), F.lit(0).alias("demand")),
        F.struct(
            F.col("target").alias("shard"),
            F.lit(0).alias("load"),
            F.col("weight").alias("demand"),
        ),
    )
    totals = (
        proposals.select(F.inline(entries))
        .dropna()
        .groupBy("shard")
        .sum("load", "demand")
        .collect()
    )
    if not any(demand for _, _, demand in totals):
        return None
    accept_ratios = [0.0] * len(capacities)
    for shard, load, demand in totals:
        accept_ratios[shard] = max(capacities[shard] - load, 0) / max(demand, 1)

    accept_ratio = F.get(nested_literal(accept_ratios, "array<double>"), "target")
    moves = proposals.filter(F.col("target").isNotNull()).withColumn(
        "precedence", -F.col("gain")
    )
    accepted = moves.filter(accept_ratio >= 1).select("id", "target")
    limited = moves.filter(accept_ratio < 1)
    if all(accept_ratios[shard] >= 1 for shard, _, demand in totals if demand):
        return accepted
    demands = moves.groupBy("shard", "target").agg(F.sum("weight").alias("demand"))
    shard_pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swap_weight = F.least(
        "demand", F.sum("demand").over(shard_pair_window) - F.col("demand")
    )
    quotas = demands.select(
        "shard", "target", (swap_weight + accept_ratio * F.col("demand")).alias("quota")
    )
    ranked = _with_running_totals(
        limited, ["shard", "target"], ["precedence", "crowd"]
    ).join(quotas, ["shard", "target"])
    within_quota = ranked.filter(
        F.col("weight_ahead") + F.col("weight") <= F.col("quota")
    )
    return accepted.union(within_quota.select(*accepted.columns))


def _run_move_round(
    graph: _Graph, capacities: Sequence[int], to_higher_rank: bool, store: Store
) -> _Graph:
    """Apply one round of moves. Return the same ``graph`` object if no node moves."""
    accepted = _select_moves_within_quota(
        _propose_moves(graph, to_higher_rank), [cap * (1 + SLACK) for cap in capacities]
    )
    if accepted is None or (moves := store(accepted)).isEmpty():
        return graph
    updated_nodes = graph.nodes.join(moves, "id", "left").withColumn(
        "shard", F.coalesce("target", "shard")
    )
    return _build_graph_with_votes(
        store(updated_nodes.select(_NODE_COLUMNS)), graph.arcs, graph.hubs, store
    )


def _find_merges(graph: _Graph, capacity: int, store: Store) -> _NodeMerges:
    """Find the nodes to contract and the anchor that each merges into.

    A node is stable if most of its links are within its shard. It merges into its closest neighbour if that
    neighbour ranks higher, is not itself a merge candidate, and fits in a shard with all nodes merging into it.
    """
    total_links = F.aggregate(
        "votes", F.lit(0).cast("bigint"), lambda acc, vote: acc + vote.links
    )
    should_merge = (2 * F.col("at_home") > total_links) & (
        F.col("closest.rank") > _degree_rank()
    )
    anchor = (
        F.when(should_merge, F.col("closest.neighbour"))
        .otherwise(F.col("id"))
        .alias("anchor")
    )
    candidates = graph.nodes.select("id", "weight", anchor)
    is_anchor = F.col("id") == F.col("anchor")
    groups = candidates.groupBy("anchor").agg(
        (F.bool_or(is_anchor) & (F.sum("weight") <= capacity)).alias("is_formed")
    )
    merges = skew_join(
        candidates.filter(~is_anchor),
        store(groups.filter("is_formed")),
        "anchor",
        graph.hubs,
    )
    return _NodeMerges(store(merges.select("id", "anchor")), graph.hubs)


def _contract_graph(
    graph: _Graph, merges: _NodeMerges, store: Store
) -> tuple[_Graph, DataFrame]:
    """Merge nodes into their anchors. Return the contracted graph and the nodes left without edges."""

    def remap_ids(rows: DataFrame, key: str) -> DataFrame:
        joined = skew_join(
            rows, merges.members.toDF(key, "anchor"), key, graph.hubs, "left"
        )
        return joined.withColumn(key, F.coalesce("anchor", key)).drop("anchor")

    cross_edges = remap_ids(remap_ids(graph.arcs, "id"), "neighbour").filter(
        F.col("id") != F.col("neighbour")
    )
    edges = store(
        cross_edges.groupBy("id", "neighbour").agg(F.sum("links").alias("links"))
    )
    aggs = (
        F.sum("weight").alias("weight"),
        F.sum("rows").alias("rows"),
        F.bit_xor("draw").alias("draw"),
    )
    remapped_nodes = remap_ids(graph.nodes.select(_NODE_COLUMNS), "id")
    groups = store(
        _with_degrees(remapped_nodes.groupBy("id", "shard").agg(*aggs), edges, "left")
    )
    linked = groups.filter(F.col("degree").isNotNull())
    return _build_graph_with_votes(
        linked, edges, find_hot_keys(linked, "id", "degree"), store
    ), groups.filter(F.col("degree").isNull())


def _propagate_labels(
    graph: _Graph, capacities: Sequence[int], rounds: int, store: Store
) -> tuple[DataFrame, list[_NodeMerges]]:
    """Run label propagation. Return the final nodes with their ``at_home`` link counts, and the merge history.

    Stops early only if no edges remain, or after two consecutive rounds without changes (one per rank direction).
    """
    finished = graph.nodes.select(_NODE_COLUMNS).limit(0)
    merge_history = []
    idle_rounds = 0
    for round_idx in range(rounds):
        if idle_rounds == 2 or graph.nodes.isEmpty():
            break
        prev_graph = graph
        graph = _run_move_round(graph, capacities, round_idx % 2 == 0, store)
        if graph is not prev_graph or not idle_rounds:
            merges = _find_merges(graph, min(capacities), store)
            if not merges.members.isEmpty():
                graph, isolated_nodes = _contract_graph(graph, merges, store)
                finished = finished.unionByName(isolated_nodes)
                merge_history = [*merge_history, merges]
        idle_rounds = idle_rounds + 1 if graph is prev_graph else 0
    return (
        graph.nodes.select(*_NODE_COLUMNS, "at_home").unionByName(
            finished.withColumn("at_home", F.lit(0))
        ),
        merge_history,
    )


def _place_groups(
    groups: DataFrame, capacities: Sequence[int], rows_per_task: float
) -> DataFrame:
    """Assign each group a sort key and, if the whole group fits, a preferred shard (``home``).

    Groups are prioritized by intra-shard link count, then by weight. A group's rows stay contiguous by sharing
    one hash (``lot``). Groups larger than ``rows_per_task`` share a ``lane`` instead, which can span tasks.
    """
    metrics = {
        "ties": -F.ceil(F.log2(1 + F.col("at_home"))),
        "bulk": -F.ceil(F.log2("weight")),
        "size": F.col("rows"),
    }
    candidates = groups.filter(
        (F.col("at_home") > 0) | (F.col("rows") > 1)
    ).withColumns(metrics)
    fits = (
        F.col("weight_ahead") + F.col("weight") <= _lookup_by_shard(capacities, "shard")
    ) | (F.col("rows_ahead") == 0)
    return _with_running_totals(candidates, ["shard"], ["ties", "bulk"]).select(
        "id",
        F.when(fits, F.col("shard")).alias("home"),
        F.when(F.col("size") > rows_per_task, F.col("draw")).alias("lane"),
        F.when(F.col("size") <= rows_per_task, F.col("draw")).alias("lot"),
    )


def _expand_placements(
    placements: DataFrame, merge_history: Sequence[_NodeMerges], store: Store
) -> DataFrame:
    """Undo the contractions in reverse order so that every document inherits its group's placement."""
    for merges in reversed(merge_history):
        placements = store(placements)
        anchor_placements = placements.withColumnRenamed("id", "anchor")
        member_placements = skew_join(
            merges.members, anchor_placements, "anchor", merges.hubs
        )
        placements = placements.unionByName(member_placements.drop("anchor"))
    return store(placements)


def _with_preferred_shard(
    rows: DataFrame, placements: DataFrame, crowded: list, num_shards: int, store: Store
) -> DataFrame:
    """Add each row's ``lane`` and preferred shard (``home``), using ``num_shards`` as the sentinel for no preference.

    ``crowded`` lists the hot IDs, whose rows would share one hash and therefore one salt bucket. They are rehashed
    with a unique row ID and materialized so that later passes and retries see the same hashes.
    """
    joined = skew_join(rows, placements, "id", crowded, "left").fillna(
        {"home": num_shards, "lane": 0}
    )
    joined = joined.withColumn("draw", F.coalesce("lot", "draw")).drop("lot")
    if not crowded:
        return joined
    row_hash = sampling_hash(SEED, "draw", F.monotonically_increasing_id())
    return store(
        joined.withColumn(
            "draw",
            F.when(has_hot_key("id", crowded), row_hash).otherwise(F.col("draw")),
        )
    )


def _lookup_by_shard(values: Sequence[int], shard: str) -> Column:
    return F.get(nested_literal(list(values), "array<bigint>"), shard)


def _rebalance_shards(ranked: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Assign ``shard`` and ``slot`` from the running totals per ``home``. The last ``home`` holds unassigned rows.

    Each shard keeps its leading rows up to capacity. The remaining rows are concatenated in ``home``
    order, and this overflow fills the free capacity of each shard in turn.
    """
    home_ids = range(len(capacities) + 1)
    fits = F.col("weight_ahead") + F.col("weight") <= _lookup_by_shard(
        [*capacities, 0], "home"
    )
    totals_df = ranked.groupBy("home", fits.alias("stays")).agg(
        *_weight_and_count_aggs()
    )
    totals = {(row.home, row.stays): row for row in totals_df.collect()}

    def get_totals(metric: str, is_retained: bool) -> list[int]:
        return [
            (
                totals[home_id, is_retained][metric]
                if (home_id, is_retained) in totals
                else 0
            )
            for home_id in home_ids
        ]

    def get_overflow_offset(metric: str) -> Column:
        starts = accumulate(get_totals(metric, False), initial=0)
        shifts = [
            start - retained
            for start, retained in zip(starts, get_totals(metric, True))
        ]
        return F.col(f"{metric}_ahead") + _lookup_by_shard(shifts, "home")

    free_capacities = [
        capacity - retained
        for capacity, retained in zip(capacities, get_totals("weight", True))
    ]
    boundaries = nested_literal(list(accumulate(free_capacities))[:-1], "array<bigint>")
    with_midpoints = ranked.withColumn(
        "middle", get_overflow_offset("weight") + F.col("weight") / 2
    )
    bucketed = with_bucket_index(
        with_midpoints, "poured", F.col("middle"), boundaries, len(free_capacities) - 1
    )
    first_offsets = dict(
        bucketed.filter(~fits)
        .groupBy("poured")
        .agg(F.min(get_overflow_offset("rows")))
        .collect()
    )
    slot_shifts = [
        retained - first_offsets.get(shard, 0)
        for shard, retained in enumerate(get_totals("rows", True))
    ]
    overflow_slot = get_overflow_offset("rows") + _lookup_by_shard(
        slot_shifts, "poured"
    )
    return bucketed.withColumns(
        {
            "shard": F.when(fits, F.col("home")).otherwise(F.col("poured")),
            "slot": F.when(fits, F.col("rows_ahead")).otherwise(overflow_slot),
        }
    )


def with_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: Column | None = None,
    rounds: int = MAX_ROUNDS,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard. Both are zero-based, and slots are contiguous.

    ``links`` holds (``doc_id``, ``linked_id``) pairs; duplicate links add weight. Every shard's total ``size``
    is within one document of the mean. Without a ``size``, row counts differ by at most one. Balance takes
    priority, so a group larger than a shard is split. Documents are never split: one that is larger than a
    shard overfills its own shard and consumes the capacity of adjacent shards, which may stay empty.

    Sizes that are null or below 1 count as 1. Rows with the same ``doc_id`` move together and each gets a
    slot. Rows with a null ID are unlinked, and dangling links are ignored. If an ID (or null) is a hot key,
    its rows are spread across all tasks, and slots then depend on the physical layout of ``docs``.
    Existing ``shard`` and ``slot`` columns are replaced; all others pass through. Either input may be
    empty. ``docs`` is scanned multiple times.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1.")
    weight = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    rows = pack_row_struct(
        docs,
        id=F.col("doc_id"),
        weight=weight.cast("bigint"),
        draw=sampling_hash(seed, "doc_id"),
    )

    with working_tables(docs.sparkSession) as store:
        sizes = store(
            rows.groupBy("id").agg(
                *_weight_and_count_aggs(), F.min("draw").alias("draw")
            )
        )
        total, row_count = (
            value or 0 for value in sizes.agg(F.sum("weight"), F.sum("rows")).first()
        )
        capacities = [
            total * (shard + 1) // num_shards - total * shard // num_shards
            for shard in range(num_shards)
        ]
        groups, merge_history = _propagate_labels(
            _build_initial_graph(sizes, links, num_shards, store),
            capacities,
            rounds,
            store,
        )
        rows_per_task = max(
            row_count / get_shuffle_partitions(docs.sparkSession), MIN_HOT_KEY_ROWS
        )
        placements = _expand_placements(
            _place_groups(groups, capacities, rows_per_task), merge_history, store
        )
        assigned = _with_preferred_shard(
            rows, placements, find_hot_keys(sizes, "id", "rows"), num_shards, store
        )
        ranked = materialize(_with_running_totals(assigned, ["home"], ["lane"]))
    return unpack_row_struct(
        _rebalance_shards(ranked, capacities),
        {"shard": F.col("shard"), "slot": F.col("slot")},
    )


def shard_manifest(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each document's ``shard`` and ``slot``, balancing shards by bytes and co-locating duplicate texts.

    ``size`` is the UTF-8 length of the text plus ``RECORD_OVERHEAD``, and ``text_crc32`` is its checksum.
    Null text is treated as empty. Texts are read once and never shuffled.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD).alias("size")
    metadata = materialize(
        docs.select(
            "doc_id",
            size,
            F.crc32(text_bytes).alias("text_crc32"),
            F.xxhash64(text_bytes).alias("text_key"),
        )
    )
    return with_shards(
        metadata.drop("text_key"),
        build_group_edges(metadata, "text_key"),
        num_shards,
        F.col("size"),
    )
