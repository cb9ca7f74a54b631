"""Approximate nearest neighbour search by inner product over balanced posting lists.

A query probes the lists whose centroid distance is within a given ratio of the nearest centroid's. The ratio and
the replication level are calibrated together against brute-force results to minimize the postings scored.

Adjacent lists are packed into shards (the ``shelf`` column). A query is sent once to each shard it probes, and
its top results across that shard's lists are merged before the shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
)
from creditloom.llm.centroids import CentroidGraph, squared_distances
from creditloom.llm.groups import map_groups
from creditloom.llm.samples import SEED, bounded_sample, sampling_hash
from creditloom.llm.vector_index import (
    BEAM_WIDTH,
    REPLICA_RATIOS,
    VectorIndex,
    as_matrix,
    build_index,
    distance_ratios,
    filter_valid_vectors,
)
from creditloom.scale import get_shuffle_partitions
from creditloom.sources.storage import materialize
from creditloom.sources.tables import literal_table

PAGE_ROWS = 4096
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 256

_ROUTING_BATCH_ROWS = 1024
_SCORING_BATCH_ROWS = 512
# Small enough for a batch of inner products to stay in the CPU cache while it is partitioned and compared.
_SHORTLIST_BATCH_ROWS = 16
_CANDIDATE_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


class PruningConfig(NamedTuple):
    """Distance ``ratio`` for selecting lists, replication ``level``, and ``recall`` measured on a sample."""

    ratio: float = 1.0
    level: int = 0
    recall: float = 1.0


class SearchResult(NamedTuple):
    """The ``neighbours`` found, the pruning used, and mean postings scored per query as a fraction of all vectors."""

    neighbours: DataFrame
    pruning: PruningConfig
    scored_share: float


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


class _QueryRouter(NamedTuple):
    graph: CentroidGraph
    home_sizes: np.ndarray
    k: int

    def lists(self, queries: np.ndarray, ratio: float) -> list[np.ndarray]:
        """Return the lists each query probes: those within ``ratio``, and at least enough for ``k`` other vectors.

        The beam width is doubled until the last centroid is pruned, so it never limits the selection.
        """
        points = _normalize_queries(queries)
        probes = [None] * len(queries)
        pending = np.arange(len(queries))
        beam_width = BEAM_WIDTH
        while len(pending):
            nearest_lists, distances = self.graph.search(points[pending], beam_width)
            sizes = self.home_sizes[nearest_lists]
            selected = (distance_ratios(distances) <= ratio) | (
                sizes.cumsum(axis=1) - sizes <= self.k
            )
            for query, list_ids, is_selected in zip(pending, nearest_lists, selected):
                probes[query] = list_ids[is_selected].astype(np.int32)
            pending = pending[selected[:, -1] & (beam_width < len(self.home_sizes))]
            beam_width = 2 * beam_width
        return probes


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query id, rank, id and score for each query's top ``k`` distinct ids, sorted by query and rank."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[run_offsets(query_ids[order], ids[order])[:-1]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    offsets = run_offsets(query_ids[order])
    ranks = (np.arange(len(order)) - offsets[parent_indices(offsets)] + 1).astype(
        np.int32
    )
    order = order[ranks <= k]
    return query_ids[order], ranks[ranks <= k], ids[order], scores[order]


def _compute_inner_products(
    queries: pa.RecordBatch, page: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the postings in its probed ``lists``. Other entries are ``-inf``.

    ``page`` must be sorted by list, so that each list is a contiguous slice of columns.
    """
    products = np.full((len(left), len(right)), -np.inf)
    posting_lists = page["lists"].flatten().to_numpy()
    probed_lists = queries["lists"].flatten().to_numpy()
    query_idx = queries["lists"].value_parent_indices().to_numpy()
    for start, end in pairwise(run_offsets(posting_lists).tolist()):
        query_rows = query_idx[probed_lists == posting_lists[start]]
        products[query_rows, start:end] = left[query_rows] @ right[start:end].T
    return products


def _shortlist(
    products: np.ndarray, top_n: int, tolerance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of the finite products within ``tolerance`` of their row's ``top_n`` largest."""
    flat_indices = []
    for start in range(0, len(products), _SHORTLIST_BATCH_ROWS):
        block = slice(start, start + _SHORTLIST_BATCH_ROWS)
        thresholds = (
            np.partition(products[block], -top_n, axis=1)[:, -top_n] - tolerance[block]
        )
        is_candidate = (
            products[block] >= np.maximum(thresholds, np.finfo(float).min)[:, None]
        )
        flat_indices.append(np.flatnonzero(is_candidate) + start * products.shape[1])
    return np.divmod(np.concatenate(flat_indices), products.shape[1])


def _score_page(
    queries: pa.RecordBatch, page: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in a page.

    Candidates are shortlisted with a matrix product, then rescored in a fixed summation order so that a vector
    scores identically in every list and equal vectors tie. Without a ``lists`` column, the whole page is scanned.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = page["vec_id"].to_numpy()
    left = as_matrix(queries["embedding"])
    right = as_matrix(page["embedding"])
    products = (
        _compute_inner_products(queries, page, left, right)
        if "lists" in page.schema.names
        else left @ right.T
    )
    self_matches = np.flatnonzero(np.isin(ids, query_ids))
    rows, columns = np.nonzero(query_ids[:, None] == ids[self_matches])
    products[rows, self_matches[columns]] = -np.inf
    # Shortlist enough postings to cover k distinct ids, even if they are the most duplicated ones.
    top_n = np.sort(np.unique(ids, return_counts=True)[1])[-k:].sum()
    tolerance = (
        1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
    )
    query_idx, posting_idx = _shortlist(products, top_n, tolerance)
    scores = sum(
        a.take(query_idx) * b.take(posting_idx) for a, b in zip(left.T, right.T)
    )

    query_ids, _, ids, scores = _select_top_k(
        query_ids[query_idx], ids[posting_idx], scores, k
    )
    offsets = run_offsets(query_ids)
    to_lists = partial(pa.ListArray.from_arrays, offsets)
    return pa.record_batch(
        {
            "query_id": query_ids[offsets[:-1]],
            "ids": to_lists(ids),
            "scores": to_lists(scores),
        }
    )


def _score_cell(k: int, rows: pa.RecordBatch) -> dict:
    """Score one page of queries against one page of postings, one block of queries at a time."""
    is_query = rows["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return {"query_id": [], "ids": [], "scores": []}
    queries, page = rows.filter(is_query), rows.filter(~is_query)
    page = page.take(np.argsort(page["lists"].flatten().to_numpy(), kind="stable"))
    blocks = (
        queries[i : i + _SCORING_BATCH_ROWS]
        for i in range(0, len(queries), _SCORING_BATCH_ROWS)
    )
    top_k = pa.concat_batches([_score_page(block, page, k) for block in blocks])
    return dict(zip(top_k.schema.names, top_k.columns))


def _merged(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-page candidates into each query's top ``k``, carrying at most ``k`` rows between streamed batches."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            query_ids = np.repeat(
                batch["query_id"].to_numpy(), batch["ids"].value_lengths().to_numpy()
            )
            columns = (
                query_ids,
                batch["ids"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
            )
            if carry is not None:
                columns = map(
                    np.append,
                    columns,
                    (
                        carry[name].to_numpy()
                        for name in ("query_id", "vec_id", "score")
                    ),
                )
            top_k = pa.record_batch(
                list(_select_top_k(*columns, k)),
                ["query_id", "rank", "vec_id", "score"],
            )
            last_query_start = np.searchsorted(
                top_k["query_id"].to_numpy(), query_ids[-1]
            )
            carry = top_k[last_query_start:]
            yield top_k[:last_query_start]
        if carry is not None:
            yield carry

    by_query = candidates.repartition(
        get_shuffle_partitions(candidates.sparkSession), "query_id"
    )
    return by_query.sortWithinPartitions("query_id").mapInArrow(
        merge_batches, _NEIGHBOUR_SCHEMA
    )


def _find_exact_neighbours(
    vectors: DataFrame, queries: pa.RecordBatch, k: int
) -> DataFrame:
    """Run a brute-force search for a bounded set of queries, scanning all vectors page by page."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            batch[i : i + PAGE_ROWS]
            for batch in batches
            for i in range(0, len(batch), PAGE_ROWS)
        )
        return (_score_page(queries, page, k) for page in pages)

    return _merged(
        vectors.select("vec_id", "embedding").mapInArrow(scan, _CANDIDATE_SCHEMA), k
    )


def _calibrate_pruning(
    index: VectorIndex, router: _QueryRouter, sample: pa.RecordBatch, target: float
) -> PruningConfig:
    """Find the cheapest pruning configuration that reaches the ``target`` recall on ``sample``."""
    ground_truth = index.postings.join(
        F.broadcast(_find_exact_neighbours(index.postings, sample, router.k)), "vec_id"
    )
    neighbours = (
        ground_truth.groupBy("query_id", "vec_id")
        .agg(F.min("places").alias("places"))
        .collect()
    )
    if not neighbours:
        return PruningConfig()
    queries = as_matrix(sample["embedding"])
    positions = {key: i for i, key in enumerate(sample["vec_id"].to_pylist())}
    query_idx, list_ids, levels = np.array(
        [
            (positions[row.query_id], *placement)
            for row in neighbours
            for placement in row.places
        ]
    ).T
    neighbour_starts = lengths_to_offsets([len(row.places) for row in neighbours])[:-1]

    def iter_ratios() -> Iterator[np.ndarray]:
        return (
            distance_ratios(squared_distances(q[None], router.graph.centroids))[0]
            for q in _normalize_queries(queries)
        )

    required_ratios = np.full((len(REPLICA_RATIOS), len(list_ids)), np.inf)
    for query, ratios in enumerate(iter_ratios()):
        required_ratios[levels[query_idx == query], query_idx == query] = ratios[
            list_ids[query_idx == query]
        ]
    required_ratios = np.minimum.reduceat(
        np.minimum.accumulate(required_ratios), neighbour_starts, axis=1
    )
    thresholds = np.quantile(
        required_ratios, np.linspace(target, 1, 9), axis=1, method="higher"
    ) * (1 + 1e-9)
    level = int(
        sum(
            (index.list_sizes * (ratios <= thresholds[0, :, None])).sum(axis=1)
            for ratios in iter_ratios()
        ).argmin()
    )

    for ratio in (*thresholds[:, level], math.inf):
        probes = [
            set(query_lists.tolist()) for query_lists in router.lists(queries, ratio)
        ]
        is_probed = np.array(
            [list_id in probes[query] for query, list_id in zip(query_idx, list_ids)]
        ) & (levels <= level)
        recall = np.logical_or.reduceat(is_probed, neighbour_starts).mean()
        if recall >= target:
            break
    return PruningConfig(float(ratio), level, float(recall))


def _lookup_by_index(values: np.ndarray, index_col: Column | str) -> Column:
    return F.get(nested_literal(values.tolist(), "array<int>"), index_col)


def _route_queries(
    queries: DataFrame,
    router: _QueryRouter,
    ratio: float,
    shard_ids: np.ndarray,
    sizes: np.ndarray,
) -> DataFrame:
    """Return one row per query and probed shard (``shelf``), with the probed ``lists`` and their ``postings`` count."""
    routing_broadcast = queries.sparkSession.sparkContext.broadcast(
        (router, shard_ids, sizes)
    )

    @F.arrow_udf("array<struct<shelf int, lists array<int>, postings bigint>>")
    def route_to_shards(embeddings: pa.Array) -> pa.Array:
        router, shard_ids, sizes = routing_broadcast.value
        blocks = (
            as_matrix(embeddings[i : i + _ROUTING_BATCH_ROWS])
            for i in range(0, len(embeddings), _ROUTING_BATCH_ROWS)
        )
        probes = [
            np.sort(list_ids)
            for block in blocks
            for list_ids in router.lists(block, ratio)
        ]
        list_ids = np.concatenate(probes)
        query_offsets = lengths_to_offsets(list(map(len, probes)))
        shard_offsets = run_offsets(parent_indices(query_offsets), shard_ids[list_ids])
        columns = (
            shard_ids[list_ids[shard_offsets[:-1]]],
            pa.ListArray.from_arrays(shard_offsets, list_ids),
            segment_sums(sizes[list_ids], shard_offsets),
        )
        by_shard = pa.StructArray.from_arrays(columns, ["shelf", "lists", "postings"])
        return pa.ListArray.from_arrays(
            np.searchsorted(shard_offsets, query_offsets), by_shard
        )

    routed = queries.withColumn("visits", route_to_shards("embedding"))
    return materialize(routed.select(*queries.columns, F.inline_outer("visits")))


def _replicate_to_cells(
    rows: DataFrame,
    is_query: bool,
    page_counts: np.ndarray,
    other_page_counts: np.ndarray,
) -> DataFrame:
    """Hash-partition each shard's rows into pages and replicate each page for every page on the other side."""
    num_other_pages = _lookup_by_index(other_page_counts, "shelf")
    replicated = rows.filter(num_other_pages > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_other_pages - 1))
    )
    page = F.pmod(F.hash("vec_id", "shelf"), _lookup_by_index(page_counts, "shelf"))
    other_page = F.col("other")
    cell = F.xxhash64(
        "shelf", *((page, other_page) if is_query else (other_page, page))
    )
    return replicated.select(
        cell.alias("cell"),
        F.lit(is_query).alias("is_query"),
        "vec_id",
        "embedding",
        "lists",
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> SearchResult:
    """Find the approximate ``k`` nearest neighbours of each query.

    Result rows have ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. A query never matches
    its own id. All other vectors are returned if there are at most ``k``, and ties go to the lower id.
    Up to ``CALIBRATION_QUERIES`` queries are also searched by brute force.

    Queries rejected by ``filter_valid_vectors`` produce no rows, and a dimension mismatch with the index raises
    ``ValueError``. Rows that share an id count as one query or neighbour, with the highest score among their
    vectors. The index and the queries may each be empty.
    """
    queries = materialize(filter_valid_vectors(queries).drop("norm"))
    counts_by_dim = dict(queries.groupBy(F.size("embedding")).count().collect())
    if index.graph is None or not counts_by_dim:
        return SearchResult(
            literal_table(queries.sparkSession, [], _NEIGHBOUR_SCHEMA),
            PruningConfig(),
            0.0,
        )
    dim = index.graph.centroids.shape[1] - 1
    if counts_by_dim.keys() != {dim}:
        raise ValueError(
            f"The index has vectors of {dim} components, but the queries have {sorted(counts_by_dim)}."
        )
    sample = bounded_sample(
        queries,
        CALIBRATION_QUERIES,
        sampling_hash(seed, "embedding", "vec_id"),
        counts_by_dim[dim],
    )
    router = _QueryRouter(index.graph, index.home_sizes, k)
    pruning = _calibrate_pruning(
        index, router, sample.toArrow().combine_chunks().to_batches()[0], target_recall
    )

    sizes = index.list_sizes[pruning.level]
    shard_ids = np.unique(
        lengths_to_offsets(sizes)[:-1] // PAGE_ROWS, return_inverse=True
    )[1].astype(np.int32)
    routed = _route_queries(queries, router, pruning.ratio, shard_ids, sizes)
    query_counts, scored_counts = np.zeros((2, shard_ids[-1] + 1), np.int64)
    for shard, *counts in (
        routed.groupBy("shelf").agg(F.count("*"), F.sum("postings")).collect()
    ):
        query_counts[shard], scored_counts[shard] = counts

    postings = index.postings.select("vec_id", "embedding", F.inline("places")).filter(
        F.col("level") <= pruning.level
    )
    postings = postings.withColumns(
        {"shelf": _lookup_by_index(shard_ids, "list"), "lists": F.array("list")}
    )
    page_counts = np.maximum(
        np.rint(np.bincount(shard_ids, sizes) / PAGE_ROWS), 1
    ).astype(int), -(-query_counts // PAGE_ROWS)
    cells = _replicate_to_cells(postings, False, *page_counts).union(
        _replicate_to_cells(routed, True, *reversed(page_counts))
    )
    neighbours = _merged(
        map_groups(cells, "cell", partial(_score_cell, k), _CANDIDATE_SCHEMA), k
    )
    return SearchResult(
        neighbours,
        pruning,
        float(scored_counts.sum() / counts_by_dim[dim] / index.home_sizes.sum()),
    )


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Build an index and ``search`` it, adding the ``sample_recall`` and ``scored_share`` columns.

    The inner product is undefined for vectors of different dimensions, so each query dimension gets its own index.
    """

    def search_dimension(dim: int) -> DataFrame:
        has_dim = F.size("embedding") == dim
        result = search(
            build_index(vectors.filter(has_dim)),
            queries.filter(has_dim),
            k,
            target_recall,
        )
        metrics = {
            "sample_recall": F.lit(result.pruning.recall),
            "scored_share": F.lit(result.scored_share),
        }
        return result.neighbours.withColumns(metrics)

    dims = [
        dim
        for (dim,) in filter_valid_vectors(queries)
        .select(F.size("embedding"))
        .distinct()
        .collect()
    ]
    return reduce(DataFrame.union, map(search_dimension, dims or [0]))
