"""An inverted-file (IVF) vector index with balanced posting lists, for maximum inner product search.

Centroids are fitted on a bounded sample. If their posting lists would be too large, each is split further in a
Spark task, using its own sample. Every vector is assigned to its nearest centroid and, if it lies near a cluster
boundary, replicated to a few more centroids in other directions.

Input rows have a ``vec_id`` and an ``embedding``. For routing, vectors are augmented with one extra dimension
that equalizes their norms, so that a larger inner product corresponds to a smaller distance.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import lengths_to_offsets
from creditloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    build_centroid_links,
)
from creditloom.llm.groups import map_groups
from creditloom.llm.samples import (
    SAMPLING_HASH_RANGE,
    SEED,
    bounded_sample,
    sampling_hash,
)
from creditloom.llm.workers import ship_package
from creditloom.scale import get_shuffle_partitions
from creditloom.sources.storage import materialize

MAX_SAMPLE_VALUES = 2**21
# The centroids are collected and broadcast, so their total number of components is capped too.
MAX_CENTROID_VALUES = 2**24
VECTORS_PER_LIST = 256
MAX_REPLICAS = 4
# Per replication level, the maximum squared distance to a replica's centroid, relative to the nearest centroid.
REPLICA_RATIOS = (1.02, 1.05, 1.1, 1.2)
BEAM_WIDTH = 16

_SAMPLE_PER_LIST = 4
_SAMPLE_PER_SPLIT_LIST = 16
# Squared distance between two centroids, relative to their squared distance from a point: about 20 degrees apart.
_SAME_DIRECTION_THRESHOLD = 0.125
# Avoids division by zero when a point coincides with a centroid.
_MIN_DISTANCE = 1e-6


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix with one row per list."""
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _as_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


def _augment_to_unit_norm(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Return each point's distances divided by its minimum distance."""
    return (distances + _MIN_DISTANCE) / (
        distances.min(axis=1, keepdims=True) + _MIN_DISTANCE
    )


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a non-zero, finite embedding, adding a ``norm`` column."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norm_df = vectors_df.select(
        F.col("vec_id").cast("bigint"), "embedding", norm.alias("norm")
    )
    return with_norm_df.filter(
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )


class VectorIndex(NamedTuple):
    """The postings, centroid graph and list sizes of an index. ``graph`` is ``None`` if the index is empty.

    ``postings`` holds every vector with its list assignments in ``places``, nearest first. Each assignment is a
    ``list`` id and the lowest replication ``level`` that includes it. ``list_sizes`` is indexed by level and list,
    and ``home_sizes`` counts only the primary (nearest centroid) assignments of each list.
    """

    postings: DataFrame
    graph: CentroidGraph | None
    list_sizes: np.ndarray
    home_sizes: np.ndarray


def select_replicas(
    centroids: np.ndarray, candidates: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return a mask of the centroids that get a posting, among each point's ``candidates`` (sorted nearest first).

    A candidate in the same direction as an already selected centroid is pruned. Queries probe both lists
    together, so a replica there would only be scored twice.
    """
    is_selected = distance_ratios(distances) <= REPLICA_RATIOS[-1]
    for rank in range(1, candidates.shape[1]):
        is_selected[:, rank] &= is_selected[:, :rank].sum(axis=1) < MAX_REPLICAS
        points, prior_ranks = np.nonzero(
            is_selected[:, :rank] & is_selected[:, rank, None]
        )
        pair_distances = (
            (
                centroids[candidates[points, rank]]
                - centroids[candidates[points, prior_ranks]]
            )
            ** 2
        ).sum(axis=1)
        is_selected[
            points[
                pair_distances < _SAME_DIRECTION_THRESHOLD * distances[points, rank]
            ],
            rank,
        ] = False
    return is_selected


def _assign_posting_lists(
    spark: SparkSession, graph: CentroidGraph, max_norm: float
) -> Column:
    graph_bc = spark.sparkContext.broadcast(graph)

    @F.arrow_udf("array<struct<list int, level int>>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        candidates, distances = graph_bc.value.search(
            _augment_to_unit_norm(as_matrix(embeddings), max_norm), BEAM_WIDTH
        )
        is_selected = select_replicas(graph_bc.value.centroids, candidates, distances)
        levels = np.searchsorted(
            REPLICA_RATIOS, distance_ratios(distances)[is_selected]
        )
        assignments = pa.StructArray.from_arrays(
            np.array([candidates[is_selected], levels], np.int32), ["list", "level"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_selected.sum(axis=1)), assignments
        )

    return assign_lists("embedding")


def _split_lists(
    vectors_df: DataFrame,
    graph: CentroidGraph,
    max_norm: float,
    target_list_size: float,
    seed: int,
) -> CentroidGraph:
    """Split the lists of ``graph`` to about ``target_list_size`` vectors and link the new centroids, both on executors."""
    spark = vectors_df.sparkSession
    fraction = min(_SAMPLE_PER_SPLIT_LIST / target_list_size, 1)
    sample_hash = sampling_hash(seed, "embedding").alias("draw")
    sample_df = (
        vectors_df.select("embedding", sample_hash)
        .filter(F.col("draw") < int(fraction * SAMPLING_HASH_RANGE))
        .distinct()
    )

    def split_list(batch: pa.RecordBatch) -> dict:
        points = _augment_to_unit_norm(
            as_matrix(batch.sort_by("draw")["embedding"]), max_norm
        )
        num_splits = max(round(len(points) / (fraction * target_list_size)), 1)
        centroids = fit_balanced_centroids(
            points, num_splits, np.random.default_rng(seed)
        )
        return {
            "list": batch["list"][:1],
            "centroids": _as_list_array(centroids.reshape(1, -1)),
        }

    assigned_df = sample_df.withColumn(
        "list", F.get(_assign_posting_lists(spark, graph, max_norm), 0).list
    )
    splits = (
        map_groups(assigned_df, "list", split_list, "list int, centroids array<double>")
        .toArrow()
        .sort_by("list")
    )
    centroids = (
        splits["centroids"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, graph.centroids.shape[1])
    )

    centroids_bc = spark.sparkContext.broadcast(centroids)
    links_udf = F.arrow_udf(
        lambda ids: _as_list_array(
            build_centroid_links(centroids_bc.value, ids.to_numpy())
        ),
        "array<int>",
    )
    links = (
        spark.range(0, len(centroids), 1, get_shuffle_partitions(spark))
        .withColumn("links", links_udf("id"))
        .toArrow()
    )
    links = (
        links.sort_by("id")["links"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(centroids), -1)
    )
    return CentroidGraph(centroids, np.random.default_rng(seed), links)


def _list_sizes(
    postings_df: DataFrame, num_lists: int
) -> tuple[np.ndarray, np.ndarray]:
    grouped = postings_df.select(F.posexplode("places")).groupBy(
        "col.list", "col.level"
    )
    list_ids, levels, counts, primary_counts = (
        grouped.agg(F.count("*"), F.count_if(F.col("pos") == 0)).toArrow().columns
    )
    sizes = np.zeros((2, len(REPLICA_RATIOS), num_lists), np.int64)
    sizes[:, levels.to_numpy(), list_ids.to_numpy()] = (
        counts.to_numpy(),
        primary_counts.to_numpy(),
    )
    return sizes[0].cumsum(axis=0), sizes[1, 0]


def build_index(
    vectors_df: DataFrame,
    sample_values: int = MAX_SAMPLE_VALUES,
    centroid_values: int = MAX_CENTROID_VALUES,
    seed: int = SEED,
) -> VectorIndex:
    """Index the vectors that pass ``filter_valid_vectors``, which must have equal dimensions. Other columns are ignored.

    The initial centroids are fitted on a sample of at most ``sample_values`` components in total. Lists hold about
    ``VECTORS_PER_LIST`` vectors while their centroids fit in ``centroid_values`` components, and grow beyond that.
    """
    spark = vectors_df.sparkSession
    ship_package(spark)
    valid_df = filter_valid_vectors(vectors_df)
    dim = F.size("embedding")
    num_rows, min_dim, max_dim, max_norm = valid_df.agg(
        F.count("*"), F.min(dim), F.max(dim), F.max("norm")
    ).first()
    if not num_rows:
        return VectorIndex(valid_df, None, np.zeros(0), np.zeros(0))
    if min_dim != max_dim:
        raise ValueError(
            f"One index cannot hold vectors of {min_dim} and of {max_dim} components."
        )
    valid_df = valid_df.drop("norm")

    rng = np.random.default_rng(seed)
    sample_df = bounded_sample(
        valid_df,
        max(sample_values // max_dim, 1),
        sampling_hash(seed, "vec_id", "embedding"),
        num_rows,
    )
    points = _augment_to_unit_norm(
        as_matrix(sample_df.toArrow()["embedding"].combine_chunks()), max_norm
    )
    num_lists = min(
        max(math.isqrt(num_rows), num_rows // VECTORS_PER_LIST),
        max(centroid_values // max_dim, 1),
    )
    max_initial_lists = math.ceil(len(points) / _SAMPLE_PER_LIST)
    graph = CentroidGraph(
        fit_balanced_centroids(points, min(num_lists, max_initial_lists), rng), rng
    )
    if num_lists > max_initial_lists and len(points) < num_rows:
        graph = _split_lists(valid_df, graph, max_norm, num_rows / num_lists, seed)

    postings_df = materialize(
        valid_df.withColumn("places", _assign_posting_lists(spark, graph, max_norm))
    )
    return VectorIndex(
        postings_df, graph, *_list_sizes(postings_df, len(graph.centroids))
    )
