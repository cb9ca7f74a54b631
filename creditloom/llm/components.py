"""Distributed connected components over an edge list of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.workers import ship_package
from creditloom.scale import skew_join
from creditloom.sources.storage import Store

EDGES_PER_TASK = 2**20


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parents]
    yield pa.record_batch(
        {"id": nodes[roots != nodes], "component": roots[roots != nodes]}
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, and flag the changed rows in ``moved``."""
    joined = skew_join(
        df,
        components.select("id", "component").toDF(column, "root"),
        column,
        how="left",
    )
    return joined.withColumns(
        {column: F.coalesce("root", column), "moved": F.col("root").isNotNull()}
    ).drop("root")


def connected_components(
    edges: DataFrame, store: Store, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node ``id`` to its ``component``, the smallest id connected to it by the edges (``a``, ``b``).

    The smallest node of each component is omitted from the result.

    Each task reduces ``links_per_task`` edges to star graphs. If there are multiple tasks, every node is
    hooked to its smallest neighbour, pointer jumping finds the roots, and the edges between roots are
    processed recursively. Both the jump count and the recursion depth are logarithmic in the number of nodes.
    """
    ship_package(edges.sparkSession)
    edges = store(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    num_tasks = max(math.ceil(edges.count() / links_per_task), 1)
    star_edges = store(
        edges.repartition(num_tasks).mapInArrow(
            _to_star_edges, "id bigint, component bigint"
        )
    )
    if num_tasks == 1:
        return star_edges

    forest = store(
        star_edges.groupBy("id").agg(
            F.min("component").alias("component"), F.lit(True).alias("moved")
        )
    )
    while not forest.filter("moved").isEmpty():
        forest = store(_relabel(forest, "component", forest))
    root_edges = _relabel(
        store(_relabel(star_edges, "component", forest)), "id", forest
    ).select("id", "component")
    root_components = connected_components(
        root_edges.toDF("a", "b").distinct(), store, links_per_task
    )
    return store(
        _relabel(forest, "component", root_components)
        .select("id", "component")
        .union(root_components)
    )
