"""In-memory part of the vector index: balanced centroids and a proximity graph for searching them."""

import math
from collections.abc import Iterator

import numpy as np

from creditloom.llm.arrays import mix_hash64

NEAR_LINKS = 20
FAR_LINKS = 4
REFINEMENT_ITERATIONS = 8

_BLOCK_CELLS = 2**21
_FLAGS_PER_CELL = 8
# Working arrays of this size fit in the CPU cache.
_CACHED_CELLS = 2**15


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centroid."""
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def _iter_block_slices(
    num_rows: int, num_columns: int, max_cells: int = _BLOCK_CELLS
) -> Iterator[slice]:
    step = max(max_cells // num_columns, 1)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _paired_distances(
    points: np.ndarray,
    point_ids: np.ndarray,
    centroids: np.ndarray,
    centroid_ids: np.ndarray,
) -> np.ndarray:
    """Return the row-wise squared distances between ``points[point_ids]`` and ``centroids[centroid_ids]``."""
    distances = np.empty(len(point_ids))
    for block in _iter_block_slices(len(point_ids), points.shape[1], _CACHED_CELLS):
        diffs = points.take(point_ids[block], axis=0)
        diffs -= centroids.take(centroid_ids[block], axis=0)
        distances[block] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def _bisect(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of equal-sized clusters, found by recursive size-constrained 2-means splits."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(4):
        lower, upper = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return _bisect(lower, num_clusters // 2, rng) + _bisect(
        upper, num_clusters - num_clusters // 2, rng
    )


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_clusters`` distinct centroids by balanced bisection, then k-means with a cluster size penalty.

    Centroids are returned in bisection order, so consecutive centroids tend to be close to each other.
    """
    centroids = np.array(_bisect(points, num_clusters, rng))
    penalties = np.zeros(num_clusters)
    for _ in range(REFINEMENT_ITERATIONS):
        biases = (centroids**2).sum(axis=1) + penalties
        block_labels = [
            (biases - 2 * points[block] @ centroids.T).argmin(axis=1)
            for block in _iter_block_slices(len(points), num_clusters)
        ]
        labels = np.concatenate(block_labels)
        sizes = np.bincount(labels, minlength=num_clusters)
        sums = np.stack(
            [np.bincount(labels, column, num_clusters) for column in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        distortion = ((points - centroids[labels]) ** 2).sum(axis=1).mean()
        penalties += 0.01 * distortion * np.log((sizes + 1) / (sizes.mean() + 1))
    return centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]


def build_centroid_links(centroids: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
    """Build the adjacency lists for ``centroid_ids``.

    Each centroid links to its nearest neighbours and a few pseudorandom centroids. It also links to its
    successor, which guarantees that every centroid is reachable.
    """
    num_centroids, links = len(centroids), []
    for block in _iter_block_slices(len(centroid_ids), num_centroids):
        distances = squared_distances(centroids[centroid_ids[block]], centroids)
        source_ids = centroid_ids[block, None]
        random_links = (
            mix_hash64(
                (source_ids * FAR_LINKS + np.arange(1, FAR_LINKS)).astype(np.uint64)
            )
            % num_centroids
        )
        np.put_along_axis(
            distances,
            np.hstack(
                [(source_ids + 1) % num_centroids, random_links.astype(np.int64)]
            ),
            -1,
            axis=1,
        )
        np.put_along_axis(distances, source_ids, np.inf, axis=1)
        degree = min(NEAR_LINKS + FAR_LINKS, num_centroids)
        links.append(
            distances.argpartition(degree - 1, axis=1)[:, :degree].astype(np.int32)
        )
    return np.vstack(links)


class CentroidGraph:
    """Proximity graph over centroids. If ``links`` is omitted, it is computed with ``build_centroid_links``."""

    def __init__(
        self,
        centroids: np.ndarray,
        rng: np.random.Generator,
        links: np.ndarray | None = None,
    ):
        self.centroids = centroids
        self._links = (
            build_centroid_links(centroids, np.arange(len(centroids)))
            if links is None
            else links
        )
        self._entries = rng.permutation(len(centroids))[
            : max(self._links.shape[1], math.isqrt(len(centroids)))
        ]

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` approximate nearest centroids and squared distances, nearest first."""
        cells_per_point = max(
            len(self.centroids) // _FLAGS_PER_CELL,
            len(self._entries) * points.shape[1],
            beam_width,
        )
        results = [
            self._walk(points[block], min(beam_width, len(self.centroids)))
            for block in _iter_block_slices(len(points), cells_per_point)
        ]
        return tuple(map(np.vstack, zip(*results)))

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised best-first search, expanding each beam's nearest unexpanded centroid until none remain.

        Most steps find nothing closer than a beam's farthest entry, so only the beams that change are re-sorted.
        """
        visited = np.zeros((len(points), len(self.centroids)), bool)
        beam_ids = np.zeros((len(points), beam_width), np.int64)
        distances = np.full((len(points), beam_width), np.inf)
        unexpanded = np.zeros((len(points), beam_width), bool)
        active = np.arange(len(points))
        frontier = np.tile(self._entries, (len(points), 1))
        while len(active):
            is_new = ~visited.take(active[:, None] * len(self.centroids) + frontier)
            new_indices = np.flatnonzero(is_new)
            point_ids = active[new_indices // frontier.shape[1]]
            centroid_ids = frontier.take(new_indices)
            visited[point_ids, centroid_ids] = True
            frontier_distances = np.full(frontier.shape, np.inf)
            frontier_distances.put(
                new_indices,
                _paired_distances(points, point_ids, self.centroids, centroid_ids),
            )

            improved = np.flatnonzero(
                (frontier_distances < distances[active, -1:]).any(axis=1)
            )
            point_ids = active[improved]
            order = np.hstack(
                [distances[point_ids], frontier_distances[improved]]
            ).argsort(axis=1, kind="stable")[:, :beam_width]
            order = order + np.arange(len(point_ids))[:, None] * (
                beam_width + frontier.shape[1]
            )
            for beam_values, frontier_values in (
                (beam_ids, frontier),
                (distances, frontier_distances),
                (unexpanded, is_new),
            ):
                beam_values[point_ids] = np.hstack(
                    [beam_values[point_ids], frontier_values[improved]]
                ).take(order)
            active = active[unexpanded[active].any(axis=1)]
            next_slots = unexpanded[active].argmax(axis=1)
            unexpanded[active, next_slots] = False
            frontier = self._links[beam_ids[active, next_slots]]
        return beam_ids, distances
