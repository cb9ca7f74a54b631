"""Multi-start k-means, implemented as a series of aggregations.

``pyspark.ml.clustering.KMeans`` runs a single start, so ten starts would mean ten cached copies and
ten scans per iteration. Its initialization also depends on the partitioning, and often misses the
few very large customers needed for the best solution. Here all starts share each scan of the points,
during both initialization and iteration, and each scan collects only a few values per start.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.sources.storage import working_tables

Centres = list[list[float]]

# A start has converged once no centre moves further than this. Assumes standardised features.
TOLERANCE = 1e-3

_COST_DIGITS = 9


def squared_distance_sql(feature_columns: Sequence[str], centre: str) -> str:
    """Build SQL for the squared Euclidean distance from ``feature_columns`` to ``centre``, an SQL array expression."""
    deltas = [
        f"({name} - get({centre}, {axis}))" for axis, name in enumerate(feature_columns)
    ]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def with_nearest_centre(
    df: DataFrame, feature_columns: Sequence[str], k: int
) -> DataFrame:
    """Add ``cluster``, the index of the nearest of a row's ``k`` ``centres``, and its ``squared_distance``."""
    distances = {
        f"_distance_{index}": squared_distance_sql(
            feature_columns, f"get(centres, {index})"
        )
        for index in range(k)
    }
    min_distance = f"least({', '.join(distances)}, double('Infinity'))"
    when_clauses = " ".join(
        f"WHEN {name} THEN {index}L" for index, name in enumerate(distances)
    )
    return (
        df.selectExpr(
            "*", *(f"{distance} AS {name}" for name, distance in distances.items())
        )
        .selectExpr(
            "*",
            f"{min_distance} AS squared_distance",
            f"CASE {min_distance} {when_clauses} END AS cluster",
        )
        .drop(*distances)
    )


def k_means(
    points: DataFrame,
    feature_columns: Sequence[str],
    k: int,
    starts: int,
    max_iterations: int,
    seed: int,
) -> Centres:
    """Return the centres of the start with the lowest sum of squared distances.

    Raises ``ValueError`` if there are fewer than ``k`` distinct points.
    """
    with working_tables(points.sparkSession) as store:
        points = store(
            points.groupBy(*feature_columns).agg(F.count("*").alias("copies"))
        )
        solutions, active_starts = _init_centres(
            points, feature_columns, k, starts, seed
        ), list(range(starts))
        for _ in range(max_iterations):
            updated = dict(
                zip(
                    active_starts,
                    _recentred(
                        points,
                        feature_columns,
                        [solutions[start] for start in active_starts],
                    ),
                )
            )
            active_starts = [
                start
                for start in active_starts
                if max(map(math.dist, solutions[start], updated[start])) > TOLERANCE
            ]
            solutions = [
                updated.get(start, centres) for start, centres in enumerate(solutions)
            ]
            if not active_starts:
                break
        costs = _compute_costs(points, feature_columns, solutions)
    return sorted(solutions[costs.index(min(costs))])


def _assign_clusters(
    points: DataFrame, feature_columns: Sequence[str], solutions: Sequence[Centres]
) -> DataFrame:
    """Assign each point to its nearest centre in every solution, returning one row per point and solution (``slot``)."""
    exploded_solutions = F.posexplode(
        nested_literal(solutions, "array<array<array<double>>>")
    ).alias("slot", "centres")
    return with_nearest_centre(
        points.select("*", exploded_solutions), feature_columns, len(solutions[0])
    )


def _recentred(
    points: DataFrame, feature_columns: Sequence[str], solutions: Sequence[Centres]
) -> list[Centres]:
    """Update each centre to the mean of its points. Centres of empty clusters are unchanged."""
    updated = [list(centres) for centres in solutions]
    means = (
        F.sum(F.col(name) * F.col("copies")) / F.sum("copies")
        for name in feature_columns
    )
    for slot, cluster, *mean in (
        _assign_clusters(points, feature_columns, solutions)
        .groupBy("slot", "cluster")
        .agg(*means)
        .collect()
    ):
        updated[slot][cluster] = mean
    return updated


def _compute_costs(
    points: DataFrame, feature_columns: Sequence[str], solutions: Sequence[Centres]
) -> list[float]:
    """Compute each solution's sum of squared distances, rounded so floating-point noise cannot change the ranking."""
    costs = (
        _assign_clusters(points, feature_columns, solutions)
        .groupBy("slot")
        .agg(F.sum(F.col("squared_distance") * F.col("copies")))
    )
    return [float(f"{cost:.{_COST_DIGITS}e}") for _, cost in sorted(costs.collect())]


def _sample_weighted_point(
    feature_columns: Sequence[str], weight: Column, *seed: int
) -> Column:
    """Build an aggregate that samples one point per ``slot`` in proportion to ``weight``; null if all weights are 0.

    Selects the point with the smallest exponentially distributed key. Keys come from a hash of the rounded
    coordinates, so they are independent of partitioning and floating-point noise.
    """
    rounded = (F.floor(F.col(name) * 2**20 + 0.5) for name in feature_columns)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*map(F.lit, seed), "slot", *rounded), 12) + 0.5
    ) / 2**52
    return F.min_by(
        F.array(*feature_columns),
        F.try_divide(-F.log(uniform), weight * F.col("copies")),
    )


def _init_centres(
    points: DataFrame, feature_columns: Sequence[str], k: int, starts: int, seed: int
) -> list[Centres]:
    """Initialize centres with greedy k-means++ (Arthur and Vassilvitskii).

    Each additional centre is the lowest-cost candidate among a few weighted samples.
    """

    def sample_candidates(
        df: DataFrame, weight: Column, centre_count: int, trials: int
    ) -> list[Centres]:
        samples = (
            _sample_weighted_point(
                feature_columns, weight, seed, centre_count, trial
            ).alias(f"trial_{trial}")
            for trial in range(trials)
        )
        by_start = sorted(df.groupBy("slot").agg(*samples).dropna().collect())
        if len(by_start) < starts:
            raise ValueError(
                f"There are only {centre_count} distinct points, too few to fill every cluster."
            )
        return [candidates for _, *candidates in by_start]

    replicated_points = points.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(starts - 1)))
    )
    solutions, trials = sample_candidates(replicated_points, F.lit(1), 0, 1), 2 + int(
        math.log(k)
    )
    for centre_count in range(1, k):
        candidates = sample_candidates(
            _assign_clusters(points, feature_columns, solutions),
            F.col("squared_distance"),
            centre_count,
            trials,
        )
        trial_solutions = [
            [*centres, point]
            for centres, start_candidates in zip(solutions, candidates)
            for point in start_candidates
        ]
        scored_solutions = list(
            zip(
                _compute_costs(points, feature_columns, trial_solutions),
                trial_solutions,
            )
        )
        solutions = [
            min(scored_solutions[start * trials : (start + 1) * trials])[1]
            for start in range(starts)
        ]
    return solutions
