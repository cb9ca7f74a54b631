"""K-means segmentation on recency, frequency and monetary value (RFM), and the derived proxy risk label."""

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasMaxIter, HasSeed
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.models.preprocessing import PopulationScaler, PopulationScalerModel
from creditloom.models.stage import Stage, param
from creditloom.operators.k_means import (
    Centres,
    k_means,
    squared_distance_sql,
    with_nearest_centre,
)
from creditloom.operators.rfm import mean_measures
from creditloom.operators.sampling import SEED
from creditloom.schema import RFM_MEASURES, RISK_LABEL, RULE_LABEL
from creditloom.sources.tables import literal_table

NUM_CLUSTERS = 3
NUM_STARTS = 10
MAX_ITERATIONS = 300
LEAST_ENGAGED_CLUSTER = 0
SCATTER_STEPS = 20

_SCALED_COLUMNS = [f"_scaled_{name}" for name in RFM_MEASURES]


def _with_scaled_measures(
    customers: DataFrame, scaler: PopulationScalerModel
) -> DataFrame:
    """Add standardised RFM columns. Recency is not negated, since its sign does not affect distances."""
    return customers.withColumns(
        dict(zip(_SCALED_COLUMNS, map(scaler.scaled, RFM_MEASURES)))
    )


def _with_cluster(points: DataFrame, centroids: Centres) -> DataFrame:
    with_centroids = points.withColumn(
        "centres", nested_literal(centroids, "array<array<double>>")
    )
    return with_nearest_centre(with_centroids, _SCALED_COLUMNS, len(centroids)).drop(
        "centres", "squared_distance"
    )


def filter_complete_rfm(customers: DataFrame) -> DataFrame:
    """Drop customers missing any of the three RFM measures required for segmentation."""
    return customers.dropna(subset=list(RFM_MEASURES))


class RfmSegmenterModel(Stage, Model):
    """Adds ``cluster`` (0 is the least engaged) and the standardised ``distance`` to the cluster mean."""

    centers = param("centers", "mean of each measure")
    spreads = param("spreads", "population standard deviation of each measure")
    centroids = param(
        "centroids", "standardised points whose nearest one decides the cluster"
    )
    meanPoints = param(
        "meanPoints", "standardised mean of each cluster's training customers"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaler = PopulationScalerModel(
            centers=self.getOrDefault(self.centers),
            spreads=self.getOrDefault(self.spreads),
        )
        cluster_means = nested_literal(
            self.getOrDefault(self.meanPoints), "array<array<double>>"
        )
        return (
            _with_cluster(
                _with_scaled_measures(dataset, scaler),
                self.getOrDefault(self.centroids),
            )
            .withColumn("_own_mean", F.get(cluster_means, F.col("cluster").cast("int")))
            .withColumn(
                "distance",
                F.sqrt(F.expr(squared_distance_sql(_SCALED_COLUMNS, "_own_mean"))),
            )
            .drop(*_SCALED_COLUMNS, "_own_mean")
        )


class RfmSegmenter(Stage, Estimator, HasMaxIter, HasSeed):
    """Fits k-means on standardised RFM measures, keeping the seeded initialisation with the lowest inertia.

    Clusters are numbered by ascending mean frequency, then monetary value, so cluster IDs are
    comparable across fits. Fitting fails if there are fewer distinct points than clusters.
    """

    k = param("k", "number of clusters")
    starts = param("starts", "number of independent starts")

    def __init__(self, **params: Any):
        super().__init__(
            **{
                "k": NUM_CLUSTERS,
                "starts": NUM_STARTS,
                "maxIter": MAX_ITERATIONS,
                "seed": SEED,
                **params,
            }
        )

    def _fit(self, dataset: DataFrame) -> RfmSegmenterModel:
        k = self.getOrDefault(self.k)
        num_starts = self.getOrDefault(self.starts)
        customers = filter_complete_rfm(dataset)
        scaler = PopulationScaler(inputCols=RFM_MEASURES).fit(customers)
        points = _with_scaled_measures(customers, scaler)
        centroids = k_means(
            points, _SCALED_COLUMNS, k, num_starts, self.getMaxIter(), self.getSeed()
        )

        engagement = F.array(
            F.avg("frequency"), F.avg("monetary"), -F.avg("recency")
        ).alias("engagement")
        cluster_means = (
            _with_cluster(points, centroids)
            .groupBy("cluster")
            .agg(engagement, *map(F.avg, _SCALED_COLUMNS))
        )
        sorted_clusters = sorted(
            cluster_means.collect(), key=lambda row: row.engagement
        )
        return RfmSegmenterModel(
            centers=scaler.getOrDefault(scaler.centers),
            spreads=scaler.getOrDefault(scaler.spreads),
            centroids=[centroids[cluster] for cluster, *_ in sorted_clusters],
            meanPoints=[mean_point for _, _, *mean_point in sorted_clusters],
        )


def segment_customers(customers: DataFrame) -> DataFrame:
    """Fit and assign clusters for customers with complete RFM measures. Scans the input several times."""
    valid_customers = filter_complete_rfm(customers)
    return RfmSegmenter().fit(valid_customers).transform(valid_customers)


def with_cluster_label(segmented: DataFrame) -> DataFrame:
    """Add the proxy risk label: 1 for the cluster with the lowest purchase frequency."""
    return segmented.withColumn(
        RISK_LABEL, (F.col("cluster") == LEAST_ENGAGED_CLUSTER).cast("bigint")
    )


def cluster_profile(segmented: DataFrame, label_col: str = RISK_LABEL) -> DataFrame:
    """Compute the size, mean RFM measures and mean of ``label_col`` for each cluster."""
    cluster_stats = segmented.groupBy("cluster").agg(
        *mean_measures(), F.avg(label_col).alias("high_risk_rate")
    )
    rows_used = segmented.agg(F.count("*")).scalar().alias("rows_used")
    return cluster_stats.select("cluster", rows_used, *cluster_stats.columns[1:])


def cluster_scatter(
    segmented: DataFrame,
    label_col: str = RISK_LABEL,
    bins_per_decade: int = SCATTER_STEPS,
) -> DataFrame:
    """Aggregate customers for a scatter plot of frequency against monetary value that scales to large inputs.

    Each cluster is binned on a logarithmic grid with ``bins_per_decade`` bins per power of ten. Each
    non-empty cell yields one point with its mean coordinates, customer count and positive label count.
    """
    axes = ("frequency", "monetary")
    cell_keys = (
        F.floor(F.signum(name) * F.log10(1 + F.abs(name)) * bins_per_decade).alias(
            f"{name}_cell"
        )
        for name in axes
    )
    points = segmented.groupBy("cluster", *cell_keys).agg(
        *(F.avg(name).alias(name) for name in axes),
        F.count("*").alias("customers"),
        F.sum(label_col).alias("high_risks"),
    )
    return points.select("cluster", *axes, "customers", "high_risks")


def label_agreement(
    segmented: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cross-tabulate clusters and the rule label, including empty cells, to compare the two proxy labels."""
    keys = ["cluster", RULE_LABEL]
    key_combinations = [
        dict(zip(keys, (cluster, label)))
        for cluster in range(num_clusters)
        for label in (0, 1)
    ]
    grid = literal_table(
        segmented.sparkSession, key_combinations, f"cluster bigint, {RULE_LABEL} bigint"
    )
    cell_stats = segmented.groupBy(*keys).agg(*mean_measures())
    crosstab = with_cluster_label(
        grid.join(cell_stats, keys, "left").fillna(0, ["customers"])
    )
    return crosstab.select(
        *keys,
        RISK_LABEL,
        (F.col(RISK_LABEL) == F.col(RULE_LABEL)).alias("labels_agree"),
        F.sum("customers").over(Window.partitionBy(RULE_LABEL)).alias("rule_customers"),
        *cell_stats.columns[len(keys) :],
    )
