import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.models.segmentation import (
    RfmSegmenter,
    RfmSegmenterModel,
    segment_customers,
    with_cluster_label,
)
from creditloom.operators import k_means
from creditloom.plans import customers as queries
from tests import brute_force
from tests.support import assert_same_rows, collect_column, make_df

RFM_COLUMNS = ["recency", "frequency", "monetary"]
CUSTOMER_SCHEMA = (
    "customer_id string, recency bigint, frequency bigint, monetary bigint"
)


def standardise_features(customers, rows=None):
    features = customers[RFM_COLUMNS].astype(float)
    return brute_force.standardise(
        features, features if rows is None else rows
    ).to_numpy()


def test_lowest_frequency_cluster_is_labelled_high_risk(spark):
    rows = [("A", 1, 10, 1000), ("B", 30, 1, 100), ("C", 5, 8, 800), ("D", None, 0, 5)]
    labelled_df = with_cluster_label(
        segment_customers(make_df(spark, rows, CUSTOMER_SCHEMA))
    )
    assert collect_column(labelled_df, "cluster", "customer_id") == [2, 0, 1]
    assert collect_column(labelled_df, "is_high_risk", "customer_id") == [0, 1, 0]
    assert dict(labelled_df.dtypes)["is_high_risk"] == "bigint"


@pytest.mark.parametrize("customers", [0, 2, 30])
def test_rejects_fewer_than_three_distinct_points(spark, customers):
    rows = [(f"c{i}", i % 2, 1, 1) for i in range(customers)]
    with pytest.raises(ValueError, match="too few to fill every cluster"):
        segment_customers(make_df(spark, rows, CUSTOMER_SCHEMA))


def test_finds_three_clusters_when_most_points_are_duplicates(spark):
    frequency = F.when(F.col("id") < 2, F.col("id") + 2).otherwise(1).alias("frequency")
    constant_cols = F.lit(7).alias("recency"), F.lit(1.0).alias("monetary")
    segmented_df = segment_customers(
        spark.range(5000).select(
            F.col("id").alias("customer_id"), frequency, *constant_cols
        )
    )
    assert sorted(map(tuple, segmented_df.groupBy("cluster").count().collect())) == [
        (0, 4998),
        (1, 1),
        (2, 1),
    ]


def test_extreme_outlier_forms_singleton_cluster_regardless_of_seed(spark):
    monetary = (
        F.when(F.col("id") == 0, 1e7).otherwise(F.rand(1) * 1e3).alias("monetary")
    )
    feature_cols = (
        F.exp(F.randn(2)).alias("frequency"),
        (F.rand(3) * 365).alias("recency"),
        monetary,
    )
    customers_df = spark.range(20_000).select(
        F.col("id").alias("customer_id"), *feature_cols
    )
    for seed in (1, 2):
        cluster_sizes_df = (
            RfmSegmenter(seed=seed)
            .fit(customers_df)
            .transform(customers_df)
            .groupBy("cluster")
            .count()
        )
        assert min(row["count"] for row in cluster_sizes_df.collect()) == 1


def test_k_means_initialises_each_restart_from_input_points_and_fits_full_dataset(
    spark, monkeypatch
):
    centroid_history = []
    original_fn = k_means._recentred
    monkeypatch.setattr(
        k_means,
        "_recentred",
        lambda *args: centroid_history.append(args[2]) or original_fn(*args),
    )
    points_df = spark.range(3000).select(F.sinh(F.col("id") / 100).alias("x"))
    centroids = np.array(
        k_means.k_means(points_df, ["x"], k=2, starts=10, max_iterations=300, seed=1)
    )
    values = points_df.toPandas().to_numpy()
    assert len(centroid_history[0]) == 10 and np.isin(centroid_history[0], values).all()
    assignments = brute_force.squared_distances(values, centroids).argmin(axis=1)
    np.testing.assert_allclose(
        centroids, [values[assignments == cluster].mean(axis=0) for cluster in range(2)]
    )


def test_k_means_separates_near_identical_points_despite_outlier(spark):
    points_df = spark.range(101).select(
        F.when(F.col("id") == 100, 10.0).otherwise(F.col("id") % 2 * 1e-9).alias("x")
    )
    centroids = k_means.k_means(
        points_df, ["x"], k=3, starts=2, max_iterations=300, seed=1
    )
    np.testing.assert_allclose(centroids, [[0], [1e-9], [10]])


def test_segments_are_unchanged_by_repartitioning_and_model_reload(
    spark, awkward_dir, tmp_path
):
    df = spark.createDataFrame(
        queries.customer_rfm(spark, awkward_dir).dropna().toArrow()
    )
    RfmSegmenter().fit(df.repartition(5)).save(str(tmp_path / "segments"))
    assert_same_rows(
        RfmSegmenterModel.load(str(tmp_path / "segments")).transform(df),
        segment_customers(df),
    )


def test_clusters_converge_with_cost_comparable_to_reference_k_means(spark, any_dir):
    actual = queries.rfm_clusters(spark, any_dir).toPandas()
    assert len(actual) == queries.customer_rfm(spark, any_dir).dropna().count()
    points = standardise_features(actual)
    labels = actual.cluster.to_numpy()
    sq_distances = brute_force.squared_distances(
        points, np.array([points[labels == i].mean(axis=0) for i in range(3)])
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]

    np.testing.assert_allclose(
        actual.distance, np.sqrt(assigned_sq_distances), atol=1e-9
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 1.01 * brute_force.median_k_means_cost(points)
    assert actual.groupby("cluster").frequency.mean().is_monotonic_increasing
    assert (actual.is_high_risk == (actual.cluster == 0)).all()


def test_cluster_profile_can_be_recomputed_from_centroids(spark, any_dir):
    profile = (
        queries.cluster_profile(spark, any_dir)
        .toPandas()
        .set_index("cluster")
        .sort_index()
    )
    customers = brute_force.labeled_customers(any_dir).dropna(subset=RFM_COLUMNS)
    means = profile[[f"mean_{name}" for name in RFM_COLUMNS]].set_axis(
        RFM_COLUMNS, axis="columns"
    )
    sq_distances = brute_force.squared_distances(
        standardise_features(customers), standardise_features(customers, means)
    )
    recomputed = customers.groupby(sq_distances.argmin(axis=1)).is_high_risk.agg(
        ["size", "sum"]
    )

    assert (
        list(profile.rows_used) == [len(customers)] * 3 == [profile.customers.sum()] * 3
    )
    assert profile.mean_frequency.is_monotonic_increasing
    np.testing.assert_allclose(profile.customers @ means, customers[RFM_COLUMNS].sum())
    np.testing.assert_allclose(
        recomputed["size"], profile.customers, atol=0.01 * len(customers)
    )
    np.testing.assert_allclose(
        recomputed["sum"],
        profile.customers * profile.high_risk_rate,
        atol=0.01 * len(customers),
    )
    assert sq_distances.min(axis=1).sum() <= 1.01 * brute_force.median_k_means_cost(
        standardise_features(customers)
    )


def test_aggregated_scatter_points_cover_all_customers(spark, awkward_dir):
    scatter_points = queries.cluster_scatter(spark, awkward_dir).toPandas()
    customers = brute_force.labeled_customers(awkward_dir).dropna(subset=RFM_COLUMNS)
    axes = ["frequency", "monetary"]
    assert len(scatter_points) < len(customers) == scatter_points.customers.sum()
    assert (set(scatter_points.cluster), scatter_points.high_risks.sum()) == (
        {0, 1, 2},
        customers.is_high_risk.sum(),
    )
    np.testing.assert_allclose(
        scatter_points.customers @ scatter_points[axes], customers[axes].sum()
    )
    for point in customers[axes].to_numpy():
        assert (
            np.isclose(scatter_points[axes], point, rtol=0.13, atol=0.13)
            .all(axis=1)
            .any()
        )


def test_label_agreement_matches_crosstab_of_cluster_and_rule_labels(spark, any_dir):
    group_cols = ["cluster", "default_proxy"]
    actual = (
        queries.proxy_label_agreement(spark, any_dir)
        .toPandas()
        .set_index(group_cols, drop=False)
        .sort_index()
    )
    rule_labels_df = queries.rfm_scores(spark, any_dir).select(
        "customer_id", "default_proxy"
    )
    joined = (
        queries.rfm_clusters(spark, any_dir)
        .join(rule_labels_df, "customer_id")
        .toPandas()
    )

    assert list(actual.index) == [
        (cluster, label) for cluster in range(3) for label in (0, 1)
    ]
    assert list(actual.customers) == list(
        joined.groupby(group_cols).size().reindex(actual.index, fill_value=0)
    )
    assert list(actual.rule_customers) == list(
        actual.default_proxy.map(joined.default_proxy.value_counts())
    )
    assert (
        actual.labels_agree == ((actual.cluster == 0) == actual.default_proxy)
    ).all()
    expected_means = (
        joined.groupby(group_cols)[RFM_COLUMNS].mean().reindex(actual.index)
    )
    np.testing.assert_allclose(
        actual[[f"mean_{name}" for name in RFM_COLUMNS]], expected_means
    )
