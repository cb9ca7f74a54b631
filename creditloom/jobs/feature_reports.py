"""Evaluate the features of a saved model matrix."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.models.evaluation import matrix_roc_curves
from creditloom.models.matrix import (
    matrix_columns,
    matrix_features,
    matrix_scaling,
    rank_matrix_columns,
)
from creditloom.models.segmentation import (
    cluster_profile,
    cluster_scatter,
    segment_customers,
)
from creditloom.operators.columns import align_features, label_column
from creditloom.operators.sampling import stratified_split
from creditloom.schema import CUSTOMER_KEY, RFM_MEASURES
from creditloom.sources.tables import Source, open_features, write_table


def report_on_features(
    spark: SparkSession,
    matrix: Source,
    output: str,
    label: str | None = None,
    encoding: str | None = None,
) -> dict[str, DataFrame]:
    """Write the following reports for a saved matrix and return them keyed by name:

    - ``iv_ranking``: the scaled and ``_woe`` columns, ranked by information value;
    - ``cluster_profile`` and ``cluster_scatter``: three RFM clusters and their scatter plot points;
    - ``model_roc``: holdout ROC curves for an untuned logistic regression and random forest on all those columns;
    - ``summary``: one row per column, cluster and model.

    Uses the matrix as saved, without refitting its feature selection or WoE values. Absent RFM measures default
    to 0. Clusters are reported in the matrix's units, or in raw units if ``encoding`` is provided.
    """
    matrix_df = open_features(spark, matrix)
    features, label = matrix_features(matrix_df), label or label_column(matrix_df)
    if not features:
        raise ValueError(
            "A model matrix has a _woe column beside each feature, but this table has none."
        )

    def write_reports(**reports: DataFrame) -> dict[str, DataFrame]:
        return {
            name: write_table(report, f"{output}/{name}")
            for name, report in reports.items()
        }

    def write_iv_ranking() -> dict[str, DataFrame]:
        return write_reports(iv_ranking=rank_matrix_columns(matrix_df, features, label))

    def write_cluster_reports() -> dict[str, DataFrame]:
        measures = matrix_df
        if encoding:
            *_, scaler = matrix_scaling(spark, matrix, encoding).stages
            measures = matrix_df.withColumns(
                {name: scaler.unscaled(name) for name in features}
            )
        segmented_df = segment_customers(align_features(measures, RFM_MEASURES))
        scatter_points = cluster_scatter(segmented_df, label)
        return write_reports(
            cluster_profile=cluster_profile(segmented_df, label),
            cluster_scatter=scatter_points,
        )

    def write_roc_curves() -> dict[str, DataFrame]:
        split_df = stratified_split(matrix_df, CUSTOMER_KEY, label)
        return write_reports(
            model_roc=matrix_roc_curves(split_df, matrix_columns(features), label)
        )

    results = run_concurrently(
        spark, write_iv_ranking, write_cluster_reports, write_roc_curves
    )
    reports = {name: report for result in results for name, report in result.items()}
    return reports | write_reports(summary=_build_summary(reports, matrix_df.count()))


def _build_summary(reports: Mapping[str, DataFrame], row_count: int) -> DataFrame:
    """Union the reports into one table keyed by ``report`` and ``item``, with nulls for inapplicable metrics."""

    def build_section(
        name: str, report: DataFrame, item_col: str, *metric_cols: str
    ) -> DataFrame:
        key_cols = F.lit(name).alias("report"), F.col(item_col).cast("string").alias(
            "item"
        )
        return report.select(
            *key_cols, F.lit(row_count).cast("bigint").alias("rows_used"), *metric_cols
        )

    mean_cols = (f"mean_{name}" for name in ("recency", "frequency", "monetary"))
    sections = [
        build_section(
            "iv", reports["iv_ranking"], "feature", "iv", "iv_rank", "is_useful"
        ),
        build_section(
            "cluster",
            reports["cluster_profile"],
            "cluster",
            "customers",
            *mean_cols,
            "high_risk_rate",
        ),
        build_section(
            "model",
            reports["model_roc"].filter("point_no = 0"),
            "model_type",
            "positives",
            "negatives",
            "auc",
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)
