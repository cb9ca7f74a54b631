"""Profile a transaction table and write the statistics behind each chart as report tables."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import map_concurrently, run_concurrently
from creditloom.functions.numeric import nested_literal, number
from creditloom.operators import activity, distributions, profiling
from creditloom.operators.columns import numeric_columns
from creditloom.operators.correlation import correlation_matrix
from creditloom.operators.quantiles import Quantiles, stacked_quantiles
from creditloom.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_KEY,
    GROUP_ID_COLUMNS,
    MONEY_COLUMNS,
)
from creditloom.sources.storage import materialize, new_scratch_folder
from creditloom.sources.tables import Source, open_transactions, write_table

Reports = dict[str, Callable[[], DataFrame]]

# Constant column included in the value counts, so the total row count needs no separate scan.
_ALL_ROWS = "_every_row"


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _materialize_value_counts(df: DataFrame) -> DataFrame:
    """Materialize value counts partitioned by column name, so each report reads only the partitions it needs."""
    counts_df = profiling.value_counts(df, df.columns)
    path = new_scratch_folder(df.sparkSession)
    counts_df.write.mode("append").partitionBy("column_name").parquet(path)
    return (
        df.sparkSession.read.schema(counts_df.schema)
        .parquet(path)
        .select(counts_df.columns)
    )


def _write_reports(
    spark: SparkSession, reports: Reports, output: str
) -> dict[str, DataFrame]:
    report_dfs = map_concurrently(
        spark, lambda name: write_table(reports[name](), f"{output}/{name}"), reports
    )
    return dict(zip(reports, report_dfs))


def _write_column_reports(df: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the single-column reports concurrently, starting each as soon as its inputs are ready."""
    spark = df.sparkSession
    numeric_names = numeric_columns(df)
    counts_df = _materialize_value_counts(df.withColumn(_ALL_ROWS, F.lit(1)))
    summary_df = materialize(
        profiling.describe_values(counts_df, [*df.columns, _ALL_ROWS])
    )
    non_null_counts = dict(summary_df.select("column_name", "value_count").collect())
    row_count = non_null_counts[_ALL_ROWS]
    value_stats_df = summary_df.filter(F.col("column_name") != _ALL_ROWS)

    @cache
    def get_counts(name: str) -> DataFrame:
        return profiling.extract_column_counts(
            counts_df, df.schema[name], row_count - non_null_counts[name]
        )

    def filter_counts(names: Sequence[str]) -> DataFrame:
        return counts_df.filter(F.col("column_name").isin(*names))

    def stack_counts(names: Sequence[str]) -> DataFrame:
        column_index = (
            F.array_position(
                nested_literal(names, "array<string>"), F.col("column_name")
            ).cast("int")
            - 1
        )
        return (
            filter_counts(names)
            .select(column_index, number("value"), "row_count")
            .toDF("slot", "value", "rows")
        )

    def build_count_reports() -> Reports:
        return {
            "amount_histogram": lambda: _union(
                distributions.histogram(get_counts(name), [name])
                for name in MONEY_COLUMNS
            ),
            "id_value_counts": lambda: filter_counts(
                GROUP_ID_COLUMNS
            ).withColumnRenamed("value", "id_value"),
            "amount_sign_counts": lambda: activity.amount_sign_counts(
                get_counts("amount")
            ),
            "top_categories": lambda: profiling.top_categories(
                filter_counts(CATEGORY_COLUMNS)
            ),
            "daily_counts": lambda: activity.daily_counts(get_counts("start_time")),
            "fraud_balance": lambda: activity.fraud_balance(get_counts("fraud_result")),
        }

    def build_quartile_reports() -> Reports:
        quartiles = stacked_quantiles(stack_counts, dict.fromkeys(numeric_names, 4))

        def union_reports(
            names: Sequence[str], report_fn: Callable[[DataFrame, Quantiles], DataFrame]
        ) -> DataFrame:
            return _union(
                report_fn(get_counts(name), {name: quartiles[name]}) for name in names
            )

        return {
            "column_profile": lambda: profiling.column_profile(
                df.schema,
                row_count,
                value_stats_df,
                union_reports(numeric_names, distributions.describe_numeric),
            ),
            "box_stats": lambda: union_reports(MONEY_COLUMNS, distributions.box_stats),
        }

    def build_activity_reports() -> Reports:
        levels_df = materialize(activity.activity_levels(get_counts(CUSTOMER_KEY)))
        return {
            "customer_activity": lambda: activity.customer_activity(levels_df),
            "activity_density": lambda: activity.activity_density(levels_df),
        }

    builders = build_count_reports, build_quartile_reports, build_activity_reports
    return reduce(
        or_,
        map_concurrently(
            spark, lambda builder: _write_reports(spark, builder(), output), builders
        ),
    )


def profile_transactions(
    spark: SparkSession, transactions: Source, output: str
) -> dict[str, DataFrame]:
    """Compute every report over all rows, write each to ``output/<name>``, and return them by name.

    Runs four concurrent scans of the table: one for the value counts of all columns, which feed every
    single-column report, and one for each of the three cross-column reports.
    """
    df = open_transactions(spark, transactions)
    cross_column_reports = {
        "missing_patterns": lambda: profiling.missing_patterns(df),
        "correlation_matrix": lambda: correlation_matrix(df, numeric_columns(df)),
        "fraud_by_category": lambda: activity.fraud_by_category(df),
    }
    single_column_dfs, cross_column_dfs = run_concurrently(
        spark,
        lambda: _write_column_reports(df, output),
        lambda: _write_reports(spark, cross_column_reports, output),
    )
    return single_column_dfs | cross_column_dfs
