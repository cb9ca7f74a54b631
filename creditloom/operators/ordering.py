"""Global ranks and running totals that avoid a single-partition window over the whole table.

Values are range-partitioned into roughly equal sizes. A window runs within each range, offset by
the totals of the preceding ranges. Boundaries are embedded in the query plan as literals, so a
recomputed task sees the same ranges. They affect load balancing only, never the result.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal, number
from creditloom.operators.columns import stack_numeric_columns, with_bucket_index
from creditloom.operators.quantiles import approximate_quantiles
from creditloom.scale import get_shuffle_partitions

RANGE = "value_range"
RANGES_PER_PARTITION = 4


def range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return sorted boundaries splitting ``column`` into a few ranges per shuffle partition. Hot values repeat."""
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return approximate_quantiles(df, [column], num_ranges, accuracy=4 * num_ranges)[
        column
    ][1:-1]


def with_range(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``RANGE``, the index of the range containing the value of ``column``."""
    edges = sorted(set(boundaries))
    return with_bucket_index(
        df, RANGE, F.col(column), nested_literal(edges, "array<double>"), len(edges)
    )


def running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    column: str,
    measures: Sequence[str],
    boundaries: Sequence[float],
    *,
    descending: bool = False,
) -> DataFrame:
    """Replace each measure with its running total ordered by ``column``, and add its group total as ``all_<measure>``.

    ``counts_df`` must have one row per group and value, so hot values do not cause skew.
    """
    sort_order = F.desc if descending else F.asc
    counts_df = with_range(counts_df, column, boundaries)

    range_window = Window.partitionBy(*by).orderBy(sort_order(RANGE))
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_totals_df = counts_df.groupBy(*by, RANGE).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = range_totals_df.select(
        *by,
        RANGE,
        F.lit(True).alias("is_opening"),
        *(F.sum(name).over(preceding_window).alias(name) for name in measures),
        *(F.sum(name).over(full_window).alias(f"all_{name}") for name in measures),
    )

    # Start each range with an offset row holding the preceding ranges' totals to avoid a join.
    cumulative_window = (
        Window.partitionBy(*by, RANGE)
        .orderBy(F.asc_nulls_last("is_opening"), sort_order(column))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = counts_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *by,
        column,
        "is_opening",
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
        *(
            F.max(f"all_{name}").over(cumulative_window).alias(f"all_{name}")
            for name in measures
        ),
    )
    return cumulative_df.filter(F.col("is_opening").isNull()).drop("is_opening")


def with_dense_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add each measure's global ascending dense rank under its name. Missing values get a null rank.

    Only distinct values are ranked. When the ranks are joined back, hot join keys are salted to
    spread their rows across all partitions. ``df`` is scanned several times.
    """
    names = list(measures)
    ranked_df = df.withColumns(dict(measures))
    values_df = stack_numeric_columns(ranked_df, names).filter(
        F.col("value").isNotNull()
    )
    boundaries = range_boundaries(values_df, "value")
    value_ranks_df = running_totals(
        values_df.distinct().withColumn("rank", F.lit(1)),
        ["slot"],
        "value",
        ["rank"],
        boundaries,
    )

    hot_values = [value for value, count in Counter(boundaries).items() if count > 1]
    num_partitions = get_shuffle_partitions(df.sparkSession)

    def get_salt_count(value: Column) -> Column:
        return F.when(
            value.isNull() | value.isin(hot_values), num_partitions
        ).otherwise(1)

    # Store all measures' ranks in one row per value so every join reuses the same lookup table.
    rank_columns = (
        F.max(F.when(F.col("slot") == slot, F.col("rank")))
        for slot in range(len(names))
    )
    lookup_df = (
        value_ranks_df.groupBy(F.col("value").alias("_value"))
        .agg(F.array(*rank_columns).alias("_ranks"))
        .withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), get_salt_count(F.col("_value")) - 1)),
        )
    )
    for slot, name in enumerate(names):
        salt = F.pmod(F.hash(*df.columns), get_salt_count(number(name)))
        ranked_df = (
            ranked_df.join(
                lookup_df,
                (number(name) == F.col("_value")) & (salt == F.col("_salt")),
                "left",
            )
            .withColumn(name, F.get("_ranks", slot))
            .drop(*lookup_df.columns)
        )
    return ranked_df


def with_global_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number column ``name``, sorted ascending by ``order_by``.

    All rows are collected in one task, so use this only for small reports with a row per feature or model.
    """
    sort_keys = (F.col(key) if isinstance(key, str) else key for key in order_by)
    entry = F.struct(
        *(key.alias(f"key_{i}") for i, key in enumerate(sort_keys)),
        F.struct(*df.columns).alias("row"),
    )
    indexed_df = df.agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        F.posexplode("entries")
    )
    return indexed_df.select("col.row.*", (F.col("pos") + 1).cast("bigint").alias(name))
