"""Column profiling: missing values, distinct counts and most frequent values."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from creditloom.functions.numeric import nested_literal, number, percent
from creditloom.operators.columns import ROW_WEIGHT, floating_columns
from creditloom.scale import estimate_partition_count, get_shuffle_partitions
from creditloom.schema import TIMESTAMP
from creditloom.shipping import ship_package
from creditloom.sources.tables import literal_table

# Target input size, measured in stored bytes, per task that aggregates value counts.
COUNTING_TASK_BYTES = 8 * 2**20
# Bytes of string data to pre-aggregate at a time before the shuffle.
COUNTING_CHUNK_BYTES = 16 * 2**20


def _nan_to_null(df: DataFrame, name: str) -> Column:
    return number(name) if name in floating_columns(df) else F.col(name)


def _as_text(df: DataFrame, name: str) -> Column:
    """Cast a column to string, preserving equality: -0.0 becomes 0.0 and timestamps are time zone independent."""
    if df.schema[name].dataType == TIMESTAMP:
        return F.unix_micros(name).cast("string")
    return (number(name) + 0.0 if name in floating_columns(df) else F.col(name)).cast(
        "string"
    )


def summarize_columns(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the named aggregates in a single pass over ``df``, returning one row per ``column_name``."""
    summary_rows = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in column_aggs.items()),
        )
        for column, column_aggs in aggregates.items()
    )
    return df.agg(F.array(*summary_rows).alias("rows")).select(F.inline_outer("rows"))


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and number of missing (null or NaN) values."""
    aggregates = {
        field.name: {
            "column_no": F.lit(position).cast("bigint"),
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": F.count("*"),
            "present_count": F.count(_nan_to_null(df, field.name)),
        }
        for position, field in enumerate(df.schema, start=1)
    }
    missing_count = F.col("row_count") - F.col("present_count")
    return summarize_columns(df, aggregates).withColumns(
        {
            "missing_count": missing_count,
            "missing_pct": percent(missing_count, F.col("row_count")),
        }
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows for each combination of missing columns. Complete rows have an empty pattern."""
    missing_flags = [_nan_to_null(df, name).isNull() for name in df.columns]
    pattern = F.concat_ws(",", *map(F.when, missing_flags, df.columns)).alias("pattern")
    num_missing = sum(flag.cast("bigint") for flag in missing_flags).alias(
        "missing_columns"
    )
    counts_df = df.groupBy(pattern, num_missing).agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "row_pct",
        percent(F.col("row_count"), counts_df.agg(F.sum("row_count")).scalar()),
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_by_chunk(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, size):
        for name, column in zip(chunk.column_names, chunk.columns):
            if column.null_count < len(column):
                values, counts = column.drop_null().value_counts().flatten()
                names = pa.repeat(pa.scalar(name, column.type), len(values))
                yield pa.record_batch(
                    [names, values, counts], names=["column_name", "value", "row_count"]
                )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and distinct non-null ``value``, cast to string.

    The shuffle key includes the value and counts are combined map-side, so neither unique IDs nor
    nearly constant columns cause skew.

    A plain ``groupBy`` holds all distinct values of an input split, and then of a shuffle partition. Tables larger than
    ``COUNTING_TASK_BYTES`` are therefore pre-aggregated in chunks, and the partition count scales with their size.
    """
    spark = df.sparkSession
    strings_df = df.select(*(_as_text(df, name).alias(name) for name in columns))
    num_partitions = estimate_partition_count(df, COUNTING_TASK_BYTES)
    if num_partitions == 1:
        unpivoted_df = strings_df.unpivot(
            [], list(columns), "column_name", "value"
        ).filter(F.col("value").isNotNull())
        return unpivoted_df.groupBy("column_name", "value").agg(
            F.count("*").alias("row_count")
        )
    ship_package(spark)
    count_chunks = partial(_count_by_chunk, COUNTING_CHUNK_BYTES)
    return (
        strings_df.mapInArrow(
            count_chunks, "column_name string, value string, row_count bigint"
        )
        .repartition(
            max(num_partitions, get_shuffle_partitions(spark)), "column_name", "value"
        )
        .groupBy("column_name", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def extract_column_counts(
    counts_df: DataFrame, field: StructField, missing: int
) -> DataFrame:
    """Extract one column from ``value_counts`` output and cast it back to its original type.

    Each value appears once with its count in ``ROW_WEIGHT``. A null row is added with weight ``missing``.
    """
    value = F.col("value")
    typed_value = (
        F.timestamp_micros(value.cast("bigint"))
        if field.dataType == TIMESTAMP
        else value.cast(field.dataType)
    )
    column_counts_df = counts_df.filter(F.col("column_name") == field.name).select(
        "value", "row_count"
    )
    null_count_df = literal_table(
        counts_df.sparkSession,
        [{"row_count": missing}],
        "value string, row_count bigint",
    )
    return column_counts_df.union(null_count_df).select(
        typed_value.alias(field.name), F.col("row_count").alias(ROW_WEIGHT)
    )


def describe_values(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count, distinct count and mode (smallest on ties) from ``value_counts`` output."""
    names = F.explode(nested_literal(list(columns), "array<string>")).alias(
        "column_name"
    )
    column_names_df = counts_df.sparkSession.range(1, numPartitions=1).select(names)
    row_count = F.col("row_count")
    value = F.col("value")
    return (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy(F.col("column_name").alias("_group"))
        .agg(
            # collect_set makes Spark hash-aggregate these few groups instead of sorting all counts in each task.
            F.collect_set("column_name")[0].alias("column_name"),
            F.coalesce(F.sum(row_count), F.lit(0)).alias("value_count"),
            F.count(value).alias("distinct_count"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct(-row_count, value))
            ).alias("top_value"),
            F.max(row_count).alias("top_count"),
        )
        .drop("_group")
    )


def top_categories(counts_df: DataFrame, count: int = 10) -> DataFrame:
    """Return each column's ``count`` most frequent values and its distinct count from ``value_counts`` output.

    Spark applies the limit within each task before the window shuffle.
    """
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "value"
    )
    top_values_df = counts_df.withColumn(
        "rank_no", F.row_number().over(frequency_window)
    ).filter(F.col("rank_no") <= count)
    # Referencing row_count here too lets both branches reuse the same shuffle exchange.
    distinct_counts_df = counts_df.groupBy("column_name").agg(
        F.count_if(F.col("row_count") > 0).alias("distinct_count")
    )
    return top_values_df.join(distinct_counts_df, "column_name").select(
        "column_name",
        F.col("rank_no").cast("bigint"),
        F.col("value").alias("category"),
        "row_count",
        "distinct_count",
    )


def column_profile(
    schema: StructType, rows: int, values: DataFrame, numbers: DataFrame
) -> DataFrame:
    """Join ``describe_values`` and ``describe_numeric`` output into one profile row per column.

    ``rows`` is the row count of the profiled table.
    """
    data_types = nested_literal(
        {field.name: field.dataType.simpleString() for field in schema},
        "map<string,string>",
    )
    is_string = data_types[F.col("column_name")] == "string"
    null_count = rows - F.col("value_count")
    numeric_stats_df = numbers.drop("value_count")
    return values.join(numeric_stats_df, "column_name", "left").select(
        "column_name",
        data_types[F.col("column_name")].alias("data_type"),
        F.lit(rows).cast("bigint").alias("row_count"),
        null_count.alias("null_count"),
        percent(null_count, F.lit(rows)).alias("null_pct"),
        "distinct_count",
        *(
            F.when(is_string, F.col(name)).alias(name)
            for name in ("top_value", "top_count")
        ),
        *numeric_stats_df.drop("column_name").columns,
    )
