"""Helpers for selecting, aligning and unpivoting columns."""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from creditloom.functions.numeric import nested_literal, number
from creditloom.schema import RISK_LABEL, RULE_LABEL

# Optional frequency weight column: the number of identical rows each row represents. Profiling respects it.
ROW_WEIGHT = "_repeats"


def row_weight(df: DataFrame) -> Column:
    """Return the frequency weight of each row, or 1 if ``df`` has no weight column."""
    return F.col(ROW_WEIGHT) if ROW_WEIGHT in df.columns else F.lit(1).cast("bigint")


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Build a row count aggregate, weighted by ``row_weight`` and optionally filtered by ``condition``."""
    return F.coalesce(
        F.sum(
            row_weight(df) if condition is None else F.when(condition, row_weight(df))
        ),
        F.lit(0),
    )


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names not in ``exclude``, in schema order. Raise if there are none."""
    names = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]
    if not names:
        raise ValueError("The table has no numeric feature columns.")
    return names


def label_column(df: DataFrame) -> str:
    """Return the name of the label column, preferring the risk label over the rule label."""
    for name in (RISK_LABEL, RULE_LABEL):
        if name in df.columns:
            return name
    raise ValueError(
        f"The table has neither {RISK_LABEL} nor {RULE_LABEL}; name the label to learn."
    )


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and -0.0."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def align_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast each feature to double, adding absent columns as 0. Missing values are not imputed."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: number(name) if name in existing_cols else F.lit(0.0)
            for name in features
        }
    )


def stack_numeric_columns(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``passthrough_cols``, ``slot`` (the index in ``columns``) and ``value``.

    In long format, a single aggregation handles any number of columns.
    """
    values = F.array(*map(number, columns)).cast("array<double>")
    return df.select(*passthrough_cols, F.posexplode(values).alias("slot", "value"))


def lookup_by_slot(values: Sequence[Any], data_type: str) -> Column:
    """Look up the element of ``values`` at an unpivoted row's ``slot`` index."""
    return F.get(nested_literal(list(values), f"array<{data_type}>"), "slot")


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    edges: Column,
    max_edges: int,
    *,
    or_equal: bool = False,
) -> DataFrame:
    """Add ``output_col``, the number of elements in the ascending array ``edges`` that are less than ``value``.

    This is a binary search with one projection per step, so the generated code stays small for
    thousands of edges, and the edges may differ from row to row. A null value gets 0.
    """
    bucket_index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        edge = F.get(edges, bucket_index + (2**bit - 1))
        is_below = edge <= value if or_equal else edge < value
        df = df.withColumn(
            output_col, bucket_index + F.when(is_below, 2**bit).otherwise(0)
        )
    return df


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression in a single-element ``explode`` to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    repeat a parse for every reference to its result. It does not push such a filter below a generator.
    """
    return F.explode(F.array(value))
