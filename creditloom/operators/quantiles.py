"""Exact and approximate quantiles for multiple columns at once.

Spark's exact ``percentile`` collects all distinct values of a column in one task. ``exact_quantiles``
avoids sorting or shuffling the values. It builds a coarse histogram, finds the few cells (bins)
that contain a target position, and subdivides those cells until every position is resolved.
Each pass is a scan with a bounded map-side aggregation. Two passes are usually enough, and each
additional pass handles thousands of times more distinct values.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal, number
from creditloom.operators.columns import (
    lookup_by_slot,
    row_weight,
    stack_numeric_columns,
    with_bucket_index,
)
from creditloom.scale import coalesce_for_sketching

# Maps each column to its quantiles at levels 0, 1/parts, ..., 1, or to an empty list if it has no values.
Quantiles = dict[str, list[float]]
QuantileMethod = Callable[[DataFrame, Sequence[str], int], Quantiles]
Series = TypeVar("Series", bound=Hashable)

SKETCH_ACCURACY = 10_000

COARSE_BITS = 8
SUBCELLS = 4096
SMALL_CELL_ROWS = 16_384


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    parts: int | Mapping[str, int],
    interpolate: bool = True,
) -> Quantiles:
    """Compute linearly interpolated quantiles that split each column into ``parts`` buckets, ignoring null and NaN.

    Positions are exact fractions, so the 0.7 quantile of 0..90 is 63 rather than 62.99999999999999.
    With ``interpolate=False``, positions are rounded down so every quantile is an observed value.
    """
    parts_by_column = {
        name: parts if isinstance(parts, int) else parts[name] for name in columns
    }
    return stacked_quantiles(
        lambda names: stack_numeric_columns(df, names, [row_weight(df).alias("rows")]),
        parts_by_column,
        interpolate,
    )


def grouped_quantiles(
    df: DataFrame, group_col: str, num_groups: int, columns: Sequence[str], parts: int
) -> list[Quantiles]:
    """Compute ``exact_quantiles`` per group, sharing each pass across all groups.

    ``group_col`` holds a 0-based group index. ``num_groups`` is expected to be small.
    """
    series_keys = [
        (group_id, name) for group_id in range(num_groups) for name in columns
    ]

    def stack_series(requested_keys: Sequence[tuple[int, str]]) -> DataFrame:
        slot_by_key = {key: slot for slot, key in enumerate(requested_keys)}
        slot = F.get(
            nested_literal(list(map(slot_by_key.get, series_keys)), "array<int>"),
            F.col(group_col) * len(columns) + F.col("slot"),
        )
        return (
            stack_numeric_columns(
                df, columns, [group_col, row_weight(df).alias("rows")]
            )
            .withColumn("slot", slot)
            .dropna("any")
        )

    quantiles = stacked_quantiles(stack_series, dict.fromkeys(series_keys, parts))
    return [
        {name: quantiles[group_id, name] for name in columns}
        for group_id in range(num_groups)
    ]


def stacked_quantiles(
    stack_series: Callable[[Sequence[Series]], DataFrame],
    parts_by_series: Mapping[Series, int],
    interpolate: bool = True,
) -> dict[Series, list[float]]:
    """Compute exact quantiles for arbitrary series by iterative histogram refinement.

    ``stack_series`` takes the series keys needed for a pass and returns a DataFrame with the columns
    ``value``, ``rows`` (row weight) and ``slot`` (index into the requested keys).
    """
    positions: dict[Series, list[Fraction]] = {key: [] for key in parts_by_series}
    sorted_values: dict[Series, dict[int, float]] = {key: {} for key in parts_by_series}

    pending_keys, unresolved_cells = list(parts_by_series), {}
    while pending_keys:
        values_df = stack_series(pending_keys).filter(F.col("value").isNotNull())
        cells_df = (
            _subdivide_cells(values_df, unresolved_cells)
            if unresolved_cells
            else _coarse_cells(values_df)
        )
        unresolved_cells = {}
        for cell in _cells_at_quantiles(
            cells_df, [parts_by_series[key] for key in pending_keys]
        ):
            key = pending_keys[cell.slot]
            positions[key] = _quantile_positions(cell.size, parts_by_series[key])
            if not _resolve_cell_values(cell, positions[key], sorted_values[key]):
                unresolved_cells.setdefault(key, []).append(cell)
        pending_keys = list(unresolved_cells)
    return {
        key: [
            _interpolate(sorted_values[key], pos if interpolate else pos - pos % 1)
            for pos in positions[key]
        ]
        for key in parts_by_series
    }


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int, accuracy: int = SKETCH_ACCURACY
) -> Quantiles:
    """Estimate quantiles in one pass, with relative rank error at most ``1 / accuracy``. Min and max are exact."""
    quantile_levels = nested_literal(
        [i / parts for i in range(1, parts)], "array<double>"
    )

    def build_quantile_array(value: Column) -> Column:
        inner_quantiles = (
            [F.percentile_approx(value, quantile_levels, accuracy)] if parts > 1 else []
        )
        return F.concat(F.array(F.min(value)), *inner_quantiles, F.array(F.max(value)))

    result_row = (
        coalesce_for_sketching(df)
        .agg(*(F.array_compact(build_quantile_array(number(name))) for name in columns))
        .first()
    )
    return {name: values or [] for name, values in zip(columns, result_row)}


def _quantile_positions(row_count: int, parts: int) -> list[Fraction]:
    return [Fraction((row_count - 1) * i, parts) for i in range(parts + 1)]


def _interpolate(sorted_values: Mapping[int, float], position: Fraction) -> float:
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    fraction = position % 1
    return (
        lower
        if lower == upper
        else lower + (upper - lower) * fraction.numerator / fraction.denominator
    )


def _resolve_cell_values(
    cell: Row, positions: Sequence[Fraction], sorted_values: dict[int, float]
) -> bool:
    """Update ``sorted_values`` with the target values determined by a cell's min and max.

    Return False if any target position inside the cell remains unresolved.
    """
    adjacent_indices = {
        index for pos in positions for index in (math.floor(pos), math.ceil(pos))
    }
    target_indices = {
        index for index in adjacent_indices if cell.first <= index <= cell.last
    }
    for index in target_indices:
        if index == cell.first or cell.low == cell.high:
            sorted_values[index] = cell.low
        elif index == cell.last:
            sorted_values[index] = cell.high
    return target_indices <= sorted_values.keys()


def _coarse_cells(values_df: DataFrame) -> DataFrame:
    """Bin values into cells of under 1% relative width by rounding to their leading bits (Veltkamp splitting)."""
    clamped = F.greatest(F.lit(-1e290), F.least(F.lit(1e290), F.col("value")))
    scaled = clamped * (2.0 ** (53 - COARSE_BITS) + 1)
    cell = scaled - (scaled - clamped)
    return values_df.withColumns({"span": F.lit(0), "cell": cell})


def _subdivide_cells(
    values_df: DataFrame, unresolved_cells: Mapping[Series, Sequence[Row]]
) -> DataFrame:
    """Split each unresolved cell into equal-width subcells, or into distinct values if it has few rows.

    Each interval between unresolved cells is kept as a single cell.
    """

    def build_cell_lookup(get_value: Callable[[Row], float]) -> Column:
        return lookup_by_slot(
            [
                [get_value(cell) for cell in cells]
                for cells in unresolved_cells.values()
            ],
            "array<double>",
        )

    def get_subcell_width(cell: Row) -> float:
        return (
            (cell.high - cell.low) / SUBCELLS
            if cell.last - cell.first >= SMALL_CELL_ROWS
            else 0.0
        )

    value = F.col("value")
    max_cells = max(map(len, unresolved_cells.values()))
    values_df = with_bucket_index(
        values_df, "span", value, build_cell_lookup(lambda cell: cell.high), max_cells
    )
    low = F.get(build_cell_lookup(lambda cell: cell.low), "span")
    width = F.get(build_cell_lookup(get_subcell_width), "span")
    subcell = F.coalesce(F.rint(F.try_divide(value - low, width)), value)
    return values_df.withColumn("cell", F.when(value >= low, subcell))


def _cells_at_quantiles(cells_df: DataFrame, parts: Sequence[int]) -> list[Row]:
    """Collect the cells needed for each quantile (at most two), with their min, max and sorted index range."""
    histogram_df = cells_df.groupBy("slot", "span", "cell").agg(
        F.sum("rows").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    slot_window = Window.partitionBy("slot").orderBy("low")
    cumulative_rows = F.sum("rows").over(
        slot_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_rows = F.sum("rows").over(
        slot_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    indexed_df = histogram_df.select(
        "slot",
        "low",
        "high",
        (cumulative_rows - F.col("rows")).alias("first"),
        (cumulative_rows - 1).alias("last"),
        total_rows.alias("size"),
        lookup_by_slot(parts, "bigint").alias("parts"),
    )
    quantile_filter = """
        exists(sequence(0, parts), i -> (size - 1) * i > (first - 1) * parts
                                    AND (size - 1) * i < (last + 1) * parts)
    """
    return sorted(indexed_df.filter(quantile_filter).collect())
