"""Numeric expressions that follow the library's conventions: treat NaN as missing and round half to even."""

import json
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDERFLOW_THRESHOLD = 1e-200
TIE_PLACES = 9


def _as_double_sql(name: str) -> str:
    identifier = name.replace("`", "``")
    return f"CAST(`{identifier}` AS DOUBLE)"


def number(name: str) -> Column:
    """Cast a column to double and replace NaN with null, since Spark sorts NaN above every number."""
    return F.expr(f"nanvl({_as_double_sql(name)}, NULL)")


def map_bins_to_values(
    name: str, inner_edges: Sequence[float], bin_values: Sequence[float], missing: float
) -> Column:
    """Map a column's right-closed bins to ``bin_values``, using ``missing`` for null, NaN or an unmapped bin.

    Nested conditions on a non-nullable value keep the generated code small, so a stage with dozens
    of these lookups stays under the JVM's method size limit for JIT compilation.
    """
    value_sql = f"coalesce({_as_double_sql(name)}, double('NaN'))"
    *lower_bin_values, last_bin_value = (
        bin_values[i] if i < len(bin_values) else missing
        for i in range(len(inner_edges) + 1)
    )
    lookup_sql = (
        f"IF(isnan({value_sql}), {float(missing)!r}D, {float(last_bin_value)!r}D)"
    )
    for edge, bin_value in reversed(list(zip(inner_edges, lower_bin_values))):
        lookup_sql = (
            f"IF({value_sql} <= {float(edge)!r}D, {float(bin_value)!r}D, {lookup_sql})"
        )
    return F.expr(lookup_sql)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested Python value, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def infinity_to_nan(value: Column) -> Column:
    """Replace infinite values with NaN. Unlike a conditional, the modulo evaluates ``value`` only once."""
    return value % math.inf


def round_half_even(value: Column, places: int) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back."""
    scale = 10.0**places
    return F.rint(value * scale) / scale


def round_for_comparison(value: Column) -> Column:
    """Round so that values differing only by floating-point error compare as equal."""
    return round_half_even(value, TIE_PLACES)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def flush_to_zero(value: Column) -> Column:
    """Replace a probability or density below ``UNDERFLOW_THRESHOLD`` with 0 to suppress underflow noise."""
    return F.when(value < UNDERFLOW_THRESHOLD, 0.0).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def sample_stddev(value: Column) -> Column:
    """Aggregate to the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))
