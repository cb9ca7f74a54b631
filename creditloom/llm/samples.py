"""Bounded-size sampling for fitting models, dictionaries and centroids."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
SAMPLING_HASH_RANGE = 2**62


def sampling_hash(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic hash of ``seed`` and ``keys`` in ``[0, SAMPLING_HASH_RANGE)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 2)


def bounded_sample(
    df: DataFrame, sample_size: int, hash_col: Column, row_count: int | None = None
) -> DataFrame:
    """Return up to ``sample_size`` of the ``row_count`` input rows, in order of smallest ``sampling_hash``.

    Rows with hashes well above the expected cutoff are filtered during the scan, so the input to the
    final top-k selection does not grow with the number of tasks.
    """
    row_count = df.count() if row_count is None else row_count
    fraction = min(
        1.0, (sample_size + 8 * math.sqrt(sample_size) + 32) / max(row_count, 1)
    )
    return (
        df.filter(hash_col < int(fraction * SAMPLING_HASH_RANGE))
        .orderBy(hash_col)
        .limit(sample_size)
    )
