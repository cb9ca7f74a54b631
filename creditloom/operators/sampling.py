"""Seeded, exact-size samples, splits and folds that are independent of partitioning and row order.

Each row gets a random key (``draw``): a hash of the seed and the row's identifying columns. The k rows
with the smallest keys form a uniform sample of size k. To avoid a global sort, a few histogram passes
find the cutoff with exactly k keys below it. Each task can then select rows by comparing with the cutoff.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.operators.columns import floating_columns
from creditloom.scale import join_lookup, get_shuffle_partitions
from creditloom.sources.storage import materialize

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
CLASSES = (0, 1)

RANDOM_KEY_BITS = 62
BITS_PER_PASS = 11
COPIES_PER_TASK = 100_000


@dataclass
class _CutoffSearch:
    """Search state for a cutoff that lies after the first ``rows_to_pass`` random keys at or above ``position``."""

    stratum: int
    rows_to_pass: int
    position: int = 0

    def advance(self, histogram: Sequence[tuple[int, int, int]], shift: int) -> None:
        for stratum, bucket, row_count in histogram:
            if stratum != self.stratum or bucket < self.position >> shift:
                continue
            if row_count > self.rows_to_pass:
                self.position = bucket << shift
                return
            self.rows_to_pass -= row_count
            self.position = (bucket + 1) << shift


def _random_key(purpose: str, seed: int, *id_columns: Column | str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *id_columns), 64 - RANDOM_KEY_BITS
    )


def _find_cutoffs(
    df: DataFrame,
    stratum: Column,
    draw: Column,
    get_ranks: Callable[[Counter], Mapping[int, Sequence[int]]],
) -> tuple[Counter, dict[int, list[int]]]:
    """Return each stratum's size and, per rank in ``get_ranks(sizes)``, a cutoff with that many keys below it.

    Each pass resolves ``BITS_PER_PASS`` more bits of a cutoff and collects at most one count per bit pattern.
    """

    def collect_histogram(rows: DataFrame, shift: int) -> list[tuple[int, int, int]]:
        return sorted(
            rows.groupBy(stratum, F.shiftright(draw, shift)).count().collect()
        )

    shifts = [*range(RANDOM_KEY_BITS - BITS_PER_PASS, 0, -BITS_PER_PASS), 0]
    histogram = collect_histogram(df, shifts[0])
    sizes: Counter = Counter()
    for group, _, row_count in histogram:
        sizes[group] += row_count

    searches = {
        group: [_CutoffSearch(group, rank) for rank in ranks]
        for group, ranks in get_ranks(sizes).items()
    }
    pending = [
        search for group_searches in searches.values() for search in group_searches
    ]
    for shift, next_shift in pairwise([*shifts, None]):
        for search in pending:
            search.advance(histogram, shift)
        pending = [search for search in pending if search.rows_to_pass]
        if not pending or next_shift is None:
            break
        in_pending_bucket = F.shiftright(draw, shift).isin(
            [search.position >> shift for search in pending]
        )
        histogram = collect_histogram(df.filter(in_pending_bucket), next_shift)
    return sizes, {
        group: [search.position for search in group_searches]
        for group, group_searches in searches.items()
    }


def _find_class_cutoffs(
    df: DataFrame,
    label: str,
    draw: Column,
    get_ranks: Callable[[Counter], Mapping[int, Sequence[int]]],
) -> tuple[Counter, dict[int, list[int]]]:
    stratum = F.when(F.col(label).isin(*CLASSES), F.col(label).cast("int")).otherwise(
        -1
    )
    sizes, cutoffs = _find_cutoffs(df, stratum, draw, get_ranks)
    if sizes[-1]:
        raise ValueError(f"{label} must be 0 or 1, but is neither in {sizes[-1]} rows.")
    return sizes, cutoffs


def _lookup_by_class(label: str, values: Mapping[int, int]) -> Column:
    return F.get(
        nested_literal([values[group] for group in CLASSES], "array<bigint>"),
        F.col(label).cast("int"),
    )


def _allocate_test_counts(sizes: Counter, test_share: float) -> dict[int, int]:
    """Allocate the test row count (rounded up) across classes by largest remainder; ties go to class 0."""
    total_rows = sizes[0] + sizes[1]
    test_rows = math.ceil(total_rows * Fraction(str(test_share)))
    class_0_quota = math.floor(
        Fraction(test_rows * sizes[0], total_rows or 1) + Fraction(1, 2)
    )
    return {0: class_0_quota, 1: test_rows - class_0_quota}


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), ``class_rows`` and the class's exact quota ``class_test_rows``.

    ``key`` should be unique. Rows with the same key stay in the same split, even if that misses a quota.
    With ``strict``, raise ``ValueError`` if a class would be missing from either split.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must be between 0 and 1.")

    def get_ranks(sizes: Counter) -> dict[int, list[int]]:
        return {
            group: [quota]
            for group, quota in _allocate_test_counts(sizes, test_share).items()
        }

    draw = _random_key("split", seed, key)
    sizes, cutoffs = _find_class_cutoffs(df, label, draw, get_ranks)
    quotas = _allocate_test_counts(sizes, test_share)
    if strict and not all(0 < quotas[group] < sizes[group] for group in CLASSES):
        raise ValueError(
            f"Both splits need both classes of {label}, which has {sizes[0]} of 0 and {sizes[1]} of 1."
        )
    is_test = draw < _lookup_by_class(
        label, {group: cutoffs[group][0] for group in CLASSES}
    )
    return df.withColumns(
        {
            "split": F.when(is_test, "test").otherwise("train"),
            "class_rows": _lookup_by_class(label, sizes),
            "class_test_rows": _lookup_by_class(label, quotas),
        }
    )


def get_train_rows(split: DataFrame) -> DataFrame:
    """Return the training rows of a ``stratified_split`` result."""
    return split.filter(F.col("split") == "train")


def get_holdout_rows(split: DataFrame) -> DataFrame:
    """Return the rows of a ``stratified_split`` result that are held out for evaluation."""
    return split.filter(F.col("split") == "test")


def stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``class_rows`` and ``fold``. Fold sizes differ by at most 1, within each class and overall."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def get_ranks(sizes: Counter) -> dict[int, list[int]]:
        # Remainder rows go to the first folds for class 0 and to the last folds for class 1.
        remainder_order = {0: range(num_folds - 1, -1, -1), 1: range(num_folds)}
        return {
            group: list(
                accumulate(
                    (sizes[group] + i) // num_folds for i in remainder_order[group]
                )
            )[:-1]
            for group in CLASSES
        }

    draw = _random_key("fold", seed, key)
    sizes, cutoffs = _find_class_cutoffs(df, label, draw, get_ranks)
    cutoffs_reached = (
        (
            draw
            >= _lookup_by_class(label, {group: cutoffs[group][i] for group in CLASSES})
        ).cast("bigint")
        for i in range(num_folds - 1)
    )
    return df.withColumns(
        {"class_rows": _lookup_by_class(label, sizes), "fold": sum(cutoffs_reached)}
    )


def sample_by_count(df: DataFrame, count: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``count`` rows uniformly without replacement, or return all rows if there are fewer."""
    if count < 0:
        raise ValueError("count must not be negative.")
    return _sample_exact(df, count, df.count(), seed)


def sample_by_fraction(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample exactly ``fraction`` of the rows (rounded half to even) uniformly without replacement."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1.")
    total_rows = df.count()
    return _sample_exact(
        df, round(total_rows * Fraction(str(fraction))), total_rows, seed
    )


def _sample_exact(df: DataFrame, count: int, rows: int, seed: int) -> DataFrame:
    """Sample ``count`` rows without a key column, identifying each row by its content hash and duplicate index."""
    if count >= rows:
        return df
    # xxhash64 skips nulls and treats -0.0 as 0.0, so also hash null flags and the string form of zeros.
    signed_zeros = (
        F.when(F.col(name) == 0, F.col(name).cast("string"))
        for name in floating_columns(df)
    )
    fingerprint = F.xxhash64(
        *df.columns, *map(F.isnull, df.columns), *signed_zeros
    ).alias("_fingerprint")
    draw = _random_key("sample", seed, "_fingerprint", "_copy")
    # Oversample by 12 standard deviations so the probability of too few candidates is below 1e-30.
    is_candidate = (
        draw
        < min(rows, count + 12 * math.isqrt(count) + 200) * 2**RANDOM_KEY_BITS // rows
    )

    hashed_df = df.select("*", fingerprint)
    candidates = materialize(
        _number_copies(_filter_candidate_rows(hashed_df, is_candidate)).filter(
            is_candidate
        )
    )
    _, cutoffs = _find_cutoffs(
        candidates, F.lit(0).alias("stratum"), draw, lambda sizes: {0: [count]}
    )
    return candidates.filter(draw < cutoffs[0][0]).select(*df.columns)


def _filter_candidate_rows(hashed_df: DataFrame, is_candidate: Column) -> DataFrame:
    """Keep rows with at least one candidate copy, so that all others are dropped during the scan.

    The predicate can be evaluated directly for a row's first copy. Duplicates that qualify only through
    a later copy are found in a separate pass over just the fingerprint column.
    """
    as_first_copy = {"_copy": F.lit(0).cast("bigint")}
    candidates = _number_copies(hashed_df.select("_fingerprint")).filter(is_candidate)
    duplicates = (
        candidates.withColumns(as_first_copy)
        .filter(~is_candidate)
        .select("_fingerprint")
        .distinct()
    )
    lookup = materialize(duplicates.withColumn("_is_repeat", F.lit(True)))
    joined_df = join_lookup(
        hashed_df.withColumns(as_first_copy), lookup, "_fingerprint", "left"
    )
    return joined_df.filter(is_candidate | F.col("_is_repeat")).select(
        *hashed_df.columns
    )


def _number_copies(df: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based index within each group of duplicate rows.

    Duplicates are counted before the shuffle and exploded after it. Large groups are first split into
    chunks and repartitioned to avoid skew; a window function would process each group in a single task.
    """
    copy_count = F.col("_copies")
    # groupBy normalizes -0.0 to 0.0, so take floating-point values from a row instead of the grouping key.
    float_cols = floating_columns(df)
    keys = (
        F.col(name).alias(f"_{name}") if name in float_cols else name
        for name in df.columns
    )
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        *(F.first(name).alias(name) for name in float_cols),
    )
    small_df = counts.filter(copy_count <= COPIES_PER_TASK).withColumn(
        "_first", F.lit(0).cast("bigint")
    )
    chunk_starts = F.explode(
        F.sequence(F.lit(0), copy_count - 1, F.lit(COPIES_PER_TASK))
    )
    large_df = counts.filter(copy_count > COPIES_PER_TASK).withColumn(
        "_first", chunk_starts
    )
    chunks = small_df.unionByName(
        large_df.repartition(
            get_shuffle_partitions(df.sparkSession), "_fingerprint", "_first"
        )
    )
    chunk_end = F.least(copy_count, F.col("_first") + COPIES_PER_TASK) - 1
    return chunks.select(
        *df.columns, F.explode(F.sequence("_first", chunk_end)).alias("_copy")
    )
