"""Mix sources to target weights, meeting each source's token budget with whole documents.

Each source is first repeated for as many full epochs as fit in its target. Filling the remaining budget is a
subset-sum problem, solved on a histogram of exact document lengths so that it does not grow with the
source. The solution is a document quota per length, and a seeded hash order selects the documents.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.numbering import materialize_with_ordered_row_numbers
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.samples import SAMPLING_HASH_RANGE, SEED, sampling_hash
from creditloom.llm.workers import ship_package
from creditloom.scale import broadcast_if_small, get_shuffle_partitions
from creditloom.sources.storage import materialize, working_tables

MAX_SOURCES = 100_000
KNAPSACK_TOKENS = 2**15

_CUTOFF_ROW_BYTES = 200
_BUDGET_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.int64(),
        "remainder": pa.int64(),
    }
)

Weights = Mapping[str | None, float]


def _collect_by_source(source_stats: DataFrame) -> dict:
    rows = source_stats.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"Weights are given by source, of which there may be at most {MAX_SOURCES}."
        )
    return dict(rows)


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    sources = _collect_by_source(docs.groupBy(F.col("source").cast("string")).count())
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(pattern)
        )
    )


def compute_source_targets(
    sizes: Mapping[str | None, int], weights: Weights, share: float, max_epochs: float
) -> dict:
    """Allocate ``share`` of all tokens by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return document counts per length, at most ``counts``, whose token total is closest to ``budget``.

    Ties go to the lower total. Counts are split into bundles of 1, 2, 4, ... documents (binary decomposition).
    Each total records the bundle that first reached it, and bundles are visited in random order to avoid
    bias towards any length.
    """
    max_total, bundles = 2 * budget, []
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        count, size = min(count, max_total // length), 1
        while count:
            bundles.append((index, min(size, count)))
            count, size = count - min(size, count), 2 * size

    reachable = np.arange(max_total + 1) == 0
    backpointers = np.zeros(max_total + 1, np.int32)
    for bundle_id in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        index, size = bundles[bundle_id]
        tokens = size * lengths[index]
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], backpointers[new_totals] = True, bundle_id

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected_counts = np.zeros_like(counts)
    while total:
        index, size = bundles[backpointers[total]]
        selected_counts[index] += size
        total -= size * lengths[index]
    return selected_counts


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED
) -> np.ndarray:
    """Return the document counts per length that meet ``budget``. ``lengths`` must be positive and ascending.

    All but the last ``KNAPSACK_TOKENS`` tokens are allocated proportionally across lengths, which preserves the
    source's length distribution. Rounding remainders carry over to the shorter lengths.
    """
    total_tokens, carry = int(lengths @ counts), 0
    proportional_budget = min(max(budget - KNAPSACK_TOKENS, 0), total_tokens)
    selected_counts = np.zeros_like(counts)
    for index in reversed(range(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        carry += proportional_budget * length * count
        selected_counts[index] = num_selected = min(
            count, carry // (length * total_tokens)
        )
        carry -= num_selected * length * total_tokens
    remaining_budget = min(budget, total_tokens) - int(lengths @ selected_counts)
    return selected_counts + bounded_knapsack(
        lengths, counts - selected_counts, remaining_budget, np.random.default_rng(seed)
    )


def _compute_budgets(
    bucket_counts: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    sizes = _collect_by_source(
        bucket_counts.groupBy("stratum.source").agg(
            F.sum(F.col("stratum.size") * F.col("count"))
        )
    )
    rows = []
    for source, target in compute_source_targets(
        sizes, weights, share, max_epochs
    ).items():
        values = (
            source,
            sizes[source],
            float(target),
            *divmod(round(target), sizes[source] or 1),
        )
        rows.append(dict(zip(_BUDGET_SCHEMA.names, values)))
    return F.broadcast(
        bucket_counts.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, _BUDGET_SCHEMA)
        )
    )


def _join_budgets(df: DataFrame, budgets: DataFrame) -> DataFrame:
    return df.join(budgets, F.col("stratum.source").eqNullSafe(F.col("source")), "left")


def _compute_quotas(
    bucket_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute ``wanted``, the number of documents that get an extra copy in each (source, length) ``stratum``."""

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        selected_counts = fit_budget(
            lengths, counts, histogram["remainder"][0].as_py(), seed
        )
        return (
            histogram.select(["source", "size"])
            .append_column("wanted", pa.array(selected_counts))
            .filter(selected_counts > 0)
        )

    strata = (
        bucket_counts.filter(F.col("stratum.size") > 0)
        .groupBy("stratum")
        .agg(F.sum("count").alias("count"))
    )
    histograms = _join_budgets(strata, budgets).select(
        "source", "stratum.size", "count", "remainder"
    )
    quotas = histograms.groupBy("source").applyInArrow(
        compute_source_quotas, "source string, size bigint, wanted bigint"
    )
    return quotas.select(F.struct("source", "size").alias("stratum"), "wanted")


def _find_quota_cutoffs(counts: DataFrame, order_by: str) -> DataFrame:
    """Return the row of each stratum where the running count, sorted by ``order_by``, reaches the quota.

    ``wanted`` is reduced to the part of the quota that this row has to fill.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(order_by)
    ) - F.col("count")
    return counts.withColumn("wanted", F.col("wanted") - preceding_count).filter(
        F.col("wanted").between(1, F.col("count"))
    )


def _with_extra_copy_flag(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``extra``, which flags rows whose sampling hash (``draw``) is within their stratum's cutoff.

    Rows tied at the cutoff, such as duplicates, are numbered and flagged up to the quota. The numbering is
    distributed across as many tasks as needed.
    """
    needs_tiebreak = F.col("wanted") < F.col("count")
    num_strata, num_tied_cutoffs = cutoffs.agg(
        F.count("*"), F.count_if(needs_tiebreak)
    ).first()
    df = df.join(
        broadcast_if_small(cutoffs, num_strata * _CUTOFF_ROW_BYTES), "stratum", "left"
    )
    flagged = df.withColumn(
        "extra", F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False))
    )
    if not num_tied_cutoffs:
        return flagged
    is_tied = F.col("draw").eqNullSafe(F.col("cut")) & needs_tiebreak
    ties = materialize_with_ordered_row_numbers(
        df.filter(is_tied),
        "place",
        F.col("stratum"),
        F.xxhash64(F.col("row").cast("string")),
    )
    stratum_offsets = ties.groupBy("stratum").agg(F.min("place").alias("first_place"))
    resolved_ties = ties.join(
        broadcast_if_small(stratum_offsets, num_tied_cutoffs * _CUTOFF_ROW_BYTES),
        "stratum",
    )
    resolved_ties = resolved_ties.withColumn(
        "extra", F.col("place") - F.col("first_place") < F.col("wanted")
    )
    return flagged.filter(~is_tied).union(resolved_ties.select(flagged.columns))


def with_mix_copies(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with ``size``, ``source_size`` and ``target``.

    ``size`` is a document's length in tokens. The mix contains ``share`` of all tokens, allocated by
    ``compute_source_targets``; ``source_size`` and ``target`` are a source's available and target token counts.
    Copy counts within a source differ by at most one, and are determined only by ``seed``, ``doc_id``,
    ``source`` and size.

    Only those three columns are shuffled, with each (source, length) stratum spread over many buckets. The
    documents themselves are compared against one cutoff per stratum.

    A null source is treated like any other, and a source without a weight contributes nothing. A null size
    counts as 0; such documents are included only in full epochs. Duplicate rows and rows with a null id
    count as separate documents. Other columns pass through unless they share a name with an added column.
    Empty input produces empty output.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1."
        )
    spark = docs.sparkSession
    ship_package(spark)
    stratum = F.struct(
        F.col("source").cast("string").alias("source"),
        F.greatest(size, F.lit(0)).cast("bigint").alias("size"),
    )
    rows = pack_row_struct(docs, stratum=stratum, draw=sampling_hash(seed, "doc_id"))
    bucket = F.floor(
        F.col("draw") / (SAMPLING_HASH_RANGE / get_shuffle_partitions(spark))
    ).alias("bucket")

    with working_tables(spark) as store:
        doc_hashes = store(rows.select("stratum", bucket, "draw"))
        bucket_counts = store(doc_hashes.groupBy("stratum", "bucket").count())
        budgets = _compute_budgets(bucket_counts, weights, share, max_epochs)
        cutoff_buckets = _find_quota_cutoffs(
            bucket_counts.join(
                _compute_quotas(bucket_counts, budgets, seed), "stratum"
            ),
            "bucket",
        ).drop("count")
        hash_counts = (
            doc_hashes.join(cutoff_buckets, ["stratum", "bucket"])
            .groupBy("stratum", "wanted", "draw")
            .count()
        )
        cutoffs = materialize(
            _find_quota_cutoffs(hash_counts, "draw").withColumnRenamed("draw", "cut")
        )

    new_columns = {
        "size": F.col("stratum.size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "copies": F.col("epochs") + F.col("extra").cast("bigint"),
    }
    return unpack_row_struct(
        _join_budgets(_with_extra_copy_flag(rows, cutoffs), budgets), new_columns
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row produced by ``with_mix_copies`` according to its ``copies`` column."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unpack_row_struct(pack_row_struct(mixed_docs, repeat=repeats), {})
