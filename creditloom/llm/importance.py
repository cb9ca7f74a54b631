"""Importance resampling: sample the documents most similar to a target corpus, using seeded noise.

Texts are represented as bags of hashed word n-grams. A bucket's gain is the log ratio of its smoothed
probabilities in the target and in the corpus, and a document's weight is its mean gain. Taking the highest
weights after adding Gumbel noise (Gumbel top-k) samples without replacement, with probability proportional
to the exponential of the weight. Gains, weights and noise are fixed-point integers in thousandths of a nat,
so results do not depend on summation order.

N-grams are hashed with CRC-32 but never materialised: each CRC is derived from two prefix CRCs of the
normalised text, regardless of the n-gram's length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import map_concurrently
from creditloom.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from creditloom.llm.normal_form import NormalizedTexts, normalize_texts
from creditloom.llm.numbering import materialize_with_ordered_row_numbers
from creditloom.llm.prefix_crc import running_crcs, substring_crcs
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.samples import SEED
from creditloom.llm.texts import slice_batches, make_text_udf
from creditloom.llm.workers import ship_package

# Capped because all bucket counts are collected to the driver and their gains are broadcast to every executor.
MAX_BUCKETS = 2**24
UNITS_PER_NAT = 1000

_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """Text features: all n-grams of ``shortest`` to ``longest`` words, hashed into ``buckets``."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"N-grams need 1 <= shortest <= longest, and 1 to {MAX_BUCKETS} buckets."
            )

    def by_length(
        self, texts: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the buckets of all n-grams and each text's offset into that array."""
        prefix_crcs = running_crcs(texts.content)
        for n in range(self.shortest, self.longest + 1):
            ngram_counts = np.maximum(np.diff(texts.offsets) - n + 1, 0)
            starts = concat_ranges(texts.offsets[:-1], ngram_counts)
            crcs = substring_crcs(
                prefix_crcs, texts.edges[starts], texts.edges[starts + n] - 1
            )
            yield crcs % self.buckets, lengths_to_offsets(ngram_counts)


class ImportanceModel(NamedTuple):
    """Per-bucket counts of ``ngrams`` in the corpus and in the target."""

    ngrams: HashedNgrams
    corpus_counts: np.ndarray
    target_counts: np.ndarray

    def gains(self) -> np.ndarray:
        """Return each bucket's target-to-corpus log probability ratio with add-one smoothing, rounded down."""
        corpus = self.corpus_counts + 1
        target = self.target_counts + 1
        ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
        return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int32)


def count_features_by_bucket(docs: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    """Count features per bucket. Each partition is pre-aggregated, so frequent words do not become hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for batch in slice_batches(batches):
            for buckets, _ in ngrams.by_length(normalize_texts(batch["text"])):
                counts += np.bincount(buckets, minlength=ngrams.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ship_package(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    bucket_ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket").sum("count").toArrow().columns
    )
    counts = np.zeros(ngrams.buckets, np.int64)
    counts[bucket_ids] = totals
    return counts


def fit_importance(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Count features over the full ``text`` of both inputs. Rows are not deduplicated; either input may be empty."""
    counts = map_concurrently(
        docs.sparkSession,
        lambda df: count_features_by_bucket(df, ngrams),
        [docs, target],
    )
    return ImportanceModel(ngrams, *counts)


def with_importance(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean feature gain, rounded down) without a shuffle.

    Null or empty text has no features and a weight of 0, and long texts are not truncated. Other columns pass
    through unless they share a name with an added column.
    """
    ngrams = model.ngrams
    gains = docs.sparkSession.sparkContext.broadcast(model.gains())

    def compute_metrics(texts: pa.Array) -> pa.Array:
        normalized, (feature_counts, total_gains) = normalize_texts(texts), np.zeros(
            (2, len(texts)), np.int64
        )
        for buckets, offsets in ngrams.by_length(normalized):
            feature_counts += np.diff(offsets)
            total_gains += segment_sums(gains.value.take(buckets), offsets)
        metrics = (
            np.diff(normalized.offsets),
            feature_counts,
            total_gains // np.maximum(feature_counts, 1),
        )
        return pa.StructArray.from_arrays(metrics, _METRIC_COLUMNS)

    metrics_udf = make_text_udf(
        compute_metrics,
        f"struct<{', '.join(f'{name} bigint' for name in _METRIC_COLUMNS)}>",
    )
    return unpack_row_struct(
        pack_row_struct(docs, found=metrics_udf("text")),
        {name: F.col("found")[name] for name in _METRIC_COLUMNS},
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise in weight units, derived from the first 32 bits of the SHA-256 of "seed:key"."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def with_sample_rank(
    weighted_docs: DataFrame, share: float, min_words: int = 0, seed: int = SEED
) -> DataFrame:
    """Add a noisy ``score`` to the output of ``with_importance``, and a 1-based ``rank`` for the sampled rows.

    Samples exactly the fraction ``share``, rounded down, of the rows with at least ``min_words`` words. The
    highest scores are selected, with ties broken by ascending ``doc_id``. Rows with a null id get the same
    noise and sort last in ties. Duplicate rows are ranked separately. Other columns pass through unless
    they share a name with an added column. The input may be empty.

    ``weighted_docs`` is read several times, so materialise it first. Only rows at or above the cutoff score
    are shuffled. The cutoff comes from a score histogram, which has on the order of ten thousand rows
    regardless of input size.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1.")
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    rows = pack_row_struct(
        weighted_docs,
        id=F.col("doc_id"),
        score=score,
        is_eligible=F.col("n_words") >= min_words,
    )

    histogram = (
        rows.filter("is_eligible")
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    cumulative_counts = lengths_to_offsets(histogram["count"].to_numpy())
    sample_size = math.floor(int(cumulative_counts[-1]) * Fraction(str(share)))
    cutoff_score = (
        histogram["score"][
            int(np.searchsorted(cumulative_counts, sample_size)) - 1
        ].as_py()
        if sample_size
        else None
    )
    is_candidate = (
        F.col("is_eligible") & (F.col("score") >= F.lit(cutoff_score))
    ).eqNullSafe(True)

    ranked = materialize_with_ordered_row_numbers(
        rows.filter(is_candidate), "place", F.desc("score"), F.asc_nulls_last("id")
    )
    all_rows = ranked.unionByName(rows.filter(~is_candidate), allowMissingColumns=True)
    return unpack_row_struct(
        all_rows,
        {
            "score": F.col("score"),
            "rank": F.when(F.col("place") < sample_size, F.col("place") + 1),
        },
    )
