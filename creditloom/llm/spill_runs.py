"""Count aligned token id pairs across a corpus with an external merge of sorted, compressed runs.

Each chunk of documents produces one record per (pair, document). Records are radix-partitioned by the low
bits of the B id, and each partition forms one run sorted by (B id, A id). A run has two zstandard frames:
a directory of per-pair totals, and postings with the per-document counts.

A multi-pass k-way merge with bounded fan-in reduces the directories to one count per pair. A pair appears at
most once per directory regardless of its frequency, which avoids hot keys. Postings are never shuffled: they
are reread in place, and per-document contributions are looked up in the merged counts.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import run_offsets, segment_sums
from creditloom.llm.blocks import RecordCodec
from creditloom.llm.groups import map_groups

RADIX = 16
FAN_IN = 64
ID_BITS = 20

_DOCUMENT_BITS = 63 - 2 * ID_BITS
_DIRECTORY = RecordCodec("directory", numbers="pair links documents")
_POSTINGS = RecordCodec("postings", numbers="step links")
_PAIR_COUNTS = "a_id int, b_id int, count bigint, documents bigint, is_best boolean"


class SpillRun(NamedTuple):
    """Compressed records for one radix partition of a chunk."""

    directory: bytes
    postings: bytes


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return b_ids.astype(np.int64) << ID_BITS | a_ids


def _build_run(records: np.ndarray, link_counts: np.ndarray, num_docs: int) -> SpillRun:
    """Serialize sorted records as a run, delta-encoding document indices modulo ``num_docs``."""
    pairs = records >> _DOCUMENT_BITS
    offsets = run_offsets(pairs)
    directory = {
        "pair": pairs[offsets[:-1]],
        "links": segment_sums(link_counts, offsets),
        "documents": np.diff(offsets),
    }
    deltas = np.diff(records & 2**_DOCUMENT_BITS - 1, prepend=0)
    deltas[deltas < 0] += num_docs
    return SpillRun(
        _DIRECTORY.pack(directory),
        _POSTINGS.pack({"step": deltas, "links": link_counts}),
    )


def build_spill_runs(
    a_ids: np.ndarray, b_ids: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> list[SpillRun]:
    """Build one run per radix partition from a chunk's alignment links and their document indices."""
    records = np.sort(_pack_pair_keys(a_ids, b_ids) << _DOCUMENT_BITS | doc_indices)
    offsets = run_offsets(records)
    records, link_counts = records[offsets[:-1]], np.diff(offsets)
    digits = (records >> (ID_BITS + _DOCUMENT_BITS)).astype(np.uint8) % RADIX
    order = np.argsort(digits, kind="stable")
    partitions = np.split(order, np.searchsorted(digits[order], np.arange(1, RADIX)))
    return [
        _build_run(records[indices], link_counts[indices], num_docs)
        for indices in partitions
    ]


def _merged(directories: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
    """Merge run directories, yielding (pair key, link count, document count) in (B id, A id) order."""
    entries = (
        zip(*(column.tolist() for column in _DIRECTORY.unpack(run).values()))
        for run in directories
    )
    for pair, group in groupby(heapq.merge(*entries), itemgetter(0)):
        _, link_counts, doc_counts = zip(*group)
        yield pair, sum(link_counts), sum(doc_counts)


def _merge_into_run(runs: pa.RecordBatch) -> dict:
    pairs, link_counts, doc_counts = (
        np.array(list(_merged(runs["directory"].to_pylist())), np.int64)
        .reshape(-1, 3)
        .T
    )
    merged = _DIRECTORY.pack(
        {"pair": pairs, "links": link_counts, "documents": doc_counts}
    )
    return {"run": runs["run"][:1], "digit": runs["digit"][:1], "directory": [merged]}


def _merge_with_maxima(runs: pa.RecordBatch) -> dict:
    """Merge runs and flag the most frequent pairs per B id. One pass suffices, as the merge is sorted by B id."""
    rows = []
    for b_id, entries in groupby(
        _merged(runs["directory"].to_pylist()), lambda entry: entry[0] >> ID_BITS
    ):
        entries = list(entries)
        max_count = max(count for _, count, _ in entries)
        rows += [
            (pair % 2**ID_BITS, b_id, count, doc_count, count == max_count)
            for pair, count, doc_count in entries
        ]
    names = "a_id", "b_id", "count", "documents", "is_best"
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def count_pairs(chunks: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return ``count`` and ``documents`` per (``a_id``, ``b_id``), with ``is_best`` marking each B id's top count.

    ``chunks`` must have a consecutive ``chunk`` index and the ``directories`` of each chunk's runs. Each merge
    reads at most ``fan_in`` runs.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    runs = chunks.select(
        F.col("chunk").alias("run"),
        F.posexplode("directories").alias("digit", "directory"),
    )
    runs_per_digit = chunks.count()
    while runs_per_digit > fan_in:
        grouped = runs.withColumn("run", F.expr(f"run div {fan_in}"))
        grouped = grouped.withColumn("merge", F.col("run") * RADIX + F.col("digit"))
        runs = map_groups(
            grouped, "merge", _merge_into_run, "run bigint, digit int, directory binary"
        )
        runs_per_digit = math.ceil(runs_per_digit / fan_in)
    return map_groups(runs, "digit", _merge_with_maxima, _PAIR_COUNTS)


class MergedCounts(NamedTuple):
    """The output of ``count_pairs``, sorted by pair key to match the runs."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, pair_counts: pa.Table) -> "MergedCounts":
        ordered = pair_counts.sort_by([("b_id", "ascending"), ("a_id", "ascending")])
        a_ids, b_ids, counts, is_best = (
            ordered[name].to_numpy() for name in ("a_id", "b_id", "count", "is_best")
        )
        return cls(_pack_pair_keys(a_ids, b_ids), counts, is_best)

    def contributions(
        self, runs: Sequence[SpillRun], num_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per document in a chunk, the number of best-pair links and the sum of pair counts over all links."""
        best_links, count_sums = np.zeros((2, num_docs), np.int64)
        for run in runs:
            directory = _DIRECTORY.unpack(run.directory)
            postings = _POSTINGS.unpack(run.postings)
            pair_indices = np.repeat(
                np.searchsorted(self.pairs, directory["pair"]), directory["documents"]
            )
            doc_indices = postings["step"].cumsum() % num_docs
            np.add.at(
                best_links, doc_indices, postings["links"] * self.is_best[pair_indices]
            )
            np.add.at(
                count_sums, doc_indices, postings["links"] * self.counts[pair_indices]
            )
        return best_links, count_sums
