"""Convert texts to sets of hashed word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix_hash64,
)
from creditloom.llm.texts import word_fingerprints

SHINGLE_WORDS = 5
# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Flattened shingle sets. The set for text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, sorted ascending."""

    hashes: np.ndarray
    offsets: np.ndarray

    def each(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.hashes[start:end] for start, end in zip(bounds, bounds[1:])]


def shingle_sets(texts: pa.Array, shingle_size: int = SHINGLE_WORDS) -> ShingleSets:
    """Return each text's distinct word shingles as 64-bit hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    word_hashes, offsets = word_fingerprints(texts)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    ngram_hashes = padded
    for shift in range(1, shingle_size):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + padded[shift:]

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = ShingleSets(
        mix_hash64(ngram_hashes[concat_ranges(starts, counts)]),
        lengths_to_offsets(counts),
    )
    for hashes in shingles.each():
        hashes.sort()
    unique_indices = run_offsets(shingles.hashes, parent_indices(shingles.offsets))[:-1]
    return ShingleSets(
        shingles.hashes[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )
