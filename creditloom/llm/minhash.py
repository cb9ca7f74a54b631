"""b-bit MinHash: packed signatures, LSH band keys, and similarity estimates from bit counts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np

from creditloom.llm.arrays import mix_hash64
from creditloom.llm.samples import SEED
from creditloom.llm.shingles import SHINGLE_WORDS, ShingleSets

ROWS_PER_BAND = 5
MIN_PERMUTATIONS = 128


@dataclass(frozen=True)
class MinHash:
    """Finds sets of ``width``-word shingles whose Jaccard similarity is at least ``threshold``.

    A signature keeps the lowest ``bits`` bits of each min-hash. The number of bands and the lowest accepted estimate
    are each chosen so that the false negative rate for a pair exactly at the threshold is at most ``miss_rate``.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = SEED

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1:
            raise ValueError("threshold must lie from 0.5 to 1.")

    @cached_property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**ROWS_PER_BAND, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))

    @cached_property
    def permutations(self) -> int:
        return max(MIN_PERMUTATIONS, 64 * math.ceil(self.bands * ROWS_PER_BAND / 64))

    def sketch(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signature, as ``bits`` bit planes packed into 64-bit words, and its LSH band keys."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            2**32, size=self.permutations, dtype=np.uint32
        ) | np.uint32(1)
        hashes = sets.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(sets.offsets))
        min_hashes = np.zeros((len(sets.offsets) - 1, self.permutations), np.uint64)
        permuted = np.empty_like(hashes)
        for column, multiplier in zip(min_hashes.T, multipliers):
            column[non_empty] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, permuted), sets.offsets[non_empty]
            )
        # Rehash because, in every permutation, the product's low bits depend only on the shingle's low bits.
        min_hashes = mix_hash64(
            min_hashes
            + (np.arange(self.permutations, dtype=np.uint64) << np.uint64(32))
        )

        low_bytes = min_hashes.astype(np.uint8)
        bit_planes = np.stack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)],
            axis=1,
        )
        banded = min_hashes[:, : self.bands * ROWS_PER_BAND].reshape(
            -1, self.bands, ROWS_PER_BAND
        )
        return bit_planes.view(np.uint64), banded.sum(axis=2).view(np.int64)

    def _corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from match counts, correcting for low-bit collisions (probability ``2**-bits``)."""
        collision_prob = 2.0**-self.bits
        return (matches / self.permutations - collision_prob) / (1 - collision_prob)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of every ``left`` signature to every ``right`` signature."""
        matches = np.full((len(left), len(right)), self.permutations, np.int16)
        for word in range(left.shape[2]):
            mismatch_mask = left[:, None, 0, word] ^ right[:, 0, word]
            for bit in range(1, self.bits):
                mismatch_mask |= left[:, None, bit, word] ^ right[:, bit, word]
            matches -= np.bitwise_count(mismatch_mask)
        return self._corrected(matches)

    @cached_property
    def lowest_estimate(self) -> float:
        """The ``miss_rate`` quantile of the estimate for a pair at the threshold, given a binomial match count."""
        trials = self.permutations
        mismatch_prob = (1 - Fraction(str(self.threshold))) * (
            1 - Fraction(1, 2**self.bits)
        )
        pmf = (
            math.comb(trials, k)
            * (1 - mismatch_prob) ** k
            * mismatch_prob ** (trials - k)
            for k in range(trials + 1)
        )
        return self._corrected(
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_rate)
        )

    def confirms(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether the exact Jaccard similarity meets the threshold, using integers to avoid rounding errors."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
