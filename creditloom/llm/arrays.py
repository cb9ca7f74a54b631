"""Utilities for ragged arrays: variable-length lists stored as one flat array plus boundary offsets."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse of ``permutation``."""
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each integer list, or 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding each slice's last item, is below ``limit``."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values, so every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, this is several times faster than ``np.unique``."""
    values = np.sort(values, axis=None)
    return values[run_offsets(values)[:-1]]


class FingerprintTable:
    """Compact hash table from 64-bit fingerprints to positive integers (linear probing, load factor at most 0.5)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._mask = (1 << (2 * len(keys) - 1).bit_length()) - 1
        self._keys, self._values = np.zeros(self._mask + 1, np.uint64), np.zeros(
            self._mask + 1, values.dtype
        )
        slots = keys.view(np.int64) & self._mask
        while len(keys):
            is_free = self._values[slots] == 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) & self._mask

    def __len__(self) -> int:
        return np.count_nonzero(self._values)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        results = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = keys.view(np.int64) & self._mask
        while len(pending):
            values = self._values[slots]
            is_match = self._keys[slots] == keys[pending]
            results[pending[is_match]] = values[is_match]
            is_collision = ~is_match & (values > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & self._mask
        return results
