"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end offsets.

A CRC is linear over GF(2): crc(A + B) is crc(B) xor crc(A) shifted by the length of B, where a one-byte
shift multiplies by x^8 modulo the generator polynomial. Shifting the shorter prefix's CRC therefore cancels
it out of the longer prefix's CRC, without rereading the substring.
"""

import zlib
from functools import cache
from itertools import accumulate

import numpy as np

_LANE_BYTES = 256
_DIGIT_BITS = 6
_DIGITS = 2**_DIGIT_BITS

_BYTE_TERMS = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32
)
# A linear map on 32-bit values is stored as four 256-entry lookup tables, one per byte position.
_IDENTITY = (
    np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
)


def _apply_linear_maps(
    maps: np.ndarray, map_indices: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    """Transform each value with the linear map selected by ``map_indices``."""
    result = np.zeros_like(values)
    flat_maps = maps.ravel()
    for byte_index in range(4):
        result ^= flat_maps[byte_index * 256 :].take(
            map_indices * _IDENTITY.size + (values >> 8 * byte_index & 255)
        )
    return result


@cache
def _build_shift_tables(digit_index: int) -> np.ndarray:
    """Build a shift table for each value of the length digit at ``digit_index``, plus the next digit's unit shift."""
    unit_shift = (
        _build_shift_tables(digit_index - 1)[-1]
        if digit_index
        else _BYTE_TERMS[_IDENTITY & 255] ^ _IDENTITY >> 8
    )
    return np.array(
        list(
            accumulate(
                range(_DIGITS),
                lambda shift, _: _apply_linear_maps(unit_shift, 0, shift),
                initial=_IDENTITY,
            )
        )
    )


def shift_crcs(
    crcs: np.ndarray, lengths: np.ndarray, digit_index: int = 0
) -> np.ndarray:
    """Return each CRC's contribution to the running CRC after ``lengths`` more bytes."""
    crcs = _apply_linear_maps(
        _build_shift_tables(digit_index), lengths & (_DIGITS - 1), crcs
    )
    remaining_indices = np.flatnonzero(lengths >= _DIGITS)
    if len(remaining_indices):
        crcs[remaining_indices] = shift_crcs(
            crcs[remaining_indices],
            lengths[remaining_indices] >> _DIGIT_BITS,
            digit_index + 1,
        )
    return crcs


def running_crcs(content: np.ndarray) -> np.ndarray:
    """Return the CRC of every prefix of ``content``, including the empty one, vectorized over fixed-size lanes."""
    lanes = np.pad(content, (0, _LANE_BYTES - len(content) % _LANE_BYTES)).reshape(
        -1, _LANE_BYTES
    )
    initial_crcs = accumulate(
        lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
    )
    registers = ~np.fromiter(initial_crcs, np.uint32)
    prefix_crcs = np.empty(lanes.shape[::-1], np.uint32)
    for offset, column in enumerate(np.ascontiguousarray(lanes.T)):
        prefix_crcs[offset] = ~registers
        registers = (
            _BYTE_TERMS.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return prefix_crcs.T.ravel()[: len(content) + 1]


def substring_crcs(
    prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC of each byte range ``[start, end)``, given the output of ``running_crcs``."""
    return prefix_crcs[ends] ^ shift_crcs(prefix_crcs[starts], ends - starts)
