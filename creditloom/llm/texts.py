"""Whole texts as Arrow arrays inside a task: slices of bounded size, words and their fingerprints."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creditloom.llm.arrays import bounded_slices, lengths_to_offsets
from creditloom.llm.workers import ship_package

SLICE_BYTES = 4 * 2**20


class EncodedWords(NamedTuple):
    """Text ``i`` consists of the entries ``codes[offsets[i]:offsets[i + 1]]`` of ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Slices of about ``limit`` bytes, which bound a task's working memory. No text is cut."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (batch[part] for part in text_slices(batch["text"], limit))


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that hands ``compute`` bounded slices of its arguments, of which the first is a text."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        parts = text_slices(columns[0], limit) or [slice(0, 0)]
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(evaluate, returns)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 of every text; a null is empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def split_at_offsets(content: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The stretches of some bytes between neighbouring ``edges``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(edges, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def concat_entries(
    entries: pa.Array, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chosen ``entries``, one after the other, and the offsets at which they start and end."""
    _, offsets, content = entries.cast(pa.large_binary()).take(codes).buffers()
    edges = np.frombuffer(offsets, np.int64, len(codes) + 1)
    return np.frombuffer(content, np.uint8, edges[-1]), edges


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What lies between white space, the positions of the empty pieces, and the texts' offsets without those."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    empty = np.flatnonzero(pc.binary_length(pieces.values).to_numpy() == 0)
    offsets = pieces.offsets.to_numpy()
    return pieces.values, empty, offsets - np.searchsorted(empty, offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of anything but ASCII white space. A null has none. The vocabulary may hold an unused empty word."""
    pieces, empty, offsets = _split_on_whitespace(texts)
    encoded = pieces.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        np.delete(encoded.indices.to_numpy(), empty).astype(np.int64),
        offsets,
    )


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Put a space before each text that is not empty, and cut it where a space follows a visible character.

    No byte is lost. A space stays attached after any character of the Unicode blocks that hold blanks.
    """
    spaced = [b" " + text if text else b"" for text in as_bytes(texts)]
    content = np.frombuffer(b"".join(spaced), np.uint8)
    edges = lengths_to_offsets(list(map(len, spaced)))
    spaces = np.flatnonzero(content == ord(" "))
    last, second_last, third_last = (
        content.take(spaces - back, mode="clip") for back in (1, 2, 3)
    )
    is_attached = (
        (last <= ord(" "))
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_cut = np.zeros(len(content) + 1, bool)
    is_cut[spaces[~is_attached]] = is_cut[edges] = True
    cuts = np.flatnonzero(is_cut)
    encoded = split_at_offsets(content, cuts).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(cuts, edges)
    )


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, with A-Z in lower case, and the offsets of the texts among them."""
    words = split_words(texts)
    return (
        hash_strings(as_bytes(pc.ascii_lower(words.vocabulary)))[words.codes],
        words.offsets,
    )


def word_count(text: Column | str) -> Column:
    """The number of words that ``split_words`` finds."""
    return make_text_udf(
        lambda texts: pa.array(np.diff(_split_on_whitespace(texts)[2])), "bigint"
    )(text)
