"""Normalize texts to words, each followed by one space, keeping byte offsets into the original text.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import lengths_to_offsets
from creditloom.llm.texts import as_bytes, split_at_offsets

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class NormalizedTexts(NamedTuple):
    """A batch of normalized texts. Word ``i`` and its trailing space are ``content[edges[i]:edges[i + 1]]``.

    ``offsets`` holds the index of each text's first word, and ``origins`` each word's byte offset in its original text.
    """

    content: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @property
    def words(self) -> pa.Array:
        return split_at_offsets(self.content, self.edges)


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Normalize ``texts`` as a single batch. Null values produce no words."""
    originals = as_bytes(texts)
    content = np.frombuffer(
        b" ".join([b"", *originals, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = content != _SPACE
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    content = content[1:][in_word[1:] | in_word[:-1]]
    boundaries = np.append(0, np.flatnonzero(content == _SPACE) + 1)

    text_starts = lengths_to_offsets([len(text) + 1 for text in originals])
    offsets = np.searchsorted(word_starts, text_starts)
    return NormalizedTexts(
        content,
        boundaries,
        offsets,
        word_starts - np.repeat(text_starts[:-1], np.diff(offsets)),
    )
