"""Store a corpus as dictionary-encoded chunks of whole documents, so that it is tokenised only once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import invert_permutation
from creditloom.llm.blocks import BLOCK_WRITE_OPTIONS, RecordCodec
from creditloom.llm.numbering import materialize_with_row_numbers
from creditloom.llm.samples import SEED, bounded_sample, sampling_hash
from creditloom.llm.texts import as_bytes, hash_strings, slice_batches, split_words
from creditloom.llm.workers import ship_package

CHUNK_BYTES = 8 * 2**20
# Fingerprint of the end-of-document token. It also serves as the context of a document's first word.
BOUNDARY_TOKEN = 0
# At this limit the fingerprints take 2 MB.
MAX_COMMON_WORDS = 2**18

_SAMPLED_CHUNKS = 8
_VOCABULARY = RecordCodec("vocabulary", fingerprints="word")
_TOKENS = RecordCodec("tokens", numbers="code")
_CHUNK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, training_tokens bigint, "
    "vocabulary binary, tokens binary"
)


class Chunk(NamedTuple):
    """Encoded documents: ``lengths`` holds their token counts and ``codes`` index a ``vocabulary`` of fingerprints."""

    number: int
    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @property
    def contexts(self) -> np.ndarray:
        """The code of the token preceding each token. For a document's first word this is the boundary token."""
        return np.roll(self.codes, 1)


def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Decode each row produced by ``chunk_corpus`` into a ``Chunk``."""
    for batch in batches:
        for row in range(len(batch)):
            yield Chunk(
                batch["chunk"][row].as_py(),
                batch["doc_ids"][row].values,
                batch["held_out"][row].values.to_numpy(zero_copy_only=False),
                batch["lengths"][row].values.to_numpy(),
                _VOCABULARY.unpack(batch["vocabulary"][row].as_py())["word"],
                _TOKENS.unpack(batch["tokens"][row].as_py())["code"],
            )


def _encode_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(docs["text"]))
    vocabulary = np.append(
        hash_strings(as_bytes(words.vocabulary)), np.uint64(BOUNDARY_TOKEN)
    )
    codes = np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1)
    lengths = np.diff(words.offsets) + 1
    # Frequent words get small codes, which compress better.
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    doc_columns = {
        "doc_ids": docs["doc_id"],
        "held_out": docs["held_out"],
        "lengths": lengths,
    }
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(docs)], values)
                for name, values in doc_columns.items()
            },
            "training_tokens": [
                lengths[~docs["held_out"].to_numpy(zero_copy_only=False)].sum()
            ],
            "vocabulary": [_VOCABULARY.pack({"word": vocabulary[frequency_order]})],
            "tokens": [
                _TOKENS.pack({"code": invert_permutation(frequency_order)[codes]})
            ],
        }
    )


def chunk_corpus(
    docs: DataFrame, held_out: Column | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenise each full ``text`` into ASCII-lowercased words plus a boundary token, and materialise the chunks.

    Rows where ``held_out`` is true are scored but excluded from training. Null or empty text yields only
    the boundary token. Every row counts as a document, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and the input may be empty.
    """
    ship_package(docs.sparkSession)
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    rows = docs.select(
        F.col("doc_id").cast("bigint"), is_held_out.alias("held_out"), "text"
    )
    chunks = rows.mapInArrow(
        lambda batches: map(_encode_chunk, slice_batches(batches, chunk_bytes)),
        _CHUNK_SCHEMA,
    )
    return materialize_with_row_numbers(chunks, "chunk", **BLOCK_WRITE_OPTIONS)


def common_words(chunks: DataFrame, limit: int = MAX_COMMON_WORDS) -> np.ndarray:
    """Return up to ``limit`` word fingerprints by descending frequency, estimated from a sample of ``chunks``."""
    sampled_ids = bounded_sample(
        chunks.select("chunk"), _SAMPLED_CHUNKS, sampling_hash(SEED, "chunk")
    )
    sampled_chunks = chunks.filter(
        F.col("chunk").isin([chunk_id for (chunk_id,) in sampled_ids.collect()])
    )
    top_words_by_chunk = [
        _VOCABULARY.unpack(packed)["word"][:limit]
        for (packed,) in sampled_chunks.select("vocabulary").collect()
    ]
    words, word_indices = np.unique(
        np.concatenate(top_words_by_chunk), return_inverse=True
    )
    # Each vocabulary is sorted by descending frequency, which is roughly proportional to 1 / rank (Zipf's law).
    frequencies = np.bincount(
        word_indices,
        np.concatenate(
            [1 / np.arange(1, len(top_words) + 1) for top_words in top_words_by_chunk]
        ),
    )
    return words[np.argsort(-frequencies, kind="stable")[:limit]]
