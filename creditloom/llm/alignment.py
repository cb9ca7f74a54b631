"""Align two tokenizations of the same texts, to transfer labels or logits from one model to another.

A is a byte-level BPE tokenizer and B is a SentencePiece model. B adds a prefix space, so A's input gets one
too. An alignment group ends wherever an A token and a B token end at the same byte offset, and those two tokens
are linked. Corpus-wide link counts give the most frequent A token for each B token.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from creditloom.llm.arrays import lengths_to_offsets, parent_indices
from creditloom.llm.blocks import BLOCK_WRITE_OPTIONS, RecordCodec
from creditloom.llm.numbering import materialize_with_row_numbers
from creditloom.llm.piece_model import SPACE_MARK, NO_DUMMY_PREFIX_PROTO, PieceModel
from creditloom.llm.spill_runs import (
    FAN_IN,
    ID_BITS,
    MergedCounts,
    SpillRun,
    count_pairs,
    build_spill_runs,
)
from creditloom.llm.texts import (
    SLICE_BYTES,
    EncodedWords,
    concat_entries,
    split_at_offsets,
    slice_batches,
    split_before_spaces,
)
from creditloom.llm.tokenization import ByteLevelEncoder, TokenizerFile
from creditloom.llm.workers import ship_package
from creditloom.sources.storage import materialize

_TOKENS = RecordCodec("tokens", numbers="id ends_group")
_SIZES = RecordCodec("sizes", numbers="a b")
_CHUNK_SCHEMA = "doc_ids array<bigint>, sizes binary, a binary, b binary, directories array<binary>, postings array<binary>"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, a_ids array<int>, a_links array<int>, b_ids array<int>, b_links array<int>, groups string, "
    "n_best bigint, count_sum bigint"
)
_PHRASE_WORDS = 32


class Alignment(NamedTuple):
    """Alignment result: one row per document in ``documents`` and per linked pair in ``pairs`` (see ``count_pairs``)."""

    documents: DataFrame
    pairs: DataFrame


class _PieceEncoder:
    """SentencePiece encoder with the dummy prefix disabled, for texts that already have a prefix space."""

    def __init__(self, file: TokenizerFile):
        self.surfaces = PieceModel.parse(file.content).surfaces
        self._processor = SentencePieceProcessor(
            model_proto=file.content + NO_DUMMY_PREFIX_PROTO
        )

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _build_encoders(
    a_file: TokenizerFile, b_file: TokenizerFile
) -> tuple[ByteLevelEncoder, _PieceEncoder]:
    return ByteLevelEncoder(a_file), _PieceEncoder(b_file)


def _encode_with_offsets(
    encoder: ByteLevelEncoder | _PieceEncoder, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat token ids of all texts, each text's offset into them, and each token's end byte offset.

    Each distinct word is encoded once. To reduce encoder calls, a word ending in visible ASCII is joined to the next.
    """
    buffer, word_offsets = concat_entries(
        words.vocabulary, np.arange(len(words.vocabulary))
    )
    last_bytes = buffer[word_offsets[1:] - 1]
    is_boundary = np.arange(len(word_offsets)) % _PHRASE_WORDS == 0
    is_boundary[1:] |= (last_bytes <= ord(" ")) | (last_bytes >= 0x80)
    is_boundary[-1] = True
    phrases = (
        split_at_offsets(buffer, word_offsets[is_boundary])
        .cast(pa.large_string())
        .to_pylist()
    )
    ids = np.fromiter(chain.from_iterable(encoder.encode_all(phrases)), np.int32)

    lengths = np.fromiter(map(len, encoder.surfaces), np.int32)
    ids_by_word = split_at_offsets(
        ids,
        ids.itemsize * np.searchsorted(lengths_to_offsets(lengths[ids]), word_offsets),
    )
    buffer, word_offsets = concat_entries(ids_by_word, words.codes)
    ids = buffer.view(np.int32)
    return ids, word_offsets[words.offsets] // ids.itemsize, lengths[ids].cumsum()


class _Side(NamedTuple):
    """One tokenizer's output for a chunk: token ``ids``, document ``offsets``, and the indices of ``linked`` tokens."""

    ids: np.ndarray
    offsets: np.ndarray
    linked: np.ndarray

    @classmethod
    def unpack(cls, payload: bytes, doc_lengths: np.ndarray) -> "_Side":
        tokens = _TOKENS.unpack(payload)
        return cls(
            tokens["id"].astype(np.int32),
            lengths_to_offsets(doc_lengths),
            np.flatnonzero(tokens["ends_group"] > 0),
        )

    def pack(self) -> bytes:
        return _TOKENS.pack(
            {
                "id": self.ids,
                "ends_group": np.bincount(self.linked, minlength=len(self.ids)),
            }
        )

    @property
    def link_offsets(self) -> np.ndarray:
        return np.searchsorted(self.linked, self.offsets)

    def columns(self, prefix: str) -> dict[str, pa.Array]:
        local_indices = self.linked - np.repeat(
            self.offsets[:-1], np.diff(self.link_offsets)
        )
        return {
            f"{prefix}_ids": pa.ListArray.from_arrays(self.offsets, self.ids),
            f"{prefix}_links": pa.ListArray.from_arrays(
                self.link_offsets, local_indices.astype(np.int32)
            ),
        }


def _align_texts(
    files: tuple[TokenizerFile, TokenizerFile], texts: pa.Array
) -> tuple[_Side, _Side]:
    words = split_before_spaces(texts)
    ids, offsets, ends_by_side = zip(
        *(_encode_with_offsets(encoder, words) for encoder in _build_encoders(*files))
    )
    boundary_counts = np.zeros(ends_by_side[0].max(initial=0) + 1, np.int8)
    for token_ends in ends_by_side:
        boundary_counts[token_ends] += 1
    linked_indices = (
        np.flatnonzero(boundary_counts[token_ends] == 2) for token_ends in ends_by_side
    )
    return tuple(map(_Side, ids, offsets, linked_indices))


def _spill_chunks(
    files: Broadcast, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, chunk_bytes):
        a, b = _align_texts(files.value, docs["text"])
        runs = build_spill_runs(
            a.ids[a.linked], b.ids[b.linked], parent_indices(a.link_offsets), len(docs)
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "sizes": [
                    _SIZES.pack({"a": np.diff(a.offsets), "b": np.diff(b.offsets)})
                ],
                "a": [a.pack()],
                "b": [b.pack()],
                "directories": [[run.directory for run in runs]],
                "postings": [[run.postings for run in runs]],
            }
        )


@lru_cache
def _build_id_strings(num_bits: int) -> pa.Array:
    return pa.array(
        [b"%d," % token_id for token_id in range(2**num_bits)], pa.large_binary()
    )


def _format_alignment_groups(a: _Side, b: _Side) -> pa.Array:
    """Format each document's groups as comma-separated ids, with ``|`` between A and B and ``;`` between groups."""
    group_ends = a.linked + b.linked + 2
    a_ends = group_ends - np.diff(b.linked, prepend=-1)
    is_side_boundary = np.zeros(len(a.ids) + len(b.ids) + 1, bool)
    is_side_boundary[a_ends] = is_side_boundary[group_ends] = True
    is_b = np.logical_xor.accumulate(is_side_boundary[:-1])
    ids = np.empty(len(is_b), np.int32)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a.ids, b.ids

    buffer, offsets = concat_entries(
        _build_id_strings(int(ids.max(initial=0)).bit_length()), ids
    )
    buffer = buffer.copy()
    buffer[offsets[a_ends] - 1], buffer[offsets[group_ends] - 1] = ord("|"), ord(";")
    return pa.array(
        [
            text[:-1]
            for text in split_at_offsets(
                buffer, offsets[a.offsets + b.offsets]
            ).to_pylist()
        ],
        pa.string(),
    )


def _read_documents(
    counts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        doc_lengths, runs = _SIZES.unpack(chunk["sizes"]), list(
            map(SpillRun, chunk["directories"], chunk["postings"])
        )
        a, b = (_Side.unpack(chunk[side], doc_lengths[side]) for side in "ab")
        n_best, count_sum = counts.value.contributions(runs, len(chunk["doc_ids"]))
        columns = {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            **a.columns("a"),
            **b.columns("b"),
        }
        yield pa.record_batch(
            {
                **columns,
                "groups": _format_alignment_groups(a, b),
                "n_best": n_best,
                "count_sum": count_sum,
            }
        )


def align_tokenizers(
    docs_df: DataFrame,
    a_path: str,
    b_path: str,
    chunk_bytes: int = SLICE_BYTES,
    fan_in: int = FAN_IN,
) -> Alignment:
    """Encode each full ``text`` once per tokenizer, and count token links across the corpus.

    Each row of ``docs_df`` produces one row in ``documents``, with its ``doc_id`` and:

    - ``a_ids`` and ``b_ids``: token ids without special tokens (special-token strings are encoded as plain text);
    - ``a_links`` and ``b_links``: the index in those lists of each group's last token;
    - ``groups``: the alignment groups as a string, such as ``7,8|3;9|4,5``;
    - ``n_best``: the number of links whose pair has the highest count for its B id, including ties;
    - ``count_sum``: the sum of the corpus-wide pair counts over the document's links.

    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers. Supported
    tokenizers round-trip all valid UTF-8 without U+2581, which B treats as a space. Every row is counted,
    including duplicates and rows with a null id, and long texts are not truncated. Other columns are ignored,
    and the input may be empty.

    The merged counts are broadcast. In a linked pair, one token is a suffix of the other, so there are at most
    two pairs per byte of the two vocabularies, regardless of corpus size.
    """
    spark = docs_df.sparkSession
    files = (TokenizerFile.read(a_path), TokenizerFile.read(b_path))
    if any(len(encoder.surfaces) > 2**ID_BITS for encoder in _build_encoders(*files)):
        raise ValueError(f"A tokenizer may have at most {2**ID_BITS} ids.")
    ship_package(spark)
    spill_chunks = partial(
        _spill_chunks,
        spark.sparkContext.broadcast(files),
        min(chunk_bytes, SLICE_BYTES),
    )
    valid_text = F.when(
        F.is_valid_utf8("text") & ~F.col("text").contains(SPACE_MARK), F.col("text")
    ).alias("text")
    spilled_df = docs_df.select(F.col("doc_id").cast("bigint"), valid_text).mapInArrow(
        spill_chunks, _CHUNK_SCHEMA
    )
    chunks_df = materialize_with_row_numbers(spilled_df, "chunk", **BLOCK_WRITE_OPTIONS)

    pairs_df = materialize(count_pairs(chunks_df, fan_in))
    counts = spark.sparkContext.broadcast(MergedCounts.of(pairs_df.toArrow()))
    return Alignment(
        chunks_df.mapInArrow(partial(_read_documents, counts), _DOCUMENT_SCHEMA),
        pairs_df,
    )
