"""Compressed on-disk storage for token ids, with random access by document.

Each document is one zstandard frame. Short documents have too little context to compress well
on their own, so all frames share a dictionary trained on serialized id arrays.

A store is a directory containing:

- ``data/part-*.bin``: ``MAGIC``, the dictionary's SHA-256, then frames of little-endian ids. Reading the
  files in name order yields the documents in ascending ``doc_id`` order.
- ``index``: a Parquet table with the file, offset and length of every frame.
- ``dictionary.zstd``, and ``manifest.json`` with the dictionary hash, the id width and each file's global
  token offset. The manifest is written last, so an incomplete store cannot be read.
"""

import hashlib
import json
import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.numeric import nested_literal
from creditloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from creditloom.llm.samples import SEED, bounded_sample, sampling_hash
from creditloom.llm.texts import as_bytes, slice_batches
from creditloom.llm.tokenization import Encoder, TokenizerFile, worker_cache
from creditloom.llm.workers import create_task_file, open_file, ship_package
from creditloom.scale import get_shuffle_partitions
from creditloom.sources.storage import exists, qualify_path, read_file, write_file

MAGIC = b"TOKZSTD1"
DICTIONARY_BYTES = 64 * 2**10
DICTIONARY_DOCUMENTS = 2000
SHORT_TEXT_BYTES = 8 * 2**10
COMPRESSION_LEVEL = 3

_READ_TOKENS = 2**20
_MAX_DOC_ID = 2**63 - 1
_FRAMES_SCHEMA = "doc_id bigint, part int, n_tokens bigint, frame binary"
_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, start_in_file bigint, n_tokens bigint"


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _TokenSerializer(NamedTuple):
    tokenizer: TokenizerFile
    end_id: int
    id_bytes: int

    def serialize(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids followed by ``end_id``, in the on-disk dtype."""
        cache = worker_cache(self.tokenizer, _pack_ids)
        pieces = cache.encoder.cut(texts)
        encoded = [
            *cache.look_up(as_bytes(pieces.vocabulary)),
            _pack_ids([self.end_id]),
        ]
        piece_ids = np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{self.id_bytes}")
        piece_lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4

        codes = np.insert(pieces.codes, pieces.offsets[1:], len(encoded) - 1)
        lengths = piece_lengths[codes]
        ids = piece_ids[
            concat_ranges(lengths_to_offsets(piece_lengths)[codes], lengths)
        ]
        text_offsets = lengths_to_offsets(lengths)[
            pieces.offsets + np.arange(len(texts) + 1)
        ].tolist()
        return [ids[start:end] for start, end in zip(text_offsets, text_offsets[1:])]


def _zstandard_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _train_dictionary(
    docs: DataFrame, serializer: _TokenSerializer, max_docs: int
) -> bytes:
    """Train a dictionary on a sample of short texts, falling back to their raw ids if the sample is too small."""
    short_docs = docs.filter(F.octet_length("text").between(1, SHORT_TEXT_BYTES))
    sample = bounded_sample(
        short_docs,
        max_docs,
        sampling_hash(SEED, "doc_id", F.octet_length("text")),
        docs.count(),
    )
    batches = slice_batches(sample.toArrow().to_batches())
    arrays = [
        ids.tobytes()
        for batch in batches
        for ids in serializer.serialize(batch["text"])
    ]
    if sum(map(len, arrays)) <= 4 * DICTIONARY_BYTES:
        return b"".join(arrays)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, arrays, k=256, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compute_id_boundaries(docs: DataFrame, files: int) -> np.ndarray:
    """Compute ``doc_id`` bounds for balanced range partitions. ``repartitionByRange`` would tokenize twice."""
    percentiles = nested_literal([i / files for i in range(files)], "array<double>")
    quantiles = F.percentile_approx(
        F.coalesce("doc_id", F.lit(_MAX_DOC_ID)), percentiles, 20 * files
    )
    return np.array((docs.agg(quantiles).first()[0] or [])[1:], np.int64)


def _assign_partitions(
    doc_ids: pa.Array, frames: list[bytes], boundaries: np.ndarray
) -> np.ndarray:
    """Return each frame's partition id. Boundary ids are spread across adjacent partitions in checksum order."""
    ids = doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
    partitions, last_partitions = (
        np.searchsorted(boundaries, ids, side) for side in ("left", "right")
    )
    can_spread = (partitions < last_partitions) & (
        (ids < _MAX_DOC_ID) | doc_ids.is_null().to_numpy(zero_copy_only=False)
    )
    for row in np.flatnonzero(can_spread):
        partitions[row] += (
            zlib.crc32(frames[row]) * (last_partitions[row] - partitions[row] + 1) >> 32
        )
    return partitions.astype(np.int32)


def _compress_documents(
    docs: DataFrame,
    serializer: _TokenSerializer,
    dictionary: bytes,
    boundaries: np.ndarray,
) -> DataFrame:
    broadcast_serializer = docs.sparkSession.sparkContext.broadcast(serializer)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            _zstandard_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        for batch in slice_batches(batches):
            arrays = broadcast_serializer.value.serialize(batch["text"])
            frames = list(map(compressor.compress, arrays))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": _assign_partitions(batch["doc_id"], frames, boundaries),
                    "n_tokens": pa.array(map(len, arrays), pa.int64()),
                    "frame": pa.array(frames, pa.binary()),
                }
            )

    return docs.mapInArrow(compress, _FRAMES_SCHEMA)


def _write_frames(frames: DataFrame, folder_uri: str, header: bytes) -> DataFrame:
    """Write each partition to a file, and return the index rows."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as open_files:
            stream, tokens_written = None, 0
            for batch in batches:
                if stream is None:
                    name, stream = create_task_file(folder_uri, ".bin")
                    open_files.enter_context(stream).write(header)
                contents = as_bytes(batch["frame"])
                byte_offsets = stream.tell() + lengths_to_offsets(
                    np.fromiter(map(len, contents), np.int64)
                )
                token_offsets = tokens_written + lengths_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                stream.writelines(contents)
                tokens_written = token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(name, len(batch)),
                        "offset": byte_offsets[:-1],
                        "length": np.diff(byte_offsets),
                        "start_in_file": token_offsets[:-1],
                        "n_tokens": batch["n_tokens"],
                    }
                )

    return frames.mapInArrow(write_partition, _INDEX_SCHEMA)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    files: int | None = None,
    dictionary_documents: int = DICTIONARY_DOCUMENTS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write a store to ``folder``, which must not exist.

    ``files`` defaults to the number of shuffle partitions. The dictionary is trained on at most
    ``dictionary_documents`` texts. Only compressed frames are shuffled.

    A null or empty text is stored as just ``end_id``. No rows are dropped: null ``doc_id`` values sort
    last, and rows with the same ``doc_id`` are ordered by frame checksum, which spreads a hot key
    across several files. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id.")
    ship_package(spark)
    docs, files = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ), files or get_shuffle_partitions(spark)
    tokenizer = TokenizerFile.read(tokenizer_path)
    serializer = _TokenSerializer(
        tokenizer,
        end_id,
        2 if max(Encoder(tokenizer).id_count, end_id + 1) <= 2**16 else 4,
    )
    dictionary, boundaries = run_concurrently(
        spark,
        lambda: _train_dictionary(docs, serializer, dictionary_documents),
        lambda: _compute_id_boundaries(docs, files),
    )
    digest = hashlib.sha256(dictionary)
    write_file(spark, f"{folder}/dictionary.zstd", dictionary)

    frames = _compress_documents(
        docs, serializer, dictionary, boundaries
    ).repartitionById(files, "part")
    ordered = frames.sortWithinPartitions(
        F.asc_nulls_last("doc_id"), F.crc32("frame"), "frame"
    )
    _write_frames(
        ordered, qualify_path(spark, f"{folder}/data"), MAGIC + digest.digest()
    ).write.parquet(f"{folder}/index")

    file_totals = sorted(
        read_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"))
        .collect()
    )
    file_starts = accumulate((row.tokens for row in file_totals), initial=0)
    manifest = {
        "dictionary_sha256": digest.hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer.content).hexdigest(),
        "id_bytes": serializer.id_bytes,
        "end_id": end_id,
        "file_starts": {
            row.file: start for row, start in zip(file_totals, file_starts)
        },
    }
    write_file(
        spark, f"{folder}/manifest.json", json.dumps(manifest, indent=1).encode()
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each document to its location in the data files."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into contiguous ranges that can each be fetched in one size-bounded read."""
    gaps = (
        index["offset"].to_numpy() - lengths_to_offsets(index["length"].to_numpy())[:-1]
    )
    block_ids = lengths_to_offsets(index["n_tokens"].to_numpy())[:-1] // _READ_TOKENS
    group_offsets = run_offsets(
        index["file"].dictionary_encode().indices.to_numpy(), gaps, block_ids
    ).tolist()
    return (index[start:end] for start, end in zip(group_offsets, group_offsets[1:]))


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None, packed: bool = False
) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    ``where`` is a predicate on the index, such as a ``doc_id`` filter; only matching frames are read.
    ``ids`` is an array, or binary little-endian uint32 values if ``packed`` is set. A mismatched
    dictionary or a corrupt frame fails the job.
    """
    ship_package(spark)
    manifest = json.loads(read_file(spark, f"{folder}/manifest.json"))
    dictionary = read_file(spark, f"{folder}/dictionary.zstd")
    data_uri = qualify_path(spark, f"{folder}/data")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its documents were compressed with."
        )
    header = MAGIC + bytes.fromhex(manifest["dictionary_sha256"])

    def decode_frames(
        rows: pa.RecordBatch, decompressor: zstandard.ZstdDecompressor
    ) -> pa.RecordBatch:
        name = rows["file"][0].as_py()
        byte_offsets = lengths_to_offsets(rows["length"].to_numpy()).tolist()
        with open_file(f"{data_uri}/{name}") as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{name} was not written with the dictionary of this store."
                )
            content = memoryview(
                file.read_at(byte_offsets[-1], rows["offset"][0].as_py())
            )
        arrays = [
            decompressor.decompress(content[start:end])
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        lengths = np.fromiter(map(len, arrays), np.int64) // manifest["id_bytes"]
        ids = np.frombuffer(b"".join(arrays), f"<u{manifest['id_bytes']}").astype("<i4")
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        if packed:
            column = pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)],
            )
        else:
            column = pa.ListArray.from_arrays(offsets, ids)
        starts = rows["start_in_file"].to_numpy() + manifest["file_starts"][name]
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "start": starts,
                "n_tokens": lengths,
                "ids": column,
            }
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(_zstandard_dictionary(dictionary))
        return (
            decode_frames(rows, decompressor)
            for batch in batches
            for rows in _group_adjacent_frames(batch)
        )

    index = (
        read_index(spark, folder)
        if where is None
        else read_index(spark, folder).filter(where)
    )
    # Repartition for parallelism: the index is much smaller than the data, so its input splits yield too few tasks.
    partitioned = index.repartition(
        get_shuffle_partitions(spark),
        "file",
        F.floor(F.col("start_in_file") / _READ_TOKENS),
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )
