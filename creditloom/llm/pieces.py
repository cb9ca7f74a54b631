"""SentencePiece encoding and decoding that exactly match the sentencepiece library.

Both are narrow transformations. Pieces never cross the start of a word, so a task encodes each distinct
word once per slice, and a bounded per-worker cache holds the frequent words.
"""

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import bounded_slices, lengths_to_offsets
from creditloom.llm.piece_model import BacktrackingEncoder, PieceModel
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.texts import (
    as_bytes,
    concat_entries,
    split_at_offsets,
    split_before_spaces,
    make_text_udf,
)
from creditloom.llm.tokenization import (
    PieceCache,
    TokenizerFile,
    encode_with_cache,
    packed_ids,
)
from creditloom.llm.workers import ship_package
from creditloom.operators.columns import prevent_filter_pushdown

_SLICE_IDS = 2**20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@lru_cache(maxsize=1)
def _build_word_cache(model_bytes: bytes) -> PieceCache[bytes]:
    return PieceCache(BacktrackingEncoder(PieceModel.parse(model_bytes)), packed_ids)


def _make_encode_fn(
    spark: SparkSession, model_path: str
) -> Callable[[pa.Array], pa.Array]:
    content = TokenizerFile.read(model_path).content
    PieceModel.parse(content)
    broadcast_model = spark.sparkContext.broadcast(content)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encode_with_cache(
            _build_word_cache(broadcast_model.value), split_before_spaces(texts)
        )
        return pa.ListArray.from_arrays(offsets, ids)

    return encode


def with_piece_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column with the encoding of the full ``text``, without BOS or EOS ids.

    Only BPE models with byte fallback and no normalisation are supported; others raise ``ValueError``.
    Null or empty text has no ids. Special tokens such as "<s>" are treated as plain text. Runtime is linear
    in text length, even for text without spaces. Duplicate rows are preserved, other columns pass through
    unless named ``ids``, and the input may be empty.
    """
    ids = prevent_filter_pushdown(
        make_text_udf(_make_encode_fn(docs.sparkSession, model_path), "array<int>")(
            "text"
        )
    )
    return unpack_row_struct(pack_row_struct(docs, ids=ids), {"ids": F.col("ids")})


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))


class _Decoder:
    def __init__(self, model_path: str):
        model = PieceModel.parse(TokenizerFile.read(model_path).content)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._starts_word = np.zeros(len(model.surfaces), bool)
        self._starts_word[
            [piece_id for piece, piece_id in model.ids.items() if piece.startswith(" ")]
        ] = True

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(_lengths(id_lists))
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        content, byte_offsets = concat_entries(self._surfaces, ids)

        # Split at control ids so that bytes on either side are not decoded as one character.
        is_control = self._is_control[ids]
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        segments = pa.array(
            map(
                _decode_utf8,
                as_bytes(split_at_offsets(content, byte_offsets[boundaries])),
            ),
            pa.string(),
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments), ""
        )

        non_control_positions = np.flatnonzero(np.append(~is_control, True))
        first_ids = np.append(ids, self._unknown_id)[
            non_control_positions[np.searchsorted(non_control_positions, offsets[:-1])]
        ]
        return pc.if_else(
            self._starts_word[first_ids],
            pc.binary_replace_slice(texts, 0, 1, ""),
            texts,
        )


def _lengths(id_lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()


def with_decoded_text(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode arbitrary ``ids`` into a ``decoded`` column, stripping the leading space added by encoding.

    Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. Null and out-of-range ids
    decode as the unknown piece. A null or empty list decodes to an empty string. A round trip is lossless,
    except that U+2581, the model's space marker, becomes a space.
    Other columns pass through unless named ``decoded``, and the input may be empty.
    """
    spark = encoded_df.sparkSession
    ship_package(spark)
    decoder = spark.sparkContext.broadcast(_Decoder(model_path))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        row_slices = bounded_slices(_lengths(id_lists), _SLICE_IDS) or [slice(0, 0)]
        return pa.concat_arrays(
            [decoder.value.decode(id_lists[row_slice]) for row_slice in row_slices]
        )

    return unpack_row_struct(
        pack_row_struct(encoded_df, decoded=decode("ids")),
        {"decoded": F.col("decoded")},
    )


def with_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Fuse ``with_piece_ids`` and ``with_decoded_text``, using one Python worker per task instead of two."""
    spark = docs.sparkSession
    encode = _make_encode_fn(spark, model_path)
    decoder = spark.sparkContext.broadcast(_Decoder(model_path))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.value.decode(ids)], ["ids", "decoded"]
        )

    round_trip_col = make_text_udf(
        encode_and_decode, "struct<ids array<int>, decoded string>"
    )("text")
    return unpack_row_struct(
        pack_row_struct(docs, both=round_trip_col),
        {"ids": F.col("both.ids"), "decoded": F.col("both.decoded")},
    )
