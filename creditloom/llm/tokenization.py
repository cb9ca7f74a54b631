"""Load tokenizers and split texts into pre-tokens that can be encoded once and cached.

Texts are only split where this cannot change the tokens, so results match the underlying library exactly.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Generic, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditloom.llm.arrays import lengths_to_offsets, concat_ranges
from creditloom.llm.texts import EncodedWords, as_bytes, concat_entries, split_words

CACHE_ENTRIES = 600_000
MAX_CACHED_BYTES = 64

# Normalizer and pre-tokenizer config for lowercase BPE with end-of-word markers, as serialized in tokenizer files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Pre-tokenizer config for byte-level BPE, which attaches a space to the following word.
_BYTE_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}

# Printable ASCII and Latin letters, which are already normalized and which every library classifies and
# lowercases identically. Excludes "<", which starts special tokens, and the dotted capital I.
_PLAIN_WORD = re.compile("^[!-;=-~\u00c0-\u012f\u0131-\u017f]+$")
_BEFORE_SINGLE_SPACE = re.compile(rb"(?<=[!-~])(?= [!-~])")
_SINGLE_SPACE = re.compile(rb"(?<=[!-~]) (?=[!-~])")
# Byte-level models map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_INVISIBLE_BYTES)}

Value = TypeVar("Value")


class TokenizerFile(NamedTuple):
    """The contents of a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the file on the driver; executors receive it by broadcast."""
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
        return cls(Path(path).suffix, Path(path).read_bytes())


def _split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """Split on whitespace, then lowercase and pre-tokenize only the distinct words that match ``_PLAIN_WORD``."""
    words = split_words(texts)
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD.pattern)
    lowercased = pc.utf8_lower(pc.if_else(is_plain, words.vocabulary, ""))
    delimited = pc.replace_substring_regex(lowercased, _WORD_PATTERN, r" \0")
    pieces = split_words(pc.if_else(is_plain, delimited, words.vocabulary))
    lengths = np.diff(pieces.offsets)[words.codes]
    codes = pieces.codes[concat_ranges(pieces.offsets[words.codes], lengths)]
    return EncodedWords(
        pieces.vocabulary, codes, lengths_to_offsets(lengths)[words.offsets]
    )


def _to_encoded_words(pieces: list[list[bytes]]) -> EncodedWords:
    list_array = pa.array(pieces, pa.large_list(pa.large_binary()))
    encoded = list_array.values.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), list_array.offsets.to_numpy()
    )


def _split_before_single_spaces(texts: pa.Array) -> EncodedWords:
    return _to_encoded_words(
        [_BEFORE_SINGLE_SPACE.split(text) for text in as_bytes(texts)]
    )


def _split_on_single_spaces(texts: pa.Array) -> EncodedWords:
    return _to_encoded_words([_SINGLE_SPACE.split(text) for text in as_bytes(texts)])


def _keep_unsplit(texts: pa.Array) -> EncodedWords:
    return _to_encoded_words([[text] for text in as_bytes(texts)])


def _select_splitter(config: dict) -> Callable[[pa.Array], EncodedWords]:
    for token in config["added_tokens"]:
        has_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if has_options or not re.fullmatch(r"<\S+", token["content"]):
            return _keep_unsplit
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")) == (
        _WORD_NORMALIZERS,
        _WORD_PRE_TOKENIZERS,
    ):
        return _split_lowercase_words
    return (
        _split_before_single_spaces
        if not normalizer and pre_tokenizer == _BYTE_PRE_TOKENIZER
        else _keep_unsplit
    )


def _select_sentencepiece_splitter(
    processor: SentencePieceProcessor,
) -> Callable[[pa.Array], EncodedWords]:
    """Select the space splitter if the model adds a prefix space to every text and no merge crosses a word boundary.

    Only BPE models, detected by their integer rank scores, qualify. Unigram score rounding depends on earlier words.
    """
    ids = list(range(processor.vocab_size()))
    is_bpe = all(score.is_integer() for score in processor.get_score(ids))
    has_word_prefix = (
        processor.normalize("a b") == "▁a▁b"
        and processor.piece_to_id("▁") != processor.unk_id()
    )
    spans_words = any(
        re.search("[^▁]▁| ", piece) for piece in processor.id_to_piece(ids)
    )
    return (
        _split_on_single_spaces
        if is_bpe and has_word_prefix and not spans_words
        else _keep_unsplit
    )


def _load_tokenizer(file: TokenizerFile) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class SupportsEncode(Protocol):
    def encode(self, piece: bytes, /) -> list[int]:
        """Return the token ids of a piece of text that can be encoded independently."""


class Encoder:
    """A loaded tokenizer. ``cut`` splits texts into pre-tokens, or leaves them whole if no safe split is known."""

    def __init__(self, file: TokenizerFile):
        if file.suffix == ".model":
            processor = SentencePieceProcessor(model_proto=file.content)
            self.cut = _select_sentencepiece_splitter(processor)
            self.id_count = processor.vocab_size()
            self._encode_text = processor.encode
            return
        tokenizer = _load_tokenizer(file)
        self.cut = _select_splitter(json.loads(file.content))
        self.id_count = max(tokenizer.get_vocab().values()) + 1
        self._encode_text = lambda text: tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )[0].ids
        self._merge = tokenizer.model.tokenize

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece from ``cut``. Plain pre-tokens are already normalized and go directly to the model."""
        text = piece.decode(errors="replace")
        if self.cut is _split_lowercase_words and _PLAIN_WORD.match(text):
            byte_level_text = (
                text
                if text.isascii()
                else piece.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            return [token.id for token in self._merge(byte_level_text)]
        return self._encode_text(text)


class ByteLevelEncoder:
    """A byte-level BPE tokenizer that treats special tokens as plain text. ``surfaces`` maps ids to their bytes."""

    def __init__(self, file: TokenizerFile):
        if (
            file.suffix != ".json"
            or _select_splitter(json.loads(file.content))
            is not _split_before_single_spaces
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE that leaves texts unnormalised."
            )
        self._tokenizer = _load_tokenizer(file)
        self._tokenizer.encode_special_tokens = True
        vocab = self._tokenizer.get_vocab()
        unicode_to_byte = {code: byte for byte, code in _BYTE_TO_UNICODE.items()}
        self.surfaces = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            self.surfaces[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", errors="replace"
            )
        if len({surface for surface in self.surfaces if len(surface) == 1}) < 256:
            raise ValueError(
                "The byte-level tokenizer must have an entry for every byte."
            )

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class PieceCache(Generic[Value]):
    """A cache of ``convert(ids)`` results for recently used pre-tokens.

    Entries are stored in two generations. When the young generation fills up, the old one is evicted,
    which retains recently used entries and keeps memory bounded.
    """

    def __init__(
        self,
        encoder: SupportsEncode,
        convert: Callable[[list[int]], Value],
        capacity: int = CACHE_ENTRIES,
    ):
        self.encoder = encoder
        self._convert = convert
        self._generation_size = capacity // 2
        self._young: dict[bytes, Value] = {}
        self._old: dict[bytes, Value] = {}

    def __len__(self) -> int:
        return len(self._young) + len(self._old)

    def look_up(self, pieces: Sequence[bytes]) -> list[Value]:
        """Return the value for each piece, encoding only those missing from both generations."""
        values = list(map(self._young.get, pieces))
        for i in [i for i, value in enumerate(values) if value is None]:
            piece = pieces[i]
            values[i] = (
                self._old.pop(piece)
                if piece in self._old
                else self._convert(self.encoder.encode(piece))
            )
            if len(piece) <= MAX_CACHED_BYTES:
                self._young[piece] = values[i]
        if len(self._young) >= self._generation_size:
            self._young, self._old = {}, self._young
        return values


@lru_cache(maxsize=1)
def worker_cache(
    file: TokenizerFile, convert: Callable[[list[int]], Value]
) -> PieceCache[Value]:
    """Return the per-process cache, which stays warm across tasks."""
    return PieceCache(Encoder(file), convert)


def packed_ids(ids: list[int]) -> bytes:
    """Pack token ids as 32-bit integers for compact caching."""
    return array("i", ids).tobytes()


def encode_with_cache(
    cache: PieceCache[bytes], words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts using a cache of ``packed_ids``, returning the flattened token ids and per-text offsets."""
    content, offsets = concat_entries(
        pa.array(cache.look_up(as_bytes(words.vocabulary)), pa.large_binary()),
        words.codes,
    )
    return content.view(np.int32), offsets[words.offsets] // 4
