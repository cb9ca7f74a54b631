"""SentencePiece BPE model parser and exact backtracking encoder.

BPE starts from individual characters and repeatedly merges the adjacent pair that forms the highest-scoring
piece, breaking ties leftmost first. Until a merge crosses the boundary between two substrings, each merges
independently. A piece sequence is therefore the encoding of a text if and only if every adjacent pair is
the encoding of its own concatenation. That sequence is unique, and a longest-match-first search finds it
in linear time.
"""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick

SPACE_MARK = "▁"
MAX_CHECKED_PAIRS = 2**19
# Append to a serialized model to stop sentencepiece from prepending a space (dummy prefix) to each text.
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"

# Piece type enum values and field numbers from the SentencePiece protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_UNKNOWN_SURFACE = 44
# Required model settings, as description -> (message, field, default, expected value).
_REQUIREMENTS = {
    "be of the merge type": (_TRAINER, 3, 1, 2),
    "fall back to bytes": (_TRAINER, 35, 0, 1),
    "put spaces before words": (_TRAINER, 24, 0, 0),
    "encode characters as they are": (_NORMALIZER, 2, b"", b""),
    "start texts with a space": (_NORMALIZER, 3, 1, 1),
    "keep all white space": (_NORMALIZER, 4, 1, 0),
    "mark spaces": (_NORMALIZER, 5, 1, 1),
    "decode characters as they are": (_DENORMALIZER, 2, b"", b""),
}


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        byte, position = message[position], position + 1
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
        position += size
        yield field_number, message[position - size : position]


class PieceModel(NamedTuple):
    """A parsed model: ``ids`` and ``scores`` of normal pieces (with plain spaces), and the decoded bytes of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a ``.model`` file. Raise ``ValueError`` listing any unmet requirements for exact encoding."""
        messages = list(_fields(content))

        def get_setting(message: int, field: int, default: int | bytes) -> int | bytes:
            return dict(
                _fields(
                    b"".join(
                        payload for number, payload in messages if number == message
                    )
                )
            ).get(field, default)

        violations = [
            requirement
            for requirement, (*field_spec, expected) in _REQUIREMENTS.items()
            if get_setting(*field_spec) != expected
        ]
        ids = {}
        scores = {}
        byte_ids = {}
        unknown_id = 0
        surfaces = []
        for piece_id, piece in enumerate(
            dict(_fields(payload)) for field, payload in messages if field == _PIECE
        ):
            text, piece_type = piece[_TEXT].decode().replace(
                SPACE_MARK, " "
            ), piece.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                ids[text], (scores[text],) = piece_id, struct.unpack(
                    "<f", piece.get(_SCORE, bytes(4))
                )
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[ord(surfaces[-1])] = piece_id
            elif piece_type == _UNKNOWN:
                unknown_id = piece_id
                surfaces.append(get_setting(_TRAINER, _UNKNOWN_SURFACE, " ⁇ ".encode()))
            elif piece_type == _CONTROL:
                surfaces.append(b"")
            else:
                violations.append("have no user-defined or unused pieces")
        if (
            any(re.search("[^ ] ", text) for text in ids)
            or not set("".join(ids)) <= ids.keys()
        ):
            violations.append("build its pieces from single characters within words")
        if violations:
            raise ValueError(
                f"The SentencePiece model must {' and '.join(dict.fromkeys(violations))}."
            )
        return cls(ids, scores, byte_ids, unknown_id, surfaces)


class BacktrackingEncoder:
    """Exact BPE encoder that runs the merge algorithm on at most two pieces at a time."""

    def __init__(self, model: PieceModel):
        self.model = model
        # A piece is unreachable if running BPE on its own characters does not produce it.
        reachable = {piece for piece in model.ids if len(self._merged(piece)) == 1}
        self._shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 0, -1)
                    if piece[:end] in reachable
                ),
                None,
            )
            for piece in reachable
        }
        # Aho-Corasick reports matches by end position, so reverse both pieces and text to match by start position.
        self._automaton = ahocorasick.Automaton()
        for piece in reachable:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(MAX_CHECKED_PAIRS)(
            lambda left, right: self._merged(left + right) == [left, right]
        )

    def _merged(self, text: str) -> list[str]:
        """Run the reference BPE algorithm. It takes quadratic time, so it is only used on one or two pieces."""
        get_score = self.model.scores.get
        missing_score = float("-inf")
        symbols = list(text)
        scores = [
            get_score(text[i : i + 2], missing_score) for i in range(len(text) - 1)
        ]
        while scores and (best_score := max(scores)) > missing_score:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], missing_score)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], missing_score)
        return symbols

    def pieces(self, text: str) -> list[str]:
        """Split a non-empty text into pieces. Each out-of-vocabulary character becomes its own piece.

        Each step takes the longest match that is compatible with the previous piece. If there is none, the
        search backtracks one piece and marks the position as failed, so that no later match ends there.
        """
        last_index = len(text) - 1
        get_shorter_prefix = self._shorter.get
        are_compatible = self._are_compatible
        get_longest_match = dict(reversed(list(self._automaton.iter(text[::-1])))).get
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces = []
        position = 0
        piece = get_longest_match(last_index, text[0])
        while True:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not pieces or are_compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                if end > last_index:
                    return pieces
                position = end
                piece = get_longest_match(last_index - end, text[end])
            elif (piece := get_shorter_prefix(piece)) is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def encode(self, word: bytes) -> list[int]:
        """Encode a word from ``split_before_spaces`` to ids, using byte fallback for unknown characters."""
        pieces = self.pieces(word.decode(errors="replace").replace(SPACE_MARK, " "))
        ids = list(map(self.model.ids.get, pieces))
        if None not in ids:
            return ids
        fallback_ids = (
            map(self.model.byte_ids.get, piece.encode()) for piece in pieces
        )
        return [
            token_id
            for piece_id, byte_ids in zip(ids, fallback_ids)
            for token_id in (byte_ids if piece_id is None else [piece_id])
        ]
