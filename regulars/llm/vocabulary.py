"""SentencePiece model vocabulary and transition scores between pieces."""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

# The meta symbol SentencePiece uses to represent a space.
SPACE_SIGN = "▁"

# Sentinel piece ID for the start of the text or an out-of-vocabulary character.
NO_PIECE = -1

# Field numbers and enum values in the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_WHITESPACE_AS_SUFFIX_FIELD = 24
_ADD_DUMMY_PREFIX_FIELD = 3

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Lookup tables for a unigram or BPE model. Pieces are stored with literal spaces.

    A unigram model scores each piece by its log probability. BPE scores only define merge priority,
    so summing them is meaningless. However, a sequence is a valid BPE encoding if and only if every
    adjacent pair is the BPE encoding of its own text. A transition therefore scores 0 for a valid
    pair and -inf otherwise, so the best path matches SentencePiece's encoding for both model types.
    """

    def __init__(self, model: bytes):
        self.model = model
        processor = self.processor()
        model_fields = dict(_iter_protobuf_fields(model))
        trainer_spec = dict(_iter_protobuf_fields(model_fields.get(_TRAINER, b"")))
        piece_types = [
            dict(_iter_protobuf_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for field_number, piece in _iter_protobuf_fields(model)
            if field_number == _PIECES
        ]
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer_spec.get(_WHITESPACE_AS_SUFFIX_FIELD) or {
            _USER_DEFINED,
            _UNUSED,
        } & set(piece_types):
            raise ValueError(
                "space suffixes, and user-defined or unused pieces, aren't supported"
            )

        self.is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self.adds_prefix = bool(
            dict(_iter_protobuf_fields(model_fields.get(_NORMALIZER, b""))).get(
                _ADD_DUMMY_PREFIX_FIELD, 1
            )
        )
        self.unknown_id = processor.unk_id()
        self.byte_ids = [i for i in range(len(piece_types)) if processor.is_byte(i)]
        self.byte_ids.sort(key=processor.id_to_piece)
        self.pieces = [
            (
                processor.id_to_piece(i).replace(SPACE_SIGN, " ")
                if piece_type == _NORMAL
                else ""
            )
            for i, piece_type in enumerate(piece_types)
        ]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if piece}
        self.longest = max(map(len, self.ids))
        self.scores = [processor.get_score(i) for i in range(len(piece_types))]
        self.unknown_score = (
            min(self.scores[i] for i in self.ids.values()) - _UNKNOWN_PENALTY
        )
        self.word_pattern = _build_word_pattern(self.pieces)

        self.unfinished = {
            piece[:end] for piece in self.ids for end in range(len(piece))
        }
        self.endings = {
            text: self._endings(text) for text in self.unfinished | self.ids.keys()
        }
        self.halves = (
            [self._last_merge(piece) for piece in self.pieces] if self.is_bpe else []
        )

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def step_score(self, previous_id: int, piece_id: int) -> float:
        if not self.is_bpe:
            return self.scores[piece_id]
        is_reachable = self.halves[piece_id] is not None
        is_valid = is_reachable and (
            previous_id == NO_PIECE or self._stay_apart(previous_id, piece_id)
        )
        return 0.0 if is_valid else -math.inf

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece ID. Control IDs decode to empty bytes."""
        surfaces = [piece.encode() for piece in self.pieces]
        surfaces[self.unknown_id] = self.processor().decode([self.unknown_id]).encode()
        for value, byte_id in enumerate(self.byte_ids):
            surfaces[byte_id] = bytes([value])
        return surfaces

    def _endings(self, text: str) -> tuple[tuple[int, int], ...]:
        """Return the ID and length of each piece that is a suffix of ``text``, longest first."""
        suffixes = (text[start:] for start in range(len(text)))
        return tuple(
            (self.ids[suffix], len(suffix)) for suffix in suffixes if suffix in self.ids
        )

    def _last_merge(self, piece: str) -> tuple[int, ...] | None:
        """Return the ID pair of the piece's final merge, () for a character, None if unreachable."""
        symbols = list(piece)
        merged_ids = ()
        last_score = math.inf
        while len(symbols) > 1:
            merges = [
                (self.scores[self.ids[left + right]], -index)
                for index, (left, right) in enumerate(pairwise(symbols))
                if left + right in self.ids
            ]
            if not merges:
                return None
            score, neg_index = max(merges)
            pair = slice(-neg_index, 2 - neg_index)
            if score > last_score or not all(
                symbol in self.ids for symbol in symbols[pair]
            ):
                raise ValueError(
                    f"the piece {piece!r} isn't made of pieces that rank before it"
                )
            merged_ids = tuple(self.ids[symbol] for symbol in symbols[pair])
            last_score = score
            symbols[pair] = ["".join(symbols[pair])]
        return merged_ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge spans the two pieces' boundary by undoing their merges in reverse.

        Merges are applied in descending score order, with ties broken from left to right.
        """
        scores, merge_pairs = self.scores, self.halves
        undone_priority = (-math.inf, 0)
        while True:
            spanning_id = self.ids.get(self.pieces[left] + self.pieces[right])
            if spanning_id is not None and (scores[spanning_id], 1) > undone_priority:
                return False
            if merge_pairs[left] and not (
                merge_pairs[right] and scores[right] <= scores[left]
            ):
                undone_priority = (scores[left], 2)
                left = merge_pairs[left][1]
            elif merge_pairs[right]:
                undone_priority = (scores[right], 0)
                right = merge_pairs[right][0]
            else:
                return True


def _build_word_pattern(pieces: list[str]) -> re.Pattern:
    """Build a pre-tokenization regex matching spaces, then punctuation, then other characters.

    No piece spans a match boundary: the first two character classes are expanded to include every
    character that precedes one of their members in any piece, so a piece never moves from a later
    class to an earlier one. Seed characters whose closure contains ASCII letters are excluded.
    """
    predecessors = defaultdict(set)
    for piece in pieces:
        for left, right in pairwise(piece):
            predecessors[right].add(left)

    def expand_char_class(seeds: str) -> set[str]:
        members = set()
        for closure in map(set, seeds):
            while (
                new_chars := set().union(*(predecessors[char] for char in closure))
                - closure
            ):
                closure |= new_chars
            if closure.isdisjoint(string.ascii_letters):
                members |= closure
        return members

    def escape_char_class(chars: set[str]) -> str:
        """Escape ``chars``, adding SPACE_SIGN (never in the input) to avoid an empty class."""
        return re.escape(SPACE_SIGN + "".join(sorted(chars)))

    spaces = expand_char_class(" ")
    delimiters = expand_char_class(string.whitespace + string.punctuation)
    return re.compile(
        f"[{escape_char_class(spaces)}]*[{escape_char_class(delimiters - spaces)}]*[^{escape_char_class(delimiters)}]*"
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
