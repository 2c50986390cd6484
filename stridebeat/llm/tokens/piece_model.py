"""Parse a SentencePiece model file and convert it to a `tokenizers` tokenizer."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protocol Buffers wire types.
_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5


class Piece(NamedTuple):
    """A vocabulary entry, whose index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised `ModelProto`. The literals are its field numbers and defaults."""
        fields = _parse_protobuf_message(content)
        trainer, normaliser = (
            _values(b"".join(fields[field_number])) for field_number in (2, 3)
        )
        if trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE) or trainer.get(24):
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        pieces = [
            Piece(
                entry[1].decode(),
                struct.unpack("<f", entry.get(2, bytes(4)))[0],
                entry.get(3, NORMAL),
            )
            for entry in map(_values, fields[1])
        ]
        return cls(
            pieces,
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            adds_prefix=bool(normaliser.get(3, True)),
            trims_spaces=bool(normaliser.get(4, True)),
        )

    def encodes_by_word(self) -> bool:
        """Return whether encoding word by word gives the same ids as encoding the whole text."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        can_split_on_spaces = self.trims_spaces or not self.character_map
        return self.adds_prefix and can_split_on_spaces and not spans_words

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its fallback piece, such as `<0x0A>`."""
        indexed_pieces = enumerate(self.pieces)
        return {
            int(piece.text[1:-1], 16): token_id
            for token_id, piece in indexed_pieces
            if piece.kind == BYTE
        }

    def tokenizer(self) -> Tokenizer:
        """Build a `Tokenizer` with the same normaliser, space marker, scores and byte fallback."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        steps = [decoders.ByteFallback(), decoders.Fuse()]
        if self.trims_spaces:
            steps.append(decoders.Replace(Regex(rf"\A{SPACE_MARKER}+"), ""))
        elif self.adds_prefix:
            steps.append(decoders.Strip(SPACE_MARKER, left=1))
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Replace(SPACE_MARKER, " ")]
        )
        return tokenizer

    def _name(self, piece: Piece) -> str:
        """Return a piece's token string. Tokens containing a space never match normalised text."""
        if piece.kind == UNKNOWN:
            return self.unknown_surface
        return f" {piece.text}" if piece.kind == CONTROL else piece.text

    def _unigram(self) -> models.Unigram:
        min_score = min(piece.score for piece in self.pieces if piece.kind == NORMAL)
        vocabulary = [
            (
                self._name(piece),
                piece.score if piece.kind in (NORMAL, USER_DEFINED) else min_score,
            )
            for piece in self.pieces
        ]
        unknown_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        return models.Unigram(vocabulary, unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the file does not store them.

        Two pieces merge if their concatenation is also a piece, highest score first.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split_index], text[split_index:])
            # The leftmost pair wins score ties, so prefer extending an already merged piece.
            for text in sorted(scores, key=lambda text: (-scores[text], -len(text)))
            for split_index in range(len(text) - 1, 0, -1)
            if text[:split_index] in scores and text[split_index:] in scores
        ]
        return models.BPE(
            {self._name(piece): token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_protobuf_message(content: bytes) -> dict[int, list]:
    """Parse a Protocol Buffers message into lists of integers or bytes, keyed by field number."""
    stream = BytesIO(content)
    fields = defaultdict(list)
    while stream.tell() < len(content):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            fields[field_number].append(_read_varint(stream))
            continue
        sizes = {_FIXED64: 8, _FIXED32: 4}
        size = _read_varint(stream) if wire_type == _DELIMITED else sizes.get(wire_type)
        if size is None or len(value := stream.read(size)) < size:
            raise ValueError("this is not a whole SentencePiece model")
        fields[field_number].append(value)
    return fields


def _values(content: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_message(content).items()
    }


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("this is not a whole SentencePiece model")
