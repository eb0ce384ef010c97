"""Parse a SentencePiece model file and build an equivalent tokenizer with the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from loadcast.llm.character_map import CharacterMap

MARKER = "▁"

# Field numbers of the model's protocol buffer messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types defined by SentencePiece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model. Only unigram and BPE models with word-start markers are supported."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if (
            algorithm not in (_UNIGRAM, _BPE)
            or trainer.get(_MARKER_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        return cls(
            pieces=[
                Piece(
                    entry[_TEXT].decode(),
                    *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
                    PieceType(entry.get(_KIND, 1)),
                )
                for entry in entries
            ],
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text[3:-1])
            special_surfaces = {
                PieceType.UNKNOWN: self.unknown_surface,
                PieceType.CONTROL: "",
            }
            return special_surfaces.get(
                piece.kind, piece.text.replace(MARKER, " ")
            ).encode()

        return list(map(decode_piece, self.pieces))

    def mapping(self) -> CharacterMap | None:
        """Return the character normalization map, if any. User-defined pieces are not normalized."""
        protected = (
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        )
        return (
            CharacterMap(self.character_map, protected) if self.character_map else None
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer from the whitespace rules, word marker, model and byte fallback setting.

        The character map must already have been applied to its input.
        """
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        steps = []
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        tokenizer.normalizer = normalizers.Sequence(steps)
        splitters = [
            pre_tokenizers.Metaspace(MARKER, prepend_scheme="never", split=False)
        ]
        if self.is_unigram and self.byte_fallback:
            # Prevent literal text such as "<0x41>" from being tokenized as a byte piece.
            splitters.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        return tokenizer

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model. Reserved pieces get a leading space so they never match pre-tokenized text."""
        scores = [
            piece.score for piece in self.pieces if piece.kind == PieceType.NORMAL
        ]
        vocab = []
        for text, score, piece_type in self.pieces:
            if piece_type == PieceType.BYTE:
                score = min(scores)
            elif piece_type == PieceType.USER_DEFINED:
                score = len(text) * max(*scores, 0) - 0.1
            elif piece_type != PieceType.NORMAL:
                text = f" {text}"
            vocab.append((text, score))
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, with a merge for every pair of pieces whose concatenation is also a piece.

        Merges are ranked by the merged piece's score, with ties going to the longer piece.
        """
        if any(piece.kind == PieceType.USER_DEFINED for piece in self.pieces):
            raise ValueError("BPE models with user-defined pieces are not supported")
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (text[:split_at], text[split_at:])
            for text in sorted(scores, key=lambda text: (-scores[text], -len(text)))
            for split_at in range(len(text) - 1, 0, -1)
            if text[:split_at] in scores and text[split_at:] in scores
        ]
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protocol buffer message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        elif wire_type in (1, 2, 5):
            yield number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )
        else:
            raise ValueError("not a SentencePiece model")


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("not a SentencePiece model")
