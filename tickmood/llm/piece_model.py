"""A SentencePiece tokenizer that maps each piece back to its byte offsets in the source text."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor

from tickmood.llm.arrays import Ragged
from tickmood.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from tickmood.llm.tokens import CachedWordEncoder, encode_full_texts

# Field numbers and enum values in the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_USER_DEFINED, _BYTE = 4, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_BPE = 2
_CHARACTER_MAP = 2
_ADDS_LEADING_SPACE = 3
_REMOVES_EXTRA_SPACES = 4
_ESCAPES_SPACES = 5
# Appending this message to a serialized model clears its character map and disables its two whitespace rules.
_NO_NORMALIZATION = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADDS_LEADING_SPACE << 3,
        0,
        _REMOVES_EXTRA_SPACES << 3,
        0,
    ]
)


class PieceModel:
    """Normalises text while tracking alignment, segments it with SentencePiece, and maps pieces to source offsets."""

    def __init__(self, model_proto: bytes) -> None:
        model = _fields(model_proto)
        trainer_spec, normalizer_spec = (
            _parse_last_field_values(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPES_SPACES, True
        ):
            raise ValueError(
                "only models that mark a space before its word are supported"
            )
        pieces = [
            (piece[_PIECE_TEXT], piece.get(_PIECE_KIND))
            for piece in map(_parse_last_field_values, model[_PIECES])
        ]
        self._normalizer = Normalizer(
            (
                CharacterMap(normalizer_spec[_CHARACTER_MAP])
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            [text for text, kind in pieces if kind == _USER_DEFINED],
            bool(normalizer_spec.get(_ADDS_LEADING_SPACE, True)),
            bool(normalizer_spec.get(_REMOVES_EXTRA_SPACES, True)),
        )
        self._decoder = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )
        self._unknown = self._segmenter.unk_id()
        surfaces = [
            b"?" if kind == _BYTE else text.replace(SPACE_MARK.encode(), b" ")
            for text, kind in pieces
        ]
        self._widths = np.array(list(map(len, surfaces)), np.int32)
        has_multiword_pieces = any(
            b" " in surface.lstrip() or b"\n" in surface.lstrip()
            for surface in surfaces
        )
        has_byte_fallback = any(kind == _BYTE for _, kind in pieces)
        can_cache_words = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and has_byte_fallback
            and not has_multiword_pieces
        )
        self._memo = CachedWordEncoder(self._segment) if can_cache_words else None

    def encode(self, source: Ragged) -> tuple[Ragged, Ragged, Ragged]:
        """Tokenize UTF-8 texts, returning the token ids and the start and end byte offsets of each piece."""
        normalized, source_ends = self._normalizer.normalize(source)
        if self._memo:
            pieces = self._memo.encode(normalized.texts)
        else:
            pieces = encode_full_texts(
                self._segment, normalized.texts.as_binary(), at_once=16
            )
        unknown_idx = np.flatnonzero(pieces.values < 0)
        ids = pieces.values.copy()
        ids[unknown_idx] = self._unknown
        widths = self._widths[ids]
        widths[unknown_idx] = -pieces.values[unknown_idx]

        starts = normalized.origins[np.cumsum(widths) - widths]
        ends = np.roll(starts, -1)
        has_pieces = pieces.lengths > 0
        ends[pieces.offsets[1:][has_pieces] - 1] = source_ends[has_pieces]
        text_start = np.repeat(source.offsets[:-1].astype(np.int32), pieces.lengths)
        return tuple(
            Ragged(values, pieces.offsets)
            for values in (ids, starts - text_start, ends - text_start)
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text."""
        return [self._decoder.decode(row.tolist()) if len(row) else "" for row in ids]

    def _segment(self, texts: list[str]) -> list[list[int]]:
        """Tokenize normalised texts. Unknown pieces are encoded as their negated byte width, which their id would lose."""
        rows = self._segmenter.encode(texts, num_threads=1)
        for text, ids in zip(texts, rows):
            if self._unknown in ids:
                surfaces = (
                    piece.replace(SPACE_MARK, " ").encode()
                    for piece in self._segmenter.encode_as_pieces(text)
                )
                ids[:] = [
                    -len(surface) if token_id == self._unknown else token_id
                    for token_id, surface in zip(ids, surfaces)
                ]
        return rows


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into a list of values per field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _parse_last_field_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
