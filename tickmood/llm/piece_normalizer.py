"""SentencePiece text normalisation that maps each output byte to its source offset."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickmood.llm.arrays import Ragged, concat_ranges

SPACE_MARK = "▁"
_SPACE = 0x20


@dataclass(frozen=True)
class AlignedTexts:
    """UTF-8 texts, with each byte mapped to the start offset of its source span in the flat source buffer."""

    texts: Ragged
    origins: np.ndarray

    def where(self, mask: np.ndarray) -> AlignedTexts:
        """Filter the bytes and their source offsets by a boolean mask."""
        return (
            self
            if mask.all()
            else AlignedTexts(self.texts.where(mask), self.origins[mask])
        )

    def with_insertions(
        self,
        rows: np.ndarray,
        positions: np.ndarray,
        values: np.ndarray,
        origins: np.ndarray,
    ) -> AlignedTexts:
        """Return a copy with ``values`` inserted into ``rows``, before the given flat-buffer ``positions``."""
        lengths = self.texts.lengths + np.bincount(rows, minlength=len(self.texts))
        texts = Ragged.of_lengths(
            np.insert(self.texts.values, positions, values), lengths
        )
        return AlignedTexts(texts, np.insert(self.origins, positions, origins))


class CharacterMap:
    """Compiled replacement rules: a double-array trie over source bytes whose leaves point to replacement strings."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._has_leaf = (units & 0x100) > 0
        self._child_offset = (units >> 10) << ((units & 0x200) >> 6)
        self._leaf_value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def longest_matches(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (0 if none) and rule of the longest match starting at each byte.

        The trie is traversed one level at a time, vectorised over all character positions.
        """
        data = texts.values
        lengths = np.zeros(len(data), np.int32)
        rules = np.zeros(len(data), np.int32)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[texts.offsets] = True
        starts = np.flatnonzero(~_is_continuation_byte(data))
        nodes = np.full(len(starts), self._child_offset[0])
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            is_match = self._label[nodes ^ byte] == byte
            starts = starts[is_match]
            units = (nodes ^ byte)[is_match]
            depth = depth + 1
            nodes = units ^ self._child_offset[units]
            has_leaf = self._has_leaf[units]
            lengths[starts[has_leaf]], rules[starts[has_leaf]] = (
                depth,
                self._leaf_value[nodes[has_leaf]],
            )
            has_next_byte = ~is_text_boundary[starts + depth]
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]
        return lengths, rules

    def replacements(self, rules: np.ndarray) -> Ragged:
        """Return the replacement text for each rule."""
        lengths = self._terminators[np.searchsorted(self._terminators, rules)] - rules
        return Ragged.of_lengths(
            self._replacements[concat_ranges(rules, lengths)], lengths
        )


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation rules. Spaces stay unescaped; ``SPACE_MARK`` becomes a space, as the model equates them."""

    character_map: CharacterMap | None
    protected_symbols: Sequence[bytes]
    adds_leading_space: bool
    removes_extra_spaces: bool

    def normalize(self, source: Ragged) -> tuple[AlignedTexts, np.ndarray]:
        """Return the normalised texts and each text's end offset in the flat source buffer."""
        text, ends = (
            AlignedTexts(source, _character_starts(source.values)),
            source.offsets[1:].copy(),
        )
        text, is_space = (
            self._replaced(text)
            if self.character_map
            else (text, source.values == _SPACE)
        )
        if self.removes_extra_spaces:
            text = _collapse_spaces(text)
        text = _replace_space_marks(text)
        if self.adds_leading_space:
            rows = np.flatnonzero(
                (text.texts if self.removes_extra_spaces else source).lengths
            )
            origins = source.offsets[rows]
            if self.removes_extra_spaces:
                origins += np.array(
                    [Ragged(is_space, source.offsets)[row].argmin() for row in rows],
                    np.int64,
                )
            text = text.with_insertions(
                rows, text.texts.offsets[rows], np.full(len(rows), _SPACE), origins
            )
        if self.removes_extra_spaces:
            trimmed_lengths = np.array(
                [len(row.tobytes().rstrip(b" ")) for row in text.texts], np.int64
            )
            trim_starts = text.texts.offsets[:-1] + trimmed_lengths
            n_trailing = text.texts.lengths - trimmed_lengths
            ends[n_trailing > 0] = text.origins[trim_starts[n_trailing > 0]]
            text = text.where(
                _unmatched_mask(len(text.origins), trim_starts, n_trailing)
            )
        return text, ends

    def _replaced(self, text: AlignedTexts) -> tuple[AlignedTexts, np.ndarray]:
        """Apply the character map and return the texts with a mask of source bytes that map to a single space."""
        lengths, rules = self.character_map.longest_matches(text.texts)
        for start, end in self._protected_spans(text.texts):
            lengths[start], rules[start] = end - start, -1
        starts = np.fromiter(_non_overlapping_match_starts(lengths), np.int64)
        starts = starts[rules[starts] >= 0]
        match_lengths = lengths[starts]
        replacements = self.character_map.replacements(rules[starts])
        match_idx = replacements.row_numbers()
        rows = np.searchsorted(text.texts.offsets, starts, side="right") - 1
        positions = starts - (np.cumsum(match_lengths) - match_lengths)
        unmatched = text.where(_unmatched_mask(len(lengths), starts, match_lengths))
        is_space = text.texts.values == _SPACE
        n_spaces = replacements.where(replacements.values == _SPACE).lengths
        is_space[concat_ranges(starts, match_lengths)] = np.repeat(
            (replacements.lengths == 1) & (n_spaces == 1), match_lengths
        )
        return (
            unmatched.with_insertions(
                rows[match_idx],
                positions[match_idx],
                replacements.values,
                starts[match_idx],
            ),
            is_space,
        )

    def _protected_spans(self, texts: Ragged) -> Iterator[tuple[int, int]]:
        if self.protected_symbols:
            longest_first = sorted(self.protected_symbols, key=len, reverse=True)
            pattern = re.compile(
                b"(?=(" + b"|".join(map(re.escape, longest_first)) + b"))"
            )
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                yield from (
                    match.span(1)
                    for match in pattern.finditer(texts.values.data, start, end)
                )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character containing each byte."""
    starts = np.arange(len(data), dtype=np.int32)
    continuation_idx = np.flatnonzero(_is_continuation_byte(data))
    for _ in range(3):
        starts[continuation_idx] = starts[continuation_idx - 1]
    return starts


def _non_overlapping_match_starts(lengths: np.ndarray) -> Iterator[int]:
    """Yield the start offsets of non-overlapping matches, selected greedily from left to right."""
    starts, prev_end = np.flatnonzero(lengths), 0
    for start, length in zip(starts.tolist(), lengths[starts].tolist()):
        if start >= prev_end:
            prev_end = start + length
            yield start


def _unmatched_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mask = np.ones(size, bool)
    mask[concat_ranges(starts, lengths)] = False
    return mask


def _collapse_spaces(text: AlignedTexts) -> AlignedTexts:
    is_space = text.texts.values == _SPACE
    follows_space = np.r_[True, is_space]
    follows_space[text.texts.offsets] = True
    return text.where(~(is_space & follows_space[:-1]))


def _replace_space_marks(text: AlignedTexts) -> AlignedTexts:
    data = text.texts.values
    mark_bytes = SPACE_MARK.encode()
    starts = np.flatnonzero(data[:-2] == mark_bytes[0])
    starts = starts[
        (data[starts + 1] == mark_bytes[1]) & (data[starts + 2] == mark_bytes[2])
    ]
    data = data.copy()
    data[starts] = _SPACE
    keep_mask = _unmatched_mask(
        len(data), starts + 1, np.full(len(starts), len(mark_bytes) - 1)
    )
    return AlignedTexts(Ragged(data, text.texts.offsets), text.origins).where(keep_mask)
