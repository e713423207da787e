"""Compute 64-bit word and shingle hashes for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickmood.llm.arrays import Ragged, concat_ranges, run_starts

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> WordSpans:
        """Find the word spans in UTF-8 encoded texts."""
        data = texts.values
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        return cls(
            data,
            starts,
            inclusive_ends - starts + 1,
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> Ragged:
        """Hash every word of each text in full, eight bytes at a time, after lowercasing ASCII letters."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        padded = np.concatenate(
            [
                self.data | is_upper.view(np.uint8) * np.uint8(0x20),
                np.zeros(8, np.uint8),
            ]
        )
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(byte_offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunk = (
                uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            return mix64(chunk + remaining.view(np.uint64) * _GOLDEN)

        hashes = hash_chunks(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offsets,
                self.lengths[word_idx] - chunk_offsets,
            ),
        )
        return Ragged(hashes, self.offsets)


def shingle_sets(texts: Ragged, size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    A text with fewer than ``size`` words produces one shingle, or none if it has no words.
    """
    words = WordSpans.of(texts).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    words = Ragged.of_lengths(padded, words.lengths + pad_lengths)
    rolling_hashes = np.zeros(max(len(words.values) - size + 1, 0), np.uint64)
    for offset in range(size):
        rolling_hashes *= _GOLDEN
        rolling_hashes += words.values[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.lengths - size + 1, 0)
    shingles = Ragged.of_lengths(
        mix64(rolling_hashes[concat_ranges(words.offsets[:-1], counts)]), counts
    )
    for row in shingles:
        row.sort()
    distinct_mask = run_starts(shingles.values)
    distinct_mask[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(distinct_mask)
