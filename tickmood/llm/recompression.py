"""A run-length grammar, built by recompression, for longest common extension (LCE) queries on a sequence.

See Jeż, "Recompression: A Simple and Powerful Technique for Word Equations" (2016), and I, "Longest Common
Extensions with Recompression" (2017). Two steps alternate until one symbol remains: block compression replaces each
run of equal symbols with a new symbol, and pair compression does the same for each adjacent left-right pair. Equal
substrings are parsed identically except near their boundaries, so a comparison skips them in a logarithmic number of
whole symbols. Comparisons are exact rather than hash-based: equal symbols expand to equal text.
"""

from __future__ import annotations

import numpy as np

from tickmood.llm.arrays import concat_ranges, run_starts
from tickmood.llm.word_lists import dense_ids


class _Direction:
    """Lookup tables for traversing the grammar in one direction from a cut (a boundary between two values).

    ``at_cut`` holds the longest symbol starting at each cut, and ``child`` holds each rule's first child in this
    direction. Each has an associated count of consecutive repeats.
    """

    def __init__(self, step: int, n_cuts: int, n_symbols: int) -> None:
        self.step = step
        self.at_cut = np.zeros(n_cuts, np.int32)
        self.cut_repeats = np.ones(n_cuts, np.int32)
        self.child = np.zeros(n_symbols, np.int32)


class RunLengthGrammar:
    """A grammar over non-negative integers. The first and last values must be unique sentinels to end all matches."""

    def __init__(self, values: np.ndarray, seed: int = 0) -> None:
        self._n_symbols = int(values.max()) + 1
        max_symbols = self._n_symbols + len(values)
        self._length = np.ones(max_symbols, np.int32)
        self._repeats = np.ones(max_symbols, np.int32)
        self._onward, self._back = (
            _Direction(step, len(values) + 1, max_symbols) for step in (1, -1)
        )
        symbols = values.astype(np.int32)
        cuts = np.arange(len(values), dtype=np.int32)
        rng, self.height = np.random.default_rng(seed), 0
        while len(symbols) > 1:
            symbols, cuts = self._compress_pairs(
                *self._compress_blocks(symbols, cuts), rng
            )
            self.height += 2

    @property
    def n_rules(self) -> int:
        """The number of production rules in the grammar."""
        return int(np.count_nonzero(self._length > 1))

    def agreement_after(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        return self._agreement(self._onward, positions_a, positions_b)

    def agreement_before(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of distinct positions."""
        return self._agreement(self._back, positions_a, positions_b)

    def _compress_blocks(
        self, symbols: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inner_idx = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        if not len(inner_idx):
            return symbols, cuts
        group_starts = np.flatnonzero(run_starts(inner_idx - np.arange(len(inner_idx))))
        starts = inner_idx[group_starts] - 1
        repeats = np.diff(group_starts, append=len(inner_idx)) + 1
        offsets_in_block = concat_ranges(1, repeats - 1)
        self._back.cut_repeats[cuts[inner_idx]] = offsets_in_block
        self._onward.cut_repeats[cuts[inner_idx]] = (
            np.repeat(repeats, repeats - 1) - offsets_in_block
        )
        block_symbols = symbols[starts]
        rules = self._name(block_symbols, repeats)
        self._length[rules], self._repeats[rules] = (
            self._length[block_symbols] * repeats,
            repeats,
        )
        self._onward.child[rules] = self._back.child[rules] = block_symbols
        return self._replace(symbols, cuts, starts, inner_idx, rules)

    def _compress_pairs(
        self, symbols: np.ndarray, cuts: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge left-right pairs under a random partition of symbols. On average, a quarter of adjacent pairs merge."""
        factor, shift = rng.integers(0, 2**32, 2, np.uint32)
        is_left = (symbols.view(np.uint32) * (factor | 1) + shift).view(np.int32) < 0
        starts = np.flatnonzero(is_left[:-1] > is_left[1:])
        left, right = symbols[starts], symbols[starts + 1]
        rules = self._name(left, right)
        self._length[rules] = self._length[left] + self._length[right]
        self._onward.child[rules], self._back.child[rules] = left, right
        return self._replace(symbols, cuts, starts, starts + 1, rules)

    def _name(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Allocate a new nonterminal for each distinct right-hand side."""
        ids, count = dense_ids(first.astype(np.int64) << 32 | second)
        self._n_symbols += count
        return ids + np.int32(self._n_symbols - count)

    def _replace(
        self,
        symbols: np.ndarray,
        cuts: np.ndarray,
        starts: np.ndarray,
        inner_idx: np.ndarray,
        rules: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace blocks or pairs with their nonterminals, recording the symbols on both sides of each removed cut."""
        removed_cuts = cuts[inner_idx]
        self._onward.at_cut[removed_cuts], self._back.at_cut[removed_cuts] = (
            symbols[inner_idx],
            symbols[inner_idx - 1],
        )
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[inner_idx], symbols[starts] = False, rules
        keep_idx = np.flatnonzero(keep_mask)
        return symbols[keep_idx], cuts[keep_idx]

    def _agreement(
        self, direction: _Direction, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Run vectorised LCE queries: skip equal symbols, otherwise expand the longer, and stop at unequal terminals."""
        lce_lengths = np.zeros(len(positions_a), np.int64)
        query_idx = np.arange(len(positions_a))
        cuts = np.stack([positions_a, positions_b])
        symbols = direction.at_cut[cuts]
        repeats = direction.cut_repeats[cuts]
        while len(query_idx):
            lengths = self._length[symbols]
            is_equal = symbols[0] == symbols[1]
            n_matched = is_equal * lengths[0] * repeats.min(axis=0)
            lce_lengths[query_idx] += n_matched
            cuts += direction.step * n_matched
            expand_mask = (lengths >= lengths[::-1]) & (lengths > 1)
            repeats = np.where(
                is_equal,
                direction.cut_repeats[cuts],
                np.where(expand_mask, self._repeats[symbols], repeats),
            )
            symbols = np.where(
                is_equal,
                direction.at_cut[cuts],
                np.where(expand_mask, direction.child[symbols], symbols),
            )
            active = np.flatnonzero(is_equal | expand_mask.any(axis=0))
            query_idx = query_idx[active]
            cuts = cuts[:, active]
            symbols = symbols[:, active]
            repeats = repeats[:, active]
        return lce_lengths
