"""Plan sequence packing from a histogram of chunk lengths. The cost depends on window size, not corpus size.

The method is the non-negative least squares histogram packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021), solved by the active set method of Lawson and Hanson.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Recipe:
    """A packing pattern for ``repeats`` sequences, each containing ``copies[length]`` chunks of every listed length."""

    copies: dict[int, int]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[Recipe]:
    """Return recipes that use exactly ``histogram[length]`` chunks of each length. The last index is the window size."""
    combinations = find_exact_fit_combinations(histogram)
    target_repeats = np.rint(solve_repeats(combinations, histogram)).astype(np.int64)
    remaining = histogram.astype(np.int64)
    recipes = []
    for idx in np.argsort(-target_repeats, kind="stable")[
        : np.count_nonzero(target_repeats)
    ]:
        copies = Counter(length for length in combinations[idx].tolist() if length)
        if repeats := min(int(target_repeats[idx]), _max_repeats(copies, remaining)):
            recipes.append(_allocate_recipe(copies, repeats, remaining))
    return recipes + pack_greedily(remaining)


def plan_with_cuts(
    histogram: np.ndarray, most_padding: float
) -> tuple[dict[int, list[int]], list[Recipe]]:
    """Return the part lengths for each chunk length that must be split, and the recipes for the resulting chunks.

    Nothing is split if padding is at most the fraction ``most_padding`` of total capacity, or less than one window.
    Otherwise, the longest chunks of the sequences contributing the most padding are split so one more fits a window.
    """
    window = len(histogram) - 1
    splits = {length: [length] for length in np.flatnonzero(histogram).tolist()}
    while True:
        counts = np.zeros(window + 1, np.int64)
        for length, parts in splits.items():
            np.add.at(counts, parts, histogram[length])
        recipes = plan_packing(counts)
        heads = {
            length: window // (window // length + 1)
            for length in _find_wasteful_lengths(recipes, window, most_padding)
        }
        if not heads:
            return {
                length: parts for length, parts in splits.items() if len(parts) > 1
            }, recipes
        new_splits = {length: (head, length - head) for length, head in heads.items()}
        splits = {
            length: [size for part in parts for size in new_splits.get(part, [part])]
            for length, parts in splits.items()
        }


def _find_wasteful_lengths(
    recipes: list[Recipe], window: int, most_padding: float
) -> list[int]:
    """Return the fewest chunk lengths whose sequences account for all padding beyond half the budget.

    Returns an empty list if total padding is within the full budget.
    """
    padding_by_length = Counter()
    for recipe in recipes:
        n_tokens = sum(length * copies for length, copies in recipe.copies.items())
        padding_by_length[max(recipe.copies)] += (window - n_tokens) * recipe.repeats
    budget = max(
        most_padding * window * sum(recipe.repeats for recipe in recipes), window - 1
    )
    remaining_padding = padding_by_length.total()
    lengths = []
    if remaining_padding > budget:
        for length, padding in padding_by_length.most_common():
            if length > 1 and padding and 2 * remaining_padding > budget:
                lengths.append(length)
                remaining_padding -= padding
    return lengths


def find_exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of two or three observed lengths that sum to the window size. Pairs have a leading 0."""
    window = len(histogram) - 1
    lengths = np.flatnonzero(histogram[: window // 2 + 1])
    short, middle = (
        axis.ravel()
        for axis in np.meshgrid(np.r_[0, lengths[lengths <= window // 3]], lengths)
    )
    long = window - short - middle
    return np.stack([short, middle, long], axis=1)[
        (short <= middle) & (middle <= long) & (histogram[long] > 0)
    ]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each combination to the histogram by non-negative least squares.

    The number of positive counts is at most the number of lengths, so the rounding error is small.
    """
    repeats = np.zeros(len(combinations))
    if not len(combinations):
        return repeats
    scale = histogram[1:-1].max()
    active_set = _ActiveSet(combinations, np.r_[0, histogram[1:-1] / scale])
    short, middle, long = np.ascontiguousarray(combinations.T)
    for _ in range(10 * len(histogram)):
        residual = active_set.residual(active_set.repeats)
        gain = residual[short] + residual[middle] + residual[long]
        best_idx = int(gain.argmax())
        if gain[best_idx] <= _TOLERANCE or not active_set.admit(best_idx):
            break
        active_set.descend()
    repeats[active_set.members] = active_set.repeats * scale
    return repeats


class _ActiveSet:
    """The combinations with positive counts, and the inverse of their Gram matrix, which is updated in place."""

    def __init__(self, combinations: np.ndarray, target: np.ndarray) -> None:
        self._combinations = combinations
        self._target = target
        self._inverse = np.zeros((len(target), len(target)))
        self.members = np.zeros(0, np.int64)
        self.repeats = np.zeros(0)

    def residual(self, repeats: np.ndarray) -> np.ndarray:
        """Return the target histogram minus the chunks the members use at the given repeat counts."""
        return self._target - self._use(self.members, repeats)

    def admit(self, combination_idx: int) -> bool:
        """Add a combination with a count of 0, or return False if it is linearly dependent on the members."""
        size = len(self.members)
        column = self._use([combination_idx], np.ones(1))
        correlations = self._correlations(column)
        weights = self._inverse[:size, :size] @ correlations
        schur_complement = column @ column - correlations @ weights
        if schur_complement <= _TOLERANCE:
            return False
        update_vector = np.r_[weights, -1]
        self._inverse[size, : size + 1] = self._inverse[: size + 1, size] = 0
        self._update(update_vector, 1 / schur_complement)
        self.members, self.repeats = (
            np.r_[self.members, combination_idx],
            np.r_[self.repeats, 0],
        )
        return True

    def descend(self) -> None:
        """Step to the members' least squares solution, dropping any member whose count reaches 0."""
        while size := len(self.members):
            step = self._inverse[:size, :size] @ self._correlations(
                self.residual(self.repeats)
            )
            step_limits = np.divide(
                self.repeats, -step, out=np.full(size, np.inf), where=step < 0
            )
            blocking_idx = int(step_limits.argmin())
            self.repeats = np.maximum(
                self.repeats + min(1, step_limits[blocking_idx]) * step, 0
            )
            if step_limits[blocking_idx] >= 1:
                return
            self._drop(blocking_idx)

    def _drop(self, idx: int) -> None:
        last = len(self.members) - 1
        self._update(
            self._inverse[idx, : last + 1].copy(), -1 / self._inverse[idx, idx]
        )
        self._inverse[idx] = self._inverse[last]
        self._inverse[:, idx] = self._inverse[:, last]
        self.members[idx], self.repeats[idx] = self.members[last], self.repeats[last]
        self.members, self.repeats = self.members[:last], self.repeats[:last]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > 1e-14)
        for start in range(0, len(rows), 32):
            row_block = rows[start : start + 32]
            self._inverse[row_block, : len(vector)] += np.outer(
                factor * vector[row_block], vector
            )

    def _use(self, indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            self._combinations[indices].ravel(),
            np.repeat(repeats, 3),
            len(self._target),
        )
        counts[0] = 0
        return counts

    def _correlations(self, by_length: np.ndarray) -> np.ndarray:
        return by_length[self._combinations[self.members]].sum(axis=1)


def pack_greedily(histogram: np.ndarray) -> list[Recipe]:
    """Fill each window with the longest chunks that fit, repeating each recipe while enough chunks remain."""
    remaining = histogram.astype(np.int64)
    recipes = []
    while remaining.any():
        copies = {}
        capacity = len(remaining) - 1
        upper_bound = len(remaining)
        while len(
            candidates := np.flatnonzero(remaining[: min(capacity + 1, upper_bound)])
        ):
            upper_bound = length = int(candidates[-1])
            copies[length] = min(int(remaining[length]), capacity // length)
            capacity -= copies[length] * length
        recipes.append(
            _allocate_recipe(copies, _max_repeats(copies, remaining), remaining)
        )
    return recipes


def _max_repeats(copies: dict[int, int], remaining: np.ndarray) -> int:
    return min(int(remaining[length]) // count for length, count in copies.items())


def _allocate_recipe(
    copies: dict[int, int], repeats: int, remaining: np.ndarray
) -> Recipe:
    for length, count in copies.items():
        remaining[length] -= count * repeats
    return Recipe(dict(copies), repeats)
