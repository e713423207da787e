"""Minimum-cost repair of a conversation's role sequence using weighted CYK parsing.

A role sequence is valid if its initials match ``(s?(ua)+)?``. As in Aho and Peterson, "A Minimum Distance
Error-Correcting Parser for Context-Free Languages" (1972), edits are weighted rules of a grammar in Chomsky normal
form. A nonterminal encodes the first and last role of a valid span, or the empty span. Each chart cell maps
nonterminals to their minimum ``(cost, edit script)``. A script has one letter per edit: Delete, Insert, Keep or Rerole.

For a given span and cost, no edit script is a prefix of another, so the problem has optimal substructure. Every
subspan of a valid span is valid, so the root cells of adjacent charts can be the leaves of another chart without
losing a derivation. This bounds the chart width and keeps the runtime linear in the conversation length.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

# Each turn is encoded as a terminal symbol: its role's initial, uppercased if the turn is truncated.
OTHER_ROLE, UNUSABLE = "o", "x"

_EMPTY_SPAN = ""
_SPANS = ["ss", "su", "sa", "uu", "ua", "au", "aa"]
_START_SYMBOLS = [_EMPTY_SPAN, "sa", "ua"]
VALID_TRANSITIONS = ["su", "ua", "au"]
# Binary production rules, as a mapping from (left, right) nonterminals to the rule's head.
_RULES = {
    **{
        (left, right): left[0] + right[1]
        for left in _SPANS
        for right in _SPANS
        if left[1] + right[0] in VALID_TRANSITIONS
    },
    **{
        pair: span
        for span in [_EMPTY_SPAN, *_SPANS]
        for pair in [(span, _EMPTY_SPAN), (_EMPTY_SPAN, span)]
    },
}
_CHART_WIDTH = 8
_SPAN_CACHE_SIZE = 20_000

Cell = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; retaining a truncated turn adds a ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "no edit may cost less than 0, and an insertion must cost at least 1"
            )


class RepairParser:
    """Weighted CYK parser. Caches the cells of short spans, since most conversations share a few patterns."""

    def __init__(
        self, costs: EditCosts = EditCosts(), chart_width: int = _CHART_WIDTH
    ) -> None:
        self._costs = costs
        self._width = chart_width
        self._known = {}
        self._insertions = {"uu": (costs.insert, "I"), "aa": (costs.insert, "I")}

    def parse(self, terminals: str) -> Cell:
        """Parse a string with one terminal symbol per turn and return the root cell."""
        if len(self._known) > _SPAN_CACHE_SIZE:
            self._known.clear()
        starts = range(0, len(terminals), self._width)
        return self.combine(
            [
                self._parse_short(terminals[start : start + self._width])
                for start in starts
            ]
        )

    def combine(self, cells: Sequence[Cell]) -> Cell:
        """Merge the root cells of adjacent spans into a single root cell."""
        while len(cells) > 1:
            cells = [
                self._chart(cells[start : start + self._width])
                for start in range(0, len(cells), self._width)
            ]
        return cells[0] if cells else {_EMPTY_SPAN: (0, "")}

    def _parse_short(self, terminals: str) -> Cell:
        return self._known.get(terminals) or self._chart(
            [self._leaf(terminal) for terminal in terminals], terminals
        )

    def _leaf(self, terminal: str) -> Cell:
        if terminal not in self._known:
            cell = {_EMPTY_SPAN: (self._costs.delete, "D")}
            if terminal != UNUSABLE:
                truncation_penalty = self._costs.truncated if terminal.isupper() else 0
                cell["uu"] = cell["aa"] = (truncation_penalty + self._costs.rerole, "R")
                if terminal.lower() != OTHER_ROLE:
                    cell[2 * terminal.lower()] = (truncation_penalty, "K")
            self._known[terminal] = self._closed(cell)
        return self._known[terminal]

    def _chart(self, leaves: Sequence[Cell], terminals: str = "") -> Cell:
        """Fill the chart bottom-up and return its root cell. If given, ``terminals`` supplies the span cache keys."""
        chart = {(start, start + 1): leaf for start, leaf in enumerate(leaves)}
        for length in range(2, len(leaves) + 1):
            for start, end in enumerate(range(length, len(leaves) + 1)):
                if not (cell := self._known.get(terminals[start:end])):
                    cell = {}
                    for split in range(start + 1, end):
                        _combine_cells(cell, chart[start, split], chart[split, end])
                    if terminals:
                        self._known[terminals[start:end]] = cell
                chart[start, end] = cell
        return chart[0, len(leaves)]

    def _closed(self, cell: Cell) -> Cell:
        """Apply insertions at either end until a fixed point. Cells derived from closed cells are also closed."""
        previous = None
        while cell != previous:
            previous = dict(cell)
            _combine_cells(cell, self._insertions, previous)
            _combine_cells(cell, previous, self._insertions)
        return cell


def _combine_cells(cell: Cell, left: Cell, right: Cell) -> None:
    for (left_span, (left_cost, left_edits)), (
        right_span,
        (right_cost, right_edits),
    ) in itertools.product(left.items(), right.items()):
        if (head := _RULES.get((left_span, right_span))) is not None:
            candidate = left_cost + right_cost, left_edits + right_edits
            if head not in cell or candidate < cell[head]:
                cell[head] = candidate


def min_cost_repair(cell: Cell) -> tuple[int, str]:
    """Return the minimum ``(cost, edit script)`` from a conversation's root cell, breaking ties lexicographically."""
    return min(cell[symbol] for symbol in _START_SYMBOLS if symbol in cell)
