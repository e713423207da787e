"""NumPy views of Arrow batches, for the work that is done inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length laid end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Ragged:
        """Rows that take so many values each."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> Ragged:
        """Rows given as Python lists."""
        return cls.of_lengths(
            np.fromiter(itertools.chain.from_iterable(rows), dtype),
            list(map(len, rows)),
        )

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> Ragged:
        """The bytes of a string or binary column, read as ``dtype``. A null is an empty row."""
        column = column.cast(pa.large_binary())
        _, offsets, data = (
            column.fill_null(b"") if column.null_count else column
        ).buffers()
        first = 0 if column.null_count else column.offset
        offsets = (
            np.frombuffer(offsets, np.int64, len(column) + 1, 8 * first)
            if len(column)
            else np.zeros(1, np.int64)
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Ragged:
        """The rows of a list column. A null is an empty row."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(), lengths)

    @classmethod
    def joined(cls, parts: Sequence[Ragged]) -> Ragged:
        """The rows of one or more parts, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls.of_lengths(np.concatenate([part.values for part in parts]), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """For each value, the row that it is in."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray | pa.Array) -> Ragged:
        """These rows, in this order."""
        return Ragged.of_bytes(self._large_binary().take(rows), self.values.dtype)

    def where(self, keep: np.ndarray) -> Ragged:
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def as_binary(self) -> pa.Array:
        """A binary column of each row's values as they lie in memory."""
        return self._large_binary().cast(pa.binary())

    def as_lists(self) -> pa.Array:
        """A list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def _large_binary(self) -> pa.Array:
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return first


def slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of a text column, which bounds a task's working memory.

    A row is never cut, so a slice exceeds the limit by less than its last row.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // limit))
        for start, end in itertools.pairwise([*cuts, len(sizes)]):
            yield batch.slice(start, end - start)
        # A worker outlives its task, and its allocators would otherwise keep the peak of every step that it ran.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
