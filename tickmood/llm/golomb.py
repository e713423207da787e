"""Golomb coding of sorted integers, with a power of two as the divisor (Rice coding).

``n`` values spread over a range of ``u`` take about ``log2(u / n) + 1.5`` bits each. A payload holds a header, the
remainders of all deltas, and then their quotients in unary, so that decoding both sections can be vectorized.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np

from tickmood.llm.arrays import run_starts

_HEADER_FORMAT = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode non-negative integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(sorted_values.astype(np.int64), prepend=0)
    bit_width = max(int(deltas.sum() / max(len(deltas), 1)).bit_length() - 1, 0)
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=bit_width,
        bitorder="little",
    )
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode(payload: bytes) -> np.ndarray:
    """Decode a payload produced by :func:`encode`."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low_bytes = np.packbits(
        bits[: count * bit_width].reshape(count, bit_width), axis=1, bitorder="little"
    )
    remainders = np.zeros((count, 8), np.uint8)
    remainders[:, : low_bytes.shape[1]] = low_bytes
    cumulative_quotients = np.flatnonzero(
        bits[count * bit_width :].view(bool)
    ) - np.arange(count)
    return (cumulative_quotients << bit_width) + np.cumsum(
        remainders.view("<i8").ravel()
    )


def encode_by_owner(
    sorted_values: np.ndarray, span: int
) -> Iterator[tuple[int, slice, bytes]]:
    """Partition sorted values into ranges of width ``span`` and yield each range's owner, input slice and payload."""
    owners = sorted_values // span
    for start, end in itertools.pairwise(
        [*np.flatnonzero(run_starts(owners)), len(sorted_values)]
    ):
        owner = int(owners[start])
        yield owner, slice(start, end), encode(sorted_values[start:end] - owner * span)
