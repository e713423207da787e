"""Size-balanced sharding by histogram sort, using only DataFrame operations.

The splitter search runs on a narrow projection of keys and sizes. Each pass computes the exact byte count below a
list of probes, then adds probes to the buckets where a splitter is still out of tolerance. Probes fall on key
boundaries until a bucket narrows to a single hot key. The full rows are shuffled once, after all splitters are found.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
)

from tickmood.llm.frames import get_shuffle_partitions, unique_column_name
from tickmood.workspace import checkpoint_dataframe

RECORD_OVERHEAD_BYTES = 16
_PROBES_PER_PASS = 4096
_LEAST_PROBES_PER_SPLITTER = 4
# Boundaries within a shard only parallelise its sort, so they need not be exact.
_TASK_TOLERANCE = 0.2
# A 64-bit key and a tie-breaker below this bound pack into one decimal, which lets probes be interpolated.
_TIE_SPAN = 1 << 52
_POSITION_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class Splitter:
    """A range boundary in the sort order, with the exact byte and row counts below it."""

    position: int
    bytes_below: int
    rows_below: int


def shard_documents(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shard documents with :func:`histogram_sort`, adding ``size``, ``shard`` and ``slot`` columns.

    ``size`` is the text's length in UTF-8 bytes (0 for null) plus a per-record overhead. Rows are sorted by text
    hash, which interleaves sources and co-locates duplicates. A group of duplicates stays in one shard unless that
    would unbalance the shards. Document ids may be null or duplicated. Existing columns with the three output names
    are replaced, all others are preserved, and empty input gives empty output.
    """
    size = coalesce(octet_length(text_col), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    sized_df = docs.withColumn("size", size)
    return histogram_sort(
        sized_df, xxhash64(text_col), col(id_col), col("size"), shards, tolerance
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by ``shard``, with each shard's files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def histogram_sort(
    df: DataFrame,
    key: Column,
    tie_breaker: Column,
    size: Column,
    shards: int,
    tolerance: float = 0.002,
) -> DataFrame:
    """Range-partition rows by an integer ``key``, adding a 0-based ``shard`` and a contiguous 0-based ``slot`` in it.

    Each boundary deviates from its target by at most ``tolerance`` times the shard size in bytes, or half the largest
    row. A key is split only if neither end of its range is that close. Rows with the same key are ordered by a hash
    of ``tie_breaker``, so a hot key can span several shards. Rows with the same key and tie-breaker stay together in
    adjacent slots. Null keys and null sizes are treated as 0.

    All rows and columns are preserved; existing ``shard`` or ``slot`` columns are replaced. Each shard is sorted by
    several tasks if the session has more shuffle partitions than shards. Small inputs may leave shards empty.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be at least 1 and tolerance at least 0")
    tasks_per_shard = -(-get_shuffle_partitions(df.sparkSession) // shards)
    n_ranges = shards * tasks_per_shard
    scaled_key = coalesce(key.cast("long"), lit(0)).cast("decimal(19, 0)") * lit(
        _TIE_SPAN
    ).cast("decimal(16, 0)")
    position = (scaled_key + pmod(xxhash64(tie_breaker), lit(_TIE_SPAN))).cast(
        _POSITION_TYPE
    )

    sizes_df = checkpoint_dataframe(
        df.select(
            position.alias("position"),
            coalesce(size.cast("long"), lit(0)).alias("size"),
        )
    )
    tolerances = [
        min(tolerance * tasks_per_shard, _TASK_TOLERANCE),
        *[_TASK_TOLERANCE] * (tasks_per_shard - 1),
    ]
    splitters = find_splitters(sizes_df, (tolerances * shards)[1:])
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % tasks_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    position_col = unique_column_name(df, "position")
    range_col = unique_column_name(df, "range")
    partitioned_df = (
        df.withColumn(position_col, position)
        .withColumn(
            range_col,
            _bucket_index(
                col(position_col), [splitter.position for splitter in splitters]
            ),
        )
        .repartitionById(n_ranges, col(range_col))
    )
    slot = (
        _array_literal(slot_offsets, "long")[col(range_col)]
        + row_number().over(Window.partitionBy(range_col).orderBy(position_col))
        - 1
    )
    shard = floor(col(range_col) / tasks_per_shard).cast("int")
    return partitioned_df.withColumns({"shard": shard, "slot": slot}).drop(
        position_col, range_col
    )


def find_splitters(sizes_df: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Find boundaries that split ``(position, size)`` rows into ranges of equal byte size.

    Returns one splitter per tolerance, or none for empty input. Each tolerance is a fraction of the range size. A pass
    collects at most one row per probe and narrows every unresolved bucket to a fraction of its width.
    """
    buckets = _histogram(sizes_df, [])
    if not buckets:
        return []
    range_bytes = buckets[-1][1].bytes_below / (len(tolerances) + 1)
    pending = [
        (range_bytes * i, range_bytes * tolerance)
        for i, tolerance in enumerate(tolerances, 1)
    ]
    splitters = []
    (max_row_bytes,), hot_key_targets = sizes_df.agg(F.max("size")).first(), set()
    while True:
        cumulative_bytes = [upper.bytes_below for _, upper in buckets]
        targets, pending, probes_per_bucket = pending, [], Counter()
        n_probes = max(
            _PROBES_PER_PASS // (len(targets) or 1), _LEAST_PROBES_PER_SPLITTER
        )
        for target, slack in targets:
            lower, upper = buckets[bisect.bisect_left(cumulative_bytes, target)]
            nearest = (
                lower
                if target - lower.bytes_below <= upper.bytes_below - target
                else upper
            )
            is_single_key = (
                lower.position // _TIE_SPAN == (upper.position - 1) // _TIE_SPAN
            )
            max_error = (
                max(slack, max_row_bytes / 2)
                if is_single_key and target not in hot_key_targets
                else slack
            )
            if (
                abs(nearest.bytes_below - target) <= max_error
                or upper.position - lower.position == 1
            ):
                splitters.append(nearest)
                continue
            pending.append((target, slack))
            probes_per_bucket[
                lower.position, upper.position, 1 if is_single_key else _TIE_SPAN
            ] += n_probes
            if is_single_key:
                hot_key_targets.add(target)
        if not pending:
            return sorted(splitters, key=lambda splitter: splitter.position)
        probes = {
            probe
            for bucket, n_intervals in probes_per_bucket.items()
            for probe in _probe_positions(*bucket, n_intervals)
        }
        buckets = _histogram(sizes_df, sorted(probes))


def _probe_positions(low: int, high: int, step: int, n_intervals: int) -> list[int]:
    """Return evenly spaced multiples of ``step`` that cover the range from ``low`` to ``high``."""
    first, last = low // step, -(-high // step)
    return [
        step * (first + (last - first) * i // n_intervals)
        for i in range(n_intervals + 1)
    ]


def _histogram(
    sizes_df: DataFrame, probes: Sequence[int]
) -> list[tuple[Splitter, Splitter]]:
    """Return the tightest lower and upper boundaries of each non-empty bucket between probes."""
    bucket_stats_df = sizes_df.groupBy(
        _bucket_index(col("position"), probes).alias("bucket")
    ).agg(F.min("position"), F.max("position"), F.sum("size"), F.count("*"))
    buckets, n_bytes, n_rows = [], 0, 0
    for _, min_position, max_position, size, count in sorted(bucket_stats_df.collect()):
        lower = Splitter(int(min_position), n_bytes, n_rows)
        n_bytes, n_rows = n_bytes + size, n_rows + count
        buckets.append((lower, Splitter(int(max_position) + 1, n_bytes, n_rows)))
    return buckets


def _bucket_index(position: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries at or below ``position`` using binary search."""
    if not boundaries:
        return lit(0)
    boundary_array = _array_literal(boundaries, _POSITION_TYPE)
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= position, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance_index)


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build a constant array from one string, because a list would be sent to the JVM element by element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
