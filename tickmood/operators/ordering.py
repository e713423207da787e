"""Skew-resistant running aggregates and top-N queries that avoid processing a hot key in a single task.

A window partitioned by symbol is fine for daily series, which have at most one row per day. Messages and log
lines are unbounded, and a single symbol may account for most of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tickmood.functions.columns import ColumnOrName, last_items
from tickmood.functions.times import MINUTE, floor_time
from tickmood.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows up to the current row, computed in three steps.

    ``within`` computes the partial aggregate inside a partition, ``across`` combines the final values of
    preceding partitions into a prefix, and ``joined`` merges that prefix with the row's partial aggregate.
    """

    within: Callable[[WindowSpec], Column]
    across: Callable[[Column, WindowSpec], Column]
    joined: Callable[[Column, Column], Column]


def running_count() -> RunningAggregate:
    """Build an aggregate for the 1-based row number within each key."""
    return RunningAggregate(
        lambda window: row_number().over(window).cast("bigint"),
        lambda count, window: F.sum(count).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda prefix, partial: prefix + partial,
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the minimum value up to and including the current row."""
    return RunningAggregate(
        lambda window: F.min(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda minimum, window: F.min(minimum).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        least,
    )


def trailing_values(value: ColumnOrName, size: int) -> RunningAggregate:
    """Collect up to ``size`` values ending at the current row, oldest first. Values must be non-null."""
    return RunningAggregate(
        lambda window: collect_list(value).over(window.rowsBetween(1 - size, 0)),
        lambda values, window: flatten(
            collect_list(values).over(window.rowsBetween(-size, -1))
        ),
        lambda prefix, partial: last_items(concat(prefix, partial), size),
    )


def with_running_aggregates(
    df: DataFrame, keys: list[str], order: list[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key. Keys must be non-null, and ``order`` must be unique within a key.

    Rows are evenly range-partitioned by key and order, so a hot key spans many partitions. Each partition
    is aggregated independently, then merged with the key's final values from preceding partitions.
    """
    local_window = Window.partitionBy("_block", *keys).orderBy(*order)
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_block", spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give both sides of the join below the same partitioning.
    partials = checkpoint_dataframe(
        partitioned.withColumns(
            {
                "_ends_block": lead("_block").over(local_window).isNull(),
                **{name: agg.within(local_window) for name, agg in aggs.items()},
            }
        )
    )
    prefix_window = Window.partitionBy(*keys).orderBy("_block")
    prefixes = partials.where("_ends_block").select(
        "_block",
        *keys,
        lag("_ends_block").over(prefix_window).alias("_continues"),
        *(
            agg.across(col(name), prefix_window).alias(f"_{name}")
            for name, agg in aggs.items()
        ),
    )
    # Only a partition's first key can have a prefix, so the broadcast has at most one row per partition.
    joined = partials.join(
        broadcast(prefixes.where("_continues")), ["_block", *keys], "left"
    )
    merged_cols = [
        when(col("_continues"), agg.joined(col(f"_{name}"), col(name))).otherwise(
            col(name)
        )
        for name, agg in aggs.items()
    ]
    return joined.select(
        *df.columns, *(column.alias(name) for name, column in zip(aggs, merged_cols))
    )


def number_rows(
    df: DataFrame, order: list[ColumnOrName], rank_col: str, start: int = 1
) -> DataFrame:
    """Number rows in ascending ``order``. Use only on a DataFrame already bounded by ``limit``."""
    entry = struct(struct(*order).alias("order"), struct("*").alias("row"))
    numbered = df.select(posexplode(sort_array(collect_list(entry))))
    return numbered.select("col.row.*", (col("pos") + start).alias(rank_col))


def top_rows(
    df: DataFrame, order: list[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order``, ranked from 1. Each task keeps only its local top N."""
    return number_rows(df.orderBy(*order).limit(limit), order, rank_col)


def latest_rows(df: DataFrame, time_col: str, id_col: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the latest non-null timestamps. The lowest ID wins ties.

    A first pass over the timestamps alone finds the cutoff minute. Without it, thousands of tasks
    would each send ``limit`` wide rows to the single task that merges them.
    """
    minute_counts = df.groupBy(floor_time(time_col, MINUTE).alias("minute")).count()
    newest_first = sort_array(collect_list(struct("minute", "count")), asc=False)
    cutoff = aggregate(
        newest_first,
        struct(
            lit(None).cast("timestamp").alias("minute"),
            lit(0).cast("bigint").alias("count"),
        ),
        lambda acc, bucket: when(
            (acc["count"] < limit) & bucket["minute"].isNotNull(),
            bucket.withField("count", acc["count"] + bucket["count"]),
        ).otherwise(acc),
    )
    cutoff_minute = (
        minute_counts.orderBy(desc("minute"))
        .limit(limit)
        .select(cutoff["minute"])
        .scalar()
    )
    return (
        df.where(col(time_col) >= cutoff_minute)
        .orderBy(desc(time_col), id_col)
        .limit(limit)
    )
