"""Rollups of stored forecast records.

Records may be replayed or conflict. Replays are not deduplicated, and timestamp ties are resolved by
last-write-wins, using the highest ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    trunc,
    unix_micros,
    when,
)

from tickmood.functions.columns import last_row, last_row_where
from tickmood.functions.numbers import finite_or_null, is_finite, sum_or_zero
from tickmood.functions.times import UTC, to_local_date
from tickmood.operators.lookup import lookup
from tickmood.operators.metrics import error_metrics
from tickmood.operators.series import last_price_series
from tickmood.ranges import DayRange
from tickmood.workspace import checkpoint_dataframe

_VALUE_COLUMNS = ["price", "prediction_time", "predicted_price", "volume"]


def has_symbol_and_time() -> Column:
    """Return whether ``symbol`` and ``ts`` are both non-null."""
    return isnotnull("symbol") & isnotnull("ts")


def valid_records(forecasts: DataFrame) -> DataFrame:
    """Keep records that have a symbol and a timestamp, replacing non-finite numbers with null."""
    finite_cols = {
        name: finite_or_null(name) for name in ["price", "predicted_price", "volume"]
    }
    return forecasts.where(has_symbol_and_time()).withColumns(finite_cols)


def single_record_snapshots(forecasts: DataFrame, zone: str = UTC) -> DataFrame:
    """Convert each valid record to a partial daily snapshot for :func:`merge_snapshots`."""
    record_cols = "ts", "row_id", "price", "predicted_price", "prediction_time"
    totals = col("volume").alias("total_volume"), lit(1).cast("bigint").alias("n_rows")
    return valid_records(forecasts).select(
        "symbol", to_local_date("ts", zone).alias("day"), *record_cols, *totals
    )


def merge_snapshots(parts: DataFrame) -> DataFrame:
    """Merge partial daily snapshots, keeping the latest record and summing volumes and row counts."""
    snapshots = parts.groupBy("symbol", "day").agg(
        last_row("ts", "row_id", "price", "predicted_price", "prediction_time").alias(
            "last"
        ),
        sum_or_zero("total_volume").alias("total_volume"),
        F.sum("n_rows").alias("n_rows"),
    )
    return snapshots.select("symbol", "day", "last.*", "total_volume", "n_rows")


def daily_snapshot(forecasts: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the latest timestamp, price and forecast per symbol and day, with total volume and row count."""
    return merge_snapshots(single_record_snapshots(forecasts, zone)).drop("row_id")


def daily_prices(forecasts: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the latest timestamp and price per symbol and day, with total volume."""
    return daily_snapshot(forecasts, zone).select(
        "symbol", "day", "ts", "price", "total_volume"
    )


def daily_predictions(forecasts: DataFrame, period: DayRange) -> DataFrame:
    """Return the forecast with the latest target time within ``period``, per symbol and day it was made."""
    in_period = valid_records(forecasts).where(period.holds("prediction_time"))
    daily_latest = in_period.groupBy(
        "symbol", to_local_date("ts", period.zone).alias("day")
    ).agg(last_row("prediction_time", "row_id", "predicted_price").alias("last"))
    return daily_latest.select(
        "symbol", "day", "last.predicted_price", "last.prediction_time"
    )


def total_volumes(forecasts: DataFrame) -> DataFrame:
    """Return each symbol's total volume, or 0 if it has none."""
    return (
        valid_records(forecasts)
        .groupBy("symbol")
        .agg(sum_or_zero("volume").alias("total_volume"))
    )


def latest_records(forecasts: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` records per symbol, each with the total volume of all the symbol's records.

    Spark applies the rank limit in every task before the shuffle, so few rows are shuffled even for a hot symbol.
    """
    newest_first = Window.partitionBy("symbol").orderBy(desc("ts"), desc("row_id"))
    ranked = valid_records(forecasts).withColumn(
        "place", row_number().over(newest_first)
    )
    return (
        ranked.where(col("place") <= limit)
        .drop("place")
        .join(total_volumes(forecasts), "symbol")
    )


def monthly_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute forecast error metrics against the target day's close, per symbol and target month."""
    closes = last_price_series(forecasts, "row_id").select(
        "symbol", "day", col("price").alias("close")
    )
    valid_forecasts = forecasts.where(
        isnotnull("symbol")
        & isnotnull("prediction_time")
        & is_finite("predicted_price")
    ).select(
        "row_id",
        "symbol",
        to_local_date("prediction_time").alias("day"),
        "predicted_price",
    )
    return (
        lookup(valid_forecasts, checkpoint_dataframe(closes), ["symbol", "day"])
        .groupBy("symbol", trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("n_forecasts"),
            count("close").alias("n_matched"),
            *error_metrics("close", "predicted_price"),
        )
    )


def merge_archive(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Merge a forecast table with an archive's valid records into one row per symbol and timestamp.

    Each side is deduplicated to its last write, and the table's values take precedence. ``origin`` records which
    sides had the record, and ``differs`` whether they disagree. A row restored by an earlier merge is still
    attributed to the archive, so the merge is idempotent.
    """
    is_archive_line = isnotnull("line_id")
    is_restored = col("origin").eqNullSafe("archive")
    values = struct(*_VALUE_COLUMNS).alias("values")
    latest_by_source = (
        valid_records(stored)
        .unionByName(archived, allowMissingColumns=True)
        .groupBy("symbol", "ts")
        .agg(
            last_row_where(
                ~is_archive_line & ~is_restored,
                "row_id",
                values,
                "trade_date",
                "model",
                "origin",
                "differs",
            ).alias("store"),
            last_row_where(is_archive_line | is_restored, "line_id", values).alias(
                "archive"
            ),
        )
    )
    only_archived = isnull("store")
    only_stored = isnull("archive")
    origin = when(only_archived, "archive").when(
        only_stored, coalesce("store.origin", lit("store"))
    )
    differs = when(only_archived, False).when(
        only_stored, coalesce("store.differs", lit(False))
    )
    return latest_by_source.select(
        coalesce("store.row_id", unix_micros("ts")).alias("row_id"),
        "symbol",
        "ts",
        *(
            coalesce("store.values", "archive.values")[name].alias(name)
            for name in _VALUE_COLUMNS
        ),
        "store.trade_date",
        "store.model",
        origin.otherwise("both").alias("origin"),
        differs.otherwise(col("store.values") != col("archive.values")).alias(
            "differs"
        ),
    )
