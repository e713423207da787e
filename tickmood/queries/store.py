"""Queries for reading, repairing and analysing the forecast store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tickmood import schemas
from tickmood.functions.times import date_parts, to_local_date, to_local_timestamp
from tickmood.operators.bars import filter_symbols
from tickmood.operators.forecasts import daily_prices, monthly_accuracy
from tickmood.operators.moves import forecast_moves, move_bounds
from tickmood.operators.windows import get_warm_start_prices
from tickmood.plans.export import export_table
from tickmood.plans.maintenance import collapse_replays, restore_from_archive
from tickmood.queries.defaults import (
    LOCAL_ZONE,
    SERVING_START,
    WATCHED_DAYS,
    WATCHED_SYMBOLS,
    split_into_loads,
)
from tickmood.sources.tables import forecast_table, load_table
from tickmood.workspace import new_scratch_path

_RECORD_COLUMNS = [
    "symbol",
    "ts",
    "price",
    "prediction_time",
    "predicted_price",
    "volume",
]


def forecast_table_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full store to a date-partitioned table and read a date range for the watched symbols."""
    table = forecast_table(spark, new_scratch_path(spark, "forecasts"))
    table.append(load_table(spark, data_dir, "forecast_store"), "store")
    records = filter_symbols(
        table.read(WATCHED_DAYS).where(WATCHED_DAYS.holds("ts")), WATCHED_SYMBOLS
    )
    return records.select("row_id", to_local_date("ts").alias("day"), *_RECORD_COLUMNS)


def export_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store after each of two loads and after deduplication, then read it as an external consumer would."""
    scratch_dir = new_scratch_path(spark, "export")
    table = forecast_table(spark, f"{scratch_dir}/forecasts")
    export_path = f"{scratch_dir}/export"
    for load_id, load_df in split_into_loads(
        load_table(spark, data_dir, "forecast_store"), "ts", "2024-04-01"
    ).items():
        table.append(load_df, load_id)
        export_table(table, export_path)
    collapse_replays(table)
    export_table(table, export_path)
    return (
        spark.read.schema(f"{schemas.FORECASTS_SCHEMA}, day date")
        .parquet(export_path)
        .select("row_id", "day", *_RECORD_COLUMNS)
    )


def restore_store_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into a copy of the store, reporting each record's origin and whether the sources differ."""
    scratch_dir = new_scratch_path(spark, "restore")
    table = forecast_table(spark, f"{scratch_dir}/forecasts")
    table.append(load_table(spark, data_dir, "forecast_store"), "store")
    archive_lines = load_table(spark, data_dir, "archive_lines")
    restore_from_archive(
        archive_lines, f"{scratch_dir}/forecasts", f"{scratch_dir}/rejects", "archive"
    )
    return table.read().select(*_RECORD_COLUMNS, "origin", "differs")


def warm_start_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price as of 23:00 on each of the eight days before serving starts."""
    return get_warm_start_prices(
        load_table(spark, data_dir, "forecast_store"), SERVING_START
    )


def stored_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of served forecasts against actual closing prices, per symbol and month."""
    return monthly_accuracy(load_table(spark, data_dir, "forecast_store"))


def daily_prices_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last price and total volume per symbol and local calendar day (UTC+7)."""
    return daily_prices(
        load_table(spark, data_dir, "forecast_store"), LOCAL_ZONE
    ).select(
        "symbol",
        col("day").alias("local_day"),
        *date_parts("day"),
        to_local_timestamp("ts", LOCAL_ZONE).alias("local_time"),
        "price",
        "total_volume",
    )


def daily_forecast_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in each symbol's first daily forecast and its label adjustment probability."""
    moves = forecast_moves(load_table(spark, data_dir, "forecast_store"))
    return moves.where(isnotnull("first_forecast")).drop("known_at")


def calibrate_move_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's largest daily forecast increase and decrease, used to calibrate sentiment adjustment."""
    return move_bounds(load_table(spark, data_dir, "forecast_store"))
