"""Queries that aggregate trade history into bars and forecast from those bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmood.operators.bars import (
    BAR_KEY,
    daily_closes,
    feed_gaps,
    lateness_profile,
    trade_bars,
)
from tickmood.operators.decoding import accepted, decode_bar_messages, valid_bars
from tickmood.operators.windows import filter_full_windows, with_recent_prices
from tickmood.plans.ingestion import export_closes
from tickmood.plans.maintenance import backfill, merge_trade_load
from tickmood.queries.defaults import CANDIDATE_GRACE_PERIODS, deploy, split_into_loads
from tickmood.sources.tables import bar_table, forecast_table, load_table
from tickmood.workspace import checkpoint_dataframe, new_scratch_path


def hourly_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly last-price and volume bars per symbol, by event time."""
    return trade_bars(load_table(spark, data_dir, "trades")).drop(
        "last_time", "last_pos"
    )


def daily_trade_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily close and volume, and export the closes as price files for training."""
    closes = checkpoint_dataframe(daily_closes(load_table(spark, data_dir, "trades")))
    export_closes(closes, new_scratch_path(spark, "closes"))
    return closes


def merge_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three trade loads in arrival order, replay the second, and return the bar table."""
    bars_path = new_scratch_path(spark, "bars")
    loads = split_into_loads(
        load_table(spark, data_dir, "trades"),
        "received_at",
        "2024-05-10T12:30",
        "2024-05-15T12:30",
    )
    for load_id in [*loads, "load-2"]:
        merge_trade_load(loads[load_id], bars_path, load_id)
    return (
        bar_table(spark, bars_path)
        .read()
        .select(*BAR_KEY, "price", "volume", "n_trades", "n_loads")
    )


def late_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late trades each symbol's live bars would miss per candidate grace period, to help choose one."""
    return lateness_profile(
        load_table(spark, data_dir, "trades"), CANDIDATE_GRACE_PERIODS
    )


def bar_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours for which a symbol's bar is missing from the topic."""
    return feed_gaps(
        accepted(decode_bar_messages(load_table(spark, data_dir, "bar_messages")))
    )


def trailing_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input for each bar in the topic: its symbol's last seven prices in time order."""
    bars = with_recent_prices(valid_bars(load_table(spark, data_dir, "bar_messages")))
    return filter_full_windows(bars).select("msg_id", "symbol", "bar_time", "prices")


def read_bar_forecasts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a forecast table built from trades, returning each forecast with its bar key."""
    value_cols = ["price", "prediction_time", "predicted_price", "volume"]
    return (
        forecast_table(spark, table_path)
        .read()
        .select("symbol", "trade_date", col("ts").alias("bar_time"), *value_cols)
    )


def backfill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the forecast table from trade history with the deployed model, and return its rows."""
    scratch_dir = new_scratch_path(spark, "backfill")
    serving_models = deploy(spark, f"{scratch_dir}/registry").serving()
    backfill(
        trade_bars(load_table(spark, data_dir, "trades")),
        serving_models,
        f"{scratch_dir}/forecasts",
    )
    return read_bar_forecasts(spark, f"{scratch_dir}/forecasts")
