"""Aggregate trades into last-price and volume bars.

Every aggregate is mergeable, so tasks partially aggregate their trades before the shuffle and a high-volume
symbol costs no more to merge than a low-volume one.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from tickmood.functions.columns import ColumnOrName, last_row
from tickmood.functions.numbers import is_finite, sum_or_zero
from tickmood.functions.times import (
    HOUR,
    MINUTE,
    to_local_date,
    floor_time,
    to_micros,
    shift_time,
)
from tickmood.operators.decoding import OK

BAR_KEY = ["symbol", "trade_date", "bar_time"]


@dataclass(frozen=True)
class Cadence:
    """Tumbling ``[start, end)`` bar intervals of length ``every``, starting ``offset`` past the hour."""

    every: timedelta = HOUR
    offset: timedelta = timedelta(minutes=4)

    def bar_end(self, time: ColumnOrName) -> Column:
        """Return the end of the bar containing ``time``. Bars are labeled by their end time."""
        return shift_time(floor_time(time, self.every, self.offset), self.every)

    def window(self, time: ColumnOrName) -> Column:
        """Return the bar interval as a tumbling window, which a watermark can close."""
        duration = f"{to_micros(self.every)} microseconds"
        return F.window(
            time,
            duration,
            duration,
            f"{to_micros(self.offset % self.every)} microseconds",
        )


def _is_valid_trade() -> Column:
    return isnotnull("symbol") & is_finite("price") & is_finite("volume")


def _with_time(trades: DataFrame) -> DataFrame:
    return trades.withColumn("time", coalesce("ts", "received_at"))


def valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol and a finite price and volume, adding ``time``: venue time, else receipt time."""
    return _with_time(trades.where(_is_valid_trade()))


def check_trades(trades: DataFrame) -> DataFrame:
    """Add ``time`` and a validation ``status`` to every trade: ``ok``, ``no_symbol`` or ``bad_number``."""
    status = (
        when(_is_valid_trade(), OK)
        .when(isnull("symbol"), "no_symbol")
        .otherwise("bad_number")
    )
    return _with_time(trades).withColumn("status", status)


def filter_symbols(df: DataFrame, symbols: Collection[str]) -> DataFrame:
    """Keep the rows whose symbol exactly matches one of ``symbols``."""
    return df.where(col("symbol").isin(list(symbols)))


def single_trade_bars(trades: DataFrame, cadence: Cadence = Cadence()) -> DataFrame:
    """Convert each valid trade to a partial bar for :func:`merge_bars`. ``pos`` orders trades within a frame."""
    return trades.select(
        "symbol",
        to_local_date("time").alias("trade_date"),
        cadence.bar_end("time").alias("bar_time"),
        "price",
        "volume",
        lit(1).cast("bigint").alias("n_trades"),
        col("time").alias("last_time"),
        col("seq").alias("last_seq"),
        (col("pos") if "pos" in trades.columns else lit(None).cast("int")).alias(
            "last_pos"
        ),
    )


def merge_bars(
    partial_bars: DataFrame, by: list[str] = BAR_KEY, counters: Collection[str] = ()
) -> DataFrame:
    """Merge partial bars, taking the latest trade's price and summing volume, trade count and ``counters``."""
    sum_cols = ["volume", "n_trades", *counters]
    last_trade = last_row("last_time", "last_seq", "last_pos", "price")
    merged = partial_bars.groupBy(*by).agg(
        last_trade.alias("last"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    return merged.select(
        *by, "last.price", *sum_cols, "last.last_time", "last.last_seq", "last.last_pos"
    )


def trade_bars(trades: DataFrame, cadence: Cadence = Cadence()) -> DataFrame:
    """Return one bar per symbol, UTC date and bar end. A bar that spans midnight can produce two rows."""
    return merge_bars(single_trade_bars(valid_trades(trades), cadence))


def daily_closes(trades: DataFrame) -> DataFrame:
    """Return the last trade, total volume and trade count per symbol and UTC day."""
    daily_bars = merge_bars(
        single_trade_bars(valid_trades(trades)), by=["symbol", "trade_date"]
    )
    return daily_bars.select(
        "symbol",
        col("trade_date").alias("day"),
        "last_time",
        col("price").alias("close_price"),
        col("volume").alias("total_volume"),
        "n_trades",
    )


def lateness_profile(
    trades: DataFrame,
    grace_periods: Collection[timedelta],
    cadence: Cadence = Cadence(),
) -> DataFrame:
    """Return the count and volume of late trades that streaming bars would drop, per symbol and ``grace_minutes``."""
    lateness_micros = unix_micros("received_at") - unix_micros(cadence.bar_end("time"))

    def count_late(grace_period: timedelta) -> Column:
        is_late = col("overdue") > to_micros(grace_period)
        return struct(
            lit(grace_period // MINUTE).alias("grace_minutes"),
            count("*").alias("n_trades"),
            count_if(is_late).alias("n_late"),
            sum_or_zero(when(is_late, col("volume"))).alias("late_volume"),
        )

    by_symbol = (
        valid_trades(trades).withColumn("overdue", lateness_micros).groupBy("symbol")
    )
    return by_symbol.agg(array(*map(count_late, grace_periods)).alias("graces")).select(
        "symbol", inline("graces")
    )


def feed_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps of whole UTC hours without a bar, between each symbol's first and last bar.

    Bars are deduplicated by hour first, so the window processes at most one row per symbol and hour.
    """
    hours = bars.select(
        "symbol", floor_time("bar_time", HOUR).alias("last_hour")
    ).distinct()
    hour_window = Window.partitionBy("symbol").orderBy("last_hour")
    hour_pairs = hours.withColumn("next_hour", lead("last_hour").over(hour_window))
    hours_apart = (unix_micros("next_hour") - unix_micros("last_hour")) / to_micros(
        HOUR
    )
    return hour_pairs.withColumn("missing_hours", hours_apart.cast("bigint") - 1).where(
        "missing_hours > 0"
    )
