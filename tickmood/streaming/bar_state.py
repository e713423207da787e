"""Stateful bar aggregation: open bars are kept in the state store and closed by event-time timers.

The watermark is the latest receive time recorded by the collector. It drives the timers, but its column is dropped
before the stateful operator, so Spark never discards late rows. As a result, a trade with a future venue timestamp
closes no bars, and a late trade for a closed bar is emitted as a bar flagged ``reopened``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    from_json,
    inline,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from tickmood.functions.documents import JSON_TIMES
from tickmood.functions.times import to_local_date, to_micros
from tickmood.operators.bars import BAR_KEY, Cadence
from tickmood.operators.decoding import OK
from tickmood.sources.journal import create_empty_df
from tickmood.streaming.combining import get_last_rows_per_key, map_arrow_batches
from tickmood.streaming.runner import read_state_variable
from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)

# Dates and timestamps are stored as integers because Python would interpret them in the system time zone.
_PARTIAL_BAR_SCHEMA = "last_time long, last_seq long, last_pos int, price double, volume double, n_trades long"
_BAR_SCHEMA = f"trade_date int, bar_time long, {_PARTIAL_BAR_SCHEMA}, reopened boolean"
_OUTPUT_SCHEMA = f"symbol string, {_BAR_SCHEMA}, unusable array<string>"
_STATE_NAME = "open"


class _Bar(NamedTuple):
    trade_date: int
    bar_time: int
    last_time: int
    last_seq: int | None
    last_pos: int | None
    price: float
    volume: float
    n_trades: int
    reopened: bool

    def recency(self) -> list[tuple]:
        """Return a sort key that orders bars by last trade, nulls first, matching :func:`merge_bars`."""
        return [
            (value is not None, value)
            for value in (self.last_time, self.last_seq, self.last_pos, self.price)
        ]

    def merged(self, other: _Bar) -> _Bar:
        """Return this bar merged with another partial bar."""
        latest = max(self, other, key=lambda bar: bar.recency())
        totals = {
            "volume": self.volume + other.volume,
            "n_trades": self.n_trades + other.n_trades,
        }
        return latest._replace(**totals, reopened=self.reopened)


class _BarProcessor(StatefulProcessor):
    """Tracks each symbol's open bars, with a timer for the earliest close time.

    State written before the latest of ``n_flushes`` flushes was already emitted, so those bars reset to zero trades.
    """

    def __init__(self, grace_micros: int, n_flushes: int):
        self._grace_micros = grace_micros
        self._n_flushes = n_flushes

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._state = handle.getValueState(
            _STATE_NAME, f"n_flushes int, bars array<struct<{_BAR_SCHEMA}>>"
        )
        self._row = Row("symbol", *_Bar._fields, "unusable")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        (symbol, reject_salt), watermark_ms = key, timerValues.getCurrentWatermarkInMs()
        if reject_salt:
            return (
                self._row(None, *[None] * len(_Bar._fields), row.unusable)
                for row in rows
            )
        bars = self._held()
        timer_ms = min(map(self._due, bars.values()), default=None)
        for row in rows:
            partial_bar = _Bar(
                *(row[name] for name in _Bar._fields[:-1]),
                reopened=self._due(row) <= watermark_ms,
            )
            bars[partial_bar[:2]] = (
                bars[partial_bar[:2]].merged(partial_bar)
                if partial_bar[:2] in bars
                else partial_bar
            )
        return self._close(symbol, bars, watermark_ms, timer_ms)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._close(
            key[0], self._held(), timerValues.getCurrentWatermarkInMs(), None
        )

    def _due(self, bar: _Bar | Row) -> int:
        """Return the first millisecond after the bar's grace period. Always positive, as a watermark of 0 is unset."""
        return max((bar.bar_time + self._grace_micros) // 1000, 0) + 1

    def _held(self) -> dict[tuple, _Bar]:
        n_flushes, stored_bars = self._state.get() or (self._n_flushes, [])
        reset_fields = (
            {"volume": 0.0, "n_trades": 0, "reopened": True}
            if n_flushes < self._n_flushes
            else {}
        )
        return {
            tuple(bar[:2]): _Bar(*bar)._replace(**reset_fields) for bar in stored_bars
        }

    def _close(
        self,
        symbol: str,
        bars: dict[tuple, _Bar],
        watermark_ms: int,
        timer_ms: int | None,
    ) -> Iterator[Row]:
        if open_bars := [bar for bar in bars.values() if self._due(bar) > watermark_ms]:
            self._state.update((self._n_flushes, list(map(tuple, open_bars))))
            if (next_timer_ms := min(map(self._due, open_bars))) != timer_ms:
                self._handle.registerTimer(next_timer_ms)
        else:
            self._state.clear()
        return (
            self._row(symbol, *bar, None)
            for bar in bars.values()
            if bar.n_trades and self._due(bar) <= watermark_ms
        )


def close_bars(
    checked: DataFrame, cadence: Cadence, grace: timedelta, n_flushes: int
) -> DataFrame:
    """Aggregate a stream of trades with a ``status`` column into bars, emitting each bar ``grace`` after it ends.

    Invalid trades pass through the same operator, packed into arrays, so the input is read and decoded only once.
    """
    is_valid = col("status") == OK
    partial_bars = checked.withWatermark("received_at", "0 seconds").select(
        "symbol",
        unix_date(to_local_date("time")).alias("trade_date"),
        unix_micros(cadence.bar_end("time")).alias("bar_time"),
        unix_micros("time").alias("last_time"),
        col("seq").alias("last_seq"),
        (col("pos") if "pos" in checked.columns else lit(None).cast("int")).alias(
            "last_pos"
        ),
        "price",
        "volume",
        lit(1).cast("long").alias("n_trades"),
        lit(0).cast("long").alias("lane"),
        when(~is_valid, to_json(struct(*checked.columns), JSON_TIMES)).alias(
            "unusable"
        ),
    )
    combined_df = map_arrow_batches(
        partial_bars,
        _combine_partial_bars,
        partial_bars.withColumn("unusable", array("unusable")).schema.toNullable(),
    )
    processor = _BarProcessor(to_micros(grace), n_flushes)
    return combined_df.groupBy("symbol", "lane").transformWithState(
        processor, _OUTPUT_SCHEMA, "append", "eventTime"
    )


def _combine_partial_bars(parts: pa.Table) -> pa.Table:
    """Pre-aggregate to one row per bar, plus one row of all invalid trades with a salted key to avoid skew."""
    invalid_trades = parts["unusable"].drop_null().to_pylist()
    valid_bars = parts.filter(parts["unusable"].is_null())
    order_cols = ["last_time", "last_seq", "last_pos", "price"]
    sum_cols = ["volume", "n_trades"]
    bars = get_last_rows_per_key(
        valid_bars.drop_columns("unusable"), BAR_KEY, order_cols, summed=sum_cols
    )
    reject_salt = 1 + zlib.crc32("".join(invalid_trades).encode())
    reject_row = pa.table(
        {
            "symbol": [""],
            "lane": [reject_salt],
            "unusable": pa.array([invalid_trades], pa.list_(pa.string())),
        }
    )
    return pa.concat_tables(
        [bars, reject_row[: len(invalid_trades)]], promote_options="default"
    )


def get_closed_bars(batch_df: DataFrame) -> DataFrame:
    """Return the bars in a :func:`close_bars` micro-batch. ``reopened`` rows may add to a previously emitted bar."""
    timestamp_cols = {
        name: timestamp_micros(name) for name in ("bar_time", "last_time")
    }
    bars = batch_df.where("n_trades > 0").select("symbol", *_Bar._fields)
    return bars.withColumns(
        {"trade_date": date_from_unix_date("trade_date"), **timestamp_cols}
    )


def get_invalid_trades(batch_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the invalid trades in a :func:`close_bars` micro-batch, with their original columns."""
    exploded_df = batch_df.select(explode("unusable").alias("row"))
    return exploded_df.select(from_json("row", schema, JSON_TIMES).alias("row")).select(
        "row.*"
    )


def read_open_bars(spark: SparkSession, progress: str, n_flushes: int) -> DataFrame:
    """Read the bars not yet emitted from a stopped stream's state, with the schema of :func:`get_closed_bars`."""
    if (state_df := read_state_variable(spark, progress, _STATE_NAME)) is None:
        return get_closed_bars(create_empty_df(spark, _OUTPUT_SCHEMA))
    return get_closed_bars(
        state_df.where(col("value.n_flushes") == n_flushes).select(
            "key.symbol", inline("value.bars")
        )
    )
