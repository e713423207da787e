"""Streaming bar aggregation, by receive time from the raw feed or by trade time from a stream of trades.

A bar closes when the watermark, the collector's latest receive time, is ``grace`` past the bar's end. Open bars are
kept in Spark's state store, so the cost of a micro-batch depends only on its symbols and the bars it closes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickmood import schemas
from tickmood.functions.times import to_micros
from tickmood.operators.bars import (
    BAR_KEY,
    Cadence,
    check_trades,
    merge_bars,
    single_trade_bars,
    valid_trades,
)
from tickmood.operators.decoding import OK, decode_frames, rejected
from tickmood.operators.encoding import as_bar_messages
from tickmood.sources.journal import Journal, Stream
from tickmood.sources.tables import bar_table, set_aside
from tickmood.sources.topics import Topic
from tickmood.streaming.bar_state import (
    close_bars,
    get_closed_bars,
    read_open_bars,
    get_invalid_trades,
)
from tickmood.streaming.runner import Sink, mark_finished, start_stateful, get_stream_id
from tickmood.workspace import cached

GRACE_PERIOD = timedelta(minutes=10)


def publish_feed_bars(
    frames: Stream,
    topic: Topic,
    bars_path: str,
    rejects: str,
    progress: str,
    cadence: Cadence = Cadence(),
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
    symbols: Collection[str] = (),
) -> StreamingQuery:
    """Aggregate feed frames into bars by receive time, and write closed bars to the topic and the bar table.

    Every trade is counted regardless of frame arrival order. A late trade for a closed bar updates the table, and
    the bar is republished as a correction. If ``symbols`` is given, trades for other symbols are filtered out.
    """

    def decode_trades(frames_df: DataFrame) -> DataFrame:
        trades = decode_frames(frames_df).withColumns(
            {"time": col("received_at"), "seq": col("frame_id")}
        )
        return (
            trades.where(isnull("symbol") | col("symbol").isin(list(symbols)))
            if symbols
            else trades
        )

    return _start_bar_aggregation(
        frames.transform(decode_trades),
        _create_publish_sink(topic, bars_path),
        rejects,
        progress,
        cadence,
        grace,
        every,
    )


def flush_feed_bars(
    spark: SparkSession, topic: Topic, bars_path: str, progress: str
) -> None:
    """Flush the open bars of a stopped :func:`publish_feed_bars` query. If it resumes, later trades correct them."""
    _flush(spark, _create_publish_sink(topic, bars_path), progress)


def finish_feed_bars(
    spark: SparkSession, topic: Topic, bars_path: str, progress: str
) -> None:
    """Flush the open bars of a stopped :func:`publish_feed_bars` query at end of input and mark it finished."""
    flush_feed_bars(spark, topic, bars_path, progress)
    mark_finished(spark, progress)


def build_trade_bars(
    trades: Stream,
    bars_path: str,
    rejects: str,
    progress: str,
    cadence: Cadence = Cadence(),
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate trades into bars by trade time, and append closed bars to the bar table.

    These bars are final: a trade received after its bar closed is written to ``rejects`` as ``late``. Trades received
    on time but ingested too late are written there as one row per bar, with their total volume and ``n_trades``.
    """

    def validate_trades(trades_df: DataFrame) -> DataFrame:
        lateness_micros = unix_micros("received_at") - unix_micros(
            cadence.bar_end("time")
        )
        status = when(
            (col("status") == OK) & (lateness_micros > to_micros(grace)), "late"
        ).otherwise(col("status"))
        return check_trades(trades_df).withColumns(
            {"status": status, "n_trades": lit(1).cast("bigint")}
        )

    def to_late_rejects(reopened_bars: DataFrame) -> DataFrame:
        last_trades = reopened_bars.withColumnsRenamed(
            {"last_seq": "seq", "last_time": "time"}
        )
        return last_trades.select(
            "symbol",
            "seq",
            "time",
            "price",
            "volume",
            "n_trades",
            lit("late").alias("status"),
        )

    sink = bar_table(trades.sparkSession, bars_path).append
    return _start_bar_aggregation(
        trades.transform(validate_trades),
        sink,
        rejects,
        progress,
        cadence,
        grace,
        every,
        to_late_rejects,
    )


def finish_trade_bars(spark: SparkSession, bars_path: str, progress: str) -> None:
    """Append the open bars of a stopped :func:`build_trade_bars` query at end of input and mark it finished."""
    _flush(spark, bar_table(spark, bars_path).append, progress)
    mark_finished(spark, progress)


def build_watermarked_bars(
    trades: DataFrame, cadence: Cadence = Cadence(), grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Return closed bars as a streaming DataFrame for any append-mode sink. Requires reliable trade timestamps.

    Bars are closed by a watermark on trade time, and Spark drops trades that arrive behind the watermark.
    """
    delay = f"{to_micros(grace)} microseconds"
    partial_bars = single_trade_bars(valid_trades(trades), cadence).withWatermark(
        "last_time", delay
    )
    bars = merge_bars(
        partial_bars.withColumn("span", cadence.window("last_time")),
        ["symbol", "trade_date", "span"],
    )
    return bars.withColumn("bar_time", col("span.end")).select(
        *schemas.column_names(schemas.BARS_SCHEMA)
    )


def _create_publish_sink(topic: Topic, bars_path: str) -> Sink:
    table = bar_table(topic.spark, bars_path)
    order_cols = ["bar_time", "trade_date", "symbol"]

    def publish_batch(closed_bars: DataFrame, batch_name: str) -> None:
        if table.journal.has(batch_name):
            return
        if not (reopened_days := table.days_of(closed_bars.where("reopened"))):
            topic.publish(as_bar_messages(closed_bars), batch_name, order_cols)
            table.append(closed_bars, batch_name)
            return
        # Read the table as it was before this batch's corrections so a replay does not double-count its trades.
        corrections_name = f"{batch_name}-corrections"
        stored_bars = table.read_days(
            reopened_days, before=corrections_name
        ).withColumn("n_stored", lit(1))
        partial_bars = closed_bars.unionByName(
            stored_bars.join(closed_bars, BAR_KEY, "left_semi"),
            allowMissingColumns=True,
        )
        merged_bars = merge_bars(partial_bars, counters=["n_stored"])
        with cached(
            merged_bars.withColumn("correction", isnotnull("n_stored"))
        ) as output_df:
            topic.publish(as_bar_messages(output_df), batch_name, order_cols)
            table.upsert(output_df.where("correction"), BAR_KEY, corrections_name)
            table.append(output_df.where("NOT correction"), batch_name)

    return publish_batch


def _recover_flush_journal(spark: SparkSession, sink: Sink, progress: str) -> Journal:
    """Return the journal of flushed bars, first replaying the last flush in case it failed before reaching the sink."""
    flush_journal = Journal(
        spark, f"{progress}/flushes", f"{schemas.BARS_SCHEMA}, reopened boolean"
    )
    if last_flush := flush_journal.last():
        sink(flush_journal.read(), last_flush.name)
    return flush_journal


def _flush(spark: SparkSession, sink: Sink, progress: str) -> None:
    flush_journal = _recover_flush_journal(spark, sink, progress)
    batch_name = f"{get_stream_id(spark, progress)}-flush-{flush_journal.n_writes()}"
    flush_journal.replace(
        read_open_bars(spark, progress, flush_journal.n_writes()), batch_name
    )
    sink(flush_journal.read(), batch_name)


def _start_bar_aggregation(
    checked_trades: Stream,
    sink: Sink,
    rejects: str,
    progress: str,
    cadence: Cadence,
    grace: timedelta,
    every: timedelta | None,
    to_late_rejects: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that writes closed bars to ``sink``. With ``to_late_rejects``, late updates are rejected instead."""
    n_flushes = _recover_flush_journal(
        checked_trades.sparkSession, sink, progress
    ).n_writes()
    trade_schema = checked_trades.schema

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        closed_bars = get_closed_bars(batch_df)
        invalid_trades = get_invalid_trades(batch_df, trade_schema)
        count_exprs = count("symbol"), count_if("reopened"), count("unusable")
        n_bars, n_reopened, n_invalid_groups = batch_df.agg(*count_exprs).first()
        n_rejected_bars = n_reopened if to_late_rejects else 0
        if n_rejected_bars:
            invalid_trades = invalid_trades.unionByName(
                to_late_rejects(closed_bars.where("reopened")), allowMissingColumns=True
            )
            closed_bars = closed_bars.where("NOT reopened")
        if n_invalid_groups or n_rejected_bars:
            set_aside(rejected(invalid_trades), rejects, batch_name)
        if n_bars > n_rejected_bars:
            sink(closed_bars, batch_name)

    return start_stateful(
        checked_trades.transform(close_bars, cadence, grace, n_flushes),
        write_batch,
        progress,
        every,
    )
