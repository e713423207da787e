"""Commands for running streaming jobs. Without a trigger interval, each job processes the available data and stops."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickmood.commands import inputs
from tickmood.functions.labels import SentimentAdjustment
from tickmood.models.registry import Registry
from tickmood.operators.bars import filter_symbols
from tickmood.operators.decoding import decode_article_messages
from tickmood.operators.windows import get_warm_start_prices, get_warm_start_days
from tickmood.sources.tables import bar_table, forecast_table, news_table, trade_table
from tickmood.sources.text_files import read_trade_frames
from tickmood.sources.topics import open_topic
from tickmood.streaming import rollups
from tickmood.streaming.bars import (
    GRACE_PERIOD,
    build_trade_bars,
    finish_feed_bars,
    finish_trade_bars,
    publish_feed_bars,
)
from tickmood.streaming.forecasts import (
    archive_sink,
    forecast_bars,
    repair_forecasts,
    repairing_table_sink,
    stream_table_bars,
    table_sink,
    stream_topic_bars,
)
from tickmood.streaming.news import append_unique_articles, score_news
from tickmood.streaming.price_path import PricePipeline


def stream_feed_bars(
    spark: SparkSession,
    frames: str,
    topic: str,
    bars: str,
    rejects: str,
    progress: str,
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
    symbols: Sequence[str] = (),
) -> StreamingQuery:
    """Aggregate raw feed frames into hourly bars and write them to a topic and a bar table.

    All symbols are included unless --symbols is set.
    """
    frames_df = read_trade_frames(spark, frames, stream=True)
    outputs = (open_topic(spark, topic), bars, rejects)
    return publish_feed_bars(
        frames_df, *outputs, progress, grace=grace, every=every, symbols=symbols
    )


def end_feed_bars(spark: SparkSession, topic: str, bars: str, progress: str) -> None:
    """Flush the bars left open by stream-feed-bars. Run only after the feed has permanently ended."""
    finish_feed_bars(spark, open_topic(spark, topic), bars, progress)


def stream_trade_bars(
    spark: SparkSession,
    trades: str,
    bars: str,
    rejects: str,
    progress: str,
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate trades appended to the trade table into hourly bars by event time."""
    return build_trade_bars(
        trade_table(spark, trades).follow(),
        bars,
        rejects,
        progress,
        grace=grace,
        every=every,
    )


def end_trade_bars(spark: SparkSession, bars: str, progress: str) -> None:
    """Flush the bars left open by stream-trade-bars. Run only when no more trades will arrive."""
    finish_trade_bars(spark, bars, progress)


def stream_forecasts(
    spark: SparkSession,
    bars: str,
    registry: str,
    archive: str,
    forecasts: str,
    rejects: str,
    progress: str,
    from_table: bool = False,
    repair: bool = False,
    repair_days: int | None = None,
    start_day: date | None = None,
    history: str | None = None,
    exact_history: bool = False,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Generate forecasts from a bar topic or table and write them to the archive and the forecast table.

    With --repair, late and corrected bars from a topic update the stored forecasts. Otherwise, bars are
    processed in arrival order. --repair-days limits state to each symbol's latest N days and rejects older bars.
    With --start-day, price windows are warm-started from the preceding days in --history, which defaults
    to the forecast table.
    """
    if from_table and repair:
        raise ValueError("only a topic carries the corrections that --repair needs")
    if repair_days is not None and not repair:
        raise ValueError("--repair-days needs --repair")
    if repair:
        job = functools.partial(repair_forecasts, repair_days=repair_days)
        sink_factory = repairing_table_sink
        source = open_topic(spark, bars).subscribe()
    elif from_table:
        job = forecast_bars
        sink_factory = table_sink
        source = stream_table_bars(bar_table(spark, bars).follow())
    else:
        job = forecast_bars
        sink_factory = table_sink
        source = stream_topic_bars(open_topic(spark, bars).subscribe())
    sinks = [archive_sink(spark, archive), sink_factory(spark, forecasts)]
    warm_start_df = None
    if start_day:
        history_df = forecast_table(spark, history or forecasts).read(
            get_warm_start_days(start_day)
        )
        warm_start_df = get_warm_start_prices(history_df, start_day, exact_history)
    return job(
        source,
        Registry(spark, registry),
        sinks,
        rejects,
        progress,
        warm_start_df,
        every=every,
    )


def serve_feed(
    spark: SparkSession,
    frames: str,
    symbols: Sequence[str],
    registry: str,
    output: str,
    progress: str,
    repair_days: int | None = None,
) -> DataFrame:
    """Process available feed frames into bars and forecasts for the given symbols.

    Returns the symbols whose model cannot be loaded. Writes topic, bars, archive, forecasts and rejects under the
    output directory. Late frames update all affected forecasts, or only each symbol's latest N days if
    --repair-days is set.
    """
    pipeline = PricePipeline(Registry(spark, registry), output, progress, repair_days)
    pipeline.advance(read_trade_frames(spark, frames, stream=True), symbols)
    return filter_symbols(pipeline.unserved(), symbols)


def refresh_dashboard(
    spark: SparkSession,
    frames: str,
    registry: str,
    output: str,
    progress: str,
    news: str | None = None,
    repair_days: int | None = None,
) -> None:
    """Update bars, forecasts and the overview table from all new feed frames, including late arrivals.

    Open bars are included with their current values and corrected on the next run. Writes the same outputs as
    serve-feed, plus overview. With --repair-days, only forecasts in each symbol's latest N days are repaired.
    """
    pipeline = PricePipeline(Registry(spark, registry), output, progress, repair_days)
    pipeline.advance(read_trade_frames(spark, frames, stream=True), flush=True)
    pipeline.refresh_overview(news)


def stream_news(
    spark: SparkSession,
    topic: str,
    sentiment_model: str,
    forecasts: str,
    symbol: str,
    news: str,
    rejects: str,
    progress: str,
    highest: float = SentimentAdjustment.highest,
    lowest: float = SentimentAdjustment.lowest,
    gain: float = SentimentAdjustment.gain,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Label articles from a topic, adjust the labels for the change in a symbol's forecast, and store the results."""
    articles = open_topic(spark, topic).subscribe().transform(decode_article_messages)
    model = inputs.resolve_sentiment_model(spark, sentiment_model)
    adjustment = SentimentAdjustment(highest, lowest, gain)
    return score_news(
        articles, model, forecasts, symbol, news, rejects, progress, adjustment, every
    )


def stream_new_articles(
    spark: SparkSession,
    topic: str,
    articles: str,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store articles from a topic, deduplicating those fetched more than once."""
    messages = open_topic(spark, topic).subscribe().transform(decode_article_messages)
    return append_unique_articles(messages, articles, progress, every)


def stream_snapshot(
    spark: SparkSession,
    forecasts: str,
    output: str,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a daily snapshot table of each symbol's last price, forecast and volume."""
    return rollups.maintain_daily_snapshot(
        forecast_table(spark, forecasts), output, progress, every
    )


def stream_sentiment(
    spark: SparkSession,
    news: str,
    output: str,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a table of daily sentiment counts and ratios."""
    return rollups.maintain_daily_sentiment(
        news_table(spark, news), output, progress, every
    )


def stream_overview(
    spark: SparkSession,
    news: str,
    forecasts: str,
    output: str,
    progress: str,
    every: timedelta = rollups.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain the dashboard's overview table. A trigger interval of 0 refreshes it once."""
    sources = news_table(spark, news), forecast_table(spark, forecasts)
    return rollups.maintain_overview(*sources, output, progress, every)
