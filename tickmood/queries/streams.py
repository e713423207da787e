"""The live jobs, run over stored tables.

Each table is replayed in pieces, and the job is stopped and resumed from its progress folder for every
piece. What comes back is the job's output as it stands at the end.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    isnotnull,
    isnull,
    lit,
    max_by,
    split,
    unix_micros,
    when,
)

from tickmood.functions.columns import ColumnOrName
from tickmood.functions.times import UTC, to_local_date, to_local_timestamp
from tickmood.models.bundle import Bundle
from tickmood.models.linear import CANDIDATES
from tickmood.models.registry import Registry, artifact_path
from tickmood.models.sentiment import WordWeights
from tickmood.operators.bars import BAR_KEY, trade_bars
from tickmood.operators.decoding import decode_article_messages, valid_bars
from tickmood.operators.news import search
from tickmood.operators.windows import get_warm_start_prices
from tickmood.plans import maintenance
from tickmood.queries.bars import read_bar_forecasts
from tickmood.queries.defaults import (
    HORIZONS,
    KEYWORD,
    PRIMARY_SYMBOL,
    LOCAL_ZONE,
    OUTAGE_HOURS,
    PROMOTION_DAY,
    REPORT_DAYS,
    SERVING_START,
    SUBSCRIPTIONS,
    WEEKLY_FETCHES,
    deploy,
    parse_utc_timestamp,
)
from tickmood.sources.archive import read_archive
from tickmood.sources.journal import Stream
from tickmood.sources.tables import (
    article_table,
    bar_table,
    forecast_table,
    load_table,
    news_table,
    overview_table,
    sentiment_table,
    snapshot_table,
    table_path,
)
from tickmood.sources.text_files import read_trade_frames
from tickmood.sources.topics import FolderTopic
from tickmood.streaming import bars, news, rollups
from tickmood.streaming.forecasts import (
    archive_sink,
    forecast_bars,
    stream_table_bars,
    table_sink,
    stream_topic_bars,
)
from tickmood.streaming.price_path import PricePipeline
from tickmood.streaming.replay import compute_split_points, replay, read_replay_stream
from tickmood.streaming.runner import Sink
from tickmood.workspace import new_scratch_path

NUM_REPLAY_CHUNKS = 3


class PlannedStop(Exception):
    """Raised on purpose, to rehearse the recovery from a failure."""


def _replay_in_chunks(
    rows: DataFrame, order: ColumnOrName, feed: str, cuts: list[int] | None = None
) -> Iterator[DataFrame]:
    """The stream of a replayed table, once for every piece that lands."""
    for _ in replay(
        rows,
        order,
        compute_split_points(rows, order, NUM_REPLAY_CHUNKS) if cuts is None else cuts,
        feed,
    ):
        yield read_replay_stream(rows.sparkSession, feed, rows.schema)


def _run_forecast_stream(
    bar_stream: Stream,
    work: str,
    sinks: Sequence[Sink],
    history: DataFrame | None = None,
) -> None:
    registry = Registry(bar_stream.sparkSession, f"{work}/registry")
    rejects = f"{work}/rejected-bars"
    progress = f"{work}/forecast-progress"
    forecast_bars(
        bar_stream, registry, sinks, rejects, progress, history
    ).awaitTermination()


def _build_trade_bars_in_steps(
    spark: SparkSession, data_dir: str, work: str
) -> Iterator[None]:
    """Build ``bars`` from the replayed trades, pausing after each piece and after the last open bars."""
    table = f"{work}/bars"
    progress = f"{work}/bar-progress"
    for trades in _replay_in_chunks(
        load_table(spark, data_dir, "trades"),
        unix_micros("received_at"),
        f"{work}/feed",
    ):
        bars.build_trade_bars(
            trades, table, f"{work}/rejected-trades", progress
        ).awaitTermination()
        yield
    bars.finish_trade_bars(spark, table, progress)
    yield


def _replay_frames(
    frames: DataFrame, feed: str, piece: Column | None = None
) -> Iterator[DataFrame]:
    """The stream of feed frames, once for each ``piece`` from 0 that lands. By default they land in order."""
    received = unix_micros("received_at")
    order, cuts = (
        (received, compute_split_points(frames, received, NUM_REPLAY_CHUNKS))
        if piece is None
        else (piece, range(1, NUM_REPLAY_CHUNKS))
    )
    for _ in replay(frames, order, cuts, feed, "json"):
        yield read_trade_frames(frames.sparkSession, feed, stream=True)


def trade_feed_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly bars of the raw feed by time of receipt, each with the message in the topic that states it."""
    work = new_scratch_path(spark, "feed-bars")
    stated = ["symbol", "bar_time", "price", "volume"]
    outputs = FolderTopic(spark, f"{work}/topic"), f"{work}/bars"
    for landed in _replay_frames(
        load_table(spark, data_dir, "trade_frames"), f"{work}/feed"
    ):
        bars.publish_feed_bars(
            landed, *outputs, f"{work}/rejects", f"{work}/progress"
        ).awaitTermination()
    bars.finish_feed_bars(spark, *outputs, f"{work}/progress")
    sent = FolderTopic(spark, f"{work}/topic").read().select("msg_id", "payload")
    latest = max_by("payload", "msg_id").alias("message")
    messages = valid_bars(sent).join(sent, "msg_id").groupBy(*stated).agg(latest)
    published = bar_table(spark, f"{work}/bars").read().join(messages, stated, "left")
    return published.select(*BAR_KEY, "price", "volume", "message")


def serve_subscribed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscribed symbols' bars from the raw feed, each with its own model's forecast or the reason for none."""
    work = new_scratch_path(spark, "subscriptions")
    registry = Registry(spark, f"{work}/registry")
    for model, horizon in HORIZONS.items():
        registry.save(model, Bundle(CANDIDATES[model], horizon=horizon))
    pointers = spark.createDataFrame(
        pa.table({"symbol": list(SUBSCRIPTIONS), "run": list(SUBSCRIPTIONS.values())})
    )
    registry.point(
        pointers.withColumn("model_path", artifact_path(col("run"), "model"))
    )
    path = PricePipeline(registry, work, f"{work}/progress")
    frames = load_table(spark, data_dir, "trade_frames")
    for piece, landed in enumerate(_replay_frames(frames, f"{work}/feed"), 1):
        path.advance(landed, SUBSCRIPTIONS, flush=piece == NUM_REPLAY_CHUNKS)
    status = when(isnotnull("model_path"), "unserved").when(
        isnull("predicted_price"), "warming"
    )
    return (
        path.bars.read()
        .join(
            read_bar_forecasts(spark, f"{work}/forecasts").drop("price", "volume"),
            BAR_KEY,
            "left",
        )
        .join(path.unserved(), "symbol", "left")
        .withColumn("status", status.otherwise("forecast"))
        .select(
            *BAR_KEY, "price", "volume", "status", "predicted_price", "prediction_time"
        )
    )


def late_frames_reach_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast table after every seventh frame landed late, and two hours of each night later still.

    Each forecast comes with what it was before those frames, and with its day's figures in the overview table.
    """
    work = new_scratch_path(spark, "late-frames")
    path = PricePipeline(deploy(spark, f"{work}/registry"), work, f"{work}/progress")
    in_outage = hour(to_local_timestamp("received_at", UTC)).isin(OUTAGE_HOURS)
    piece = when(in_outage, 2).when(col("frame_id") % 7 == 0, 1).otherwise(0)
    versions = []
    for landed in _replay_frames(
        load_table(spark, data_dir, "trade_frames"), f"{work}/feed", piece
    ):
        path.advance(landed, flush=True)
        path.refresh_overview()
        versions.append(read_bar_forecasts(spark, f"{work}/forecasts"))
    first = versions[0].select(
        *BAR_KEY, col("predicted_price").alias("first_predicted")
    )
    days = path.overview.read().select("symbol", "day", "actual_price", "total_volume")
    forecasts = (
        versions[-1]
        .join(first, BAR_KEY, "left")
        .withColumn("day", to_local_date("bar_time"))
    )
    values = [
        "price",
        "volume",
        "predicted_price",
        "prediction_time",
        "first_predicted",
    ]
    return forecasts.join(days, ["symbol", "day"], "left").select(
        *BAR_KEY, *values, "actual_price", "total_volume"
    )


def stream_event_time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly bars by trade time, without the trades that came over ten minutes after their bar's end."""
    work = new_scratch_path(spark, "trade-bars")
    list(_build_trade_bars_in_steps(spark, data_dir, work))
    return (
        bar_table(spark, f"{work}/bars")
        .read()
        .select(*BAR_KEY, "price", "volume", "n_trades")
    )


def stream_trades_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts of the whole live price path, whose second stage follows the first one's bar table."""
    work = new_scratch_path(spark, "price-path")
    deploy(spark, f"{work}/registry")
    for _ in _build_trade_bars_in_steps(spark, data_dir, work):
        finished = stream_table_bars(bar_table(spark, f"{work}/bars").follow())
        _run_forecast_stream(finished, work, [table_sink(spark, f"{work}/forecasts")])
    return read_bar_forecasts(spark, f"{work}/forecasts")


def _to_message_forecasts(records: DataFrame) -> DataFrame:
    return records.withColumnsRenamed({"row_id": "msg_id", "ts": "bar_time"})


def forecast_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecast for each bar in the topic after a warm start from the store, with its times in local form."""
    work = new_scratch_path(spark, "forecasts")
    deploy(spark, f"{work}/registry")
    history = get_warm_start_prices(
        load_table(spark, data_dir, "forecast_store"), SERVING_START, exact=True
    )
    sinks = [
        archive_sink(spark, f"{work}/archive"),
        table_sink(spark, f"{work}/forecasts"),
    ]
    for messages in _replay_in_chunks(
        load_table(spark, data_dir, "bar_messages"), "msg_id", f"{work}/feed"
    ):
        _run_forecast_stream(stream_topic_bars(messages), work, sinks, history)
    return _to_message_forecasts(
        forecast_table(spark, f"{work}/forecasts").read()
    ).select(
        "msg_id",
        "symbol",
        "bar_time",
        to_local_timestamp("bar_time", LOCAL_ZONE).alias("local_time"),
        "price",
        to_local_timestamp("prediction_time", LOCAL_ZONE).alias("prediction_time"),
        "predicted_price",
        "volume",
    )


def stream_dual_write_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and table as read back, after the stream was stopped between its two writes and restarted."""
    work = new_scratch_path(spark, "recovery")
    deploy(spark, f"{work}/registry")
    to_archive = archive_sink(spark, f"{work}/archive", with_id=True)
    to_table = table_sink(spark, f"{work}/forecasts")

    def stop(records: DataFrame, name: str) -> None:
        raise PlannedStop(f"batch {name} has reached the archive but not the table")

    arrivals = _replay_in_chunks(
        load_table(spark, data_dir, "bar_messages"), "msg_id", f"{work}/feed"
    )
    for piece, messages in enumerate(arrivals):
        if piece == NUM_REPLAY_CHUNKS // 2:
            try:
                _run_forecast_stream(
                    stream_topic_bars(messages), work, [to_archive, stop]
                )
            except StreamingQueryException as failure:
                if PlannedStop.__name__ not in str(failure):
                    raise
        _run_forecast_stream(stream_topic_bars(messages), work, [to_archive, to_table])

    def read_back(sink: str, records: DataFrame) -> DataFrame:
        shown = ["msg_id", "symbol", "bar_time", "price", "predicted_price"]
        return _to_message_forecasts(records).select(lit(sink).alias("sink"), *shown)

    stored = read_back("table", forecast_table(spark, f"{work}/forecasts").read())
    return read_back("archive", read_archive(spark, f"{work}/archive")).unionByName(
        stored
    )


def restart_with_promoted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts of a stream that is restarted on a newly promoted model and keeps its recent prices."""
    work = new_scratch_path(spark, "promotion")
    topic = load_table(spark, data_dir, "bar_messages")
    (stop_at,) = (
        topic.where(col("sent_at") >= parse_utc_timestamp(str(PROMOTION_DAY)))
        .agg(F.min("msg_id"))
        .first()
    )
    arrivals = _replay_in_chunks(
        topic, "msg_id", f"{work}/feed", cuts=[] if stop_at is None else [stop_at]
    )
    for messages, model in zip(arrivals, ["decay", "trend"]):
        deploy(spark, f"{work}/registry", model)
        _run_forecast_stream(
            stream_topic_bars(messages), work, [table_sink(spark, f"{work}/forecasts")]
        )
    forecasts = _to_message_forecasts(forecast_table(spark, f"{work}/forecasts").read())
    return forecasts.select(
        "msg_id", "symbol", "bar_time", "price", "model", "predicted_price"
    )


def score_news_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news table: each article's label from the deployed model, and after the price nudge."""
    work = new_scratch_path(spark, "news")
    model = WordWeights(load_table(spark, data_dir, "lexicon"))
    forecasts = table_path(data_dir, "forecast_store")
    outputs = (f"{work}/news", f"{work}/rejects", f"{work}/progress")
    for messages in _replay_in_chunks(
        load_table(spark, data_dir, "article_messages"), "msg_id", f"{work}/feed"
    ):
        news.score_news(
            messages, model, forecasts, PRIMARY_SYMBOL, *outputs
        ).awaitTermination()
    scored = (
        news_table(spark, f"{work}/news")
        .read()
        .withColumnRenamed("date_time", "published_at")
    )
    return scored.select(
        "msg_id",
        "title",
        "source",
        "published_at",
        "raw_sentiment",
        "move_probability",
        "sentiment",
    )


def stream_responses_to_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news table after three weekly fetches and an idle run, with each article's run and if a search finds it."""
    work = new_scratch_path(spark, "news-path")
    model = WordWeights(load_table(spark, data_dir, "lexicon"))
    pages = load_table(spark, data_dir, "article_pages")
    topic = FolderTopic(spark, f"{work}/topic")
    forecasts = table_path(data_dir, "forecast_store")
    outputs = (f"{work}/news", f"{work}/rejects", f"{work}/progress")
    cuts = [
        int(parse_utc_timestamp(day).timestamp()) * 1_000_000 for day in WEEKLY_FETCHES
    ]
    run = lit(0)
    for _ in itertools.chain(
        replay(pages, unix_micros("retrieved_at"), cuts, f"{work}/feed"), ["idle"]
    ):
        run += (col("msg_id") >= topic.next_id()).cast("int")
        landed = read_replay_stream(spark, f"{work}/feed", pages.schema)
        news.publish_new_responses(
            landed, topic, f"{work}/rejected-pages", f"{work}/page-progress"
        ).awaitTermination()
        articles = topic.subscribe().transform(decode_article_messages)
        news.score_news(
            articles, model, forecasts, PRIMARY_SYMBOL, *outputs
        ).awaitTermination()
    stored = news_table(spark, f"{work}/news").read()
    origin = split("news_id", ":")
    matches = search(stored, KEYWORD, REPORT_DAYS, language=None).select(
        "news_id", lit(True).alias("found")
    )
    return stored.join(matches, "news_id", "left").select(
        origin[0].cast("bigint").alias("page_id"),
        origin[1].cast("int").alias("pos"),
        run.alias("run"),
        "title",
        "source",
        col("date_time").alias("published_at"),
        "retrieved_at",
        "raw_sentiment",
        "move_probability",
        "sentiment",
        isnotnull("found").alias("found"),
    )


def stream_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's first message, under an id made from its content."""
    work = new_scratch_path(spark, "articles")
    for messages in _replay_in_chunks(
        load_table(spark, data_dir, "article_messages"), "msg_id", f"{work}/feed"
    ):
        news.append_unique_articles(
            messages, f"{work}/articles", f"{work}/progress"
        ).awaitTermination()
    articles = article_table(spark, f"{work}/articles").read()
    return articles.select(
        "msg_id",
        "article_id",
        "title",
        "description",
        "date_time",
        "source",
        "retrieved_at",
    )


def stream_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of each symbol's daily last price, forecast and volume."""
    work = new_scratch_path(spark, "snapshot")
    for forecasts in _replay_in_chunks(
        load_table(spark, data_dir, "forecast_store"), "row_id", f"{work}/feed"
    ):
        rollups.maintain_daily_snapshot(
            forecasts, f"{work}/days", f"{work}/progress"
        ).awaitTermination()
    return snapshot_table(spark, f"{work}/days").read().drop("row_id")


def _replay_news(spark: SparkSession, data_dir: str, feed: str) -> Iterator[DataFrame]:
    retrieved = coalesce(unix_micros("retrieved_at"), lit(0))
    return _replay_in_chunks(load_table(spark, data_dir, "news_store"), retrieved, feed)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of daily sentiment counts and ratios."""
    work = new_scratch_path(spark, "sentiment")
    for scored in _replay_news(spark, data_dir, f"{work}/feed"):
        rollups.maintain_daily_sentiment(
            scored, f"{work}/days", f"{work}/progress"
        ).awaitTermination()
    return sentiment_table(spark, f"{work}/days").read()


def stream_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview table for all days, kept from the streams of forecasts and of scored news."""
    work = new_scratch_path(spark, "overview")
    records = _replay_in_chunks(
        load_table(spark, data_dir, "forecast_store"), "row_id", f"{work}/forecast-feed"
    )
    for scored, forecasts in zip(
        _replay_news(spark, data_dir, f"{work}/news-feed"), records, strict=True
    ):
        rollups.maintain_overview(
            scored, forecasts, f"{work}/days", f"{work}/progress", None
        ).awaitTermination()
    return overview_table(spark, f"{work}/days").read()


def overview_follows_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live overview of both stores after their news was compacted and relabelled and their forecasts backfilled."""
    work = new_scratch_path(spark, "corrections")
    stories = news_table(spark, f"{work}/news")
    forecasts = forecast_table(spark, f"{work}/forecasts")

    def refresh() -> None:
        rollups.maintain_overview(
            stories, forecasts, f"{work}/days", f"{work}/progress", None
        ).awaitTermination()

    stories.append(load_table(spark, data_dir, "news_store"), "store")
    forecasts.append(load_table(spark, data_dir, "forecast_store"), "store")
    refresh()
    maintenance.compact_news(stories.read(), f"{work}/news")
    refresh()
    maintenance.relabel_news(
        stories, WordWeights(load_table(spark, data_dir, "lexicon"))
    )
    refresh()
    serving = deploy(spark, f"{work}/registry").serving()
    maintenance.backfill(
        trade_bars(load_table(spark, data_dir, "trades")), serving, f"{work}/forecasts"
    )
    refresh()
    return overview_table(spark, f"{work}/days").read()
