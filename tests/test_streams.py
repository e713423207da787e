"""Tests for streaming jobs with restarts, replayed batches, and late or duplicate rows."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.awkward import LEXICON
from tests.building import make_bar_message, make_df, make_series_df
from tests.comparing import assert_results_equal, parse_timestamp, rows, run_sql
from tickmood import schemas
from tickmood.models.bundle import Bundle
from tickmood.models.linear import CANDIDATES
from tickmood.models.registry import Registry
from tickmood.operators.bars import BAR_KEY
from tickmood.operators.decoding import decode_bar_messages
from tickmood.operators.forecasts import daily_snapshot
from tickmood.operators.news import daily_sentiment
from tickmood.operators.overview import overview
from tickmood.plans import maintenance
from tickmood.queries import streams
from tickmood.queries.defaults import OVERVIEW_DAYS, deploy
from tickmood.queries.streams_sql import FEED_BARS
from tickmood.sources.archive import read_archive
from tickmood.sources.day_table import DayTable
from tickmood.sources.journal import Journal
from tickmood.sources.tables import (
    bar_table,
    forecast_table,
    load_table,
    news_table,
    overview_table,
    sentiment_table,
    snapshot_table,
)
from tickmood.sources.topics import open_topic
from tickmood.streaming import bars, rollups
from tickmood.streaming.forecasts import (
    archive_sink,
    forecast_bars,
    table_sink,
    stream_topic_bars,
)
from tickmood.streaming.news import score_news
from tickmood.streaming.replay import read_replay_stream


@pytest.fixture
def arrive(spark, work):
    """Provide a function that appends rows to a feed and returns the feed as a streaming DataFrame."""

    def append_to_feed(schema, *input_rows, feed="feed"):
        journal = Journal(spark, f"{work}/{feed}")
        journal.append(make_df(schema, *input_rows), f"piece-{journal.n_writes()}")
        return read_replay_stream(spark, journal.path, schema)

    return append_to_feed


def test_feed_bars_stay_open_across_restart_and_are_published_once(spark, work, arrive):
    topic = open_topic(spark, f"{work}/topic")
    table_path = f"{work}/bars"
    checkpoint_dir = f"{work}/progress"

    def process_trades(*trades):
        payloads = {
            price: json.dumps({"data": [{"s": "A", "p": price, "v": 1}]})
            for _, price in trades
        }
        frames = [
            (price, f"2024-06-17T{time}", payloads[price]) for time, price in trades
        ]
        stream = arrive(schemas.TRADE_FRAMES_SCHEMA, *frames)
        bars.publish_feed_bars(
            stream, topic, table_path, f"{work}/rejects", checkpoint_dir
        ).awaitTermination()

    def read_published_bars():
        messages = rows(topic.read(), "msg_id", "key", "payload")
        return [(key, *json.loads(payload).values()) for _, key, payload in messages]

    process_trades(("09:10", 1))
    assert read_published_bars() == []
    process_trades(("10:03", 2), ("10:30", 3))
    assert read_published_bars() == [("A", "A", 2, 2, "2024-06-17T10:04:00Z")]
    process_trades(("09:20", 5))
    assert read_published_bars()[1:] == [("A", "A", 2, 3, "2024-06-17T10:04:00Z")]
    assert rows(decode_bar_messages(topic.read()), "msg_id", "status") == [
        (0, "ok"),
        (1, "correction"),
    ]
    assert rows(bar_table(spark, table_path).read(), "price", "volume") == [(2, 3)]
    for _attempt in range(2):
        bars.finish_feed_bars(spark, topic, table_path, checkpoint_dir)
    assert read_published_bars()[2:] == [("A", "A", 3, 1, "2024-06-17T11:04:00Z")]
    with pytest.raises(RuntimeError, match="was finished"):
        process_trades(("12:00", 4))


def test_out_of_order_frames_produce_same_bars_after_interrupted_correction(
    spark, work, data_dirs, monkeypatch
):
    frames_df = load_table(spark, data_dirs["awkward"], "trade_frames")
    feed = Journal(spark, f"{work}/feed")
    outputs = (open_topic(spark, f"{work}/topic"), f"{work}/bars")
    checkpoint_dir = f"{work}/progress"

    def process_backlog():
        stream = read_replay_stream(spark, feed.path, frames_df.schema)
        bars.publish_feed_bars(
            stream, *outputs, f"{work}/rejects", checkpoint_dir
        ).awaitTermination()

    for batch_id in range(3):
        feed.append(
            frames_df.where(pmod(F.hash("frame_id"), 3) == batch_id),
            f"piece-{batch_id}",
        )
        if batch_id == 1:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException
            ):
                patched.setattr(DayTable, "append", None)
                process_backlog()
        process_backlog()
    bars.finish_feed_bars(spark, *outputs, checkpoint_dir)
    expected = run_sql(FEED_BARS, data_dirs["awkward"])
    columns = ("symbol", "bar_time", "price")
    assert_results_equal(
        bar_table(spark, outputs[1]).read().select(*BAR_KEY, "price", "volume"),
        expected,
    )
    messages_df = outputs[0].read()
    assert (
        messages_df.where("NOT correction").count()
        == expected.num_rows
        < messages_df.count()
    )
    assert set(rows(expected, *columns)) <= set(
        rows(decode_bar_messages(messages_df.drop("correction")), *columns)
    )


def test_late_trades_are_rejected_and_future_dated_trade_closes_no_bars(
    spark, work, arrive
):
    def process_trades(*trades):
        trade_rows = [
            (seq, "A", f"2024-05-{event_time}", f"2024-05-{received_at}", seq, 1.0)
            for seq, event_time, received_at in trades
        ]
        stream = arrive(schemas.TRADES_SCHEMA, *trade_rows)
        bars.build_trade_bars(
            stream, f"{work}/bars", f"{work}/rejects", f"{work}/progress"
        ).awaitTermination()
        return rows(
            bar_table(spark, f"{work}/bars").read(), "bar_time", "price", "n_trades"
        )

    assert (
        process_trades((1, "01T09:30", "01T09:30"), (2, "09T09:30", "01T09:31")) == []
    )
    closed_bars = process_trades(
        (3, "01T09:20", "01T10:14"), (4, "01T09:40", "01T10:14:01")
    )
    assert closed_bars == [(parse_timestamp("2024-05-01T10:04"), 1, 2)]
    assert process_trades((5, "01T09:50", "01T09:50")) == closed_bars
    late_trades = rows(
        spark.read.parquet(f"{work}/rejects"),
        "seq",
        "reason",
        "time",
        "volume",
        "n_trades",
    )
    assert late_trades == [
        (4, "late", parse_timestamp("2024-05-01T09:40"), 1, 1),
        (5, "late", parse_timestamp("2024-05-01T09:50"), 1, 1),
    ]


def test_watermarked_bars_can_be_written_to_append_sink(spark, work, arrive):
    for batch in [[(1, "09:30")], [(2, "09:20"), (3, "10:30")], [(4, "09:40")]]:
        trades = [
            (seq, "A", f"2024-05-01T{event_time}", "2024-05-01", seq, 1.0)
            for seq, event_time in batch
        ]
        writer = bars.build_watermarked_bars(
            arrive(schemas.TRADES_SCHEMA, *trades)
        ).writeStream.trigger(availableNow=True)
        writer.start(
            f"{work}/bars", "parquet", checkpointLocation=f"{work}/progress"
        ).awaitTermination()
    assert rows(
        spark.read.parquet(f"{work}/bars"), "bar_time", "price", "n_trades"
    ) == [(parse_timestamp("2024-05-01T10:04"), 1, 2)]


def test_forecasts_continue_from_warm_start_and_reject_unusable_messages(
    spark, work, arrive
):
    registry = Registry(spark, f"{work}/registry")
    registry.save("decay", Bundle(CANDIDATES["decay"]))
    registry.point(make_df(schemas.POINTERS_SCHEMA, ("A", "models/decay/model")))
    history_df = make_series_df(A=map(float, range(1, 9)), B=[1.0] * 6)
    sinks = [table_sink(spark, f"{work}/forecasts")]
    batches = [
        [
            make_bar_message(1, "A", 9),
            make_bar_message(1, "A", 9),
            (2, "2024-05-20", "heartbeat"),
        ],
        [
            make_bar_message(1, "A", 9),
            make_bar_message(3, "B", 1),
            make_bar_message(4, "A", 10),
        ],
    ]
    for batch in batches:
        stream = stream_topic_bars(arrive(schemas.MESSAGES_SCHEMA, *batch))
        forecast_bars(
            stream, registry, sinks, f"{work}/rejects", f"{work}/progress", history_df
        ).awaitTermination()
    expected_first_forecast = (3 + 4 + 2 * 5 + 4 * 6 + 8 * 7 + 16 * 8 + 32 * 9) / 64
    forecasts_df = forecast_table(spark, f"{work}/forecasts").read()
    assert rows(forecasts_df, "row_id", "predicted_price") == [
        (1, expected_first_forecast),
        (4, expected_first_forecast + 1),
    ]
    rejects_df = spark.read.parquet(f"{work}/rejects")
    assert rows(rejects_df, "row_id", "reason") == [
        (1, "redelivered"),
        (2, "malformed"),
        (3, "no_model"),
    ]


def test_rate_limited_backlog_produces_same_forecasts_without_updating_idle_symbol_state(
    spark, work, configure
):
    configure({"spark.tickmood.writesPerBatch": "1"})
    topic = open_topic(spark, f"{work}/topic")
    checkpoint_dir = f"{work}/progress"
    for first_msg_id, symbols in [(0, "AAAAB"), (5, "AAA"), (8, "A"), (9, "A")]:
        messages_df = make_df(
            schemas.MESSAGES_SCHEMA,
            *(
                make_bar_message(n, symbol, n)
                for n, symbol in enumerate(symbols, first_msg_id)
            ),
        )
        topic.publish(
            messages_df.withColumn("key", lit("bars")),
            f"from-{first_msg_id}",
            ["msg_id"],
        )
    registry = deploy(spark, f"{work}/registry", "trend")
    sinks = [table_sink(spark, f"{work}/forecasts")]
    query = forecast_bars(
        stream_topic_bars(topic.subscribe()),
        registry,
        sinks,
        f"{work}/rejects",
        checkpoint_dir,
    )
    query.awaitTermination()
    forecasts_df = forecast_table(spark, f"{work}/forecasts").read()
    assert rows(forecasts_df, "row_id", "predicted_price") == [(7, 8), (8, 9), (9, 10)]
    state_metrics = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert [
        (metrics.numRowsUpdated, metrics.numRowsTotal) for metrics in state_metrics
    ] == [(2, 2), (1, 2), (1, 2), (1, 2)]


def test_forecast_stream_requires_promoted_model(spark, work, arrive):
    with pytest.raises(LookupError, match="no model has been promoted"):
        forecast_bars(
            stream_topic_bars(arrive(schemas.MESSAGES_SCHEMA)),
            Registry(spark, work),
            [],
            work,
            work,
        )


def test_partial_dual_write_recovers_without_duplicates(spark, work, arrive):
    def failing_sink(batch_df, name):
        raise OSError("lost the table")

    stream = stream_topic_bars(
        arrive(
            schemas.MESSAGES_SCHEMA, *(make_bar_message(n, "A", n) for n in range(9))
        )
    )
    registry = deploy(spark, f"{work}/registry")
    job_paths = (f"{work}/rejects", f"{work}/progress")
    write_to_archive = archive_sink(spark, f"{work}/archive")
    table = forecast_table(spark, f"{work}/forecasts")
    with pytest.raises(StreamingQueryException, match="lost the table"):
        forecast_bars(
            stream, registry, [write_to_archive, failing_sink], *job_paths
        ).awaitTermination()
    assert (read_archive(spark, f"{work}/archive").count(), table.read().count()) == (
        3,
        0,
    )

    deploy(spark, f"{work}/registry", "trend")
    forecast_bars(
        stream, registry, [write_to_archive, table.append], *job_paths
    ).awaitTermination()
    columns = "symbol", "ts", "price", "prediction_time", "predicted_price", "volume"
    assert rows(read_archive(spark, f"{work}/archive"), *columns) == rows(
        table.read(), *columns
    )
    assert table.read().count() == 3


def test_rollups_match_batch_results_after_corrections_and_interrupted_refresh(
    spark, work, monkeypatch
):
    news = news_table(spark, f"{work}/news")
    forecasts = forecast_table(spark, f"{work}/forecasts")

    def refresh_overview():
        rollups.maintain_overview(
            news, forecasts, f"{work}/chart", f"{work}/p1", None
        ).awaitTermination()

    def refresh_and_compare():
        refresh_overview()
        rollups.maintain_daily_snapshot(
            forecasts, f"{work}/snapshot", f"{work}/p2"
        ).awaitTermination()
        rollups.maintain_daily_sentiment(
            news, f"{work}/tones", f"{work}/p3"
        ).awaitTermination()
        expected_overview_df = overview(news.read(), forecasts.read(), OVERVIEW_DAYS)
        assert_results_equal(
            overview_table(spark, f"{work}/chart").read(), expected_overview_df
        )
        assert_results_equal(
            snapshot_table(spark, f"{work}/snapshot").read().drop("row_id"),
            daily_snapshot(forecasts.read()),
        )
        assert_results_equal(
            sentiment_table(spark, f"{work}/tones").read(), daily_sentiment(news.read())
        )

    def make_forecast_row(row_id, symbol, day, target_day):
        return (
            row_id,
            symbol,
            f"2024-05-0{day}",
            row_id,
            f"2024-05-{target_day}",
            1e4 * day,
            1,
        )

    def fail_on_overview_write(
        table, *args, replace_days=DayTable.replace_days, **kwargs
    ):
        assert not table.journal.path.endswith("chart")
        return replace_days(table, *args, **kwargs)

    publish_dates = {"a": "2024-05-01", "b": "2024-05-01", "c": "2024-05-20"}
    labels = {"raw_sentiment": "Neutral", "sentiment": "Neutral"}
    articles = (
        {"news_id": news_id, "date_time": day, **labels}
        for news_id, day in publish_dates.items()
    )
    forecast_rows = (
        make_forecast_row(1, "A", 1, 11),
        make_forecast_row(2, "A", 2, 11),
        make_forecast_row(3, "GONE", 1, 13),
    )
    news.append(make_df(schemas.NEWS_TABLE_SCHEMA, *articles), "live")
    forecasts.append(make_df(schemas.FORECASTS_SCHEMA, *forecast_rows), "live")
    refresh_and_compare()

    maintenance.rescore_news(forecasts.read(), f"{work}/news", "A")
    maintenance.compact_news(news.read().where("news_id != 'c'"), f"{work}/news")
    forecasts.replace_days(
        make_df(schemas.FORECASTS_SCHEMA, make_forecast_row(4, "A", 1, 14))
    )
    forecasts.append(
        make_df(
            schemas.FORECASTS_SCHEMA,
            make_forecast_row(0, "A", 2, 10),
            make_forecast_row(5, "NEW", 1, 15),
        ),
        "later",
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(DayTable, "replace_days", fail_on_overview_write)
        refresh_overview()
    refresh_and_compare()
    assert rows(
        sentiment_table(spark, f"{work}/tones").read(), "total", "positive"
    ) == [(1, 0), (1, 1)]


def test_batch_replayed_after_write_is_not_double_counted(
    spark, work, arrive, monkeypatch
):
    def refresh_sentiment(*labels):
        stream = arrive(
            schemas.NEWS_SCHEMA,
            *({"date_time": "2024-05-01", "sentiment": label} for label in labels),
        )
        rollups.maintain_daily_sentiment(
            stream, f"{work}/days", f"{work}/progress"
        ).awaitTermination()

    def write_then_fail(table, *args, replace_days=DayTable.replace_days, **kwargs):
        replace_days(table, *args, **kwargs)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(DayTable, "replace_days", write_then_fail)
        refresh_sentiment("Negative", "Negative")
    refresh_sentiment("Positive", None)
    assert rows(sentiment_table(spark, f"{work}/days").read()) == [
        (date(2024, 5, 1), 4, 1, 2, 1, -0.5)
    ]


def test_running_overview_drops_superseded_forecast_and_backfills_news_for_new_symbols(
    spark, work, arrive
):
    def append_forecast(row_id, symbol, prediction_time):
        return arrive(
            schemas.FORECASTS_SCHEMA,
            (row_id, symbol, "2024-05-01", 1, prediction_time, 2, 0),
            feed="forecasts",
        )

    def process_and_read_days():
        query.processAllAvailable()
        return [
            (symbol, day.day)
            for symbol, day, *_ in rows(overview_table(spark, f"{work}/days").read())
        ]

    news_stream = arrive(schemas.NEWS_SCHEMA, {"date_time": "2024-05-20"}, feed="news")
    job_paths = f"{work}/days", f"{work}/progress"
    query = rollups.maintain_overview(
        news_stream,
        append_forecast(1, "A", "2024-05-02"),
        *job_paths,
        timedelta(seconds=0.2),
    )
    try:
        assert process_and_read_days() == [("A", 1), ("A", 2), ("A", 20)]
        append_forecast(2, "A", "2024-05-08")
        append_forecast(3, "B", None)
        assert process_and_read_days() == [
            ("A", 1),
            ("A", 8),
            ("A", 20),
            ("B", 1),
            ("B", 20),
        ]
        arrive(schemas.NEWS_SCHEMA, {"date_time": "2024-05-08"}, feed="news")
        assert process_and_read_days() == [
            ("A", 1),
            ("A", 8),
            ("A", 20),
            ("B", 1),
            ("B", 8),
            ("B", 20),
        ]
        last_write = max(Path(work, "days").glob("write=*"))
        assert [folder.name for folder in last_write.glob("day=*")] == [
            "day=2024-05-08"
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        streams.serve_subscribed_feed,
        streams.late_frames_reach_dashboard,
        streams.forecast_bar_stream,
        streams.stream_responses_to_news,
        streams.overview_follows_corrections,
    ],
)
def test_downstream_jobs_handle_empty_input(query, data, result):
    assert result.num_rows == 0
