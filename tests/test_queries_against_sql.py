"""Check that every query expressible in SQL matches its reference SQL exactly."""

import json
from datetime import datetime, timezone

import pytest

from tests.comparing import assert_results_equal, records, run_sql
from tickmood.queries import (
    bars,
    bars_sql,
    feeds,
    feeds_sql,
    news,
    news_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    series,
    series_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)

SQL = {
    feeds.decode_trade_frames: feeds_sql.FRAME_TRADES,
    feeds.validate_bar_messages: feeds_sql.CHECKED_BARS,
    feeds.read_forecast_archive: feeds_sql.CHECKED_ARCHIVE_LINES,
    feeds.append_forecast_archive: feeds_sql.EXPORTED_FORECASTS,
    feeds.upsert_fetched_articles: feeds_sql.FETCHED_STORIES,
    feeds.feed_health: feeds_sql.FEED_STATUS_COUNTS,
    bars.hourly_trade_bars: bars_sql.HOURLY_BARS,
    bars.daily_trade_closes: bars_sql.DAILY_CLOSES,
    bars.merge_late_trades: bars_sql.MERGED_BARS,
    bars.late_trade_profile: bars_sql.LATE_TRADES,
    bars.bar_feed_gaps: bars_sql.FEED_GAPS,
    bars.trailing_price_windows: bars_sql.TRAILING_WINDOWS,
    bars.backfill_forecasts: bars_sql.BACKFILLED_FORECASTS,
    store.forecast_table_range_read: store_sql.WATCHED_RECORDS,
    store.export_forecast_table: store_sql.LAST_WRITTEN_RECORDS,
    store.restore_store_from_archive: store_sql.RESTORED_RECORDS,
    store.warm_start_history: store_sql.WARM_START_PRICES,
    store.stored_forecast_accuracy: store_sql.MONTHLY_ACCURACY,
    store.daily_prices_local_zone: store_sql.LOCAL_DAILY_PRICES,
    store.daily_forecast_moves: store_sql.FORECAST_MOVES,
    store.calibrate_move_bounds: store_sql.MOVE_BOUNDS,
    reports.market_overview: reports_sql.MARKET_OVERVIEW,
    reports.intraday_report: reports_sql.INTRADAY_REPORT,
    reports.daily_report: reports_sql.DAILY_REPORT,
    reports.snapshot_report: reports_sql.SNAPSHOT_REPORT,
    reports.dashboard_cards: reports_sql.HEADLINE_CARDS,
    reports.sentiment_price_correlation: reports_sql.SENTIMENT_RETURN_CORRELATION,
    reports.raw_feeds_to_overview: reports_sql.REBUILT_OVERVIEW,
    news.search_articles: news_sql.MATCHED_ARTICLES,
    news.search_indexed_articles: news_sql.MATCHED_ARTICLES,
    news.top_articles: news_sql.POPULAR_ARTICLES,
    news.sentiment_by_source: news_sql.SOURCE_SENTIMENT,
    news.sentiment_by_day: news_sql.DAILY_SENTIMENT,
    news.compact_news_store: news_sql.COMPACTED_NEWS,
    news.attach_price_move: news_sql.ARTICLE_MOVES,
    news.score_sentiment_supplied: news_sql.ARTICLE_SCORES,
    news.evaluate_supplied_sentiment: news_sql.DEPLOYED_MODEL_QUALITY,
    news.sentiment_adjustment_effect: news_sql.NUDGE_EFFECT,
    news.rescore_pending_news: news_sql.RESCORED_NEWS,
    text.tokenize_articles: text_sql.ARTICLE_TOKENS,
    text.clean_training_text: text_sql.CLEAN_CORPUS,
    text.clean_article_text: text_sql.CLEAN_ARTICLES,
    text.holdout_split: text_sql.HOLDOUT_SPLIT,
    text.fit_ngram_vocabulary: text_sql.VOCABULARY,
    text.term_count_vectors: text_sql.TERM_COUNTS,
    text.fit_word_index: text_sql.WORD_INDEX,
    text.padded_word_sequences: text_sql.WORD_SEQUENCES,
    text.label_word_sequences: text_sql.SEQUENCE_LABELS,
    series.archive_day_runs: series_sql.DAY_RUNS,
    series.continuous_training_days: series_sql.CONTINUOUS_DAYS,
    series.chronological_split: series_sql.SPLIT_CLOSES,
    series.scale_prices: series_sql.SCALED_CLOSES,
    series.lag_training_windows: series_sql.TRAINING_SAMPLES,
    series.retraining_windows: series_sql.RETRAINING_SAMPLES,
    series.evaluate_fixed_forecasters: series_sql.CANDIDATE_ERRORS,
    series.recursive_week_forecast: series_sql.WEEK_FORECASTS,
    runs.parse_run_log: runs_sql.LOGGED_RUNS,
    runs.promote_best_model: runs_sql.BEST_RUNS,
    runs.promotion_history: runs_sql.PROMOTIONS,
    runs.record_training_runs: runs_sql.RECORDED_RUNS,
    runs.serve_promoted_model: runs_sql.SERVED_FORECASTS,
    streams.stream_event_time_bars: streams_sql.ON_TIME_BARS,
    streams.stream_trades_to_forecasts: streams_sql.ON_TIME_FORECASTS,
    streams.forecast_bar_stream: streams_sql.WARM_STARTED_FORECASTS,
    streams.stream_dual_write_recovery: streams_sql.FORECASTS_IN_BOTH_SINKS,
    streams.restart_with_promoted_model: streams_sql.FORECASTS_ACROSS_PROMOTION,
    streams.score_news_stream: streams_sql.SCORED_NEWS,
    streams.stream_daily_snapshot: reports_sql.DAILY_SNAPSHOTS,
    streams.stream_daily_sentiment: news_sql.DAILY_SENTIMENT,
    streams.stream_market_overview: streams_sql.OVERVIEW_OF_ALL_DAYS,
    streams.overview_follows_corrections: streams_sql.CORRECTED_OVERVIEW,
    streams.serve_subscribed_feed: streams_sql.SUBSCRIBED_FORECASTS,
    streams.late_frames_reach_dashboard: streams_sql.REPAIRED_FORECASTS,
    streams.stream_responses_to_news: streams_sql.COLLECTED_NEWS,
}

pytestmark = pytest.mark.parametrize("data", ["awkward", "sample"])


@pytest.mark.parametrize("query", SQL)
def test_result_equals_sql(query, result, data_dir):
    assert result.num_rows > 0
    assert_results_equal(result, run_sql(SQL[query], data_dir))


@pytest.mark.parametrize("query", [feeds.collect_articles])
def test_collected_articles_match_their_json_messages(result, data_dir):
    assert_results_equal(
        result.drop("message"), run_sql(feeds_sql.PAGE_ARTICLES, data_dir)
    )
    for article in records(result):
        message = json.loads(article["message"])
        retrieved_at = datetime.fromisoformat(message.pop("retrieved_at"))
        assert retrieved_at == article["retrieved_at"].replace(tzinfo=timezone.utc)
        assert message == {
            name: article[name]
            for name in ["title", "description", "date_time", "source"]
        }


@pytest.mark.parametrize("query", [streams.trade_feed_to_bars])
def test_feed_bars_match_their_json_messages(result, data_dir):
    assert_results_equal(
        result.drop("message"), run_sql(streams_sql.FEED_BARS, data_dir)
    )
    for bar in records(result):
        timestamp_field = {"@timestamp": bar["bar_time"].strftime("%Y-%m-%dT%H:%M:%SZ")}
        assert (
            json.loads(bar["message"])
            == {name: bar[name] for name in ["symbol", "price", "volume"]}
            | timestamp_field
        )


@pytest.mark.parametrize("query", [streams.stream_new_articles])
def test_new_articles_have_distinct_ids(result, data_dir):
    assert_results_equal(
        result.drop("article_id"), run_sql(streams_sql.DEDUPLICATED_ARTICLES, data_dir)
    )
    assert len(set(result["article_id"].to_pylist()) - {None}) == result.num_rows


@pytest.mark.parametrize("query", [reports.report_document])
def test_report_json_document_matches_its_row(result, data_dir):
    def parse_timestamp_fields(entry):
        timestamp_fields = {"date_time", "timestamp", "prediction_time"} & set(entry)
        return entry | {
            name: datetime.fromisoformat(entry[name].removesuffix("Z"))
            for name in timestamp_fields
        }

    assert_results_equal(
        result.drop("document"), run_sql(reports_sql.NESTED_REPORT, data_dir)
    )
    (expected,), (document,) = (
        records(result.drop(["symbol", "document"])),
        result["document"].to_pylist(),
    )
    assert json.loads(document, object_hook=parse_timestamp_fields) == expected
