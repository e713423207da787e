"""Tests for feed, forecast and news analyses against hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.building import make_df, make_series_df
from tests.comparing import parse_timestamp, rows
from tests.test_operators import forecasts, news
from tickmood import schemas
from tickmood.operators.bars import feed_gaps, lateness_profile
from tickmood.operators.decoding import status_counts
from tickmood.operators.forecasts import monthly_accuracy
from tickmood.operators.moves import (
    move_bounds,
    label_adjustment_summary,
    sentiment_return_correlation,
)
from tickmood.operators.news import most_popular, source_sentiment
from tickmood.operators.windows import forecast_recursively, get_warm_start_prices


def test_move_bounds_returns_earliest_extremes_between_consecutive_days():
    predicted_prices = {1: 100, 2: 7100, 3: 7000, 4: 14_000, 6: 0, 7: -100}
    forecasts_df = forecasts(
        *(
            (f"2024-05-0{day}", 0, None, price)
            for day, price in predicted_prices.items()
        )
    )
    assert rows(move_bounds(forecasts_df)) == [
        ("A", 4, 7000, date(2024, 5, 1), -100, date(2024, 5, 2), 2)
    ]


def test_monthly_accuracy_uses_last_price_of_target_day():
    predictions = [
        ("2024-04-24", 0, "2024-05-01", 13),
        ("2024-04-25", 0, "2024-05-01", 6),
        ("2024-04-26", 0, "2024-05-09", 1),
    ]
    closes = [
        ("2024-05-01T23:00", 10, None, None),
        ("2024-05-01T01:00", 99, None, None),
    ]
    accuracy = rows(
        monthly_accuracy(forecasts(*predictions, *closes)),
        "month",
        "n_forecasts",
        "n_matched",
        "rmse",
        "mae",
    )
    assert accuracy == [(date(2024, 5, 1), 3, 2, pytest.approx(12.5**0.5), 3.5)]


def test_alternating_sentiment_correlates_positively_same_day_and_negatively_next_day():
    prices_df = forecasts(
        *(
            (f"2024-05-0{day}", price, None, None)
            for day, price in enumerate([1, 2, 1, 2, 1], 1)
        )
    )
    news_df = news(
        *(
            (f"2024-05-0{day}", "Negative" if day % 2 else "Positive")
            for day in range(2, 6)
        )
    )
    expected = [("A", 0, 4, pytest.approx(1)), ("A", 1, 3, pytest.approx(-1))]
    assert rows(sentiment_return_correlation(news_df, prices_df)) == expected


def test_feed_gaps_counts_whole_missing_hours_per_symbol():
    bar_times = [
        ("A", "09:04"),
        ("A", "09:59"),
        ("A", "10:04"),
        ("A", "13:04"),
        ("B", "11:04"),
    ]
    bars_df = make_df(
        "symbol string, bar_time timestamp",
        *((symbol, f"2024-05-20T{time}") for symbol, time in bar_times),
    )
    assert rows(feed_gaps(bars_df)) == [
        (
            "A",
            parse_timestamp("2024-05-20T10:00"),
            parse_timestamp("2024-05-20T13:00"),
            2,
        )
    ]


def test_recursive_forecast_uses_previous_predictions_as_input():
    forecasts_df = forecast_recursively(
        make_series_df(A=[1.0, 2.0, None, None, 9.0]), weights=[1, 1], steps=3
    )
    assert rows(
        forecasts_df, "target_day", "path", "predicted_price", "actual_price"
    ) == [
        (date(2024, 1, 5), [3, 5, 8], 8, 9),
        (date(2024, 1, 8), [11, 20, 31], 31, None),
    ]


def test_warm_start_uses_daily_price_as_of_11pm():
    times = [
        "11T23:00",
        "12T22:04",
        "12T23:04",
        "19T22:04",
        "19T23:00",
        "19T23:00",
        "20T00:00",
    ]
    forecasts_df = forecasts(
        *((f"2024-05-{time}", price, None, None) for price, time in enumerate(times))
    )
    assert rows(
        get_warm_start_prices(forecasts_df, date(2024, 5, 20)),
        "pos",
        "price",
        "is_exact",
    ) == [(0, 1, False), (1, 5, True)]
    assert rows(
        get_warm_start_prices(forecasts_df, date(2024, 5, 20), exact=True),
        "pos",
        "price",
    ) == [(0, 5)]


def test_most_popular_orders_by_popularity_then_id_with_nulls_last():
    articles_df = make_df(
        "msg_id bigint, popularity bigint",
        (1, None),
        (2, -5),
        (4, 9),
        (3, 9),
        (5, None),
    )
    assert rows(most_popular(articles_df, 4), "place", "msg_id") == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 1),
    ]


def test_source_sentiment_aggregates_labels_active_days_and_latest_timestamp():
    input_rows = [
        ("Wire", "2024-05-01", "Negative"),
        ("Wire", "2024-05-01T09:00", "Negative"),
        ("Wire", None, "Positive"),
    ]
    input_rows += [("Wire", "2024-04-01", "positive"), (None, None, None)]
    assert rows(
        source_sentiment(
            make_df("source string, date_time timestamp, sentiment string", *input_rows)
        )
    ) == [
        ("No source", 1, 0, 0, 1, 0, 0, None),
        ("Wire", 4, 1, 2, 1, -0.5, 2, parse_timestamp("2024-05-01T09:00")),
    ]


def test_label_adjustment_summary_counts_only_changed_labels():
    labels = [
        ("Negative", "Positive"),
        ("Negative", "Negative"),
        ("Positive", "Positive"),
        ("Neutral", "Positive"),
    ]
    schema = "published_at timestamp, move_probability double, raw_sentiment string, sentiment string"
    adjusted_df = make_df(schema, *(("2024-05-01", 0.5, *pair) for pair in labels))
    assert rows(label_adjustment_summary(adjusted_df)) == [
        (date(2024, 5, 1), 4, 0.5, 2, 0, -0.5, 0.75)
    ]


def test_trade_is_late_only_after_grace_period():
    volume_by_arrival = {"10:04:00": 1, "10:14:00": 2, "10:14:01": 4}
    trades = [
        (0, "A", "2024-05-01T09:30", f"2024-05-01T{time}", 1, volume)
        for time, volume in volume_by_arrival.items()
    ]
    grace_periods = [timedelta(minutes=minutes) for minutes in (0, 10, 60)]
    profile_df = lateness_profile(
        make_df(schemas.TRADES_SCHEMA, *trades), grace_periods
    )
    assert rows(profile_df) == [
        ("A", 0, 3, 2, 6),
        ("A", 10, 3, 1, 4),
        ("A", 60, 3, 0, 0),
    ]


def test_status_shares_are_computed_per_feed():
    bars_df = make_df("status string", *[("ok",)] * 3, ("malformed",))
    trades_df = make_df("status string", ("ok",))
    expected = [
        ("bars", "malformed", 1, 0.25),
        ("bars", "ok", 3, 0.75),
        ("trades", "ok", 1, 1),
    ]
    assert rows(status_counts(bars=bars_df, trades=trades_df)) == expected
