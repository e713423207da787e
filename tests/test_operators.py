"""Tests for the price, news and run-log operators against hand-computed results."""

import json
from datetime import date

import pytest

from tests.building import make_df, make_series_df
from tests.comparing import parse_timestamp, records, rows
from tickmood import schemas
from tickmood.operators import decoding, runs
from tickmood.operators.bars import check_trades, trade_bars
from tickmood.operators.forecasts import daily_predictions
from tickmood.operators.moves import with_price_move
from tickmood.operators.news import search
from tickmood.operators.overview import overview
from tickmood.operators.series import (
    keep_long_runs,
    lag_samples,
    training_samples,
    with_runs,
    with_split,
)
from tickmood.plans.reports import build_intraday_report, build_report_document
from tickmood.ranges import DayRange, MinuteRange


def forecasts(*input_rows):
    fields = ["ts", "price", "prediction_time", "predicted_price"]
    row_dicts = (
        {"row_id": row_id, "symbol": "A", **dict(zip(fields, row))}
        for row_id, row in enumerate(input_rows)
    )
    return make_df(schemas.FORECASTS_SCHEMA, *row_dicts)


def news(*input_rows):
    row_dicts = (
        {
            "news_id": f"n{index:03}",
            "date_time": time,
            "retrieved_at": time,
            "sentiment": label,
        }
        for index, (time, label) in enumerate(input_rows)
    )
    return make_df(schemas.NEWS_SCHEMA, *row_dicts)


def test_bar_spanning_midnight_is_split_by_trade_date():
    trades = [
        (1, "A", "01T23:10:00", 100, 1),
        (2, "A", "01T23:59:59", 101, 2),
        (3, "A", "01T23:59:59", 99, 3),
        (4, "A", "02T00:03:59", 102, 4),
        (5, "A", "02T00:04:00", 103, 5),
        (6, "B", "01T23:30:00", 7, 6),
    ]
    trade_rows = [
        (seq, symbol, None, f"2024-05-{time}", price, volume)
        for seq, symbol, time, price, volume in trades
    ]
    assert rows(
        trade_bars(make_df(schemas.TRADES_SCHEMA, *trade_rows)),
        "symbol",
        "trade_date",
        "bar_time",
        "price",
        "volume",
    ) == [
        ("A", date(2024, 5, 1), parse_timestamp("2024-05-02T00:04"), 99, 6),
        ("A", date(2024, 5, 2), parse_timestamp("2024-05-02T00:04"), 102, 4),
        ("A", date(2024, 5, 2), parse_timestamp("2024-05-02T01:04"), 103, 5),
        ("B", date(2024, 5, 1), parse_timestamp("2024-05-02T00:04"), 7, 6),
    ]


def test_invalid_trades_are_flagged_with_reason():
    input_rows = [
        (1, "A", 1.0, 0.0),
        (2, None, 1.0, 1.0),
        (3, "A", float("nan"), 1.0),
        (4, "A", 1.0, None),
    ]
    trades_df = make_df(
        schemas.TRADES_SCHEMA,
        *(
            (seq, symbol, None, "2024-05-01", *values)
            for seq, symbol, *values in input_rows
        ),
    )
    assert rows(check_trades(trades_df), "seq", "status") == list(
        enumerate(["ok", "no_symbol", *["bad_number"] * 2], 1)
    )


def test_invalid_frames_and_trades_are_kept_with_reason_and_raw_text():
    # Synthetic feed frames, one of them truncated.
    payloads = [
        '{"data":[{"p":"n/a"},{"s":"A","p":1,"v":2}]}',
        '{"type":"ping"}',
        '{"data":[{"s":"A","p":1,"v":2}',
    ]
    frames_df = make_df(
        schemas.TRADE_FRAMES_SCHEMA,
        *(
            (frame_id, "2024-06-17", payload)
            for frame_id, payload in enumerate(payloads)
        ),
    )
    assert rows(
        decoding.decode_frames(frames_df), "frame_id", "pos", "status", "raw"
    ) == [
        (0, 0, "bad_trade", '{"p":"n/a"}'),
        (0, 1, "ok", None),
        (1, None, "no_trades", payloads[1]),
        (2, None, "malformed", payloads[2]),
    ]


def test_duplicate_unused_json_keys_do_not_drop_rows():
    # Synthetic documents with duplicate JSON keys and a trade encoded as a string.
    quoted_trade = json.dumps('{"s":"A","p":7,"v":7}')
    elements = [
        '{"s":"A","p":1,"v":2,"c":1,"c":2}',
        quoted_trade,
        "null",
        '{"s":5,"p":1,"v":1}',
        '{"s":"B:","p":3,"v":4}',
    ]
    payload = '{"data":[' + ",".join(elements) + "]}"
    trades_df = decoding.decode_frames(
        make_df(schemas.TRADE_FRAMES_SCHEMA, (1, "2024-06-17", payload))
    )
    assert rows(decoding.accepted(trades_df), "pos", "symbol", "price") == [
        (0, "A", 1),
        (4, "B:", 3),
    ]
    assert rows(decoding.rejected(trades_df), "reason") == [("bad_trade",)] * 3
    body = '{"articles":[{"url":1,"url":2,"title":"One","source":{"name":"Wire"}},"{}",{"source":"x","title":"Two"}]}'
    articles_df = decoding.decode_article_pages(
        make_df(schemas.ARTICLE_PAGES_SCHEMA, (1, "2024-05-01", body))
    )
    assert rows(decoding.accepted(articles_df), "pos", "title", "source") == [
        (0, "One", "Wire"),
        (2, "Two", None),
    ]


def test_blank_archive_lines_are_skipped_and_corrupt_lines_rejected():
    # Synthetic archive lines, one of them truncated.
    valid_line = json.dumps(
        {"symbol": "A", "timestamp": "2024-01-01T00:04:00", "price": 1, "volume": "n/a"}
    )
    lines_df = decoding.decode_archive_lines(
        make_df(
            schemas.ARCHIVE_LINES_SCHEMA,
            *enumerate([valid_line, valid_line, " \t", "{bad", "{}"]),
        )
    )
    assert rows(decoding.accepted(lines_df), "line_id", "price", "volume") == [
        (0, 1, None),
        (1, 1, None),
    ]
    assert rows(decoding.rejected(lines_df), "reason", "raw") == [
        ("incomplete", "{}"),
        ("malformed", "{bad"),
    ]


def test_runs_are_numbered_from_zero():
    series_df = make_series_df(A=[1.0, 1.0, 1.0, None, 1.0, 1.0, *[None] * 6, 1.0])
    assert [run_id for _, run_id in rows(with_runs(series_df), "day", "run_id")] == [
        0,
        0,
        0,
        1,
        1,
        2,
    ]


def test_keeps_every_run_meeting_minimum_length():
    series_df = make_series_df(A=[*[1.0] * 89, None, *[1.0] * 90, None, *[1.0] * 91])
    assert rows(keep_long_runs(series_df).groupBy("run_id").count()) == [
        (1, 90),
        (2, 91),
    ]


def test_split_sizes():
    split_df = with_split(
        make_series_df(a=[1.0], b=[1.0] * 29, c=[1.0] * 40, d=[1.0] * 90)
    )
    sizes_df = split_df.groupBy("symbol").pivot("split", ["train", "test"]).count()
    assert rows(sizes_df) == [
        ("a", 1, None),
        ("b", 22, 7),
        ("c", 30, 10),
        ("d", 67, 23),
    ]


def test_lag_samples_respect_split_and_optional_run_boundaries():
    series_df = with_split(make_series_df(A=[1.0, None, *map(float, range(2, 13))]))
    assert rows(lag_samples(series_df, "price"), "y", "x") == [
        (8, [1, 2, 3, 4, 5, 6, 7]),
        (9, [2, 3, 4, 5, 6, 7, 8]),
    ]
    assert rows(lag_samples(series_df, "price", unbroken=True), "y") == [(9,)]


def test_train_only_scaler_allows_test_values_above_one():
    samples_df = training_samples(
        make_series_df(A=map(float, range(41))), train_only_scaler=True
    )
    assert rows(samples_df.groupBy("split").max("y")) == [
        ("test", pytest.approx(40 / 30)),
        ("train", 1.0),
    ]


def test_predictions_are_filtered_by_target_date_and_grouped_by_issue_date():
    forecasts_df = forecasts(
        ("2024-05-01T10:04", 1, "2024-05-08T10:04", 10),
        ("2024-05-01T23:04", 2, "2024-05-08T23:04", 20),
    )
    predictions_df = daily_predictions(
        forecasts_df, DayRange.parse("2024-05-08", "2024-05-08")
    )
    assert rows(predictions_df) == [
        ("A", date(2024, 5, 1), 20, parse_timestamp("2024-05-08T23:04"))
    ]


def test_article_price_move_uses_first_forecast_of_each_day():
    predicted_prices = {
        "2024-05-02T01:00": 100,
        "2024-05-02T02:00": 500,
        "2024-05-03T01:00": 130,
    }
    forecasts_df = forecasts(
        *((time, 0, None, price) for time, price in predicted_prices.items())
    )
    articles_df = news(
        *((f"2024-05-0{day}T12:00", None) for day in (1, 2, 3)), (None, None)
    )
    price_moves_df = with_price_move(articles_df, "date_time", forecasts_df, "A")
    assert [
        row[1:]
        for row in rows(
            price_moves_df, "news_id", "first_forecast", "next_forecast", "change"
        )
    ] == [
        (None, 100, None),
        (100, 130, 30),
        (130, None, None),
        (None, None, None),
    ]


def test_overview_aligns_prices_forecasts_and_news_by_day():
    forecasts_df = forecasts(
        ("2024-05-01", 1, "2024-05-02", 10), ("2024-05-02", 2, "2024-05-03", 20)
    )
    articles_df = news(
        *(("2024-05-04", label) for label in ["Positive", "Negative", "Neutral", None])
    )
    overview_df = overview(
        articles_df, forecasts_df, DayRange.parse("2024-05-01", "2024-05-09")
    )
    assert [row[2:] for row in rows(overview_df)] == [
        (1, None, 0, 0, 0, 0, 0),
        (2, 10, 0, 0, 0, 0, 0),
        (None, 20, None, 0, 0, 0, 0),
        (None, None, None, 1, 1, 2, 0.25),
    ]


@pytest.mark.parametrize(
    ("end", "listed"), [("2024-05-01T10:00", 0), ("2024-05-01T11:30", 90)]
)
def test_intraday_listing_is_capped_at_range_minutes_but_total_counts_all_articles(
    end, listed
):
    articles_df = news(*[("2024-05-01T10:00:30", None)] * 120)
    report = records(
        build_intraday_report(
            articles_df, forecasts(), MinuteRange.parse("2024-05-01T10:00", end)
        )
    )
    assert [row["n"] for row in report if row["section"] == "total"] == [120]
    assert sorted(row["item"] for row in report if row["section"] == "news") == [
        f"n{n:03}" for n in range(listed)
    ]


def test_keyword_search_is_literal_and_ignores_only_ascii_case():
    titles = ["s&p (é.)", "S&P (é.)", "S&P (É.)", "S&P (éx)"]
    common_fields = {"date_time": "2024-05-07T00:00:00", "lang": "EN"}
    articles_df = make_df(
        schemas.SEARCHABLE_ARTICLES_SCHEMA,
        *(
            {"msg_id": n, "title": title, **common_fields}
            for n, title in enumerate(titles)
        ),
    )
    assert rows(
        search(articles_df, "S&p (é.)", DayRange.parse("2024-05-07", "2024-05-07")),
        "msg_id",
    ) == [(0,), (1,)]


def test_best_run_has_lowest_rmse_and_ties_keep_earliest():
    rmse_values = [79.66, 66.7, 83.74, 3315.88, 1903.31, 2206.55, 3134.41, 66.7]
    log_df = make_df(
        schemas.RUN_LOG_SCHEMA,
        *(
            (n, "A", f"Model: m{n}, Scaler: s, RMSE: {rmse}")
            for n, rmse in enumerate(rmse_values, 1)
        ),
    )
    assert rows(runs.best_runs(log_df), "model_path", "rmse", "n_runs") == [
        ("m2", 66.7, 8)
    ]
    assert rows(runs.promotions(log_df), "line_id", "replaced_by", "n_challengers") == [
        (1, 2, 0),
        (2, None, 6),
    ]


def test_run_log_line_round_trips():
    schema = "line_id bigint, symbol string, run_date date, model_path string, scaler_path string, train_samples bigint"
    run = (1, "A", date(2024, 6, 1), "a b/m", "a b/s", 12)
    runs_df = make_df(f"{schema}, rmse double", (*run, 123456789.126), (*run, 1e-7))
    lines_df = runs_df.select("line_id", "symbol", runs.log_line().alias("line"))
    assert rows(runs.parse_runs(lines_df)) == [(*run, 0.0), (*run, 123456789.13)]


def test_report_document_without_data_has_empty_lists():
    (report,) = records(
        build_report_document(
            news(), forecasts(), "A", DayRange.parse("2024-05-01", "2024-05-02")
        )
    )
    empty_lists = dict.fromkeys(
        ["sentiments", "news", "latest_financial_real", "latest_financial_prediction"],
        [],
    )
    assert json.loads(report.pop("document")) == {"total_news": 0, **empty_lists}
    assert report == {"symbol": "A", "total_news": 0, **empty_lists}
