"""Tests for column expressions and query time ranges against hand-computed values."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.building import make_df
from tests.comparing import parse_timestamp, records
from tickmood.functions import labels, numbers, times, words
from tickmood.functions.documents import integer_of, number_of, parse_object, text_of
from tickmood.ranges import DayRange, MinuteRange


def evaluate_expression(expression, schema, *values):
    input_rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row["out"]
        for row in records(make_df(schema, *input_rows).select(expression.alias("out")))
    ]


def test_parse_time_applies_iso_offset_and_defaults_to_utc():
    texts = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10T09:30:00+07:00",
        "2024-03-09T21:00:00-05:30",
    ]
    assert (
        evaluate_expression(times.parse_time("t"), "t string", *texts)
        == [parse_timestamp("2024-03-10T02:30")] * 4
    )
    assert evaluate_expression(
        times.parse_time("t"), "t string", "2024-05-01T00:00:00.05"
    ) == [parse_timestamp("2024-05-01T00:00:00.05")]


def test_parse_time_returns_null_for_invalid_input():
    texts = [
        "2024-05-01",
        "2024-05-01 10:00:00",
        "2023-02-29T10:00:00",
        "2024-05-01T10:00:00Z\n",
        "now",
        "",
        None,
    ]
    assert evaluate_expression(times.parse_time("t"), "t string", *texts) == [
        None
    ] * len(texts)


def test_dates_and_time_shifts_ignore_dst_and_support_pre_epoch_timestamps():
    timestamps = ["2024-03-09T23:59:59.999999", "1969-12-31T23:59:59"]
    assert evaluate_expression(
        times.to_local_date("t"), "t timestamp", *timestamps
    ) == [date(2024, 3, 9), date(1969, 12, 31)]
    assert evaluate_expression(
        times.shift_time("t", timedelta(7)), "t timestamp", "2024-03-09T12:00"
    ) == [parse_timestamp("2024-03-16T12:00")]


@pytest.mark.parametrize("zone", ["+07:00", "Asia/Jakarta"])
def test_local_day_in_utc_plus_7_starts_at_17_utc(zone):
    timestamps = ["2024-05-01T16:59:59", "2024-05-01T17:00"]
    assert evaluate_expression(
        times.to_local_date("t", zone), "t timestamp", *timestamps
    ) == [date(2024, 5, 1), date(2024, 5, 2)]
    period = DayRange.parse("2024-05-02", "2024-05-02", zone)
    assert evaluate_expression(period.holds("t"), "t timestamp", *timestamps) == [
        False,
        True,
    ]
    assert period.touches(date(2024, 5, 1)) and not period.touches(date(2024, 4, 30))


def test_parse_local_timestamp_ignores_utc_offset():
    texts = [
        "2024-05-19 00:00:00+07:00",
        "2024-05-19 13:14:15",
        "2024-05-19 25:00:00",
        "2024-05-32",
    ]
    expected = [
        parse_timestamp("2024-05-19"),
        parse_timestamp("2024-05-19T13:14:15"),
        parse_timestamp("2024-05-19"),
        None,
    ]
    assert (
        evaluate_expression(times.parse_local_timestamp("t"), "t string", *texts)
        == expected
    )


def test_format_time_outputs_utc():
    timestamp = "2024-03-10T02:30:00.25"
    assert evaluate_expression(
        times.format_time("t"), "t timestamp", timestamp, None
    ) == ["2024-03-10T02:30:00Z", None]
    assert evaluate_expression(
        times.format_time("t", fraction=True), "t timestamp", timestamp
    ) == ["2024-03-10T02:30:00.25Z"]


def test_ranges_include_entire_last_day_or_minute():
    day_range = DayRange.parse("2024-05-01", "2024-05-02")
    minute_range = MinuteRange.parse("2024-05-01T00:00", "2024-05-02T23:59")
    timestamps = [
        "2024-04-30T23:59:59.999999",
        "2024-05-01",
        "2024-05-02T23:59:59.999999",
        "2024-05-03",
        None,
    ]
    for period in (day_range, minute_range):
        assert evaluate_expression(period.holds("t"), "t timestamp", *timestamps) == [
            False,
            True,
            True,
            False,
            None,
        ]
    assert minute_range.minutes == 2879


@pytest.mark.parametrize(
    ("kind", "start", "end", "complaint"),
    [
        (DayRange, "", "2024-05-02", "start of the range is missing"),
        (DayRange, "2024-05-01", None, "end of the range is missing"),
        (DayRange, "2024-5-1", "2024-05-02", "malformed"),
        (DayRange, "2024-05-01", "2024-02-30", "malformed"),
        (DayRange, "2024-05-03", "2024-05-02", "reversed"),
        (MinuteRange, "2024-05-01", "2024-05-02T10:00", "malformed"),
        (MinuteRange, "2024-05-02T10:01", "2024-05-02T10:00", "reversed"),
    ],
)
def test_invalid_range_bounds_are_rejected(kind, start, end, complaint):
    with pytest.raises(ValueError, match=complaint):
        kind.parse(start, end)


@pytest.mark.parametrize("zone", ["Mars", "+25:00", ""])
def test_unknown_time_zone_is_rejected(zone):
    with pytest.raises(ValueError, match="unknown time zone"):
        DayRange.parse("2024-05-01", "2024-05-02", zone)


def test_parse_object_accepts_only_a_single_valid_json_object():
    # Synthetic malformed documents.
    malformed = [
        '{"a":1}{"a":2}',
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1',
        '[{"a":1}]',
        "{'a':1}",
        '{"b":tru,"a":1}',
    ]
    is_parsed = parse_object("t", "a variant").isNotNull()
    assert (
        evaluate_expression(
            is_parsed, "t string", ' {"a":1}\n', "{}", None, "null", "", *malformed
        )
        == [True, True] + [False] * 10
    )


def test_json_fields_are_extracted_without_type_coercion():
    value = parse_object("t", "a variant")["a"]
    documents = [
        f'{{"a":{literal}}}'
        for literal in ["7", '"7"', "0.1", "true", "null", "1e999", "NaN", "[7]"]
    ]
    assert (
        evaluate_expression(number_of(value), "t string", *documents)
        == [7.0, None, 0.1] + [None] * 5
    )
    assert (
        evaluate_expression(text_of(value), "t string", *documents)
        == [None, "7"] + [None] * 6
    )
    assert (
        evaluate_expression(integer_of(value), "t string", *documents)
        == [7] + [None] * 7
    )


def test_format_volume_uses_plain_decimal_notation():
    volumes = [12.5, 0.0, None, 1234567.00004, 0.00006, -0.00001, 1e20]
    expected = ["12.5", "0", "0", "1234567", "0.0001", "0", "100000000000000000000"]
    assert evaluate_expression(numbers.format_volume("v"), "v double", *volumes) == [
        f"{text} BTC" for text in expected
    ]


def test_non_finite_numbers_become_null():
    assert evaluate_expression(
        numbers.finite_or_null("v"), "v double", 1e308, math.nan, math.inf, -math.inf
    ) == [1e308, None, None, None]


def test_scaling_is_unclipped_and_invertible():
    schema = "v double, low double, high double"
    input_rows = [(20.0, 10.0, 30.0), (40.0, 10.0, 30.0), (5.0, 5.0, 5.0)]
    assert evaluate_expression(numbers.scale("v"), schema, *input_rows) == [
        0.5,
        1.5,
        0.0,
    ]
    assert evaluate_expression(
        numbers.unscale("v"), schema, (1.5, 10.0, 30.0), (0.0, 5.0, 5.0)
    ) == [40.0, 5.0]


def test_price_move_probability_is_signed_and_unclamped():
    changes = [2991.6, 5983.2, -2821.7, 0.0, None]
    assert evaluate_expression(
        labels.SentimentAdjustment().probability("c"), "c double", *changes
    ) == pytest.approx([0.625, 1.25, -0.625, 0, 0])
    with pytest.raises(ValueError, match="lowest < 0 < highest"):
        labels.SentimentAdjustment(lowest=1)


def test_label_is_adjusted_only_when_random_draw_is_below_move_probability():
    draw = 0.32816208130680025
    assert evaluate_expression(labels.seeded_uniform("id", 42), "id bigint", 7) == [
        draw
    ]
    adjusted = labels.SentimentAdjustment().adjust(lit("Neutral"), "p", lit(7))
    assert evaluate_expression(adjusted, "p double", 0.5, -0.5, draw, 0.0) == [
        "Positive",
        "Negative",
        "Neutral",
        "Neutral",
    ]


def test_sentiment_ratio():
    counts = [(3, 1, 0), (1, 3, 1), (2, 2, 1), (0, 0, 4), (0, 0, 0)]
    schema = "positive bigint, negative bigint, neutral bigint"
    assert evaluate_expression(labels.sentiment_ratio(), schema, *counts) == [
        0.75,
        -0.6,
        0.4,
        0,
        0,
    ]


def test_label_encoding_requires_exact_match_and_argmax_ties_pick_lowest_class():
    assert evaluate_expression(
        labels.encode_label("s"), "s string", "negative", "positive", "Neutral", None
    ) == [0, 2, None, None]
    assert evaluate_expression(labels.one_hot("n"), "n int", 1) == [[0, 1, 0]]
    decoded_label = labels.decode_label(
        labels.argmax_class([col(name) for name in "abc"])
    )
    assert evaluate_expression(
        decoded_label, "a int, b int, c int", (0, 0, 0), (1, 2, 2), (1, 2, 3)
    ) == list(labels.LABELS)


def test_one_hot_decoding_requires_score_of_exactly_one():
    label = labels.argmax_class([col(name) for name in "abc"], one_hot_only=True)
    assert evaluate_expression(
        label, "a double, b double, c double", (1, 0, 0), (0, 1, 0), (0.9, 0.05, 0.05)
    ) == [0, 1, 2]


def test_tokens_are_words_or_single_symbols():
    text = "It's a_b café 😀 _ 3.5%"
    assert evaluate_expression(words.tokens("t"), "t string", text) == [
        ["It", "'", "s", "a_b", "cafe", "́", "😀", "_", "3", ".", "5", "%"]
    ]
    assert evaluate_expression(words.tokens("t", False), "t string", text) == [
        ["It", "s", "a_b", "cafe", "́", "😀", "3", "5"]
    ]


def test_sequences_are_left_padded_and_left_truncated():
    input_rows = [([5, 6],), ([1, 2, 3, 4, 5],), ([],)]
    assert evaluate_expression(
        words.pad_sequence("ids", 4), "ids array<int>", *input_rows
    ) == [[0, 0, 5, 6], [2, 3, 4, 5], [0] * 4]
