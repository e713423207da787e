"""Serialize bars, articles and forecasts to JSON for output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from tickmood.functions.documents import to_json_object
from tickmood.functions.numbers import finite_or_null
from tickmood.functions.times import format_time


def as_bar_messages(bars: DataFrame) -> DataFrame:
    """Add each bar's message ``payload`` and ``key``. Keying by symbol keeps each symbol's bars in order.

    ``day`` is sent alongside the payload to distinguish the two parts of a bar that spans midnight.
    """
    timestamp = format_time("bar_time", fraction=True).alias("@timestamp")
    payload = to_json_object("symbol", "price", "volume", timestamp)
    return bars.withColumns(
        {"key": col("symbol"), "payload": payload, "day": col("trade_date")}
    )


def as_article_messages(articles: DataFrame) -> DataFrame:
    """Add each article's message ``payload`` and a ``key`` made of its page id and position in the page."""
    retrieved_at = format_time("retrieved_at", fraction=True).alias("retrieved_at")
    payload = to_json_object(
        "title", "description", "date_time", "source", retrieved_at
    )
    return articles.withColumns(
        {"key": concat_ws(":", "page_id", "pos"), "payload": payload}
    )


def archive_line(with_id: bool = False) -> Column:
    """Serialize a forecast record as an archive line. JSON has no NaN, so non-finite numbers become null."""
    return to_json_object(
        format_time("ts", fraction=True).alias("timestamp"),
        finite_or_null("price").alias("price"),
        format_time("prediction_time", fraction=True).alias("prediction_time"),
        finite_or_null("predicted_price").alias("predicted_price"),
        finite_or_null("volume").alias("volume"),
        "symbol",
        *(["row_id"] if with_id else []),
    )
