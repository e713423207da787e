"""Build the dashboard's chart data: prices, forecasts and sentiment aligned by symbol and day.

Records and articles are first reduced to daily totals by mergeable aggregates, in batch or streaming mode.
:func:`align_daily_totals` then operates on one row per symbol and day.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from tickmood import schemas
from tickmood.functions.columns import last_row, last_row_where
from tickmood.functions.labels import sentiment_ratio
from tickmood.functions.numbers import sum_or_zero
from tickmood.functions.times import UTC, to_local_date
from tickmood.operators.forecasts import valid_records
from tickmood.operators.news import daily_sentiment
from tickmood.ranges import DayRange

_SENTIMENTS = ["positive", "negative", "neutral"]


def _price_totals(is_actual: Column, is_forecast: Column) -> list[Column]:
    return [
        last_row_where(is_actual, "ts", "row_id", "price").alias("actual"),
        sum_or_zero(when(is_actual, col("volume"))).alias("total_volume"),
        last_row_where(
            is_forecast, "prediction_time", "row_id", "predicted_price"
        ).alias("forecast"),
    ]


def overview(news: DataFrame, forecasts: DataFrame, period: DayRange) -> DataFrame:
    """Build the chart data for ``period``. Each input is scanned once, with the date filter pushed down."""
    is_actual = period.holds("ts")
    is_forecast = period.holds("prediction_time")
    records = valid_records(forecasts).where(is_actual | is_forecast)
    by_day = records.groupBy("symbol", to_local_date("ts", period.zone).alias("day"))
    daily_news = daily_sentiment(news.where(period.holds("date_time")), period.zone)
    return align_daily_totals(
        by_day.agg(*_price_totals(is_actual, is_forecast)), daily_news, period.zone
    )


def single_record_days(forecasts: DataFrame) -> DataFrame:
    """Convert each valid record to a single-record partial aggregate for :func:`merge_price_days`."""
    partial_cols = {
        "day": to_local_date("ts"),
        "total_volume": col("volume"),
        "forecast_id": col("row_id"),
    }
    return (
        valid_records(forecasts)
        .withColumns(partial_cols)
        .select(*schemas.column_names(schemas.PRICE_DAYS_SCHEMA))
    )


def merge_price_days(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates per symbol and day: latest record, total volume and forecast with the latest target."""
    daily_totals = parts.groupBy("symbol", "day").agg(
        last_row("ts", "row_id", "price").alias("actual"),
        sum_or_zero("total_volume").alias("total_volume"),
        last_row("prediction_time", "forecast_id", "predicted_price").alias("forecast"),
    )
    return daily_totals.select(
        "symbol", "day", "actual.*", "total_volume", "forecast.*"
    )


def affected_chart_days(daily_prices: DataFrame) -> DataFrame:
    """Return the chart dates affected by each row of price totals: its ``day`` and its forecast's target date."""
    return daily_prices.select(
        explode(array_compact(array("day", to_local_date("prediction_time")))).alias(
            "day"
        )
    )


def overview_for_days(
    daily_prices: DataFrame,
    symbols: DataFrame,
    daily_news: DataFrame,
    days: Collection[str],
) -> DataFrame:
    """Build the chart data for all ``symbols`` on the given ``yyyy-MM-dd`` days from the relevant daily totals."""
    is_requested_day = col("day").cast("string").isin(list(days))
    price_structs = struct("price").alias("actual"), struct(
        "prediction_time", "predicted_price"
    ).alias("forecast")
    price_totals = daily_prices.select("symbol", "day", "total_volume", *price_structs)
    with_all_symbols = price_totals.unionByName(
        symbols.select("symbol"), allowMissingColumns=True
    )
    return align_daily_totals(
        with_all_symbols, daily_news.where(is_requested_day)
    ).where(is_requested_day)


def align_daily_totals(
    daily_prices: DataFrame, daily_news: DataFrame, zone: str = UTC
) -> DataFrame:
    """Return one row per symbol and day that has a price, a forecast or any news.

    Forecasts are assigned to their target date; if several share one, the earliest issued is kept. Days
    without news have sentiment counts of zero.
    """
    # News applies to all symbols. It has at most one entry per day, so attach it as an array to one row per symbol.
    all_news = daily_news.select(
        collect_list(struct("day", struct(*_SENTIMENTS).alias("tone")))
    ).scalar()
    is_first = row_number().over(Window.partitionBy("symbol").orderBy("day")) == 1
    flagged = daily_prices.withColumn("is_first", is_first)

    def build_entry(
        day: Column, kind: str, sentiment_counts: Column | None = None
    ) -> Column:
        return struct(
            day.alias("shown_on"),
            lit(kind).alias("kind"),
            lit(sentiment_counts).alias("tone"),
        )

    price_entries = array(
        build_entry(when(isnotnull("actual"), col("day")), "actual"),
        build_entry(to_local_date("forecast.prediction_time", zone), "forecast"),
    )
    with_news = flagged.withColumn(
        "news", when(col("is_first"), all_news).otherwise(array())
    )
    news_entries = transform(
        "news", lambda news_day: build_entry(news_day["day"], "news", news_day["tone"])
    )
    entries = with_news.select(
        *daily_prices.columns, inline(concat(price_entries, news_entries))
    )

    is_actual = col("kind") == "actual"
    is_forecast = col("kind") == "forecast"
    aligned = (
        entries.where(isnotnull("shown_on"))
        .groupBy("symbol", "shown_on")
        .agg(
            F.max(when(is_actual, col("actual.price"))).alias("actual_price"),
            min_by("forecast.predicted_price", when(is_forecast, col("day"))).alias(
                "predicted_price"
            ),
            F.max(when(is_actual, col("total_volume"))).alias("total_volume"),
            *(sum_or_zero(f"tone.{name}").alias(name) for name in _SENTIMENTS),
        )
    )
    return aligned.withColumnRenamed("shown_on", "day").withColumn(
        "sentiment_ratio", sentiment_ratio()
    )
