"""Commands for querying date and time ranges. Dates are formatted as 2024-05-07 and times as 2024-05-13T09:30."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmood.commands import inputs
from tickmood.functions.times import UTC
from tickmood.operators.news import most_popular, search
from tickmood.operators.overview import overview
from tickmood.plans import reports
from tickmood.plans.article_index import ArticleIndex
from tickmood.ranges import DayRange, MinuteRange
from tickmood.sources.tables import forecast_table, news_table


def _read_news_and_forecasts(
    spark: SparkSession, news: str, forecasts: str, period: DayRange
) -> tuple[DataFrame, DataFrame]:
    """Read the partitions containing articles published in a period and forecasts made in or targeting it."""
    return news_table(spark, news).read(period), forecast_table(spark, forecasts).read(
        period, period
    )


def intraday_report(
    spark: SparkSession, news: str, forecasts: str, start: str, end: str
) -> DataFrame:
    """Report the articles retrieved and the latest prices stored in a minute-level time range."""
    period = MinuteRange.parse(start, end)
    news_df = news_table(spark, news).read(second_period=period)
    return reports.build_intraday_report(
        news_df, forecast_table(spark, forecasts).read(period), period
    )


def daily_report(
    spark: SparkSession,
    news: str,
    forecasts: str,
    start: str,
    end: str,
    zone: str = UTC,
) -> DataFrame:
    """Report the articles and daily prices in a date range, and the forecasts that target it."""
    period = DayRange.parse(start, end, zone)
    return reports.build_daily_report(
        *_read_news_and_forecasts(spark, news, forecasts, period), period
    )


def report_document(
    spark: SparkSession,
    news: str,
    forecasts: str,
    symbol: str,
    start: str,
    end: str,
    output: str,
    zone: str = UTC,
) -> None:
    """Write a symbol's report for a date range to a new directory as a single JSON document for the dashboard."""
    period = DayRange.parse(start, end, zone)
    reports.write_document(
        reports.build_report_document(
            *_read_news_and_forecasts(spark, news, forecasts, period), symbol, period
        ),
        output,
    )


def snapshot_report(
    spark: SparkSession,
    news: str,
    forecasts: str,
    start: str,
    end: str,
    zone: str = UTC,
) -> DataFrame:
    """Report the articles in a date range, and each day's last price with its forecast."""
    period = DayRange.parse(start, end, zone)
    tables = news_table(spark, news), forecast_table(spark, forecasts)
    return reports.build_snapshot_report(
        *(table.read(period) for table in tables), period
    )


def market_overview(
    spark: SparkSession,
    news: str,
    forecasts: str,
    start: str,
    end: str,
    zone: str = UTC,
) -> DataFrame:
    """Return chart data for a date range, ordered by symbol and day."""
    period = DayRange.parse(start, end, zone)
    return overview(
        *_read_news_and_forecasts(spark, news, forecasts, period), period
    ).orderBy("symbol", "day")


def dashboard_cards(
    spark: SparkSession,
    news: str,
    forecasts: str,
    start: str,
    end: str,
    zone: str = UTC,
    unit: str = "BTC",
) -> DataFrame:
    """Return each symbol's headline metrics for a date range."""
    period = DayRange.parse(start, end, zone)
    all_forecasts_df = forecast_table(spark, forecasts).read()
    return reports.build_headline_cards(
        news_table(spark, news).read(period), all_forecasts_df, period, unit
    )


def search_articles(
    spark: SparkSession,
    articles: str,
    keyword: str,
    start: str,
    end: str,
    language: str | None = None,
    top: int | None = None,
) -> DataFrame:
    """Search the news table or an article message table by keyword, optionally keeping the top N by popularity."""
    period = DayRange.parse(start, end)
    matches_df = search(
        inputs.load_searchable_articles(spark, articles, period),
        keyword,
        period,
        language,
    )
    return matches_df if top is None else most_popular(matches_df, top)


def search_index(
    spark: SparkSession,
    index: str,
    keyword: str,
    start: str,
    end: str,
    language: str | None = None,
) -> DataFrame:
    """Search articles by keyword using the index maintained by index-articles."""
    return ArticleIndex(spark, index).search(
        keyword, DayRange.parse(start, end), language
    )
