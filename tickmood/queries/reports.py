"""Queries for dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmood.models.sentiment import WordWeights
from tickmood.operators.moves import sentiment_return_correlation
from tickmood.operators.overview import overview
from tickmood.plans import reports
from tickmood.plans.maintenance import rebuild
from tickmood.queries.defaults import (
    INTRADAY_MINUTES,
    PRIMARY_SYMBOL,
    OVERVIEW_DAYS,
    REPORT_DAYS,
    deploy,
)
from tickmood.sources.tables import load_table
from tickmood.workspace import new_scratch_path


def _load_news_and_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "news_store"), load_table(
        spark, data_dir, "forecast_store"
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data with price, forecast, volume and sentiment per symbol and day."""
    return overview(*_load_news_and_forecasts(spark, data_dir), OVERVIEW_DAYS)


def intraday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles and latest price records in the intraday time range."""
    return reports.build_intraday_report(
        *_load_news_and_forecasts(spark, data_dir), INTRADAY_MINUTES
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles and daily closing prices in the report date range, plus forecasts targeting that range."""
    return reports.build_daily_report(
        *_load_news_and_forecasts(spark, data_dir), REPORT_DAYS
    )


def report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the primary symbol's daily report as JSON and return it as one nested row that includes the document."""
    report = reports.build_report_document(
        *_load_news_and_forecasts(spark, data_dir), PRIMARY_SYMBOL, REPORT_DAYS
    )
    return reports.write_document(report, new_scratch_path(spark, "report"))


def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles and daily snapshots of closing price, forecast and volume for the report date range."""
    return reports.build_snapshot_report(
        *_load_news_and_forecasts(spark, data_dir), REPORT_DAYS
    )


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics per symbol for the report date range."""
    return reports.build_headline_cards(
        *_load_news_and_forecasts(spark, data_dir), REPORT_DAYS
    )


def sentiment_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily sentiment ratio with each symbol's same-day and next-day returns."""
    return sentiment_return_correlation(*_load_news_and_forecasts(spark, data_dir))


def raw_feeds_to_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the market overview from raw trades and article messages."""
    scratch_dir = new_scratch_path(spark, "rebuild")
    return rebuild(
        load_table(spark, data_dir, "trades"),
        load_table(spark, data_dir, "article_messages"),
        deploy(spark, f"{scratch_dir}/registry").serving(),
        WordWeights(load_table(spark, data_dir, "lexicon")),
        PRIMARY_SYMBOL,
        OVERVIEW_DAYS,
        scratch_dir,
    )
