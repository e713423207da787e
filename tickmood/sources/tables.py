"""Definitions of the tables that jobs maintain, and helpers for Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmood import schemas
from tickmood.functions.times import to_local_date, parse_time
from tickmood.sources.day_table import DayTable
from tickmood.sources.journal import Journal


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def set_aside(rows: DataFrame, path: str, name: str) -> None:
    """Quarantine rejected rows, idempotently by ``name``. Read them all with ``spark.read.parquet(path)``."""
    Journal(rows.sparkSession, path).append(rows, name)


def _bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet writer options for a Bloom filter on ``column``, sized adaptively for each row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def trade_table(spark: SparkSession, path: str) -> DayTable:
    """Return the trade history table, partitioned by trade date."""
    return DayTable(
        spark, path, schemas.TRADE_TABLE_SCHEMA, to_local_date("ts"), ["symbol", "ts"]
    )


def bar_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table of last-price and volume bars, partitioned by trade date."""
    return DayTable(
        spark, path, schemas.BAR_TABLE_SCHEMA, col("trade_date"), ["symbol", "bar_time"]
    )


def forecast_table(spark: SparkSession, path: str) -> DayTable:
    """Return the forecast table, partitioned by bar date and prunable by target date. Reports read prices from it."""
    return DayTable(
        spark,
        path,
        schemas.FORECAST_TABLE_SCHEMA,
        to_local_date("ts"),
        ["symbol", "ts"],
        to_local_date("prediction_time"),
    )


def news_table(spark: SparkSession, path: str) -> DayTable:
    """Return the scored news table that reports read, partitioned by publish date and prunable by retrieval date."""
    retrieval_date = to_local_date("retrieved_at")
    options = _bloom_filter_options("news_id")
    return DayTable(
        spark,
        path,
        schemas.NEWS_TABLE_SCHEMA,
        to_local_date("date_time"),
        second_day=retrieval_date,
        options=options,
    )


def article_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table of deduplicated, unscored articles, partitioned by publish date."""
    publish_date = to_local_date(parse_time("date_time"))
    return DayTable(
        spark,
        path,
        schemas.UNIQUE_ARTICLES_SCHEMA,
        publish_date,
        options=_bloom_filter_options("article_id"),
    )


def story_fetch_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table with one row per story and search response containing it, partitioned by publish date."""
    return DayTable(
        spark, path, schemas.STORY_FETCHES_SCHEMA, to_local_date("published_at")
    )


def story_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table with one row per fetched story, partitioned by publish date."""
    return DayTable(spark, path, schemas.STORIES_SCHEMA, to_local_date("published_at"))


def snapshot_table(spark: SparkSession, path: str) -> DayTable:
    """Return the daily snapshot table of each symbol's last price, forecast and volume."""
    return DayTable(spark, path, schemas.DAILY_SNAPSHOT_SCHEMA, col("day"))


def sentiment_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table of daily sentiment counts and ratios."""
    return DayTable(spark, path, schemas.DAILY_SENTIMENT_SCHEMA, col("day"))


def overview_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table of dashboard rows per symbol and day."""
    return DayTable(spark, path, schemas.OVERVIEW_SCHEMA, col("day"))
