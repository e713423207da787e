"""Queries that parse raw feeds, topics and the archive into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmood.operators.bars import check_trades
from tickmood.operators.decoding import (
    ARCHIVED_PRICE_MEMBERS,
    decode_archive_lines,
    decode_bar_messages,
    status_counts,
)
from tickmood.operators.news import check_articles
from tickmood.plans import ingestion
from tickmood.queries.defaults import WEEKLY_FETCHES, split_into_loads
from tickmood.sources.archive import append_archive, read_archive
from tickmood.sources.tables import load_table, story_table, trade_table
from tickmood.sources.topics import open_topic
from tickmood.workspace import new_scratch_path


def decode_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into the trade table and read back one row per valid trade."""
    scratch_dir = new_scratch_path(spark, "trades")
    ingestion.load_trades(
        load_table(spark, data_dir, "trade_frames"),
        f"{scratch_dir}/trades",
        f"{scratch_dir}/rejects",
        "all",
    )
    trades = trade_table(spark, f"{scratch_dir}/trades").read()
    return trades.select(
        "frame_id", "pos", "symbol", "ts", "received_at", "price", "volume"
    )


def validate_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message in the bar topic with its validation status and, if valid, its values."""
    scratch_dir = new_scratch_path(spark, "bars")
    messages = load_table(spark, data_dir, "bar_messages")
    return ingestion.load_bars(
        messages, f"{scratch_dir}/bars", f"{scratch_dir}/rejects", "all"
    )


def read_forecast_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-blank archive line with its status and any fields that can be parsed."""
    lines = load_table(spark, data_dir, "archive_lines")
    rejects_path = new_scratch_path(spark, "quarantine")
    return ingestion.load_archive_lines(lines, rejects_path, "all").drop(
        "row_id", "raw"
    )


def append_forecast_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored forecasts to an archive in two loads, retry the second, and read the archive back."""
    archive_path = new_scratch_path(spark, "archive")
    loads = split_into_loads(
        load_table(spark, data_dir, "forecast_store"), "ts", "2024-04-01"
    )
    for load_id in ["load-1", "load-2", "load-2"]:
        append_archive(loads[load_id], archive_path, load_id)
    return read_archive(spark, archive_path).drop("line_id", "status", "row_id", "raw")


def collect_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each article in the search responses and return it with its message payload."""
    scratch_dir = new_scratch_path(spark, "articles")
    pages = load_table(spark, data_dir, "article_pages")
    topic = open_topic(spark, f"{scratch_dir}/topic")
    published = ingestion.publish_articles(
        pages, topic, f"{scratch_dir}/rejects", "all"
    )
    return published.drop("key").withColumnRenamed("payload", "message")


def upsert_fetched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three weekly loads of search responses, replay the last, and return the story table."""
    scratch_dir = new_scratch_path(spark, "stories")
    loads = split_into_loads(
        load_table(spark, data_dir, "article_pages"), "retrieved_at", *WEEKLY_FETCHES
    )
    for load_id in [*loads, "load-3"]:
        ingestion.merge_stories(
            loads[load_id], scratch_dir, f"{scratch_dir}/rejects", load_id
        )
    return story_table(spark, f"{scratch_dir}/stories").read()


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each live feed's valid records, and its rejected records by reason."""
    return status_counts(
        trades=check_trades(load_table(spark, data_dir, "trades")),
        bars=decode_bar_messages(load_table(spark, data_dir, "bar_messages")),
        archive=decode_archive_lines(
            load_table(spark, data_dir, "archive_lines"), ARCHIVED_PRICE_MEMBERS
        ),
        articles=check_articles(load_table(spark, data_dir, "article_messages")),
    )
