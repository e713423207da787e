"""Helpers for resolving command arguments and reading input sources."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickmood import schemas
from tickmood.models.sentiment import WordWeights
from tickmood.operators.decoding import decode_article_messages
from tickmood.plans.scoring import SentimentModel
from tickmood.plans.sentiment_selection import load_served
from tickmood.ranges import DayRange
from tickmood.sources import files, text_files
from tickmood.sources.journal import Stream
from tickmood.sources.tables import news_table
from tickmood.sources.topics import open_topic

Choice = TypeVar("Choice")


def chosen(name: str, choices: Mapping[str, Choice]) -> Choice:
    """Look up a choice by name, raising ``ValueError`` if the name is unknown."""
    if name not in choices:
        raise ValueError(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]


def _is_parquet_dump(location: str) -> bool:
    """Return whether the location ends in ``.parquet``, which marks a Parquet dump of the raw input."""
    return location.rstrip("/").endswith(".parquet")


def _read_parquet_dump(
    spark: SparkSession, location: str, schema: str
) -> DataFrame | None:
    return (
        spark.read.schema(schema).parquet(location)
        if _is_parquet_dump(location)
        else None
    )


def read_frame_stream(spark: SparkSession, location: str) -> DataFrame:
    """Read raw trade feed frames as a stream."""
    if _is_parquet_dump(location):
        return text_files.read_parquet_stream(
            spark, location, schemas.TRADE_FRAMES_SCHEMA
        )
    return text_files.read_trade_frames(spark, location, stream=True)


def read_message_stream(spark: SparkSession, location: str) -> Stream:
    """Read a topic's messages as a stream."""
    if _is_parquet_dump(location):
        return text_files.read_parquet_stream(spark, location, schemas.MESSAGES_SCHEMA)
    return open_topic(spark, location).subscribe()


def read_article_stream(spark: SparkSession, location: str) -> Stream:
    """Read a topic's decoded articles as a stream."""
    if _is_parquet_dump(location):
        return text_files.read_parquet_stream(
            spark, location, schemas.SEARCHABLE_ARTICLES_SCHEMA
        )
    return open_topic(spark, location).subscribe().transform(decode_article_messages)


def load_pages(spark: SparkSession, location: str) -> DataFrame:
    """Load raw article search responses."""
    return _read_parquet_dump(
        spark, location, schemas.ARTICLE_PAGES_SCHEMA
    ) or text_files.read_article_pages(spark, location)


def read_page_stream(spark: SparkSession, location: str) -> DataFrame:
    """Read raw article search responses as a stream."""
    if _is_parquet_dump(location):
        return text_files.read_parquet_stream(
            spark, location, schemas.ARTICLE_PAGES_SCHEMA
        )
    return text_files.read_article_pages(spark, location, stream=True)


def default_checkpoint_path(spark: SparkSession, source: str, output: str) -> str:
    """Return a source-specific checkpoint path in a hidden directory under the output."""
    source_uri = source if source.startswith("kafka:") else files.to_uri(spark, source)
    return f"{output}/_progress/{uuid.uuid5(uuid.NAMESPACE_URL, source_uri)}"


def load_searchable_articles(
    spark: SparkSession, location: str, period: DayRange
) -> DataFrame:
    """Load a Parquet dump of article messages, or a date range from the news table.

    The news table does not store language or popularity, so those columns are filled with nulls.
    """
    if _is_parquet_dump(location):
        return _read_parquet_dump(spark, location, schemas.SEARCHABLE_ARTICLES_SCHEMA)
    null_columns = {
        "lang": lit(None).cast("string"),
        "popularity": lit(None).cast("bigint"),
    }
    return news_table(spark, location).read(period).withColumns(null_columns)


def load_messages(spark: SparkSession, location: str) -> DataFrame:
    """Load all messages from a topic."""
    return (
        _read_parquet_dump(spark, location, schemas.MESSAGES_SCHEMA)
        or open_topic(spark, location).read()
    )


def load_articles(spark: SparkSession, location: str) -> DataFrame:
    """Load all articles from a topic."""
    return _read_parquet_dump(
        spark, location, schemas.ARTICLES_SCHEMA
    ) or decode_article_messages(load_messages(spark, location))


def load_price_history(
    spark: SparkSession, location: str, symbol: str | None = None
) -> DataFrame:
    """Load daily price history files."""
    return _read_parquet_dump(
        spark, location, schemas.PRICE_HISTORY_SCHEMA
    ) or text_files.read_price_csv(spark, location, symbol)


def load_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Load the labelled corpus with line numbers, which determine each row's dataset split."""
    dump_df = _read_parquet_dump(spark, location, schemas.LABELLED_NEWS_SCHEMA)
    return dump_df or text_files.number_lines(
        text_files.read_labelled_csv(spark, location)
    )


def load_archive(spark: SparkSession, location: str) -> DataFrame:
    """Load the raw lines of the forecast archive."""
    return _read_parquet_dump(
        spark, location, schemas.ARCHIVE_LINES_SCHEMA
    ) or text_files.read_lines(spark, location)


def load_lexicon(spark: SparkSession, location: str) -> DataFrame:
    """Load the Parquet table of stop words, lemmas and word weights."""
    return spark.read.schema(schemas.LEXICON_SCHEMA).parquet(location)


def resolve_sentiment_model(spark: SparkSession, location: str) -> SentimentModel:
    """Build a word-weight model from a lexicon table, or load a model saved by sentiment training or selection."""
    lexicon_df = _read_parquet_dump(spark, location, schemas.LEXICON_SCHEMA)
    return (
        load_served(spark, location) if lexicon_df is None else WordWeights(lexicon_df)
    )
