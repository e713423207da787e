"""Queries for article search, sentiment scoring and news table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tickmood import schemas
from tickmood.models.sentiment import WordWeights
from tickmood.operators.decoding import accepted
from tickmood.operators.metrics import classification_report
from tickmood.operators.moves import (
    label_adjustment_summary,
    adjust_labels,
    with_price_move,
)
from tickmood.operators.news import (
    as_news,
    check_articles,
    daily_sentiment,
    deduplicate_messages,
    most_popular,
    scorable_articles,
    search,
    source_sentiment,
)
from tickmood.operators.text import check_corpus
from tickmood.plans.article_index import ArticleIndex
from tickmood.plans.maintenance import compact_news, rescore_news
from tickmood.plans.scoring import score_articles
from tickmood.queries.defaults import (
    KEYWORD,
    PRIMARY_SYMBOL,
    REPORT_DAYS,
    WEEKLY_FETCHES,
    split_into_loads,
)
from tickmood.sources.tables import load_table, news_table
from tickmood.workspace import new_scratch_path

_MATCH_COLUMNS = [
    "msg_id",
    "title",
    "source",
    "published_at",
    "in_title",
    "in_description",
]


def _load_deployed_model(spark: SparkSession, data_dir: str) -> WordWeights:
    return WordWeights(load_table(spark, data_dir, "lexicon"))


def _label_and_deduplicate(
    spark: SparkSession, data_dir: str, articles: DataFrame
) -> DataFrame:
    """Score articles before dropping redelivered messages, so deduplication only shuffles narrow rows."""
    return deduplicate_messages(
        _load_deployed_model(spark, data_dir).label(articles, "description", "msg_id")
    )


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English articles in the report date range that contain the keyword."""
    matches = search(
        load_table(spark, data_dir, "article_messages"), KEYWORD, REPORT_DAYS
    )
    return matches.select(*_MATCH_COLUMNS)


def search_indexed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as :func:`search_articles`, using an incrementally built trigram index."""
    index = ArticleIndex(spark, new_scratch_path(spark, "article-index"))
    messages = load_table(spark, data_dir, "article_messages")
    for load_id, load_df in split_into_loads(
        messages, "retrieved_at", *WEEKLY_FETCHES
    ).items():
        index.add(load_df, load_id)
    return index.search(KEYWORD, REPORT_DAYS).select(*_MATCH_COLUMNS)


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most popular articles matching the keyword search."""
    matches = search(
        load_table(spark, data_dir, "article_messages"), KEYWORD, REPORT_DAYS
    )
    return most_popular(matches).select(
        "msg_id", "place", "title", "source", "published_at", "popularity"
    )


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article counts and sentiment by news source."""
    return source_sentiment(load_table(spark, data_dir, "news_store"))


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment counts and the sentiment ratio per publication date."""
    return daily_sentiment(load_table(spark, data_dir, "news_store"))


def compact_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the news table, keeping the latest record for each article."""
    news_path = new_scratch_path(spark, "news")
    compact_news(load_table(spark, data_dir, "news_store"), news_path)
    return (
        news_table(spark, news_path)
        .read()
        .select(*schemas.column_names(schemas.NEWS_SCHEMA), "copies", "n_labels")
    )


def attach_price_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored article to the primary symbol's forecast change from its publication date to the next day."""
    news = load_table(spark, data_dir, "news_store")
    forecasts = load_table(spark, data_dir, "forecast_store")
    news_with_moves = with_price_move(news, "date_time", forecasts, PRIMARY_SYMBOL)
    return news_with_moves.select(
        "news_id",
        "day",
        "first_forecast",
        "next_forecast",
        "change",
        "move_probability",
    )


def score_sentiment_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's class scores and label for each description, before price-based adjustment."""
    articles = load_table(spark, data_dir, "article_messages").where(
        isnotnull("description")
    )
    labelled = _label_and_deduplicate(spark, data_dir, articles)
    return labelled.select(
        "msg_id", "score_negative", "score_neutral", "score_positive", "raw_sentiment"
    )


def evaluate_supplied_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's confusion matrix, F1 and accuracy on the labelled corpus."""
    corpus = accepted(check_corpus(load_table(spark, data_dir, "labelled_news")))
    return classification_report(
        _load_deployed_model(spark, data_dir).label(corpus, "text", "line_id")
    )


def sentiment_adjustment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels changed by price-based adjustment per day, with the sentiment ratio before and after."""
    articles = accepted(check_articles(load_table(spark, data_dir, "article_messages")))
    labelled = _label_and_deduplicate(spark, data_dir, articles)
    return label_adjustment_summary(
        adjust_labels(
            labelled, load_table(spark, data_dir, "forecast_store"), PRIMARY_SYMBOL
        )
    )


def rescore_pending_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score news with the forecasts available at retrieval time, then rescore it with all forecasts."""
    news_path = new_scratch_path(spark, "news")
    forecasts = load_table(spark, data_dir, "forecast_store")
    articles = scorable_articles(load_table(spark, data_dir, "article_messages"))
    live_scores = score_articles(
        articles,
        forecasts,
        _load_deployed_model(spark, data_dir),
        PRIMARY_SYMBOL,
        as_of="retrieved_at",
    )
    table = news_table(spark, news_path)
    table.append(as_news(live_scores), "live")
    rescore_news(forecasts, news_path, PRIMARY_SYMBOL)
    return table.read().select(
        "msg_id",
        "raw_sentiment",
        "live_probability",
        "live_sentiment",
        "move_probability",
        "sentiment",
        (col("sentiment") != col("live_sentiment")).alias("changed"),
    )
