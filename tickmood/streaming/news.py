"""Streaming jobs for search responses and article messages.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Instead, jobs that store
articles deduplicate against their own output table, looking up only the IDs and publish dates in the batch. Bloom
filters on the stored IDs let a small batch skip nearly all files for those dates.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, date_add
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.labels import SentimentAdjustment
from tickmood.functions.times import to_local_date
from tickmood.operators.decoding import accepted, rejected
from tickmood.operators.news import (
    as_news,
    check_articles,
    first_message_per_article,
    news_id,
)
from tickmood.plans.ingestion import publish_articles
from tickmood.plans.scoring import SentimentModel, score_articles
from tickmood.sources.day_table import DayTable
from tickmood.sources.journal import Stream
from tickmood.sources.tables import article_table, forecast_table, news_table, set_aside
from tickmood.sources.topics import Topic
from tickmood.streaming.runner import start
from tickmood.workspace import cached, run_concurrently


def publish_new_responses(
    pages: Stream,
    topic: Topic,
    rejects: str,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish articles from search responses that no previous run has processed."""
    return start(
        pages,
        lambda batch_df, batch_name: publish_articles(
            batch_df, topic, rejects, batch_name
        ),
        progress,
        every,
        cache=False,
    )


def _filter_forecasts_by_day(forecasts: DayTable, days: Collection[str]) -> DataFrame:
    """Read forecasts for the given days. The timestamp predicate is pushed down, which helps with plain-file tables."""
    predicates = [
        f"ts BETWEEN timestamp '{day} 00:00:00Z' AND timestamp '{day} 23:59:59.999999Z'"
        for day in days
    ]
    return forecasts.read_days(days).where(" OR ".join(predicates) or "false")


def score_news(
    messages: Stream,
    model: SentimentModel,
    forecasts_path: str,
    symbol: str,
    news_path: str,
    rejects: str,
    progress: str,
    adjustment: SentimentAdjustment = SentimentAdjustment(),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score each new message's sentiment, adjust it using the current forecasts, and append it to the news table.

    Each batch reads only the forecasts for its publish dates and the day after each.
    """
    spark = messages.sparkSession
    table = news_table(spark, news_path)

    def score_batch(batch_df: DataFrame, batch_name: str) -> None:
        articles = accepted(batch_df).withColumns(
            {"date_time": col("published_at"), "news_id": news_id(batch_df)}
        )
        day_cols = (
            date_add(to_local_date("published_at"), offset).cast("string")
            for offset in (0, 1)
        )
        days, next_days = articles.agg(*map(collect_set, day_cols)).first()
        forecasts = _filter_forecasts_by_day(
            forecast_table(spark, forecasts_path), {*days, *next_days}
        )
        with cached(
            table.unseen(articles, ["news_id"], days).dropDuplicates(["news_id"])
        ) as new_articles:
            table.append(
                as_news(
                    score_articles(new_articles, forecasts, model, symbol, adjustment)
                ),
                batch_name,
            )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: score_batch(batch_df, batch_name),
            lambda: set_aside(rejected(batch_df), rejects, batch_name),
        )

    return start(messages.transform(check_articles), write_batch, progress, every)


def append_unique_articles(
    messages: Stream, articles_path: str, progress: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append the first message for each article to the article table, deduplicating on a content-derived ID."""
    table = article_table(messages.sparkSession, articles_path)

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(first_message_per_article(batch_df)) as deduplicated_df:
            table.append(table.unseen(deduplicated_df, ["article_id"]), batch_name)

    return start(messages, append_batch, progress, every)
