"""Filter, aggregate and deduplicate news articles."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    sha2,
    unix_micros,
    when,
)

from tickmood.functions.columns import first_row, last_row
from tickmood.functions.documents import to_json_object
from tickmood.functions.labels import sentiment_ratio, sentiment_count_columns
from tickmood.functions.times import UTC, to_local_date, parse_time
from tickmood.operators.decoding import OK, accepted
from tickmood.operators.ordering import top_rows
from tickmood.ranges import DayRange

# Display values for null fields in listings.
PLACEHOLDERS = {
    "news_id": "Unknown ID",
    "title": "No title",
    "description": "No description",
    "source": "No source",
    "sentiment": "No sentiment",
    "date_time": "No date",
}
STORY_KEY = ["source", "title", "published_at"]


def or_placeholder(name: str, value: Column | None = None) -> Column:
    """Return column ``name``, or ``value`` if given, with nulls replaced by the field's placeholder."""
    return coalesce(
        col(name) if value is None else value, lit(PLACEHOLDERS[name])
    ).alias(name)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``msg_id``. Redelivered rows are identical, so any copy can be kept."""
    return messages.dropDuplicates(["msg_id"])


def articles_with_description(messages: DataFrame) -> DataFrame:
    """Return deduplicated messages with a non-null description."""
    return deduplicate_messages(messages.where(isnotnull("description")))


def check_articles(messages: DataFrame) -> DataFrame:
    """Add ``published_at`` and a validation ``status``: ``ok``, ``no_description`` or ``bad_time``."""
    status = when(isnull("description"), "no_description").when(
        isnull("published_at"), "bad_time"
    )
    parsed = messages.withColumn("published_at", parse_time("date_time"))
    return parsed.withColumn("status", status.otherwise(OK))


def scorable_articles(messages: DataFrame) -> DataFrame:
    """Return deduplicated messages with a description and a parseable publish time."""
    return deduplicate_messages(accepted(check_articles(messages)))


def news_id(articles: DataFrame) -> Column:
    """Return the news table key: ``news_id`` if that column exists, otherwise ``msg_id`` as a string."""
    return (
        col("news_id")
        if "news_id" in articles.columns
        else col("msg_id").cast("string")
    )


def as_news(scored: DataFrame) -> DataFrame:
    """Convert newly scored articles to news table rows, preserving the initial scores in ``live_*`` columns."""
    return scored.withColumns(
        {
            "news_id": news_id(scored),
            "date_time": col("published_at"),
            "live_probability": col("move_probability"),
            "live_sentiment": col("sentiment"),
        }
    )


def _case_insensitive_pattern(text: str) -> str:
    """Build a regex matching ``text`` literally. Without the Unicode flag, only ASCII letters ignore case."""
    return "(?i)" + "".join(
        char if char in string.ascii_letters else rf"\x{{{ord(char):x}}}"
        for char in text
    )


def search(
    articles: DataFrame, keyword: str, period: DayRange, language: str | None = "en"
) -> DataFrame:
    """Find messages or stored articles in ``period`` whose title or description contains ``keyword``.

    ``language=None`` disables the language filter, so no ``lang`` column is required. Adds ``published_at``,
    ``in_title`` and ``in_description``, and drops the description so that deduplication shuffles narrow rows.
    """
    match_flags = {
        f"in_{field}": coalesce(
            col(field).rlike(_case_insensitive_pattern(keyword)), lit(False)
        )
        for field in ["title", "description"]
    }
    if language is not None:
        articles = articles.where(
            col("lang").rlike(rf"\A{_case_insensitive_pattern(language)}\z")
        )
    is_stored = dict(articles.dtypes)["date_time"] == "timestamp"
    published_at = col("date_time") if is_stored else parse_time("date_time")
    flagged = articles.withColumns({"published_at": published_at, **match_flags})
    matches = flagged.where(
        period.holds("published_at") & (col("in_title") | col("in_description"))
    )
    return (
        matches.drop("description")
        if is_stored
        else deduplicate_messages(matches.drop("description"))
    )


def most_popular(articles: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` articles by popularity, ranked in ``place``. Nulls sort last; lowest ID wins ties."""
    return top_rows(
        articles,
        [isnull("popularity"), bitwise_not("popularity"), "msg_id"],
        limit,
        "place",
    )


def label_counts(news: DataFrame) -> DataFrame:
    """Count articles as ``n`` per exact ``sentiment`` value. Unlabelled articles are grouped under null."""
    return news.groupBy("sentiment").agg(count("*").alias("n"))


def daily_sentiment(news: DataFrame, zone: str = UTC) -> DataFrame:
    """Compute the article total, sentiment counts and sentiment ratio per publish date."""
    by_day = news.where(isnotnull("date_time")).groupBy(
        to_local_date("date_time", zone).alias("day")
    )
    daily_counts = by_day.agg(
        count("*").alias("total"), *sentiment_count_columns("sentiment")
    )
    return daily_counts.withColumn("sentiment_ratio", sentiment_ratio())


def merge_sentiment(parts: DataFrame) -> DataFrame:
    """Merge partial :func:`daily_sentiment` aggregates computed over disjoint sets of articles."""
    sums = (
        F.sum(name).alias(name) for name in ["total", "positive", "negative", "neutral"]
    )
    return (
        parts.groupBy("day").agg(*sums).withColumn("sentiment_ratio", sentiment_ratio())
    )


def source_sentiment(news: DataFrame) -> DataFrame:
    """Aggregate the article count, sentiment, number of publishing days and latest publish time per source."""
    count_cols = ["total", "positive", "negative", "neutral"]
    daily_counts = news.groupBy(
        or_placeholder("source"), to_local_date("date_time").alias("day")
    ).agg(
        count("*").alias("total"),
        *sentiment_count_columns("sentiment"),
        F.max("date_time").alias("last_published"),
    )
    source_totals = daily_counts.groupBy("source").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count("day").alias("news_days"),
        F.max("last_published").alias("last_published"),
    )
    ratio = sentiment_ratio().alias("sentiment_ratio")
    return source_totals.select(
        "source", *count_cols, ratio, "news_days", "last_published"
    )


def content_id(published_at: Column) -> Column:
    """Hash an article's title, description, source and publish time. Nulls and empty strings hash differently."""
    return sha2(
        to_json_object(
            "title", "description", published_at.alias("date_time"), "source"
        ),
        256,
    )


def first_message_per_article(messages: DataFrame) -> DataFrame:
    """Return the first message for each article, with its content hash as ``article_id``."""
    other_cols = [name for name in messages.columns if name != "msg_id"]
    by_article = messages.groupBy(content_id(col("date_time")).alias("article_id"))
    return by_article.agg(first_row("msg_id", *other_cols).alias("first")).select(
        "article_id", "first.*"
    )


def deduplicate_articles(news: DataFrame) -> DataFrame:
    """Keep the latest copy of each stored article and add ``copies`` and ``n_labels``. The lowest ID wins ties.

    Grouping narrow rows by content hash lets heavily duplicated articles be aggregated before the shuffle.
    The text columns are shuffled only once, on the unique ID, which avoids skew.
    """
    newest_first = (
        isnull("retrieved_at"),
        bitwise_not(unix_micros("retrieved_at")),
        "news_id",
    )
    latest_copies = news.groupBy(content_id(unix_micros("date_time"))).agg(
        first_row(*newest_first)["news_id"].alias("news_id"),
        count("*").alias("copies"),
        count_distinct("sentiment").alias("n_labels"),
    )
    return news.drop("copies", "n_labels").join(
        latest_copies.select("news_id", "copies", "n_labels"), "news_id"
    )


def check_story_identity(decoded: DataFrame) -> DataFrame:
    """Add ``published_at`` to decoded responses and mark ``ok`` rows with a null key column as ``no_identity``."""
    parsed = decoded.withColumn("published_at", parse_time("date_time"))
    has_null_key = (col("status") == OK) & greatest(*map(isnull, STORY_KEY))
    return parsed.withColumn(
        "status", when(has_null_key, "no_identity").otherwise(col("status"))
    )


def story_occurrences(articles: DataFrame) -> DataFrame:
    """Deduplicate stories within each response page, keeping the last occurrence."""
    by_story_and_page = articles.groupBy(*STORY_KEY, "page_id")
    last_occurrence = last_row("pos", "retrieved_at", "description").alias("last")
    return by_story_and_page.agg(last_occurrence).select(
        *STORY_KEY, "page_id", "last.*"
    )


def aggregate_stories(occurrences: DataFrame) -> DataFrame:
    """Return the latest description, first and last retrieval times and page count for each story."""
    return occurrences.groupBy(*STORY_KEY).agg(
        last_row("retrieved_at", "page_id", "description")["description"].alias(
            "description"
        ),
        F.min("retrieved_at").alias("first_retrieved"),
        F.max("retrieved_at").alias("last_retrieved"),
        count("*").alias("n_pages"),
    )
