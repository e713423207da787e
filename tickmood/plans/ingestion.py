"""Batch ingestion of raw input.

Each job quarantines invalid records under ``rejects_path`` with a reason. ``load_id`` identifies the input batch
and makes the load idempotent: rerunning it with the same ID, after a failure or by mistake, adds no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickmood import schemas
from tickmood.operators.decoding import (
    OK,
    accepted,
    decode_archive_lines,
    decode_article_pages,
    decode_bar_messages,
    decode_frames,
    rejected,
)
from tickmood.operators.encoding import as_article_messages
from tickmood.operators.news import (
    STORY_KEY,
    check_story_identity,
    aggregate_stories,
    story_occurrences,
)
from tickmood.operators.series import check_history, history_closes
from tickmood.operators.text import check_corpus
from tickmood.sources.journal import Journal
from tickmood.sources.tables import (
    set_aside,
    story_fetch_table,
    story_table,
    trade_table,
)
from tickmood.sources.text_files import write_csv
from tickmood.sources.topics import Topic
from tickmood.workspace import cached, checkpoint_dataframe


def _route_by_status(
    validated: DataFrame,
    write_valid: Callable[[DataFrame], object],
    rejects_path: str,
    load_id: str,
) -> None:
    """Pass valid rows to ``write_valid`` and quarantine the rest, caching the input so it is decoded only once."""
    with cached(validated):
        write_valid(accepted(validated))
        set_aside(rejected(validated), rejects_path, load_id)


def load_trades(
    frames: DataFrame, trades_path: str, rejects_path: str, load_id: str
) -> None:
    """Append trades from raw feed frames to the trade table. ``seq`` is the frame ID and ``pos`` the position in it."""
    decoded = decode_frames(frames).withColumn("seq", col("frame_id"))
    invalid_rows = trade_table(frames.sparkSession, trades_path).append_usable(
        decoded, load_id
    )
    set_aside(rejected(invalid_rows).drop("seq"), rejects_path, load_id)


def load_bars(
    messages: DataFrame, bars_path: str, rejects_path: str, load_id: str
) -> DataFrame:
    """Write a topic's valid and rejected bars to separate tables. Return each message in the load with its status."""
    spark = messages.sparkSession
    bars_journal = Journal(spark, bars_path, schemas.TOPIC_BARS_SCHEMA)
    rejects_journal = Journal(spark, rejects_path, "msg_id bigint, reason string")
    _route_by_status(
        decode_bar_messages(messages).distinct(),
        lambda df: bars_journal.append(df, load_id),
        rejects_path,
        load_id,
    )
    valid_rows = bars_journal.read_write(load_id).withColumn("status", lit(OK))
    return (
        rejects_journal.read_write(load_id)
        .toDF("msg_id", "status")
        .unionByName(valid_rows, allowMissingColumns=True)
    )


def load_archive_lines(lines: DataFrame, rejects_path: str, load_id: str) -> DataFrame:
    """Quarantine corrupt archive lines and return every non-blank line with its status."""
    records = checkpoint_dataframe(decode_archive_lines(lines))
    set_aside(
        rejected(records).select("line_id", "reason", "raw"), rejects_path, load_id
    )
    return records


def load_price_history(
    history: DataFrame, rejects_path: str, load_id: str
) -> DataFrame:
    """Quarantine price rows with an invalid date or close, and return one close per symbol and day."""
    set_aside(rejected(check_history(history)), rejects_path, load_id)
    return history_closes(history)


def load_corpus(corpus: DataFrame, rejects_path: str, load_id: str) -> DataFrame:
    """Quarantine corpus rows without a valid label or text, and return all rows with their label and status."""
    validated = check_corpus(corpus)
    set_aside(rejected(validated), rejects_path, load_id)
    return validated


def export_closes(closes: DataFrame, path: str) -> None:
    """Write daily closes as CSV price files for training."""
    column_headers = {"symbol": "Symbol", "day": "Date", "close_price": "Close"}
    write_csv(
        closes.select(
            *(col(name).alias(header) for name, header in column_headers.items())
        ),
        path,
    )


def publish_articles(
    pages: DataFrame, topic: Topic, rejects_path: str, load_id: str
) -> DataFrame:
    """Publish each article in the search responses as a message, and return the articles with their payloads."""
    decoded = checkpoint_dataframe(decode_article_pages(pages))
    set_aside(rejected(decoded), rejects_path, load_id)
    articles = as_article_messages(accepted(decoded))
    topic.publish(articles, load_id)
    return articles


def merge_stories(pages: DataFrame, path: str, rejects_path: str, load_id: str) -> None:
    """Upsert fetched stories into the story table.

    A companion table records which responses contained each story, and the load's publish-date partitions are
    re-aggregated from it. Loads can therefore overlap or arrive out of order without double-counting a response.
    """
    spark = pages.sparkSession
    fetch_table = story_fetch_table(spark, f"{path}/sightings")
    target_table = story_table(spark, f"{path}/stories")

    def upsert_stories(articles: DataFrame) -> None:
        affected_days = target_table.days_of(articles)
        existing_fetches = fetch_table.read_days(affected_days)
        fetch_table.append(
            story_occurrences(articles).join(
                existing_fetches, [*STORY_KEY, "page_id"], "left_anti"
            ),
            load_id,
        )
        target_table.replace_days(
            aggregate_stories(fetch_table.read_days(affected_days)), load_id
        )

    _route_by_status(
        check_story_identity(decode_article_pages(pages)),
        upsert_stories,
        rejects_path,
        load_id,
    )
