"""Keyword search using an inverted index of character trigrams, for collections that are searched repeatedly.

An article can contain a keyword only if it has all of the keyword's trigrams. A search reads only those postings for
the requested days, fetches the candidate articles, and applies the same filter as a full scan.
Regardless of the number of candidates, text is read only from the small row groups that contain one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    translate,
)

from tickmood import schemas
from tickmood.functions.times import to_local_date, parse_time
from tickmood.operators.news import search
from tickmood.ranges import DayRange
from tickmood.sources.day_table import DayTable
from tickmood.sources.row_groups import POINT_LOOKUP_WRITE_OPTIONS, fetch_rows
from tickmood.workspace import checkpoint_dataframe

_POSTINGS_SCHEMA = "published date, trigram string, msg_id bigint"


class ArticleIndex:
    """Article messages sorted by ID and their postings sorted by trigram, both partitioned by publish date."""

    def __init__(self, spark: SparkSession, path: str):
        self._published = to_local_date(parse_time("date_time"))
        self.articles = DayTable(
            spark,
            f"{path}/articles",
            schemas.SEARCHABLE_ARTICLES_SCHEMA,
            self._published,
            ["msg_id"],
            options=POINT_LOOKUP_WRITE_OPTIONS,
        )
        self.postings = DayTable(
            spark,
            f"{path}/postings",
            _POSTINGS_SCHEMA,
            col("published"),
            ["trigram", "msg_id"],
        )

    def add(self, messages: DataFrame, load_id: str) -> None:
        """Index messages once per ``load_id``, skipping those with no valid publish time, as no search can match them.

        Postings are written first, so an interrupted load is not visible to searches until it is rerun.
        """
        dated_messages = messages.withColumn("published", self._published).where(
            isnotnull("published")
        )
        trigrams = array_union(
            _extract_trigrams("title"), _extract_trigrams("description")
        )
        self.postings.append(
            dated_messages.select(
                "published", explode_outer(trigrams).alias("trigram"), "msg_id"
            ),
            load_id,
        )
        self.articles.append(dated_messages, load_id)

    def candidates(self, keyword: str, period: DayRange) -> DataFrame:
        """Return the ``msg_id`` of every article in the period containing the keyword. May include false positives."""
        lowercased = keyword.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        trigrams = {lowercased[i : i + 3] for i in range(len(lowercased) - 2)}
        postings = self.postings.read(period)
        if not trigrams:
            return (
                postings.where(col("trigram").startswith(lowercased))
                .select("msg_id")
                .distinct()
            )
        matches = postings.where(col("trigram").isin(sorted(trigrams))).groupBy(
            "msg_id"
        )
        return (
            matches.agg(size(collect_set("trigram")).alias("n"))
            .where(col("n") == len(trigrams))
            .drop("n")
        )

    def search(
        self, keyword: str, period: DayRange, language: str | None = "en"
    ) -> DataFrame:
        """Return the same result as running :func:`tickmood.operators.news.search` over all indexed messages."""
        candidate_articles = fetch_rows(
            self.articles.read(period),
            checkpoint_dataframe(self.candidates(keyword, period)),
        )
        return search(candidate_articles, keyword, period, language)


def _extract_trigrams(column: str) -> Column:
    """Extract trigrams after lowercasing ASCII letters. The text is padded so shorter keywords match by prefix."""
    lowercased = translate(
        coalesce(column, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(
        concat(lowercased, lit("\n" * 3)), lit("(?s)(?=(...))."), 1
    )
