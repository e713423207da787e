"""Reports for the dashboard's time range queries.

Each report is a single DataFrame. The ``section`` column identifies the section, ``item`` identifies a row within it,
and columns that a section doesn't use are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from tickmood.functions.columns import last_row
from tickmood.functions.documents import JSON_TIMES
from tickmood.functions.numbers import sum_or_zero, format_volume
from tickmood.functions.times import format_time
from tickmood.operators.bars import filter_symbols
from tickmood.operators.forecasts import (
    daily_predictions,
    daily_prices,
    daily_snapshot,
    latest_records,
    valid_records,
)
from tickmood.operators.news import label_counts, or_placeholder
from tickmood.operators.ordering import latest_rows
from tickmood.ranges import DayRange, MinuteRange
from tickmood.sources import files
from tickmood.sources.journal import create_empty_df
from tickmood.workspace import checkpoint_dataframe

DAILY_ARTICLE_LIMIT = 1000
INTRADAY_ARTICLE_LIMIT = 10_000
MAX_LISTED_PRICES = 10

_NEWS_COLUMNS = (
    "n bigint, title string, description string, source string, sentiment string"
)
INTRADAY_REPORT_SCHEMA = (
    f"section string, item string, {_NEWS_COLUMNS}, date_time string, symbol string, ts timestamp, "
    "price double, prediction double, timestamp_prediction timestamp, volume double, total_volume double"
)
DAILY_REPORT_SCHEMA = (
    f"section string, item string, day date, {_NEWS_COLUMNS}, ts timestamp, price double, "
    "total_volume double, predicted_price double, prediction_time timestamp"
)


def _union_sections(schema: str, **sections: DataFrame) -> DataFrame:
    report = create_empty_df(sections["total"].sparkSession, schema)
    for name, section_df in sections.items():
        report = report.unionByName(
            section_df.withColumn("section", lit(name)), allowMissingColumns=True
        )
    return report


def _build_news_sections(
    news: DataFrame, time_col: str, limit: int, display_time: Column
) -> dict[str, DataFrame]:
    fields = [
        or_placeholder(name) for name in ["title", "description", "source", "sentiment"]
    ]
    # The filter references the count to prevent pushdown below the aggregate, so both sections share one scan.
    sentiment_counts = label_counts(news).withColumnRenamed("sentiment", "item")
    return {
        "total": sentiment_counts.agg(
            lit("news").alias("item"), sum_or_zero("n").alias("n")
        ),
        "sentiment": sentiment_counts.where(when(isnotnull("item"), col("n")) > 0),
        "news": latest_rows(news, time_col, "news_id", limit).select(
            or_placeholder("news_id").alias("item"), *fields, display_time
        ),
    }


def _build_published_news_sections(
    news: DataFrame, period: DayRange
) -> dict[str, DataFrame]:
    published = news.where(period.holds("date_time"))
    return _build_news_sections(
        published, "date_time", DAILY_ARTICLE_LIMIT, col("date_time").alias("ts")
    )


def _rename_symbol_to_item(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("symbol", "item")


def build_intraday_report(
    news: DataFrame, forecasts: DataFrame, period: MinuteRange
) -> DataFrame:
    """Build a report of the news and prices received in a minute range.

    ``total`` and ``sentiment`` count the retrieved articles, and ``news`` lists the latest, capped at the number
    of minutes in the range. ``price`` has each symbol's latest records with its total volume for the range.
    """
    article_limit = min(period.minutes, INTRADAY_ARTICLE_LIMIT)
    publish_time = or_placeholder("date_time", format_time("date_time"))
    prices = latest_records(
        forecasts.where(period.holds("ts")), MAX_LISTED_PRICES
    ).select(
        col("row_id").cast("string").alias("item"),
        "symbol",
        "ts",
        "price",
        col("predicted_price").alias("prediction"),
        col("prediction_time").alias("timestamp_prediction"),
        "volume",
        "total_volume",
    )
    retrieved = news.where(period.holds("retrieved_at"))
    return _union_sections(
        INTRADAY_REPORT_SCHEMA,
        **_build_news_sections(retrieved, "retrieved_at", article_limit, publish_time),
        price=prices,
    )


def build_daily_report(
    news: DataFrame, forecasts: DataFrame, period: DayRange
) -> DataFrame:
    """Build a date range's report: published news, daily last prices (``real``) and forecasts (``prediction``)."""
    return _union_sections(
        DAILY_REPORT_SCHEMA,
        **_build_published_news_sections(news, period),
        real=_rename_symbol_to_item(
            daily_prices(forecasts.where(period.holds("ts")), period.zone)
        ),
        prediction=_rename_symbol_to_item(daily_predictions(forecasts, period)),
    )


def build_report_document(
    news: DataFrame, forecasts: DataFrame, symbol: str, period: DayRange
) -> DataFrame:
    """Aggregate one symbol's :func:`build_daily_report` into one row of sorted arrays and their JSON ``document``.

    The row is small: it holds only the article list, the label counts and one entry per day.
    """

    def collect_section(
        section: str, sort_keys: list[Column | str], **fields: str
    ) -> Column:
        entry = struct(*(col(column).alias(name) for name, column in fields.items()))
        section_entry = when(
            col("section") == section, struct(*sort_keys, entry.alias("entry"))
        )
        return sort_array(collect_list(section_entry))["entry"]

    text_fields = {
        name: name for name in ["description", "sentiment", "source", "title"]
    }
    price_fields = {name: name for name in ["price", "total_volume"]}
    prediction_fields = {name: name for name in ["predicted_price", "prediction_time"]}
    aggregated = build_daily_report(
        news, filter_symbols(forecasts, [symbol]), period
    ).agg(
        F.max(when(col("section") == "total", col("n"))).alias("total_news"),
        collect_section(
            "sentiment", [-col("n"), "item"], key="item", doc_count="n"
        ).alias("sentiments"),
        collect_section(
            "news",
            [-unix_micros("ts"), "item"],
            id="item",
            date_time="ts",
            **text_fields,
        ).alias("news"),
        collect_section("real", ["day"], timestamp="ts", **price_fields).alias(
            "latest_financial_real"
        ),
        collect_section("prediction", ["day"], **prediction_fields).alias(
            "latest_financial_prediction"
        ),
    )
    document = to_json(struct("*"), {**JSON_TIMES, "ignoreNullFields": "false"})
    return aggregated.select(
        lit(symbol).alias("symbol"), "*", document.alias("document")
    )


def write_document(report: DataFrame, path: str) -> DataFrame:
    """Write a :func:`build_report_document` result as one UTF-8 file in a new directory, and return it as written."""
    report = checkpoint_dataframe(report)
    files.publish_folder(
        report.sparkSession, path, report.select("document").write.text
    )
    return report


def build_snapshot_report(
    news: DataFrame, forecasts: DataFrame, period: DayRange
) -> DataFrame:
    """Build a date range's report: published news and a ``snapshot`` of each day's last price with its forecast."""
    snapshot = daily_snapshot(forecasts.where(period.holds("ts")), period.zone).drop(
        "n_rows"
    )
    return _union_sections(
        DAILY_REPORT_SCHEMA,
        **_build_published_news_sections(news, period),
        snapshot=_rename_symbol_to_item(snapshot),
    )


def build_headline_cards(
    news: DataFrame, forecasts: DataFrame, period: DayRange, unit: str = "BTC"
) -> DataFrame:
    """Return the period's article count, raw and formatted volume, and last price for every symbol ever stored."""
    period_metrics = (
        valid_records(forecasts.where(period.holds("ts")))
        .groupBy("symbol")
        .agg(
            F.sum("volume").alias("total_volume"),
            last_row("ts", "row_id", "price")["price"].alias("last_price"),
        )
    )
    # Outside the period, only the symbol column is read.
    all_symbols = forecasts.where(isnotnull("symbol")).select("symbol").distinct()
    symbol_metrics = all_symbols.join(period_metrics, "symbol", "left").fillna(
        0.0, "total_volume"
    )
    return symbol_metrics.select(
        "symbol",
        news.where(period.holds("date_time"))
        .select(count("*"))
        .scalar()
        .alias("total_news"),
        "total_volume",
        format_volume("total_volume", unit).alias("volume_label"),
        "last_price",
    )
