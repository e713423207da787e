"""Idempotent jobs that rebuild or repair the bar, forecast and news tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from tickmood.functions.columns import last_row
from tickmood.functions.labels import SentimentAdjustment
from tickmood.models.registry import ServingModels
from tickmood.operators.bars import Cadence, check_trades, merge_bars, trade_bars
from tickmood.operators.decoding import accepted, decode_archive_lines, rejected
from tickmood.operators.forecasts import has_symbol_and_time, merge_archive
from tickmood.operators.moves import adjust_labels
from tickmood.operators.news import (
    as_news,
    check_articles,
    deduplicate_articles,
    scorable_articles,
)
from tickmood.operators.overview import overview
from tickmood.operators.windows import (
    to_forecast_records,
    build_series_windows,
    with_bar_ids,
)
from tickmood.plans.scoring import SentimentModel, score_articles
from tickmood.ranges import DayRange
from tickmood.sources.day_table import DayTable
from tickmood.sources.journal import Journal
from tickmood.sources.tables import bar_table, forecast_table, news_table, set_aside
from tickmood.workspace import cached, checkpoint_dataframe


def merge_trade_load(
    trades: DataFrame, bars_path: str, load_id: str, cadence: Cadence = Cadence()
) -> None:
    """Merge a batch of trades into the bar table, updating bars affected by late-arriving trades.

    Each stored bar tracks its last trade, so trades from earlier loads aren't needed. Only the affected day
    partitions are rewritten, and an already committed ``load_id`` is a no-op.
    """
    table = bar_table(trades.sparkSession, bars_path)
    if table.journal.has(load_id):
        return
    new_bars = checkpoint_dataframe(
        trade_bars(trades, cadence).withColumn("n_loads", lit(1))
    )
    existing_bars = table.read_days(table.days_of(new_bars))
    table.replace_days(
        merge_bars(existing_bars.unionByName(new_bars), counters=["n_loads"]), load_id
    )


def backfill(
    bars: DataFrame, serving_models: ServingModels, forecasts_path: str
) -> None:
    """Forecast from every bar with a full window and overwrite the affected day partitions of the forecast table."""
    scored = serving_models.forecast(
        build_series_windows(with_bar_ids(bars), ["row_id"])
    )
    records = to_forecast_records(
        scored.where(isnotnull("predicted_price")), serving_models.target("bar_time")
    )
    forecast_table(bars.sparkSession, forecasts_path).replace_days(records)


def restore_from_archive(
    lines: DataFrame, forecasts_path: str, rejects_path: str, load_id: str
) -> None:
    """Merge archive lines into the forecast table, leaving one row per symbol and timestamp.

    Corrupt lines and existing rows without a symbol or timestamp are quarantined under ``rejects_path``.
    """
    table = forecast_table(lines.sparkSession, forecasts_path)
    existing_forecasts = table.read()
    with cached(decode_archive_lines(lines)) as records:
        set_aside(rejected(records), f"{rejects_path}/lines", load_id)
        set_aside(
            existing_forecasts.where(~has_symbol_and_time()),
            f"{rejects_path}/rows",
            load_id,
        )
        table.replace_all(
            merge_archive(existing_forecasts, accepted(records)), f"restore-{load_id}"
        )


def collapse_replays(table: DayTable) -> None:
    """Deduplicate stored forecasts by symbol and timestamp, keeping the most recently written row.

    Only day partitions with duplicates are rewritten. Rows without a symbol or timestamp are all preserved.
    """
    key_cols = ["symbol", "ts"]
    if affected_days := table.days_of(
        table.read()
        .where(has_symbol_and_time())
        .groupBy(*key_cols)
        .count()
        .where("count > 1")
    ):
        existing_forecasts = table.read_days(affected_days)
        latest_row = last_row(
            "row_id", *existing_forecasts.drop("row_id", *key_cols).columns
        ).alias("last")
        deduplicated = (
            existing_forecasts.where(has_symbol_and_time())
            .groupBy(*key_cols)
            .agg(latest_row)
            .select(*key_cols, "last.*")
        )
        table.replace_days(
            deduplicated.unionByName(existing_forecasts.where(~has_symbol_and_time()))
        )


def compact_news(articles: DataFrame, news_path: str) -> None:
    """Write the latest version of each stored article to the news table, which may also be the source table."""
    news_table(articles.sparkSession, news_path).replace_days(
        deduplicate_articles(articles)
    )


def rescore_news(
    forecasts: DataFrame,
    news_path: str,
    symbol: str,
    adjustment: SentimentAdjustment = SentimentAdjustment(),
    period: DayRange | None = None,
) -> None:
    """Recompute label adjustments using newly available forecasts, rewriting only the day partitions that change.

    The raw label and random draw stay the same, so no text is rescored. Articles without a raw label
    come from external sources and are left unchanged.
    """
    table = news_table(forecasts.sparkSession, news_path)
    label_fields = struct("move_probability", "sentiment")
    articles = table.read(period).where(isnotnull("raw_sentiment"))
    pending = articles.withColumns(
        {"published_at": col("date_time"), "before": label_fields}
    )
    adjusted = adjust_labels(
        pending.drop("move_probability", "sentiment"), forecasts, symbol, adjustment
    )
    table.upsert(
        checkpoint_dataframe(adjusted.where(label_fields != col("before"))), ["news_id"]
    )


def relabel_news(
    table: DayTable, model: SentimentModel, period: DayRange | None = None
) -> None:
    """Relabel stored article descriptions with another model, rewriting only the day partitions that change.

    Labels are not adjusted; use :func:`rescore_news` for that. Articles without a description are left unchanged.
    """
    articles = (
        table.read(period)
        .where(isnotnull("description"))
        .withColumnRenamed("raw_sentiment", "earlier")
    )
    labelled = model.label(articles, "description", "news_id")
    new_label = col("raw_sentiment")
    changed = labelled.where(
        ~new_label.eqNullSafe(col("earlier")) | ~new_label.eqNullSafe(col("sentiment"))
    )
    table.upsert(
        checkpoint_dataframe(
            changed.withColumns({"sentiment": new_label, "move_probability": lit(0.0)})
        ),
        ["news_id"],
    )


def rebuild(
    trades: DataFrame,
    messages: DataFrame,
    serving_models: ServingModels,
    model: SentimentModel,
    symbol: str,
    period: DayRange,
    output: str,
    adjustment: SentimentAdjustment = SentimentAdjustment(),
) -> DataFrame:
    """Rebuild ``bars``, ``forecasts`` and ``news`` under ``output`` from raw trades and article messages.

    Invalid input is quarantined in a sibling ``rejects`` directory. Returns the dashboard rows for the period.
    """
    spark = trades.sparkSession
    bars = bar_table(spark, f"{output}/bars")
    news = news_table(spark, f"{output}/news")
    Journal(spark, f"{output}/rejects/trades").replace(rejected(check_trades(trades)))
    Journal(spark, f"{output}/rejects/articles").replace(
        rejected(check_articles(messages))
    )
    bars.replace_days(trade_bars(trades))
    backfill(bars.read(), serving_models, f"{output}/forecasts")
    forecasts = forecast_table(spark, f"{output}/forecasts").read()
    news.replace_days(
        as_news(
            score_articles(
                scorable_articles(messages), forecasts, model, symbol, adjustment
            )
        )
    )
    return overview(news.read(period), forecasts, period)
