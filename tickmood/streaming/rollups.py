"""Incrementally maintain report tables as forecasts and scored news are appended or corrected.

Daily totals are stored in tables partitioned by day, because a streaming aggregation could neither retract replaced
rows nor evict old days. New rows are merged into their days' totals, replaced days are recomputed, and no other
day is read or written. A source is either a table to stream changes from or an append-only streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickmood import schemas
from tickmood.functions.times import to_local_date
from tickmood.operators.forecasts import merge_snapshots, single_record_snapshots
from tickmood.operators.news import daily_sentiment, merge_sentiment
from tickmood.operators.overview import (
    merge_price_days,
    overview_for_days,
    affected_chart_days,
    single_record_days,
)
from tickmood.sources.day_table import Changes, DayTable
from tickmood.sources.journal import Journal
from tickmood.sources.tables import overview_table, sentiment_table, snapshot_table
from tickmood.streaming.runner import start_on_changes

REFRESH_INTERVAL = timedelta(minutes=5)

Source = DayTable | DataFrame
Step = Callable[[DataFrame], DataFrame]


def _get_session(source: Source) -> SparkSession:
    return source.spark if isinstance(source, DayTable) else source.sparkSession


def _update_daily_totals(
    changes: Changes, to_partials: Step, merge: Step, totals: DayTable, batch_name: str
) -> set[str]:
    """Apply changes to a daily totals table and return the affected days. Idempotent per ``batch_name``."""
    partials = to_partials(changes.rows)
    if days := totals.days_of(partials) | changes.replaced:
        totals.replace_days(
            merge(partials.unionByName(totals.read_days(days - changes.replaced))),
            batch_name,
            also=days,
        )
    return days


def maintain_daily_snapshot(
    forecasts: Source,
    output_path: str,
    progress_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each symbol's last price, forecast and volume per day, rewriting only the affected days."""
    rollup_args = (
        single_record_snapshots,
        merge_snapshots,
        snapshot_table(_get_session(forecasts), output_path),
    )
    return start_on_changes(
        [forecasts],
        lambda changes, batch_name: _update_daily_totals(
            changes, *rollup_args, batch_name
        ),
        progress_dir,
        trigger_interval,
    )


def maintain_daily_sentiment(
    news: Source,
    output_path: str,
    progress_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the daily sentiment counts and ratio, rewriting only the affected days."""
    rollup_args = (
        daily_sentiment,
        merge_sentiment,
        sentiment_table(_get_session(news), output_path),
    )
    return start_on_changes(
        [news],
        lambda changes, batch_name: _update_daily_totals(
            changes, *rollup_args, batch_name
        ),
        progress_dir,
        trigger_interval,
    )


def maintain_overview(
    news: Source,
    forecasts: Source,
    output_path: str,
    progress_dir: str,
    trigger_interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain the dashboard's overview table across all days.

    One record can affect rows for other symbols and days: news applies to every symbol, adding or removing a symbol
    affects every day with news, and a forecast's target day can change. A refresh rewrites only the affected days.
    It finds them by comparing the totals before and after its own writes, so a replayed batch finds the same days.
    """
    spark = _get_session(news)
    overview = overview_table(spark, output_path)
    target_day = to_local_date("prediction_time")
    prices = DayTable(
        spark,
        f"{progress_dir}/prices",
        schemas.PRICE_DAYS_SCHEMA,
        col("day"),
        second_day=target_day,
    )
    sentiment = Journal(spark, f"{progress_dir}/tones", schemas.DAILY_SENTIMENT_SCHEMA)
    symbols = Journal(spark, f"{progress_dir}/symbols", "symbol string, n_days bigint")

    def update_sentiment(changes: Changes, batch_name: str) -> set[str]:
        partials = daily_sentiment(changes.rows)
        if days := overview.days_of(partials) | changes.replaced:
            retained_totals = sentiment.read().where(
                ~col("day").cast("string").isin(list(changes.replaced))
            )
            sentiment.replace(
                merge_sentiment(retained_totals.unionByName(partials)), batch_name
            )
        return days

    def update_prices(changes: Changes, batch_name: str) -> set[str]:
        if not (
            days := _update_daily_totals(
                changes, single_record_days, merge_price_days, prices, batch_name
            )
        ):
            return set()
        old_prices = prices.read_days(days, before=batch_name)
        new_prices = prices.read_days(days)
        old_symbols = symbols.read(before=batch_name)
        day_counts = old_symbols.union(old_prices.select("symbol", lit(-1))).union(
            new_prices.select("symbol", lit(1))
        )
        symbols.replace(
            day_counts.groupBy("symbol")
            .agg(F.sum("n_days").alias("n_days"))
            .where("n_days > 0"),
            batch_name,
        )
        added_or_removed = (
            old_symbols.union(symbols.read())
            .groupBy("symbol")
            .count()
            .where("count = 1")
        )
        affected_days = affected_chart_days(old_prices.union(new_prices))
        return overview.days_of(
            affected_days
            if added_or_removed.isEmpty()
            else affected_days.union(sentiment.read().select("day"))
        )

    def refresh_overview(
        news_changes: Changes, forecast_changes: Changes, batch_name: str
    ) -> None:
        if days := update_sentiment(news_changes, batch_name) | update_prices(
            forecast_changes, batch_name
        ):
            overview_df = overview_for_days(
                prices.read_bearing_on(days), symbols.read(), sentiment.read(), days
            )
            overview.replace_days(overview_df, batch_name, also=days)

    return start_on_changes(
        [news, forecasts], refresh_overview, progress_dir, trigger_interval
    )
