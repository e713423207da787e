"""Commands for ingesting raw data and rebuilding or repairing tables.

Commands with a ``progress`` checkpoint directory are incremental: they process only data added since their last run.
By default, the checkpoint is stored under the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickmood import schemas
from tickmood.commands import inputs
from tickmood.functions.labels import SentimentAdjustment
from tickmood.models.registry import Registry
from tickmood.operators.bars import daily_closes, trade_bars
from tickmood.plans import export, ingestion, maintenance
from tickmood.plans.article_index import ArticleIndex
from tickmood.ranges import DayRange
from tickmood.sources.archive import append_archive
from tickmood.sources.day_table import Changes
from tickmood.sources.tables import bar_table, forecast_table, news_table, trade_table
from tickmood.sources.topics import FolderTopic, open_topic
from tickmood.streaming import runner
from tickmood.streaming.news import publish_new_responses

_TABLES = {
    "trades": trade_table,
    "bars": bar_table,
    "forecasts": forecast_table,
    "news": news_table,
}


def import_table(
    spark: SparkSession, kind: str, plain: str, table: str, load: str
) -> None:
    """Append external Parquet data to a trade, bar, forecast or news table. Idempotent per load name."""
    open_table = inputs.chosen(kind, _TABLES)
    open_table(spark, table).append(open_table(spark, plain).read(), load)


def export_table(
    spark: SparkSession, kind: str, table: str, output: str, history: str | None = None
) -> str:
    """Sync a trade, bar, forecast or news table to a plain Parquet copy partitioned by day.

    Previous partition versions are kept in the history directory, which defaults to a sibling of the output.
    """
    changed_days = export.export_table(
        inputs.chosen(kind, _TABLES)(spark, table), output, history
    )
    return f"{len(changed_days)} days changed"


def list_superseded(spark: SparkSession, kind: str, table: str) -> str:
    """List the table directories superseded by overwrites and merges, for a retention job to delete."""
    return "\n".join(inputs.chosen(kind, _TABLES)(spark, table).superseded_folders())


def load_trades(
    spark: SparkSession,
    frames: str,
    trades: str,
    rejects: str,
    *,
    progress: str | None = None,
) -> StreamingQuery:
    """Incrementally load trades from raw feed frames into the trade table."""

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        ingestion.load_trades(batch_df, trades, rejects, batch_name)

    progress = progress or inputs.default_checkpoint_path(spark, frames, trades)
    return runner.start(
        inputs.read_frame_stream(spark, frames), load_batch, progress, cache=False
    )


def validate_bars(
    spark: SparkSession,
    topic: str,
    bars: str,
    rejects: str,
    *,
    progress: str | None = None,
) -> StreamingQuery:
    """Validate new messages from a bar topic, writing valid bars and rejected records separately."""

    def validate_batch(batch_df: DataFrame, batch_name: str) -> None:
        ingestion.load_bars(batch_df, bars, rejects, batch_name)

    progress = progress or inputs.default_checkpoint_path(spark, topic, bars)
    return runner.start(
        inputs.read_message_stream(spark, topic), validate_batch, progress, cache=False
    )


def merge_trades(
    spark: SparkSession, trades: str, bars: str, *, progress: str | None = None
) -> StreamingQuery:
    """Incrementally merge trades into the bar table, updating bars affected by late-arriving trades."""

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        maintenance.merge_trade_load(batch_df, bars, batch_name)

    progress = progress or inputs.default_checkpoint_path(spark, trades, bars)
    return runner.start(
        trade_table(spark, trades).follow(), merge_batch, progress, cache=False
    )


def export_closes(spark: SparkSession, trades: str, output: str) -> None:
    """Export daily closing prices from trade history as price files for training."""
    ingestion.export_closes(daily_closes(trade_table(spark, trades).read()), output)


def collect_articles(
    spark: SparkSession,
    pages: str,
    topic: str,
    rejects: str,
    *,
    progress: str | None = None,
) -> StreamingQuery:
    """Incrementally publish articles from raw search responses to a topic."""
    destination = open_topic(spark, topic)
    checkpoint_root = topic if isinstance(destination, FolderTopic) else rejects
    progress = progress or inputs.default_checkpoint_path(spark, pages, checkpoint_root)
    return publish_new_responses(
        inputs.read_page_stream(spark, pages), destination, rejects, progress
    )


def index_articles(
    spark: SparkSession, articles: str, index: str, *, progress: str | None = None
) -> StreamingQuery:
    """Incrementally add messages from an article topic to the index used by search-index."""
    progress = progress or inputs.default_checkpoint_path(spark, articles, index)
    return runner.start(
        inputs.read_article_stream(spark, articles),
        ArticleIndex(spark, index).add,
        progress,
    )


def merge_stories(
    spark: SparkSession, pages: str, stories: str, rejects: str, load: str
) -> None:
    """Upsert stories from raw search responses into the story table."""
    ingestion.merge_stories(inputs.load_pages(spark, pages), stories, rejects, load)


def backfill(spark: SparkSession, trades: str, registry: str, forecasts: str) -> None:
    """Recompute forecasts from trade history with the promoted models, overwriting the affected day partitions."""
    bars_df = trade_bars(trade_table(spark, trades).read())
    maintenance.backfill(bars_df, Registry(spark, registry).serving(), forecasts)


def backfill_from_bars(
    spark: SparkSession, bars: str, registry: str, forecasts: str
) -> None:
    """Recompute forecasts from a full bar table, e.g. to apply corrections outside the --repair-days window."""
    maintenance.backfill(
        bar_table(spark, bars).read(), Registry(spark, registry).serving(), forecasts
    )


def export_archive(
    spark: SparkSession, forecasts: str, archive: str, *, progress: str | None = None
) -> StreamingQuery:
    """Append forecasts inserted or updated since the last export to the JSON Lines archive."""
    archive_columns = [
        name
        for name in schemas.column_names(schemas.FORECASTS_SCHEMA)
        if name != "row_id"
    ]

    def append_changes(changes: Changes, batch_name: str) -> None:
        new_df = changes.rows.select(*archive_columns)
        previous_df = changes.displaced.select(*archive_columns)
        append_archive(
            new_df.exceptAll(previous_df) if changes.replaced else new_df,
            archive,
            batch_name,
        )

    progress = progress or inputs.default_checkpoint_path(spark, forecasts, archive)
    return runner.start_on_changes(
        [forecast_table(spark, forecasts)], append_changes, progress
    )


def restore(
    spark: SparkSession, archive: str, forecasts: str, rejects: str, load: str
) -> None:
    """Merge the archive into the forecast table, deduplicating replayed records and flagging conflicts."""
    maintenance.restore_from_archive(
        inputs.load_archive(spark, archive), forecasts, rejects, load
    )


def deduplicate_forecasts(spark: SparkSession, forecasts: str) -> None:
    """Deduplicate stored forecasts by symbol and timestamp, keeping the most recently written record."""
    maintenance.collapse_replays(forecast_table(spark, forecasts))


def compact_news(spark: SparkSession, news: str, output: str) -> None:
    """Deduplicate stored articles, keeping the latest version of each. The output may be the news table itself."""
    maintenance.compact_news(news_table(spark, news).read(), output)


def rescore_news(
    spark: SparkSession,
    news: str,
    forecasts: str,
    symbol: str,
    start: str,
    end: str,
    highest: float = SentimentAdjustment.highest,
    lowest: float = SentimentAdjustment.lowest,
) -> None:
    """Adjust the labels of articles published in a date range once their next-day forecast is available."""
    forecasts_df = forecast_table(spark, forecasts).read()
    maintenance.rescore_news(
        forecasts_df,
        news,
        symbol,
        SentimentAdjustment(highest, lowest),
        DayRange.parse(start, end),
    )


def relabel_news(
    spark: SparkSession, news: str, sentiment_model: str, start: str, end: str
) -> None:
    """Relabel articles published in a date range using a different sentiment model."""
    model = inputs.resolve_sentiment_model(spark, sentiment_model)
    maintenance.relabel_news(news_table(spark, news), model, DayRange.parse(start, end))


def rebuild(
    spark: SparkSession,
    trades: str,
    articles: str,
    registry: str,
    sentiment_model: str,
    symbol: str,
    start: str,
    end: str,
    output: str,
) -> DataFrame:
    """Rebuild the bar, forecast and news tables from trades and articles, and return the date range's overview."""
    period = DayRange.parse(start, end)
    sources = trade_table(spark, trades).read(), inputs.load_articles(spark, articles)
    models = Registry(spark, registry).serving(), inputs.resolve_sentiment_model(
        spark, sentiment_model
    )
    return maintenance.rebuild(*sources, *models, symbol, period, output)
