"""End-to-end streaming price pipeline, run stage by stage from ingested feed frames to the dashboard table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tickmood.models.registry import Registry
from tickmood.sources.journal import Stream
from tickmood.sources.tables import (
    bar_table,
    forecast_table,
    news_table,
    overview_table,
)
from tickmood.sources.topics import FolderTopic
from tickmood.streaming.bars import flush_feed_bars, publish_feed_bars
from tickmood.streaming.forecasts import (
    archive_sink,
    repair_forecasts,
    repairing_table_sink,
    unserved_symbols_journal,
)
from tickmood.streaming.rollups import maintain_overview


class PricePipeline:
    """Maintains ``topic``, ``bars``, ``archive``, ``forecasts``, ``overview`` and ``rejects`` in one output directory.

    Frames may arrive out of order. Each stage incrementally reads new or corrected upstream rows and recomputes only
    the affected output, so the tables converge to the result of in-order processing. Any step can be interrupted and
    rerun. ``repair_days`` limits how far back forecasts are repaired, which bounds the state size.
    """

    def __init__(
        self,
        registry: Registry,
        output: str,
        progress: str,
        repair_days: int | None = None,
    ):
        self.spark = registry.spark
        self.registry = registry
        self.output = output
        self.progress = progress
        self.repair_days = repair_days
        self.topic = FolderTopic(self.spark, f"{output}/topic")
        self.bars = bar_table(self.spark, f"{output}/bars")
        self.forecasts = forecast_table(self.spark, f"{output}/forecasts")
        self.overview = overview_table(self.spark, f"{output}/overview")

    def advance(
        self, frames: Stream, symbols: Collection[str] = (), flush: bool = False
    ) -> None:
        """Process new frames into bars and forecasts for ``symbols`` (default: all). ``flush`` includes open bars."""
        bar_outputs = (self.topic, f"{self.output}/bars")
        progress = f"{self.progress}/bars"
        rejects = f"{self.output}/rejects"
        publish_feed_bars(
            frames, *bar_outputs, f"{rejects}/frames", progress, symbols=symbols
        ).awaitTermination()
        if flush:
            flush_feed_bars(self.spark, *bar_outputs, progress)
        write_archive = archive_sink(self.spark, f"{self.output}/archive")
        sinks = [
            write_archive,
            repairing_table_sink(self.spark, f"{self.output}/forecasts"),
        ]
        messages = self.topic.subscribe()
        paths = (f"{rejects}/bars", f"{self.progress}/forecasts")
        repair_forecasts(
            messages, self.registry, sinks, *paths, repair_days=self.repair_days
        ).awaitTermination()

    def refresh_overview(self, news_path: str | None = None) -> None:
        """Rewrite the overview's day partitions affected by new or repaired forecasts or by news table changes."""
        sources = (
            news_table(self.spark, news_path or f"{self.output}/news"),
            self.forecasts,
        )
        maintain_overview(
            *sources, f"{self.output}/overview", f"{self.progress}/overview", None
        ).awaitTermination()

    def unserved(self) -> DataFrame:
        """Return the registry pointers whose model failed to load."""
        return unserved_symbols_journal(self.spark, f"{self.progress}/forecasts").read()
