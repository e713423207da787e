"""Streaming forecasts: one per bar, based on the symbol's last seven prices.

:func:`forecast_bars` processes bars in arrival order and never revises a forecast. :func:`repair_forecasts`
processes them in event-time order and recomputes the forecasts affected by late or corrected bars.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickmood import schemas
from tickmood.functions.times import to_local_date
from tickmood.models.registry import Registry
from tickmood.operators.decoding import OK, accepted, decode_bar_messages, rejected
from tickmood.operators.lookup import lookup
from tickmood.operators.ordering import trailing_values, with_running_aggregates
from tickmood.operators.series import WINDOW_SIZE
from tickmood.operators.windows import (
    to_forecast_records,
    filter_full_windows,
    with_bar_ids,
)
from tickmood.sources import files
from tickmood.sources.archive import append_archive
from tickmood.sources.journal import Journal, Stream, create_empty_df
from tickmood.sources.tables import forecast_table, set_aside
from tickmood.streaming.price_state import get_changed_windows, get_prior_price_state
from tickmood.streaming.runner import (
    Sink,
    multiplex_streams,
    demultiplex_batch,
    start_stateful,
)
from tickmood.workspace import cached, run_concurrently


def stream_topic_bars(messages: Stream) -> Stream:
    """Decode bar topic messages into input for :func:`forecast_bars`, with row IDs in message order."""
    return messages.transform(
        lambda df: decode_bar_messages(df).withColumnRenamed("msg_id", "row_id")
    )


def stream_table_bars(bars: Stream) -> Stream:
    """Convert bar table rows into input for :func:`forecast_bars`, with row IDs in time order."""
    columns = ["row_id", "symbol", "trade_date", "bar_time", "price", "volume"]
    return bars.transform(
        lambda df: with_bar_ids(df).select(*columns, lit(OK).alias("status"))
    )


def unserved_symbols_journal(spark: SparkSession, progress: str) -> Journal:
    """Return the journal of registry pointers whose model failed to load when the forecast stream last started."""
    return Journal(
        spark, f"{progress}/unserved", schemas.POINTERS_SCHEMA, layout="json"
    )


def archive_sink(spark: SparkSession, path: str, with_id: bool = False) -> Sink:
    """Create a sink that appends forecasts to the JSON Lines archive. ``with_id`` adds IDs linking them to table rows."""
    files.make_folder(spark, path)
    return lambda records, batch_name: append_archive(
        records, path, batch_name, with_id
    )


def table_sink(spark: SparkSession, path: str) -> Sink:
    """Create a sink that appends to the forecast table. The table is readable even before the first write."""
    files.make_folder(spark, path)
    return forecast_table(spark, path).append


def repairing_table_sink(spark: SparkSession, path: str) -> Sink:
    """Like :func:`table_sink`, but upsert repaired forecasts. Only the affected day partitions are rewritten."""
    append = table_sink(spark, path)
    table = forecast_table(spark, path)

    def write_batch(records: DataFrame, batch_name: str) -> None:
        table.upsert(
            records.where("is_repair"),
            ["symbol", "trade_date", "ts"],
            f"{batch_name}-repairs",
        )
        append(records.where("NOT is_repair"), batch_name)

    return write_batch


def forecast_bars(
    bars: Stream,
    registry: Registry,
    sinks: Sequence[Sink],
    rejects: str,
    progress: str,
    history: DataFrame | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Generate forecasts with the registry's current models and write them to every sink.

    Each forecast targets the horizon that its model was saved with.
    ``history``, a daily series, seeds the price state on the first run only. Invalid messages, bars with an ID at or
    below their symbol's last processed ID (``redelivered``) and bars without a model (``no_model``) are written to
    ``rejects``. Sinks are written concurrently. The price state advances only after all sinks have written the batch,
    so if one fails, a restart retries the batch with the models it originally used.

    Only each symbol's last few bars are sent to the state store. The windows are computed over range partitions,
    so a hot symbol's backlog is spread across all tasks.
    """
    write_forecasts = _create_forecast_writer(registry, sinks, rejects, progress)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_bars, prior_state = demultiplex_batch(batch_df)
        status = when(col("row_id") <= col("last_id"), "redelivered").otherwise(
            col("status")
        )
        bars_with_last_id = lookup(
            new_bars, prior_state.select("symbol", "last_id"), ["symbol"]
        )
        checked_bars = bars_with_last_id.withColumn("status", status).select(
            *new_bars.columns
        )
        write_forecasts(
            filter_full_windows(
                _extend_price_windows(accepted(checked_bars).distinct(), prior_state)
            ),
            checked_bars,
            batch_name,
        )

    bars_with_state = bars.transform(
        lambda df: multiplex_streams(df, get_prior_price_state(accepted(df), history))
    )
    return start_stateful(bars_with_state, process_batch, progress, every)


def repair_forecasts(
    messages: Stream,
    registry: Registry,
    sinks: Sequence[Sink],
    rejects: str,
    progress: str,
    history: DataFrame | None = None,
    every: timedelta | None = None,
    repair_days: int | None = None,
) -> StreamingQuery:
    """Like :func:`forecast_bars`, but forecasts converge to the result of in-order, exactly-once delivery of bars.

    Bars are keyed by symbol, day and time, and the latest message per key is used. Sinks receive only forecasts whose
    seven-bar window includes a new or changed bar. Forecasts for bars from earlier batches are flagged ``is_repair``
    for :func:`repairing_table_sink`. An archive appends them as extra lines, and its readers keep the last one.

    By default there is no lateness limit, so all bars stay in state. ``repair_days`` bounds the state to that many of
    each symbol's most recent days with bars. Bars for evicted days are rejected as ``settled``.
    """
    write_forecasts = _create_forecast_writer(registry, sinks, rejects, progress)

    def build_windows(df: DataFrame) -> DataFrame:
        with_day_df = (
            df if "day" in df.columns else df.withColumn("day", lit(None).cast("date"))
        )
        bars = decode_bar_messages(
            with_day_df.drop("correction"), "day"
        ).withColumnRenamed("msg_id", "row_id")
        bars = bars.withColumn(
            "trade_date", coalesce("day", to_local_date("bar_time"))
        ).drop("day")
        return multiplex_streams(
            get_changed_windows(accepted(bars), history, repair_days),
            bars.where(col("status") != OK),
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        changed_windows, invalid_bars = demultiplex_batch(batch_df)
        write_forecasts(
            accepted(changed_windows),
            invalid_bars.unionByName(changed_windows, allowMissingColumns=True).select(
                invalid_bars.columns
            ),
            batch_name,
        )

    return start_stateful(
        messages.transform(build_windows), process_batch, progress, every
    )


def _extend_price_windows(new_bars: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Add a trailing ``prices`` window to each new bar, seeded with the prices in ``prior_state``."""
    prior_prices = prior_state.select(
        "symbol",
        posexplode("prices").alias("row_id", "price"),
        lit(False).alias("is_new"),
    )
    combined_df = new_bars.withColumn("is_new", lit(True)).unionByName(
        prior_prices, allowMissingColumns=True
    )
    return with_running_aggregates(
        combined_df,
        ["symbol"],
        ["is_new", "row_id"],
        prices=trailing_values("price", WINDOW_SIZE),
    ).where("is_new")


def _create_forecast_writer(
    registry: Registry, sinks: Sequence[Sink], rejects: str, progress: str
) -> Callable[[DataFrame, DataFrame, str], None]:
    """Load the models, record load failures, and return a writer taking a batch's windows, checked bars and name."""
    spark = registry.spark
    version = registry.version()
    current_models = registry.serving(version)
    unserved_journal = unserved_symbols_journal(spark, progress)
    if current_models.unserved is not None or unserved_journal.n_writes():
        unserved_journal.replace(
            current_models.unserved or create_empty_df(spark, schemas.POINTERS_SCHEMA),
            version,
        )

    def write_forecasts(
        windows: DataFrame, checked_bars: DataFrame, batch_name: str
    ) -> None:
        pinned_version = files.get_or_create_json(
            spark, f"{progress}/models/{batch_name}", version
        )
        models = (
            current_models
            if pinned_version == version
            else registry.serving(pinned_version)
        )
        with cached(models.forecast(windows)) as scored_df:
            # Materialize the cache first so concurrent writers don't each rescore the batch on different executors.
            scored_df.count()
            records = to_forecast_records(
                scored_df.where(isnotnull("predicted_price")), models.target("bar_time")
            )
            no_model_df = scored_df.where(isnull("predicted_price")).withColumn(
                "status", lit("no_model")
            )
            status_df = checked_bars.unionByName(
                no_model_df, allowMissingColumns=True
            ).select(*checked_bars.columns)
            write_tasks = [partial(sink, records, batch_name) for sink in sinks]
            run_concurrently(
                records.sparkSession,
                *write_tasks,
                partial(set_aside, rejected(status_df), rejects, batch_name),
            )

    return write_forecasts
