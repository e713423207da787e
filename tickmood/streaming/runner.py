"""Run streaming queries with exactly-once batch writes."""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from tickmood.sources import files
from tickmood.sources.day_table import Changes, DayTable
from tickmood.sources.journal import JournalStream, Stream, JournalCommit
from tickmood.workspace import cached, override_setting_if_unset, override_setting

# Writes a batch, given its DataFrame and name. A replayed batch reuses its name, which acts as an idempotency key.
Sink = Callable[[DataFrame, str], object]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the keys that changed in each batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_stream_id(spark: SparkSession, progress_dir: str) -> str:
    """Get or create the stream ID persisted in ``progress_dir``, which keeps batch names unique across streams."""
    return files.get_or_create_json(
        spark, f"{progress_dir}/identity", uuid.uuid4().hex[:12]
    )


def mark_finished(spark: SparkSession, progress_dir: str) -> None:
    """Mark a stream's input as complete so that the stream cannot be restarted."""
    files.make_folder(spark, f"{progress_dir}/finished")


def start(
    stream: Stream,
    sink: Sink,
    progress_dir: str,
    trigger_interval: timedelta | None = None,
    cache: bool = True,
    settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch to ``sink``. With ``cache``, repeated reads do not recompute the batch.

    Without ``trigger_interval``, the query processes all available data and stops. ``settings`` are Spark
    configuration defaults for this query only.
    """
    spark = stream.sparkSession
    is_journal_stream = isinstance(stream, JournalStream)
    if files.exists(spark, f"{progress_dir}/finished"):
        raise RuntimeError(
            f"the stream at {progress_dir} was finished; resuming it would change its final bars"
        )
    stream_id = get_stream_id(spark, progress_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache else nullcontext():
            sink(batch_df, f"{stream_id}-{batch_id}")

    writer = _opened(stream, progress_dir).writeStream.option(
        "checkpointLocation", f"{progress_dir}/checkpoint"
    )
    if trigger_interval or is_journal_stream:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds() if trigger_interval else 0:f} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    # A query copies the session settings at startup, so the overrides are only needed while it starts.
    with ExitStack() as overrides:
        for setting in (settings or {}).items():
            overrides.enter_context(override_setting_if_unset(spark, *setting))
        query = writer.foreachBatch(write_batch).start()
    # With the availableNow trigger, Spark would read only one batch from a Python source and leave the backlog.
    if is_journal_stream and not trigger_interval:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def start_stateful(
    stream: Stream,
    sink: Sink,
    progress_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but with a RocksDB state store and, by default, one shuffle partition per core."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # State is committed only if the batch is fully consumed, and a sink skips batches it has already written.
        batch_df.count()
        # Spark disables adaptive query execution in a stateful query's session, but the sink's jobs are stateless.
        with override_setting(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        ):
            sink(batch_df, batch_name)

    shuffle_settings = {
        "spark.sql.shuffle.partitions": stream.sparkSession.sparkContext.defaultParallelism
    }
    return start(
        stream,
        write_batch,
        progress_dir,
        trigger_interval,
        settings=_STATE_SETTINGS | shuffle_settings,
    )


def read_state_variable(
    spark: SparkSession, progress_dir: str, variable_name: str
) -> DataFrame | None:
    """Read a stopped stream's state variable as ``key`` and ``value`` columns. Return ``None`` if no batch has run."""
    last_started, last_committed = (
        _get_last_batch_id(spark, progress_dir, log_name)
        for log_name in ("offsets", "commits")
    )
    if last_started != last_committed:
        raise RuntimeError(
            f"the stream at {progress_dir} is in the middle of a batch; let it complete that first"
        )
    if last_committed is None:
        return None
    return (
        spark.read.format("statestore")
        .option("stateVarName", variable_name)
        .load(f"{progress_dir}/checkpoint")
    )


def multiplex_streams(*streams: DataFrame) -> DataFrame:
    """Union streams with different schemas into one. Use :func:`demultiplex_batch` to split its batches."""
    tagged_streams = [
        stream.select(struct("*").alias(f"side_{index}"))
        for index, stream in enumerate(streams)
    ]
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_streams
    )


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Split a batch from :func:`multiplex_streams` into one DataFrame per input stream."""
    return [
        batch_df.where(isnotnull(col_name)).select(f"{col_name}.*")
        for col_name in batch_df.columns
    ]


def start_on_changes(
    sources: Sequence[DayTable | DataFrame],
    sink: Callable[..., object],
    progress_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``sink`` for each batch with every source's :class:`Changes` and the batch name.

    Tables report appended rows and replaced days. Streaming DataFrames and plain Parquet sources are append-only.
    """
    sources = [
        (
            source.follow()
            if isinstance(source, DayTable) and source.is_plain()
            else source
        )
        for source in sources
    ]
    streams = [
        source.journal.notices() if isinstance(source, DayTable) else source
        for source in sources
    ]

    def get_changes(source: DayTable | DataFrame, source_df: DataFrame) -> Changes:
        return (
            source.changes(JournalCommit.announced(source_df))
            if isinstance(source, DayTable)
            else Changes(source_df, source_df.limit(0))
        )

    multiplexed_df = multiplex_streams(
        *(_opened(stream, progress_dir) for stream in streams)
    )
    has_journal_stream = any(isinstance(stream, JournalStream) for stream in streams)
    input_stream = (
        JournalStream(
            multiplexed_df.sparkSession, lambda _: multiplexed_df, multiplexed_df
        )
        if has_journal_stream
        else multiplexed_df
    )
    return start(
        input_stream,
        lambda batch_df, batch_name: sink(
            *map(get_changes, sources, demultiplex_batch(batch_df)), batch_name
        ),
        progress_dir,
        trigger_interval,
    )


def _get_last_batch_id(
    spark: SparkSession, progress_dir: str, log_name: str
) -> int | None:
    log_paths = files.matching(spark, f"{progress_dir}/checkpoint/{log_name}/[0-9]*")
    return max((int(path.rpartition("/")[2]) for path in log_paths), default=None)


def _opened(stream: Stream, progress_dir: str) -> DataFrame:
    if not isinstance(stream, JournalStream):
        return stream
    if (
        last_batch_id := _get_last_batch_id(
            stream.sparkSession, progress_dir, "offsets"
        )
    ) is None:
        return stream.open([])
    lines = files.read_bytes(
        stream.sparkSession, f"{progress_dir}/checkpoint/offsets/{last_batch_id}"
    ).splitlines()
    return stream.open([json.loads(line) for line in lines if line.startswith(b"{")])
