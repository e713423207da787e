"""Topics of UTF-8 JSON messages, backed by Kafka or a directory.

Publishers provide ``key`` and ``payload``, plus an optional ``correction`` flag for messages that supersede an earlier
one and an optional ``day`` that the message refers to. Subscribers also get ``sent_at`` and ``msg_id``, which is
unique and increases in publish order within each key. Subscriptions start at the earliest message, process any
backlog in bounded batches, and resume from the stream's checkpoint directory.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from tickmood import schemas
from tickmood.sources import files
from tickmood.sources.journal import JournalStream, Journal
from tickmood.workspace import checkpoint_dataframe

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
_MAX_BROKER_PARTITIONS = 1 << 16


def _is_correction(messages: DataFrame) -> Column:
    return col("correction") if "correction" in messages.columns else lit(False)


def _day(messages: DataFrame) -> Column:
    return col("day") if "day" in messages.columns else lit(None).cast("date")


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each named batch is delivered exactly once."""

    spark: SparkSession
    path: str

    def publish(
        self, messages: DataFrame, batch_name: str, order: Sequence[str] = ()
    ) -> None:
        """Publish messages, sorted within each key by the ``order`` columns if given."""

        def write_messages(output_dir: str) -> None:
            # A range sort preserves per-key order while still splitting a hot key across tasks.
            sorted_df = messages.orderBy(*order) if order else messages
            metadata_cols = _is_correction(messages).alias("correction"), _day(
                messages
            ).alias("day")
            outgoing_df = sorted_df.select("key", "payload", *metadata_cols)
            with_ids_df, next_id = _assign_message_ids(outgoing_df, self.next_id())
            with_ids_df.withColumn("sent_at", current_timestamp()).write.parquet(
                output_dir
            )
            files.write_json(self.spark, f"{output_dir}/_next_id", next_id)

        Journal(self.spark, self.path).commit(batch_name, write_messages)

    def next_id(self) -> int:
        """Return the ID that will be assigned to the next message."""
        journal = Journal(self.spark, self.path)
        n_writes = journal.n_writes()
        return (
            files.read_json(self.spark, f"{journal.folder(n_writes - 1)}/_next_id")
            if n_writes
            else 0
        )

    def subscribe(self) -> JournalStream:
        """Stream the messages. A published batch is never split across micro-batches, so its order is preserved."""
        return Journal(self.spark, self.path, schemas.KEYED_MESSAGES_SCHEMA).follow()

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return Journal(self.spark, self.path, schemas.KEYED_MESSAGES_SCHEMA).read()


def _assign_message_ids(messages: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive IDs without shuffling the messages, collecting only one count per partition."""
    indexed_df = checkpoint_dataframe(
        messages.withColumn("msg_id", monotonically_increasing_id())
    )
    partition_id = shiftright("msg_id", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(itertools.accumulate(ordered_sizes, initial=first_id))
    msg_id = get(from_json(lit(str(offsets)), "array<bigint>"), partition_id) + col(
        "msg_id"
    ) % (1 << _ROW_BITS)
    return indexed_df.withColumn("msg_id", msg_id), offsets[-1]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    spark: SparkSession
    servers: str
    topic: str
    messages_per_batch: int = 10_000_000

    @property
    def read_options(self) -> dict[str, str]:
        """Options for the Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "includeHeaders": "true",
        }

    @property
    def write_options(self) -> dict[str, str]:
        """Options for the Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
        }

    def publish(
        self, messages: DataFrame, batch_name: str, order: Sequence[str] = ()
    ) -> None:
        """Publish messages, sorted within each key by the ``order`` columns if given."""
        to_broker_records(messages, batch_name, order).write.format("kafka").options(
            **self.write_options
        ).save()

    def subscribe(self) -> DataFrame:
        """Stream the messages."""
        return from_broker_records(
            self.spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        return from_broker_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )


def to_broker_records(
    messages: DataFrame, batch_name: str, order: Sequence[str] = ()
) -> DataFrame:
    """Convert messages to Kafka sink records. A header holds the batch name so redeliveries can be detected."""
    message_type = when(_is_correction(messages), "correction").otherwise("publication")
    header_pairs = [
        (message_type, lit(batch_name)),
        (lit("day"), _day(messages).cast("string")),
    ]
    headers = [
        struct(key.alias("key"), value.cast("binary").alias("value"))
        for key, value in header_pairs
    ]
    if order:
        # Kafka preserves per-key order only if a single producer sends all messages for that key.
        messages = messages.repartition("key").sortWithinPartitions(*order)
    return messages.select(
        col("key").cast("binary"),
        col("payload").cast("binary").alias("value"),
        array(*headers).alias("headers"),
    )


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. Each key maps to one partition, so IDs preserve per-key order."""
    day = get(F.filter("headers", lambda header: header["key"] == "day"), 0)["value"]
    return records.select(
        (col("offset") * _MAX_BROKER_PARTITIONS + col("partition")).alias("msg_id"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
        col("key").cast("string"),
        coalesce(array_contains("headers.key", "correction"), lit(False)).alias(
            "correction"
        ),
        day.cast("string").try_cast("date").alias("day"),
    )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a Kafka topic for ``kafka://<servers>/<topic>``, or a directory-backed topic for any other location."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(
            f"write a broker topic like kafka://host:9092/topic, not {location!r}"
        )
    return KafkaTopic(spark, url.netloc, url.path.strip("/"))
