"""ORC storage for token ids, supporting stripe-level scans and point lookups by document.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by ascending ``doc_id``
within and across files. ``parts`` has one row per file, with the total token count of all preceding files.

ORC run-length encodes every integer column. Stripes are read independently, so a large file can be split across
tasks. Stripe statistics, row indexes and a Bloom filter on ``doc_id`` enable data skipping for filters on that column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring

from tickmood.llm.arrays import slices
from tickmood.llm.frames import select_id_and_text
from tickmood.llm.tokens import ENCODING_SLICE_BYTES, shared_encoder
from tickmood.operators.lookup import broadcast_if_small
from tickmood.sources import files

_TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
_PARTS_SCHEMA = "part int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, tokens_before long"
# The range partitioning key includes a text prefix. This preserves the sort order and spreads out skewed ids.
_BOUNDARY_CHARS = 32


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control a store's split size and index granularity."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
            # Each row is a full document, so the writer must check memory usage more often than by default.
            "orc.row.batch.size": 64,
            "orc.rows.between.memory.checks": 64,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each full text, append ``end_id`` and atomically write a new token store.

    Texts are sorted before encoding, so token ids are never shuffled. Null or empty text encodes to just ``end_id``.
    Every row is stored: null document ids sort first, and rows with the same id are ordered by text. Other columns
    are ignored, and empty input produces an empty store. Fails if ``path`` already exists. A task needs about
    10 times the size of its longest text in memory, or 100 times that of its longest word.
    """
    spark = docs.sparkSession
    encoder = shared_encoder(spark, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in slices(batches, "text", ENCODING_SLICE_BYTES):
            ids = encoder.get().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(ids), partition_id, np.int32),
                    "start_in_part": token_offset + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.as_lists(),
                }
            )
            token_offset += len(ids.values)

    def write_tables(output_dir: str) -> None:
        texts_df = select_id_and_text(docs, id_col, text_col)
        partitioned_df = texts_df.repartitionByRange(
            "doc_id", substring("text", 1, _BOUNDARY_CHARS)
        )
        encoded_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            encode_batches, _TOKENS_SCHEMA
        )
        encoded_df.write.options(**layout.options()).orc(f"{output_dir}/tokens")
        _part_totals(
            spark.read.schema(_TOKENS_SCHEMA).orc(f"{output_dir}/tokens")
        ).write.orc(f"{output_dir}/parts")

    files.publish_folder(spark, path, write_tables)


def _part_totals(tokens_df: DataFrame) -> DataFrame:
    parts_df = tokens_df.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return parts_df.withColumn(
        "tokens_before",
        F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens"),
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which prunes using file metadata.
    """
    parts_df = (
        spark.read.schema(_PARTS_SCHEMA)
        .orc(f"{path}/parts")
        .select("part", "tokens_before")
    )
    tokens_df = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    start = col("tokens_before") + col("start_in_part")
    return tokens_df.join(broadcast_if_small(parts_df), "part").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )
