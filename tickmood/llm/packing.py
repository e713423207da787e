"""Pack documents into fixed-length training sequences with minimal padding.

:func:`chunk_documents` splits documents into chunks ("pieces") and :func:`place_pieces` assigns each to a sequence;
:func:`pack_documents` does both. :func:`assemble_sequences` concatenates the chunks, and :func:`write_sequences` writes
the result. Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    when,
    xxhash64,
)

from tickmood.llm.arrays import Ragged, concat_ranges, slices
from tickmood.llm.frames import select_id_and_text, quoted, get_shuffle_partitions
from tickmood.llm.packing_plan import Recipe, plan_packing, plan_with_cuts
from tickmood.llm.tokens import ENCODING_SLICE_BYTES, shared_encoder
from tickmood.workspace import checkpoint_dataframe

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int,
    end_id: int,
    max_padding_ratio: float = 0.01,
    carried: Sequence[Column | str] = ("ids",),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Chunk documents and assign the chunks to sequences, keeping padding within ``max_padding_ratio``.

    See :func:`chunk_documents` and :func:`place_pieces` for the two steps. Many remainder chunks of a length that packs
    poorly, e.g. from a large group of duplicates, would leave their sequences half empty. The plan splits such lengths
    further by slicing the stored token ids, so each text is tokenized only once. Less than one window of padding is
    always accepted. ``carried`` lists the payload columns to keep with each chunk: its ids, or expressions over them.
    """
    chunk_counts = _PieceCounts.of(
        chunk_documents(docs, tokenizer_path, window, end_id, id_col, text_col)
    )
    splits, recipes = plan_with_cuts(chunk_counts.histogram(window), max_padding_ratio)
    return chunk_counts.sliced(
        _build_splits_df(docs.sparkSession, splits, window), carried
    ).placed(recipes)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids into window-sized chunks plus a remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    A null or empty text yields only the end id. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives empty output. A task needs memory of about 10 times
    the size of its longest text, or 100 times that of its longest word.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    encoder = shared_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", ENCODING_SLICE_BYTES):
            ids = encoder.get().encode(batch["text"])
            n_chunks = -(-ids.lengths // window)
            row_idx = np.repeat(np.arange(len(ids)), n_chunks)
            start = concat_ranges(0, n_chunks) * window
            chunks = Ragged.of_lengths(
                ids.values.astype(_ID_TYPE),
                np.minimum(ids.lengths[row_idx] - start, window),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": start,
                    "length": chunks.lengths,
                    "doc_tokens": ids.lengths[row_idx],
                    "ids": chunks.as_binary(),
                }
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        chunk_batches, _PIECE_SCHEMA
    )


def place_pieces(chunks_df: DataFrame, window: int) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Only the length histogram is collected to the driver. The resulting plan allocates rank ranges among the
    chunks of each length. Ranks are computed in salt buckets to avoid skew, since most chunks may share one length.
    The result does not depend on input order, except among chunks that tie on all three columns. Existing
    ``sequence_id`` and ``offset`` columns are replaced, other columns are kept, and empty input gives empty output.
    """
    chunk_counts = _PieceCounts.of(chunks_df)
    return chunk_counts.placed(plan_packing(chunk_counts.histogram(window)))


@dataclass(frozen=True)
class _PieceCounts:
    """Chunks hashed into salt buckets (the ``lane`` column), with their counts by length and bucket."""

    pieces: DataFrame
    lanes: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> _PieceCounts:
        payload_cols = [
            quoted(name)
            for name in df.columns
            if name.lower() not in ("sequence_id", "offset")
        ]
        salt = pmod(
            xxhash64("doc_id", "start"), lit(get_shuffle_partitions(df.sparkSession))
        )
        df = checkpoint_dataframe(
            df.select(
                "length", salt.alias("lane"), struct(*payload_cols).alias("piece")
            )
        )
        return cls(df, checkpoint_dataframe(df.groupBy("length", "lane").count()))

    def histogram(self, window: int) -> np.ndarray:
        """Return the number of chunks of each length up to ``window``."""
        histogram = np.zeros(window + 1, np.int64)
        for length, count in (
            self.lanes.groupBy("length").sum("count").limit(window + 1).collect()
        ):
            if length is None or not 1 <= length <= window:
                raise ValueError(
                    f"a piece of length {length} does not fit a window of {window}"
                )
            histogram[length] = count
        return histogram

    def sliced(
        self, splits_df: DataFrame, carried: Sequence[Column | str]
    ) -> _PieceCounts:
        """Split each chunk according to ``splits_df``. Parts inherit its salt bucket, which avoids a recount."""
        parts_df = self.pieces.join(broadcast(splits_df), "length").select(
            "lane",
            "piece.doc_id",
            (col("piece.start") + col("skipped")).alias("start"),
            col("part").alias("length"),
            "piece.doc_tokens",
            expr(
                f"substr(piece.ids, {_ID_TYPE.itemsize} * skipped + 1, {_ID_TYPE.itemsize} * part)"
            ).alias("ids"),
        )
        chunk = struct("doc_id", "start", "length", *carried, "doc_tokens")
        buckets = self.lanes.join(broadcast(splits_df), "length").groupBy(
            col("part").alias("length"), "lane"
        )
        return _PieceCounts(
            parts_df.select("length", "lane", chunk.alias("piece")),
            buckets.agg(F.sum("count").alias("count")),
        )

    def placed(self, recipes: list[Recipe]) -> DataFrame:
        """Assign each chunk a ``sequence_id`` and ``offset`` according to the recipes."""
        bucket_offset = F.sum("count").over(
            Window.partitionBy("length").orderBy("lane")
        ) - col("count")
        local_rank = (
            row_number().over(
                Window.partitionBy("length", "lane").orderBy(
                    "piece.doc_id", "piece.start"
                )
            )
            - 1
        )
        ranked_df = (
            self.pieces.withColumn("in_lane", local_rank)
            .join(
                self.lanes.select("length", "lane", bucket_offset.alias("before_lane")),
                ["length", "lane"],
            )
            .withColumn("rank", col("before_lane") + col("in_lane"))
        )
        return (
            ranked_df.join(
                broadcast(_build_slots_df(ranked_df.sparkSession, recipes)), "length"
            )
            .where("rank >= first_rank AND rank < end_rank")
            .selectExpr(
                "piece.*",
                "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
                "first_offset + (rank - first_rank) % copies * length AS offset",
            )
        )


def _build_splits_df(
    spark: SparkSession, splits: Mapping[int, list[int]], window: int
) -> DataFrame:
    """Build a lookup table with one row per chunk length and ``part``; ``skipped`` is the part's token offset."""
    by_length = {
        length: splits.get(length, [length]) for length in range(1, window + 1)
    }
    rows = [
        (length, sum(parts[:i]), part)
        for length, parts in by_length.items()
        for i, part in enumerate(parts)
    ]
    return _create_int64_df(spark, rows, ["length", "skipped", "part"])


def _create_int64_df(
    spark: SparkSession, rows: list[tuple[int, ...]], columns: list[str]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
        )
    )


def _build_slots_df(spark: SparkSession, recipes: list[Recipe]) -> DataFrame:
    """Build a lookup table of rank ranges by recipe and length. The window size bounds the number of recipes."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for recipe in recipes:
        offset = 0
        for length, copies in sorted(recipe.copies.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * recipe.repeats
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += recipe.repeats
    return _create_int64_df(spark, rows, _SLOT_COLUMNS)


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Aggregate chunks into one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    The ids are padded to ``window`` unless the token count is a power of two, which can be batched without padding.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padding = lit(np.array([pad_id], _ID_TYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(ids, padded_length * _ID_TYPE.itemsize, padding).alias("ids"),
    )


def write_sequences(packed_df: DataFrame, path: str, window: int, pad_id: int) -> None:
    """Write :func:`assemble_sequences` output to a new Parquet directory, with row groups sized for a data loader."""
    sequences_df = assemble_sequences(packed_df, window, pad_id)
    sequences_df.write.option("parquet.block.size", 16 << 20).option(
        "parquet.enable.dictionary", False
    ).parquet(path)
