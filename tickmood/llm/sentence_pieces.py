"""SentencePiece encoding with source byte offsets, and decoding. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from tickmood.llm.arrays import Ragged, slices
from tickmood.llm.frames import WorkerCache, select_id_and_text
from tickmood.llm.piece_model import PieceModel

_SLICE_BYTES = 3 << 20


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each full text, returning ``doc_id``, ``ids``, ``begins`` and ``ends`` for every input row.

    Token ids match the SentencePiece library's, without BOS or EOS tokens. Piece ``i`` covers the UTF-8 byte range
    ``[begins[i], ends[i])`` of the text before normalisation. If one source character yields several pieces, the
    last gets its byte range and the others get empty ranges. ``with_decoded`` adds a ``decoded`` column by decoding
    the token ids in the same pass.

    Null or empty text yields no pieces. Document ids may be null or duplicated, other columns are ignored, and empty
    input gives empty output. A task needs about 25 times the size of its longest text in memory.
    """
    model = WorkerCache(docs.sparkSession, PieceModel, Path(model_path).read_bytes())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            ids, begins, ends = model.get().encode(Ragged.of_bytes(batch["text"]))
            columns = {
                "ids": ids.as_lists(),
                "begins": begins.as_lists(),
                "ends": ends.as_lists(),
            }
            if with_decoded:
                columns["decoded"] = pa.array(model.get().decode(ids), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = (
        "doc_id long, ids array<int>, begins array<int>, ends array<int>"
        + ", decoded string" * with_decoded
    )
    return select_id_and_text(docs, id_col, text_col).mapInArrow(encode_batches, schema)


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add or replace ``output_col`` with the decoded text. Null token ids are skipped; an empty array gives ``""``."""
    model = WorkerCache(df.sparkSession, PieceModel, Path(model_path).read_bytes())

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(model.get().decode(Ragged.of_lists(ids)), pa.string())

    return df.withColumn(output_col, decode(array_compact(ids_col)))
