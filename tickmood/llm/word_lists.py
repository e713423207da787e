"""Tokenize batches of texts on ASCII whitespace, without normalization, and assign collision-free word ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from tickmood.llm.arrays import slices
from tickmood.llm.frames import quoted, unique_column_name


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. ``texts`` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    return filter_list_values(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def filter_list_values(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of each list using a boolean mask over the flattened values."""
    prefix_counts = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
    return pa.ListArray.from_arrays(
        pa.array(prefix_counts[lists.offsets], pa.int32()), lists.values.filter(mask)
    )


def dense_ids(values: pa.Array | np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values, returning their zero-based ids and the number of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def with_analysis(
    docs: DataFrame,
    text_col: str,
    fields: dict[str, pa.DataType],
    analyse: Callable[[pa.Array], dict],
) -> DataFrame:
    """Add or replace ``fields`` by applying ``analyse`` to size-limited chunks of texts, treating nulls as empty.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    schema = pa.schema(fields)

    @arrow_udf(from_arrow_type(pa.struct(schema)))
    def analyse_batch(texts: pa.Array) -> pa.Array:
        chunks = slices([pa.record_batch({"text": texts.fill_null("")})], "text")
        results = [
            pa.record_batch(
                analyse(chunk["text"].cast(pa.string())), schema
            ).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    analysis_col = unique_column_name(docs, "analysis")
    text: Column = col(quoted(text_col)).cast("string")
    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on one of its fields.
    analysed_docs = docs.withColumn(
        analysis_col, analyse_batch.asNondeterministic()(text)
    )
    return analysed_docs.withColumns(
        {field: col(analysis_col)[field] for field in fields}
    ).drop(analysis_col)
