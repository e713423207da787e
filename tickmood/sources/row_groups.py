"""Selective reads of Parquet row groups on executors.

Spark can push a short list of keys down to a scan, but not the result of a join. :func:`fetch_rows` therefore scans
only the key column to locate rows, then reads the wide columns only from row groups that contain a match.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from tickmood.operators.lookup import filter_by_keys
from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)

# Writer options for tables read by :func:`fetch_rows`: small row groups, with at most 2,048 per file footer.
POINT_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "128",
    "maxRecordsPerFile": str(128 * 2048),
}

_ROWS_PER_REQUEST = 1 << 16
_GROUPS_PER_READ = 32


def opened(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_parquet(fs: FileSystem, path: str) -> pq.ParquetFile:
    """Open a Parquet file, coercing Spark's INT96 timestamps to microseconds."""
    return pq.ParquetFile(path, filesystem=fs, coerce_int96_timestamp_unit="us")


def conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Select and cast columns to match ``schema``, filling missing columns with nulls."""
    columns = (
        batch[name] if name in batch.schema.names else pa.nulls(len(batch))
        for name in schema.names
    )
    return pa.record_batch(
        [column.cast(data_type) for column, data_type in zip(columns, schema.types)],
        schema,
    )


def read_rows_at(
    file: pq.ParquetFile, row_indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the rows at the ascending, zero-based ``row_indices``, reading only their row groups, in chunks."""
    group_sizes = np.array(
        [
            file.metadata.row_group(group).num_rows
            for group in range(file.num_row_groups)
        ]
    )
    group_ends = np.cumsum(group_sizes)
    group_by_row = np.searchsorted(group_ends, row_indices, "right")
    groups_to_read = np.unique(group_by_row)
    for start in range(0, len(groups_to_read), _GROUPS_PER_READ):
        groups = groups_to_read[start : start + _GROUPS_PER_READ]
        chunk = slice(*np.searchsorted(group_by_row, [groups[0], groups[-1] + 1]))
        n_skipped = (group_ends[groups] - np.cumsum(group_sizes[groups]))[
            np.searchsorted(groups, group_by_row[chunk])
        ]
        yield from file.read_row_groups(groups.tolist(), use_threads=False).take(
            row_indices[chunk] - n_skipped
        ).to_batches()


def locate_rows(source_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the sorted indices (``places``) of matching rows in each ``file``, in lists of bounded size."""
    positions_df = source_df.select(
        *keys_df.columns,
        col("_metadata.file_path").alias("file"),
        "_metadata.row_index",
    )
    requests = filter_by_keys(positions_df, keys_df).groupBy(
        "file", expr(f"row_index DIV {_ROWS_PER_REQUEST}").alias("part")
    )
    return requests.agg(sort_array(collect_list("row_index")).alias("places"))


def fetch_rows(source_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a plain Parquet scan that match the single-column ``keys_df``, which can be any size."""
    if source_df.isEmpty():
        return source_df
    schema = to_arrow_schema(source_df.schema)

    def read_file_rows(
        uri: pa.StringScalar, row_indices: pa.ListScalar
    ) -> Iterator[pa.RecordBatch]:
        with open_parquet(*opened(uri.as_py())) as file:
            yield from (
                conform_to_schema(batch, schema)
                for batch in read_rows_at(file, row_indices.values.to_numpy())
            )

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for requests in batches:
            yield from itertools.chain.from_iterable(
                map(read_file_rows, requests["file"], requests["places"])
            )

    # Requests are small but expensive to process, so AQE must not coalesce their partitions.
    n_partitions = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        locate_rows(source_df, keys_df)
        .repartition(n_partitions, "file", "part")
        .mapInArrow(fetch, source_df.schema)
    )
