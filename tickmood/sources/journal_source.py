"""A streaming data source for journals. The offset is the number of commits read so far.

Each trigger only checks whether the next commit directory exists, so its cost is independent of the number of
commits. Spark's file source would list every directory on each trigger and track every file it has ever seen.
"""

from __future__ import annotations

import json
import math
import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmood.sources.row_groups import conform_to_schema, open_parquet, opened
from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)

COMMIT_MARKER_PATH = "_notice/write.json"
_SPLIT_BYTES = 128 << 20
_BATCH_ROWS = 8192


def get_commit_folder(journal: str, number: int) -> str:
    """Return the directory of a commit."""
    return f"{journal}/write={number:09d}"


def get_journal_offset(offsets: Sequence[dict], location: str) -> int | None:
    """Return a journal's checkpointed offset: 0 for a new stream, or ``None`` if logged under another location."""
    journal_offsets = (
        offset["writes"] for offset in offsets if offset.get("journal") == location
    )
    return max(journal_offsets, default=None if offsets else 0)


@dataclass(frozen=True)
class Subscription:
    """Read options for the journal at ``location``, including the maximum number of commits per micro-batch.

    If ``files`` (a regex for paths within a commit) is set, the stream returns the rows of matching Parquet files,
    optionally restricted to commits of one ``kind``. Otherwise it returns each commit's marker.

    Spark doesn't pass the current offset to a restarted reader, which needs it to limit the batch size, so
    ``position`` supplies it. If it is ``None``, the first batch reads the entire backlog.
    """

    location: str
    position: int | None
    writes_per_batch: int
    files: str | None = None
    kind: str | None = None
    split_bytes: int = _SPLIT_BYTES


class JournalSource(DataSource):
    """A data source configured by a JSON-encoded :class:`Subscription` in the ``subscription`` option."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "tickmood_journal"

    def streamReader(self, schema: StructType) -> JournalReader:
        """Create a stream reader for the given schema."""
        return JournalReader(
            Subscription(**json.loads(self.options["subscription"])),
            to_arrow_schema(schema),
        )


class JournalReader(DataSourceStreamReader):
    """Reads complete commits in order. Each task reads one file, or one split of a large file's row groups."""

    def __init__(self, subscription: Subscription, schema: pa.Schema):
        self.wanted = subscription
        self.schema = schema
        self._offered = subscription.position

    def initialOffset(self) -> dict:
        """Return the offset before the first commit."""
        return {"journal": self.wanted.location, "writes": 0}

    def latestOffset(self) -> dict:
        """Return the end offset of the next micro-batch."""
        (fs, journal), end = opened(self.wanted.location), self._offered or 0
        limit = (
            math.inf if self._offered is None else end + self.wanted.writes_per_batch
        )
        while (
            end < limit
            and fs.get_file_info(get_commit_folder(journal, end)).type
            != FileType.NotFound
        ):
            end += 1
        self._offered = end
        return self.initialOffset() | {"writes": end}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Plan the input partitions of a micro-batch, listing only the commits in its offset range."""
        (fs, journal), subscription = opened(self.wanted.location), self.wanted
        folders = [
            get_commit_folder(journal, number)
            for number in range(start["writes"], end["writes"])
        ]
        markers = [
            _read_json(fs, f"{folder}/{COMMIT_MARKER_PATH}") for folder in folders
        ]
        if subscription.files is None:
            return [InputPartition(markers)]
        split_counts = [
            (file.path, -(-file.size // subscription.split_bytes))
            for folder, marker in zip(folders, markers)
            if subscription.kind in (None, marker["kind"])
            for file in fs.get_file_info(FileSelector(folder, recursive=True))
            if re.fullmatch(subscription.files, posixpath.relpath(file.path, folder))
        ]
        splits = [
            InputPartition((path, split_index, n_splits))
            for path, n_splits in split_counts
            for split_index in range(n_splits)
        ]
        return splits or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read one input partition, filling missing columns with nulls."""
        if self.wanted.files is None:
            yield pa.RecordBatch.from_pylist(partition.value, self.schema)
        elif partition.value:
            path, split_index, n_splits = partition.value
            fs, _ = opened(self.wanted.location)
            with open_parquet(fs, path) as file:
                if row_groups := list(
                    range(split_index, file.num_row_groups, n_splits)
                ):
                    batches = file.iter_batches(
                        _BATCH_ROWS, row_groups, use_threads=False
                    )
                    yield from (
                        conform_to_schema(batch, self.schema) for batch in batches
                    )


def _read_json(fs: FileSystem, path: str) -> dict:
    with fs.open_input_stream(path) as file:
        return json.loads(file.read())
