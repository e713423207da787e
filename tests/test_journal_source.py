"""Tests for the journal stream reader: offsets, file system access and output rows."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem

from tickmood.sources import journal_source
from tickmood.sources.journal_source import (
    COMMIT_MARKER_PATH,
    JournalReader,
    Subscription,
    get_journal_offset,
    get_commit_folder,
)

SCHEMA = pa.schema({"n": pa.int64(), "at": pa.timestamp("us", "UTC")})


@pytest.fixture
def write(work):
    def add_commit(number, kind="append"):
        marker_path = Path(
            get_commit_folder(f"{work}/a journal", number), COMMIT_MARKER_PATH
        )
        marker_path.parent.mkdir(parents=True)
        marker_path.write_text(json.dumps({"number": number, "kind": kind}))
        return marker_path.parents[1]

    return add_commit


@pytest.fixture
def reader(work):
    def make_reader(*logged_offsets, **options):
        journal_uri = Path(work, "a journal").as_uri()
        start_offset = get_journal_offset(logged_offsets, journal_uri)
        return JournalReader(
            Subscription(journal_uri, start_offset, 3, r"[^/]*\.parquet", **options),
            SCHEMA,
        )

    return make_reader


def test_backlog_is_read_in_bounded_batches_with_monotonic_offsets_across_restarts(
    write, reader
):
    first_reader = reader()
    assert first_reader.latestOffset() == first_reader.initialOffset()
    for number in range(14):
        write(number)
    offsets = [first_reader.latestOffset(), first_reader.latestOffset()]
    offsets.append(reader({"logOffset": 0}, offsets[-1]).latestOffset())
    offsets.append(
        reader(offsets[-1] | {"journal": "file:///before/a/move"}).latestOffset()
    )
    assert [offset["writes"] for offset in offsets] == [3, 6, 9, 14]


def test_file_lookups_per_trigger_do_not_grow_with_journal_size(
    write, reader, monkeypatch
):
    file_infos = []
    original_opened = journal_source.opened

    class RecordingFileSystem(LocalFileSystem):
        def get_file_info(self, paths_or_selector):
            info = super().get_file_info(paths_or_selector)
            file_infos.extend(info if isinstance(info, list) else [info])
            return info

    def count_lookups_for_last_commit(commit_numbers):
        for number in commit_numbers:
            write(number)
        file_infos.clear()
        logged_offset = reader().initialOffset() | {"writes": commit_numbers[-1]}
        restarted_reader = reader(logged_offset)
        restarted_reader.partitions(logged_offset, restarted_reader.latestOffset())
        return len(file_infos)

    monkeypatch.setattr(
        journal_source,
        "opened",
        lambda uri: (RecordingFileSystem(), original_opened(uri)[1]),
    )
    assert (
        count_lookups_for_last_commit(range(3))
        == count_lookups_for_last_commit(range(3, 2001))
        > 0
    )


def test_large_files_are_split_across_tasks_and_old_files_conform_to_schema(
    write, reader
):
    far_future = datetime(9999, 1, 1, tzinfo=timezone.utc)
    pq.write_table(
        pa.table({"n": range(100)}), write(0) / "large.parquet", row_group_size=30
    )
    pq.write_table(pa.table({"n": [-1]}), write(1, "merge") / "merged.parquet")
    pq.write_table(
        pa.table({"n": [100], "at": [far_future]}),
        write(2) / "old.parquet",
        use_deprecated_int96_timestamps=True,
    )
    append_reader = reader(kind="append", split_bytes=200)
    task_batches = [
        list(append_reader.read(partition))
        for partition in append_reader.partitions({"writes": 0}, {"writes": 3})
    ]
    actual = pa.Table.from_batches(
        [batch for batches in task_batches for batch in batches]
    ).sort_by("n")
    assert actual == pa.table(
        {"n": range(101), "at": [None] * 100 + [far_future]}, SCHEMA
    )
    assert sum(map(bool, task_batches)) == 5
