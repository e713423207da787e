"""Output directories with atomic, idempotent commits, so jobs can be retried safely.

Each commit is published atomically to its own subdirectory, ``write=<number>``. A name is committed only once, so
a retried load or a replayed micro-batch is a no-op. An overwrite only hides earlier commits from readers, so a job
can read and overwrite a table in a single pass, and a failure never loses committed rows.

Commit numbers are contiguous and each name has a marker, so neither reads nor writes need to list earlier commits.
Only one job may write to a journal at a time.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickmood.sources import files
from tickmood.sources.journal_source import (
    COMMIT_MARKER_PATH,
    JournalSource,
    Subscription,
    get_journal_offset,
    get_commit_folder,
)

APPEND, REPLACE = "append", "replace"
WRITES_PER_BATCH_SETTING = "spark.tickmood.writesPerBatch"
_COMMIT_MARKER_SCHEMA = "number int, kind string, name string, since int"


def validate_name(name: str) -> str:
    """Check that a commit or run name is a valid directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name) or name[0] in "._":
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '.', '_' and '-'"
        )
    return name


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class JournalCommit:
    """Metadata of a completed commit. ``since`` is the number of the latest overwrite at or before it, or 0."""

    number: int
    kind: str
    name: str
    since: int

    @classmethod
    def announced(cls, markers_df: DataFrame) -> list[JournalCommit]:
        """Collect the commits in a micro-batch of :meth:`Journal.notices`, oldest first."""
        return [cls(*marker) for marker in sorted(markers_df.collect())]


@dataclass(frozen=True)
class JournalStream:
    """A stream of complete journal commits, with the schema of the empty DataFrame ``blank``.

    ``open`` creates the streaming DataFrame from the job's last checkpointed offsets.
    """

    sparkSession: SparkSession
    open: Callable[[list[dict]], DataFrame]
    blank: DataFrame

    @property
    def schema(self) -> StructType:
        """The stream's schema, like ``DataFrame.schema``."""
        return self.blank.schema

    def transform(self, func: Callable[..., DataFrame], *args: object) -> JournalStream:
        """Return a new stream with ``func`` applied, like ``DataFrame.transform``."""
        empty_df = func(self.blank, *args)
        return JournalStream(
            self.sparkSession, lambda offsets: func(self.open(offsets), *args), empty_df
        )


Stream = DataFrame | JournalStream


class Journal:
    """A dataset that supports appends and full overwrites. ``schema`` is only required for reading."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        layout: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.layout = layout
        self._known_writes, self._last_read = 0, None

    def folder(self, number: int) -> str:
        """Return the directory of a commit."""
        return get_commit_folder(self.path, number)

    def n_writes(self) -> int:
        """Count completed commits using exponential search."""
        count, step = self._known_writes, 1
        while step:
            found = files.exists(self.spark, self.folder(count + step - 1))
            count, step = (count + step, 2 * step) if found else (count, step // 2)
        self._known_writes = count
        return count

    def last(self, before: str | None = None) -> JournalCommit | None:
        """Return the latest commit, or the one preceding the commit named ``before`` if that exists."""
        end = self.number_of(before) if before else None
        end = self.n_writes() if end is None else end
        if not end:
            return None
        commit = self._last_read
        if commit is None or commit.number != end - 1:
            self._last_read = commit = JournalCommit(
                **files.read_json(
                    self.spark, f"{self.folder(end - 1)}/{COMMIT_MARKER_PATH}"
                )
            )
        return commit

    def number_of(self, name: str) -> int | None:
        """Return the number of the named commit, or ``None`` if it does not exist."""
        return self._number_of(name, self.last())

    def has(self, name: str) -> bool:
        """Return whether a commit with this name exists."""
        return self.number_of(name) is not None

    def commit(
        self, name: str | None, write_fn: Callable[[str], None], kind: str = APPEND
    ) -> bool:
        """Commit the directory written by ``write_fn``. If the name already exists, do nothing and return ``False``."""
        name, last_commit = validate_name(name or uuid.uuid4().hex), self.last()
        if self._number_of(name, last_commit) is not None:
            return False
        number = last_commit.number + 1 if last_commit else 0
        new_commit = JournalCommit(
            number,
            kind,
            name,
            last_commit.since if last_commit and kind != REPLACE else number,
        )

        def stage_commit(folder: str) -> None:
            write_fn(folder)
            files.write_json(
                self.spark, f"{folder}/{COMMIT_MARKER_PATH}", asdict(new_commit)
            )
            if self.n_writes() != number:
                raise RuntimeError(
                    f"another job wrote to {self.path} meanwhile, so {name} was not added"
                )

        # The latest commit is looked up by its commit marker. Create its name marker before publishing a newer one.
        if last_commit:
            files.make_folder(
                self.spark,
                f"{self.path}/_names/{last_commit.name}/{last_commit.number}",
            )
        files.publish_folder(self.spark, self.folder(number), stage_commit)
        return True

    def append(self, df: DataFrame, name: str) -> bool:
        """Append rows idempotently by ``name``, creating the journal if needed."""
        return self.commit(name, df.write.format(self.layout).save)

    def replace(self, df: DataFrame, name: str | None = None) -> bool:
        """Overwrite all rows with ``df``. Idempotent if ``name`` is given."""
        return self.commit(name, df.write.format(self.layout).save, REPLACE)

    def current_writes(self, before: str | None = None) -> range:
        """Return commit numbers from the latest overwrite onward, as of now or just before the named commit."""
        last_commit = self.last(before)
        return (
            range(last_commit.since, last_commit.number + 1)
            if last_commit
            else range(0)
        )

    def superseded_folders(self) -> list[str]:
        """List directories whose data files are no longer read, for a retention job to clean up."""
        return [self.folder(number) for number in range(self.current_writes().start)]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding a named commit. Later commits do not affect the result."""
        return self._load(self.current_writes(before))

    def read_write(self, name: str) -> DataFrame:
        """Read the rows of the named commit."""
        return self._load({self.number_of(name)} - {None})

    def notices(self) -> JournalStream:
        """Stream one marker row per commit. Micro-batches are rate limited, so a backlog may span several."""
        return self._subscribe(_COMMIT_MARKER_SCHEMA)

    def follow(
        self, folder_pattern: str = "", kind: str | None = None
    ) -> JournalStream:
        """Stream the rows of all commits, or of one ``kind``, with the same rate limit as :meth:`notices`.

        ``folder_pattern`` is a regex that selects subdirectories within each commit.
        """
        return self._subscribe(
            self.schema, files=rf"{folder_pattern}[^/._][^/]*\.parquet", kind=kind
        )

    def _subscribe(self, schema: str, **filters: str | None) -> JournalStream:
        def open_stream(offsets: list[dict]) -> DataFrame:
            location = files.to_uri(self.spark, self.path)
            limit = int(self.spark.conf.get(WRITES_PER_BATCH_SETTING, "32"))
            subscription = Subscription(
                location, get_journal_offset(offsets, location), limit, **filters
            )
            reader = self.spark.readStream.format(_register_source(self.spark)).schema(
                schema
            )
            return reader.option(
                "subscription", json.dumps(asdict(subscription))
            ).load()

        return JournalStream(
            self.spark, open_stream, create_empty_df(self.spark, schema)
        )

    def _number_of(self, name: str, last_commit: JournalCommit | None) -> int | None:
        if not last_commit or last_commit.name == name:
            return last_commit and last_commit.number
        markers = files.matching(
            self.spark, f"{self.path}/_names/{validate_name(name)}/*"
        )
        return int(markers[0].rpartition("/")[2]) if markers else None

    def _load(self, numbers: Iterable[int]) -> DataFrame:
        if folders := [self.folder(number) for number in numbers]:
            return self.spark.read.schema(self.schema).format(self.layout).load(folders)
        return create_empty_df(self.spark, self.schema)


@functools.lru_cache(maxsize=1)
def _register_source(spark: SparkSession) -> str:
    spark.dataSource.register(JournalSource)
    return JournalSource.name()
