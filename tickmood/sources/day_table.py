"""Day-partitioned Parquet tables backed by a journal.

Each commit has one partition directory per day it touches, plus a manifest of all partition directories that are
active as of that commit. Readers prune partitions using the manifest, so they open only the requested days,
regardless of the length of the table's history.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickmood.operators.decoding import OK
from tickmood.operators.lookup import filter_by_keys
from tickmood.ranges import DayRange, MinuteRange
from tickmood.schemas import column_names, parse_column_types
from tickmood.sources import files
from tickmood.sources.journal import (
    APPEND,
    REPLACE,
    Journal,
    Stream,
    JournalCommit,
    create_empty_df,
)
from tickmood.sources.text_files import read_parquet_stream
from tickmood.workspace import override_setting_if_unset

Period = DayRange | MinuteRange

FOLDERS_PER_MERGE = 16
_MERGE = "merge"
# Partition values for rows with a null day (Spark's default partition) and for invalid rows.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
_UNUSABLE = "unusable"


class _PartitionFolder(NamedTuple):
    """Manifest entry for an active partition directory: commit number, compaction level and ``second_day`` range."""

    write: int
    merges: int
    first: str | None = None
    last: str | None = None


@dataclass(frozen=True)
class Changes:
    """Net changes from a range of commits: new ``rows``, which overwrite ``displaced`` on the ``replaced`` days."""

    rows: DataFrame
    displaced: DataFrame
    replaced: frozenset[str] = frozenset()


class DayTable:
    """A table that supports appending to and overwriting individual day partitions.

    Files are sorted by the ``order`` columns, so filters on them can skip row groups. An optional ``second_day``,
    such as a forecast's target date, enables pruning on a second date. Only per-day values are collected to the
    driver, so their size is bounded by the number of days. External plain Parquet data is supported read-only.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: Column,
        order: Sequence[str] = (),
        second_day: Column | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self.order = order
        self.second_day = second_day
        self.journal = Journal(spark, path, schema)
        self.options = options or {}

    def is_plain(self) -> bool:
        """Return whether the path contains data files but no journal commits."""
        return not self.journal.n_writes() and files.has_data(
            self.spark, self.journal.path
        )

    def read(
        self, period: Period | None = None, second_period: Period | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to directories whose day or second day is in its period."""

        def should_read(day: str, part: _PartitionFolder) -> bool:
            return bool(
                period
                and period.touches(_parse_date(day))
                or second_period
                and _overlaps_period(part, second_period)
            )

        return self._read(
            should_read if period or second_period else lambda day, part: True
        )

    def read_days(self, days: Collection[str], before: str | None = None) -> DataFrame:
        """Read the given days from the current snapshot, or from the one preceding the commit named ``before``."""
        if self.is_plain():
            return self.read().where(
                coalesce(self.day.cast("string"), lit(_NO_DAY)).isin(list(days))
            )
        return self._read(lambda day, part: day in days, before)

    def read_bearing_on(self, days: Collection[str]) -> DataFrame:
        """Read all rows whose day or second day is in ``days``. The result may include other rows."""
        dates = [_parse_date(day) for day in days if day != _NO_DAY]
        if None in dates:
            return self.read()
        periods = [DayRange(day, day) for day in dates]
        return self._read(
            lambda day, part: day in days
            or any(_overlaps_period(part, period) for period in periods)
        )

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the distinct day partition values of ``df``, as they appear in directory names."""
        days = df.select(self.day.cast("string")).distinct().collect()
        return {day or _NO_DAY for (day,) in days}

    def day_versions(self) -> dict[str, int]:
        """Return the latest commit number for each non-empty day."""
        return {
            day: parts[-1].write
            for day, parts in self._live(self.journal.n_writes() - 1).items()
        }

    def follow(self) -> Stream:
        """Return a stream of appended rows. Use :meth:`changes` to include overwrites."""
        if self.is_plain():
            return read_parquet_stream(self.spark, self.journal.path, self.schema)
        return self.journal.follow(f"day=(?!{_UNUSABLE}/)[^/]+/", APPEND)

    def changes(self, writes: Sequence[JournalCommit]) -> Changes:
        """Return the net changes from consecutive commits. Later commits do not affect the result."""
        replaced = frozenset(day for _, day in self._folders_of(writes, REPLACE))
        appended = [
            (number, day)
            for number, day in self._folders_of(writes, APPEND)
            if day not in replaced
        ]

        def get_folders_as_of(number: int) -> list[tuple[int, str]]:
            return [
                (part.write, day)
                for day, parts in self._live(number).items()
                if day in replaced
                for part in parts
            ]

        old, new = (
            map(get_folders_as_of, (writes[0].number - 1, writes[-1].number))
            if replaced
            else ([], [])
        )
        return Changes(self._load(new + appended), self._load(old), replaced)

    def append(self, df: DataFrame, name: str) -> bool:
        """Append rows idempotently by ``name``, creating the table if needed, then compact fragmented days."""
        committed = self._commit(df, name, APPEND)
        self._merge_crowded_days()
        return committed

    def append_usable(self, decoded_df: DataFrame, name: str) -> DataFrame:
        """Append a decoder's valid rows and return the invalid ones, in a single pass without caching."""
        self._commit(decoded_df, name, APPEND, is_checked=True)
        self._merge_crowded_days()
        invalid_path = (
            f"{self.journal.folder(self.journal.number_of(name))}/day={_UNUSABLE}"
        )
        if not files.exists(self.spark, invalid_path):
            return decoded_df.limit(0)
        return self.spark.read.schema(decoded_df.schema).parquet(invalid_path)

    def unseen(
        self, df: DataFrame, keys: list[str], days: Collection[str] | None = None
    ) -> DataFrame:
        """Return rows whose keys are not in the table. Only their ``days`` are read, so equal keys must share a day.

        The scan of those days is filtered to existing rows whose first key column matches a row of ``df``.
        """
        existing_df = self.read_days(self.days_of(df) if days is None else days).select(
            *keys
        )
        return df.join(
            filter_by_keys(existing_df, df.select(keys[0])), keys, "left_anti"
        )

    def replace_days(
        self, df: DataFrame, name: str | None = None, also: Collection[str] = ()
    ) -> bool:
        """Overwrite the days present in ``df`` and clear the remaining days in ``also``. Other days are unchanged."""
        return self._commit(df, name, REPLACE, also)

    def replace_all(self, df: DataFrame, name: str | None = None) -> bool:
        """Overwrite the entire table with ``df``."""
        return self.replace_days(df, name, also=self._live(self.journal.n_writes() - 1))

    def upsert(self, df: DataFrame, keys: list[str], name: str | None = None) -> bool:
        """Insert or update rows by key, rewriting only the affected days. A key's day must never change."""
        days = self.days_of(df)
        unchanged_df = self.read_days(days).join(df.select(*keys), keys, "left_anti")
        return bool(days) and self.replace_days(
            unchanged_df.unionByName(df, allowMissingColumns=True), name
        )

    def superseded_folders(self) -> list[str]:
        """List inactive partition directories, which a retention job can delete once all streams are past them."""
        n_commits = self.journal.n_writes()
        active = {
            (part.write, day)
            for day, parts in self._live(n_commits - 1).items()
            for part in parts
        }
        return [
            self._path(*folder)
            for folder in self._written_by(range(n_commits))
            if folder not in active
        ]

    def _path(self, number: int, day: str) -> str:
        return f"{self.journal.folder(number)}/day={day}"

    def _days_in(self, folder: str) -> list[str]:
        days = (
            path.rpartition("=")[2]
            for path in files.matching(self.spark, f"{folder}/day=*")
        )
        return [day for day in days if day != _UNUSABLE]

    def _written_by(self, numbers: Iterable[int]) -> list[tuple[int, str]]:
        return [
            (number, day)
            for number in numbers
            for day in self._days_in(self.journal.folder(number))
        ]

    def _folders_of(
        self, writes: Iterable[JournalCommit], kind: str
    ) -> list[tuple[int, str]]:
        return self._written_by(
            commit.number for commit in writes if commit.kind == kind
        )

    def _live(self, number: int) -> dict[str, list[_PartitionFolder]]:
        manifest = (
            files.read_json(self.spark, f"{self.journal.folder(number)}/_live.json")
            if number >= 0
            else {}
        )
        return {
            day: [_PartitionFolder(*part) for part in parts]
            for day, parts in manifest.items()
        }

    def _read(
        self,
        should_read: Callable[[str, _PartitionFolder], bool],
        before: str | None = None,
    ) -> DataFrame:
        if self.is_plain():
            return self.spark.read.schema(self.schema).parquet(self.journal.path)
        manifest = self._live(self.journal.current_writes(before).stop - 1)
        return self._load(
            [
                (part.write, day)
                for day, parts in manifest.items()
                for part in parts
                if should_read(day, part)
            ]
        )

    def _load(self, folders: Sequence[tuple[int, str]]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [self._path(*folder) for folder in folders]
        return self._scan(self.journal.path, paths).selectExpr(
            *column_names(self.schema)
        )

    def _scan(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        # Cap listing parallelism, because by default Spark starts one task per directory.
        parallelism = self.spark.sparkContext.defaultParallelism
        with override_setting_if_unset(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            return (
                self.spark.read.schema(self.schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )

    def _merge_crowded_days(self) -> None:
        """Compact a day's latest directories once enough share a compaction level, limiting write amplification."""
        manifest = self._live(self.journal.n_writes() - 1)
        candidates = {
            day: parts[-FOLDERS_PER_MERGE:]
            for day, parts in manifest.items()
            if len(parts) >= FOLDERS_PER_MERGE
        }
        to_compact = [
            (part.write, day)
            for day, parts in candidates.items()
            if parts[0].merges == parts[-1].merges
            for part in parts
        ]
        if to_compact:
            self._commit(self._load(to_compact), None, _MERGE)
            self._merge_crowded_days()

    def _commit(
        self,
        df: DataFrame,
        name: str | None,
        kind: str,
        days_to_clear: Collection[str] = (),
        is_checked: bool = False,
    ) -> bool:
        if self.is_plain():
            raise FileExistsError(
                f"{self.journal.path} holds plain files, which a write would hide; import them first"
            )

        def write_data_and_manifest(folder: str) -> None:
            number = self.journal.n_writes()
            manifest = self._live(number - 1)
            self._write(df, folder, is_checked)
            days = self._days_in(folder)
            second_day_ranges = self._second_days(folder, days)
            for day in days:
                parts = [] if kind == REPLACE else manifest.get(day, [])
                retained, level = (
                    (parts[:-FOLDERS_PER_MERGE], parts[-1].merges + 1)
                    if kind == _MERGE
                    else (parts, 0)
                )
                manifest[day] = [
                    *retained,
                    _PartitionFolder(number, level, *second_day_ranges.get(day, ())),
                ]
            for day in set(days_to_clear) - set(days):
                files.make_folder(self.spark, f"{folder}/day={day}")
                manifest.pop(day, None)
            files.write_json(self.spark, f"{folder}/_live.json", manifest)

        return self.journal.commit(name, write_data_and_manifest, kind)

    def _write(self, df: DataFrame, folder: str, is_checked: bool) -> None:
        input_columns, day = set(df.columns), self.day
        columns = [
            f"cast({name if name in input_columns else 'null'} as {data_type}) as {name}"
            for name, data_type in parse_column_types(self.schema).items()
        ]
        if is_checked:
            columns += ["status", "raw"]
            day = when(col("status") == OK, day.cast("string")).otherwise(_UNUSABLE)
        # Rebalancing splits a skewed day across tasks and writes a small day as a single file.
        rebalanced_df = (
            df.selectExpr(*columns).withColumn("day", day).hint("rebalance", "day")
        )
        # Even a small write opens one file per day, so AQE must not coalesce it into a single task.
        with override_setting_if_unset(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        ):
            writer = rebalanced_df.sortWithinPartitions(
                "day", *self.order
            ).write.options(**self.options)
            writer.partitionBy("day").parquet(folder)

    def _second_days(
        self, folder: str, days: Sequence[str]
    ) -> dict[str, list[str | None]]:
        if self.second_day is None or not days:
            return {}
        written_df = self._scan(folder, [f"{folder}/day={day}" for day in days])
        min_max_exprs = (
            agg_fn(self.second_day).cast("string") for agg_fn in (F.min, F.max)
        )
        return {
            day or _NO_DAY: bounds
            for day, *bounds in written_df.groupBy(self.day.cast("string"))
            .agg(*min_max_exprs)
            .collect()
        }


def _parse_date(day: str) -> date | None:
    try:
        return date.fromisoformat(day)
    except ValueError:
        return None


def _overlaps_period(part: _PartitionFolder, period: Period) -> bool:
    if part.first is None:
        return False
    first = _parse_date(part.first) or date.min
    last = _parse_date(part.last) or date.max
    return period.touches(
        min(max(date.fromordinal(period.first.toordinal()), first), last)
    )
