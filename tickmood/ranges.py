"""Validated time ranges for report requests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit, make_timestamp_ltz, month, year

from tickmood.functions.columns import ColumnOrName, as_column
from tickmood.functions.times import MINUTE, UTC, shift_time, parse_timezone


def _parse_bounds(
    start: str, end: str, time_format: str, example: str
) -> tuple[datetime, datetime]:
    def parse_bound(bound_name: str, text: str) -> datetime:
        if not text:
            raise ValueError(
                f"the {bound_name} of the range is missing; write it like {example}"
            )
        try:
            if len(text) == len(example):
                return datetime.strptime(text, time_format).replace(tzinfo=timezone.utc)
        except ValueError:
            pass
        raise ValueError(
            f"the {bound_name} of the range is malformed: {text!r}; write it like {example}"
        )

    start_time = parse_bound("start", start)
    end_time = parse_bound("end", end)
    if start_time > end_time:
        raise ValueError(f"the range is reversed: {start} is after {end}")
    return start_time, end_time


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days in a given time zone."""

    first: date
    last: date
    zone: str = UTC

    def __post_init__(self) -> None:
        parse_timezone(self.zone)

    @classmethod
    def parse(cls, start: str, end: str, zone: str = UTC) -> DayRange:
        """Parse two ``yyyy-MM-dd`` bounds. Missing, malformed or reversed bounds raise ``ValueError``."""
        start_time, end_time = _parse_bounds(start, end, "%Y-%m-%d", "2024-05-07")
        return cls(start_time.date(), end_time.date(), zone)

    def holds(self, time_col: ColumnOrName) -> Column:
        """Return a predicate for timestamps in range. The bounds are constant-folded, enabling predicate pushdown."""
        time_col = as_column(time_col)
        start_date, end_date = (
            lit(day.isoformat()).cast("date") for day in (self.first, self.last)
        )
        return (time_col >= self._midnight(start_date)) & (
            time_col < self._midnight(date_add(end_date, 1))
        )

    def touches(self, utc_day: date | None) -> bool:
        """Return whether a UTC day may overlap the range."""
        margin_days = 0 if self.zone == UTC else 1
        return (
            utc_day is not None
            and max(self.first - utc_day, utc_day - self.last).days <= margin_days
        )

    def _midnight(self, day: Column) -> Column:
        zero = lit(0)
        return make_timestamp_ltz(
            year(day), month(day), F.day(day), zero, zero, zero, lit(self.zone)
        )


@dataclass(frozen=True)
class MinuteRange:
    """A range of UTC minutes that includes the first and last minute in full."""

    first: datetime
    last: datetime

    @classmethod
    def parse(cls, start: str, end: str) -> MinuteRange:
        """Parse two ``yyyy-MM-ddTHH:mm`` bounds. Missing, malformed or reversed bounds raise ``ValueError``."""
        return cls(*_parse_bounds(start, end, "%Y-%m-%dT%H:%M", "2024-05-13T09:30"))

    @property
    def minutes(self) -> int:
        """The number of minutes between the bounds."""
        return (self.last - self.first) // MINUTE

    def holds(self, time_col: ColumnOrName) -> Column:
        """Return a predicate for timestamps in range. The bounds are constant-folded, enabling predicate pushdown."""
        time_col = as_column(time_col)
        return (time_col >= lit(self.first)) & (
            time_col < shift_time(lit(self.last), MINUTE)
        )

    def touches(self, utc_day: date | None) -> bool:
        """Return whether a UTC day overlaps the range."""
        return utc_day is not None and self.first.date() <= utc_day <= self.last.date()
