"""Timestamp parsing, arithmetic and formatting.

Spark's built-in date functions depend on the session time zone. These helpers use epoch microseconds instead,
so a job produces the same dates and bars wherever it runs.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from tickmood.functions.columns import ColumnOrName, as_column

UTC = "UTC"
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LOCAL_DATETIME_PATTERN = rf"{DAY_PATTERN}T{_CLOCK_PATTERN}(?:\.[0-9]{{1,6}})?"
_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+HH:mm|-HH:mm]``, defaulting to UTC. Return null if invalid."""
    text = as_column(text)
    zoned_text = when(
        _full_match(text, _LOCAL_DATETIME_PATTERN + _ZONE_PATTERN), text
    ).when(_full_match(text, _LOCAL_DATETIME_PATTERN), concat(text, lit("Z")))
    return zoned_text.try_cast("timestamp")


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    prefix = substring(text, 1, 10)
    return when(_full_match(prefix, DAY_PATTERN), prefix.try_cast("date"))


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss][offset]`` as local time, using midnight if the time is missing or invalid.

    Any offset is ignored, because a daily close belongs to the date that its venue reported.
    """
    time_of_day = substring(text, 12, 8)
    time_of_day = when(_full_match(time_of_day, _CLOCK_PATTERN), time_of_day).otherwise(
        "00:00:00"
    )
    return concat(parse_date_prefix(text).cast("string"), lit(" "), time_of_day).cast(
        "timestamp_ntz"
    )


def shift_time(timestamp: ColumnOrName, delta: timedelta) -> Column:
    """Add ``delta`` to a timestamp. A day is always 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def floor_time(
    timestamp: ColumnOrName, interval: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Round a timestamp down to an ``interval`` boundary, aligned to the epoch plus ``offset``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros - to_micros(offset), to_micros(interval))
    )


def parse_timezone(zone: str) -> tzinfo:
    """Parse a time zone name or an offset such as ``+07:00``. Raise ``ValueError`` for anything else."""
    if zone == UTC:
        return timezone.utc
    try:
        return (
            datetime.strptime(zone, "%z").tzinfo
            if re.fullmatch(_ZONE_PATTERN, zone)
            else ZoneInfo(zone)
        )
    except (KeyError, ValueError, OSError):
        raise ValueError(
            f"unknown time zone {zone!r}; write it like Asia/Jakarta or +07:00"
        ) from None


def _shift_to_zone(timestamp: ColumnOrName, zone: str) -> Column:
    """Shift a timestamp by the UTC offset of ``zone`` at that instant."""
    fixed_offset = parse_timezone(zone).utcoffset(None)
    if fixed_offset is None:
        return from_utc_timestamp(timestamp, zone)
    return shift_time(timestamp, fixed_offset) if fixed_offset else as_column(timestamp)


def to_local_timestamp(timestamp: ColumnOrName, zone: str = UTC) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    return timestamp_add(
        "MICROSECOND", unix_micros(_shift_to_zone(timestamp, zone)), epoch
    )


def to_local_date(timestamp: ColumnOrName, zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    micros = unix_micros(_shift_to_zone(timestamp, zone))
    return date_from_unix_date(
        ((micros - pmod(micros, to_micros(DAY))) / to_micros(DAY)).cast("int")
    )


def date_parts(date: ColumnOrName) -> list[Column]:
    """Split a date into ``year``, ``month`` and ``day_of_month`` columns."""
    return [
        year(date).alias("year"),
        month(date).alias("month"),
        dayofmonth(date).alias("day_of_month"),
    ]


def format_time(timestamp: ColumnOrName, fraction: bool = False) -> Column:
    """Format a timestamp as ISO 8601 UTC, like ``2024-06-17T09:04:00Z``, optionally with fractional seconds."""
    formatted = replace(
        to_local_timestamp(timestamp).cast("string"), lit(" "), lit("T")
    )
    return concat(
        formatted if fraction else substring_index(formatted, ".", 1), lit("Z")
    )
