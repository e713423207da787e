"""Building small inputs. Times and dates may be written as ISO text, and times are read as UTC."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickmood.schemas import parse_column_types

FIRST_DAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
}
_PARSERS = {"date": date.fromisoformat, "timestamp": datetime.fromisoformat}


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Rows as a table. A row given as a dictionary has nulls in the columns it leaves out."""
    kinds = parse_column_types(schema)
    named = [
        row if isinstance(row, dict) else dict(zip(kinds, row, strict=True))
        for row in rows
    ]

    def column(name: str, kind: str) -> pa.Array:
        values = (row.get(name) for row in named)
        read = _PARSERS.get(kind, str)
        return pa.array(
            [read(value) if isinstance(value, str) else value for value in values],
            _ARROW_TYPES[kind],
        )

    return pa.table({name: column(name, kind) for name, kind in kinds.items()})


def make_df(schema: str, *rows: tuple | dict) -> DataFrame:
    """Rows as a DataFrame of the running session."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_series_df(**prices: Iterable[float | None]) -> DataFrame:
    """Daily series from the first day on, by symbol. ``None`` leaves a day out."""
    rows = [
        (symbol, FIRST_DAY + timedelta(day), price)
        for symbol, values in prices.items()
        for day, price in enumerate(values)
        if price is not None
    ]
    return make_df("symbol string, day date, price double", *rows)


def make_wave_prices(
    days: int, level: float = 100.0, period: float = 20.0
) -> list[float]:
    """Prices with a planted signal that the last value alone cannot follow."""
    return [
        level * (1 + 0.1 * math.sin(2 * math.pi * day / period)) for day in range(days)
    ]


def make_bar_message(msg_id: int, symbol: str, price: float) -> tuple:
    """A row of the bar topic, an hour later for each id."""
    time = datetime(2024, 5, 20, 0, 4) + timedelta(hours=msg_id)
    return (
        msg_id,
        time,
        json.dumps(
            {
                "symbol": symbol,
                "price": price,
                "volume": 1,
                "@timestamp": time.isoformat(),
            }
        ),
    )
