"""Arithmetic on prices and volumes."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    when,
)

from tickmood.functions.columns import ColumnOrName, as_column

# Use a range of 1 for a constant series to avoid dividing by zero; its values are only shifted.
_RANGE = "if(high = low, 1D, high - low)"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_terms(terms: Iterable[Column]) -> Column:
    """Add the column expressions from left to right."""
    return functools.reduce(operator.add, terms)


def element_terms(array_col: str, size: int) -> list[str]:
    """Return a SQL expression for each element of a fixed-size array column."""
    return [f"{array_col}[{index}]" for index in range(size)]


def weighted_sum(terms: Sequence[str], weights: Sequence[str | float]) -> Column:
    """Return the weighted sum of SQL expressions, added left to right for bitwise reproducibility."""
    factors = (
        weight if isinstance(weight, str) else f"double('{float(weight)!r}')"
        for weight in weights
    )
    return expr(
        " + ".join(
            f"{term} * {factor}" for term, factor in zip(terms, factors, strict=True)
        )
    )


def scale(price: str) -> Column:
    """Min-max scale a price by the row's ``low`` and ``high``, without clipping."""
    return expr(f"({price} - low) / {_RANGE}")


def unscale(scaled: str) -> Column:
    """Invert :func:`scale` to recover the original price."""
    return expr(f"{scaled} * {_RANGE} + low")


def format_decimal(value: ColumnOrName, places: int) -> Column:
    """Format a number to at most ``places`` decimals, without an exponent, separators or trailing zeros."""
    formatted = call_function(
        "format_number", as_column(value), lit("0." + "#" * places)
    )
    return regexp_replace(formatted, "^-0$", "0")


def format_volume(volume: ColumnOrName, unit: str = "BTC") -> Column:
    """Format a volume for the dashboard, such as ``12.5 BTC``. A null volume becomes ``0 BTC``."""
    return concat(format_decimal(coalesce(volume, lit(0.0)), 4), lit(f" {unit}"))
