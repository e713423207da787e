"""Small building blocks for other expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, size, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(value: Column) -> Column:
    """``value`` as a generated column.

    Filters on an ordinary alias are pushed down with a copy of its expression, which would parse a
    document again for every member that a filter looks at. Filters stay above a generator.
    """
    return explode(array(value))


def last_row(*columns: ColumnOrName) -> Column:
    """Aggregate: these columns of the group's row that sorts last by them, as a struct.

    List the ordering columns first and the carried ones after them. The chosen row's nulls stay.
    """
    return F.max(struct(*columns))


def first_row(*columns: ColumnOrName) -> Column:
    """Aggregate: like :func:`last_row`, for the row that sorts first."""
    return F.min(struct(*columns))


def last_row_where(condition: Column, *columns: ColumnOrName) -> Column:
    """Aggregate: :func:`last_row` among the rows that meet ``condition``; null if none does."""
    return F.max(when(condition, struct(*columns)))


def last_items(items: ColumnOrName, count: int) -> Column:
    """The last ``count`` elements of an array, or all of a shorter one."""
    items = as_column(items)
    return when(size(items) > count, F.slice(items, -count, count)).otherwise(items)
