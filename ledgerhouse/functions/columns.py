"""Small building blocks for column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Reuse the columns that a function builds throughout an application. Each operator costs calls to the JVM."""
    cached = cache(lambda context, *arguments: build(*arguments))

    @wraps(build)
    def columns(*arguments: Hashable) -> T:
        return cached(SparkContext.getOrCreate(), *arguments)

    return columns


def as_column(column: ColumnOrName) -> Column:
    """A column, whether it was given as one or by name."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Each column under its key, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def is_one_of(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Whether the column holds one of the values. It is false, not null, for null, so it can be negated."""
    return as_column(column).isin(*values).eqNullSafe(True)


def sum_or_zero(column: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """An aggregate: the sum over the rows that meet a condition, and 0 if there is nothing to add."""
    value = column if where is None else F.when(as_column(where), as_column(column))
    return F.coalesce(F.sum(value), F.lit(0))


def sums(*names: str) -> list[Column]:
    """Aggregates that add up each column under its own name, to roll totals up to a coarser grain."""
    return [sum_or_zero(name).alias(name) for name in names]
