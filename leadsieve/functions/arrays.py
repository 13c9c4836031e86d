"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    expr,
    get,
    lit,
    shiftright,
    sort_array,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), body)[0]


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a literal array of doubles with one JVM call instead of one per value."""
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def array_sum(values: Column, element_type: str = "double") -> Column:
    """Sum an array's elements from left to right."""
    return aggregate(values, lit(0).cast(element_type), lambda acc, value: acc + value)


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null values."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = shiftright(size - 1, 1)
        upper = shiftright(size, 1)
        return (get(sorted_values, lower) + get(sorted_values, upper)) / 2

    return let(sort_array(array_compact(values)), median_of_sorted)
