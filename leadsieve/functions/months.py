"""Helpers for month labels: ``YYYY/MM`` in data, ``YYYY_MM`` in table and output names."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    floor,
    get,
    getbit,
    lit,
    pmod,
    replace,
    substring,
    unix_seconds,
    when,
)

from leadsieve.rules import Months

MONTH_LABEL_PATTERN = "[0-9]{4}_[0-9]{2}"
_SECONDS_PER_DAY = 86_400
_MONTHS_PER_MASK = 64


def in_months(months: Months) -> Column:
    """Check whether ``periodo`` exactly matches one of the month labels."""
    return col("periodo").isin(months.labels)


def month_index(months: Months) -> Column:
    """Return the zero-based index of ``periodo`` in ``months``, or -1 if not found."""
    return array_position(lit(months.labels), col("periodo")).cast("int") - 1


def month_bitmask(months: Months, condition: Column | None = None) -> Column:
    """Aggregate ``periodo`` into an array of bitmasks, optionally filtering by ``condition``."""
    position = month_index(months)
    bit = call_function("shiftleft", lit(1).cast("bigint"), position % _MONTHS_PER_MASK)
    mask_index = floor(position / _MONTHS_PER_MASK)
    mask_index = mask_index if condition is None else when(condition, mask_index)
    num_masks = math.ceil(len(months) / _MONTHS_PER_MASK)
    return array(
        *[bit_or(when(mask_index == i, bit).otherwise(0)) for i in range(num_masks)]
    )


def count_months(masks: Column) -> Column:
    """Count the months set in a ``month_bitmask``."""
    return aggregate(masks, lit(0), lambda acc, mask: acc + bit_count(mask))


def has_month(masks: Column, position: Column) -> Column:
    """Check whether a ``month_bitmask`` contains the month at the given zero-based position."""
    mask = get(masks, floor(position / _MONTHS_PER_MASK).cast("int"))
    return getbit(mask, pmod(position, lit(_MONTHS_PER_MASK))) == 1


def format_month(date: Column) -> Column:
    """Format a date as ``YYYY/MM``."""
    return replace(substring(date.cast("string"), 1, 7), lit("-"), lit("/"))


def format_month_label(month: Column) -> Column:
    """Convert a ``YYYY/MM`` month to a ``YYYY_MM`` output label."""
    return replace(month, lit("/"), lit("_"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
