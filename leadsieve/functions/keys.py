"""Parse and normalize inconsistently formatted taxpayer numbers, personal ids and buyer ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    raise_error,
    substring,
    trim,
    when,
)

from leadsieve.rules import NATURAL_PERSON

PERSONAL_ID_DIGITS = 10
TAXPAYER_NUMBER_DIGITS = 13
ANONYMOUS_BUYER_ID = "9999999999999"


def parse_digits(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint; return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_key(text: Column) -> Column:
    """Parse a manually entered key as a bigint, ignoring surrounding spaces and leading zeros."""
    return parse_digits(trim(text))


def cast_key_strict(key: Column) -> Column:
    """Cast a key of any type to bigint. A non-numeric key fails the job in any SQL mode."""
    cast_error = raise_error(concat(lit("not a numeric key: "), key.cast("string")))
    return when(key.isNotNull(), coalesce(key.try_cast("bigint"), cast_error))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to ``width`` characters, without truncating longer numbers."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def representative_id(
    declared_id: Column, taxpayer_type: Column, taxpayer_number: Column
) -> Column:
    """Return the legal representative's personal id as a zero-padded string.

    Natural persons without one default to their own id, the prefix of their taxpayer number.
    """
    personal_id = substring(
        zero_pad(taxpayer_number, TAXPAYER_NUMBER_DIGITS), 1, PERSONAL_ID_DIGITS
    )
    return coalesce(
        zero_pad(parse_digits(declared_id), PERSONAL_ID_DIGITS),
        when(taxpayer_type == NATURAL_PERSON, personal_id),
    )


def buyer_id(text: Column) -> Column:
    """Strip surrounding spaces and leading zeros from a buyer id; return null if anonymous."""
    normalized_id = ltrim(trim(text), lit("0"))
    return when(~normalized_id.isin("", ANONYMOUS_BUYER_ID), normalized_id)
