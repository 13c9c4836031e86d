"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, translate


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(num_folds: int, key_col: str = "doc_id") -> Column:
    """Return the CRC-32 of the key as a string, modulo ``num_folds``; null if the key is null."""
    return crc32(col(key_col).cast("string").cast("binary")) % num_folds


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def rename_and_replace(df: DataFrame, temp_col: str, output_col: str) -> DataFrame:
    """Rename ``temp_col`` to ``output_col``, replacing any existing column with that name."""
    return (
        df
        if temp_col == output_col
        else df.drop(output_col).withColumnRenamed(temp_col, output_col)
    )
