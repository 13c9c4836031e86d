"""Key lists: manually entered taxpayer or establishment numbers used to filter an extract.

A list stays in a DataFrame from the read through to the join, so it can be of any length.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from leadsieve.functions.keys import parse_key
from leadsieve.sources.delimited import read_delimited, write_delimited
from leadsieve.sources.location import Location

log = logging.getLogger(__name__)

SEPARATOR = "|"


class MissingKeys(ValueError):
    """Raised when an extract requires a key list and none was supplied."""


def read_key_file(
    source: Location,
    column: str,
    group_cols: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read ``group_cols`` and the key column, renamed to ``valor``, from pipe-delimited text.

    ``group_cols`` identify the list a key belongs to, so their nulls become empty strings.
    """
    df = read_delimited(source, [*group_cols, column], SEPARATOR, multiline).toDF(
        *group_cols, "valor"
    )
    return df.withColumns({name: coalesce(name, lit("")) for name in group_cols})


def write_key_file(df: DataFrame, column: str, target: Location) -> None:
    """Write one column of ``df`` as a key list, overwriting ``target``."""
    write_delimited(df.select(column), target, SEPARATOR)


def count_keys(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parse ``valor`` into keys (``clave``) and count the rows for each valid key."""
    return (
        df.select(*by, parse_key(col("valor")).alias("clave"))
        .filter(col("clave").isNotNull())
        .groupBy(*by, "clave")
        .agg(count("*").alias("veces"))
    )


def distinct_keys(df: DataFrame) -> DataFrame:
    """Return the distinct valid keys (``clave``) parsed from ``valor``."""
    return count_keys(df).select("clave")


def get_invalid_keys(df: DataFrame) -> DataFrame:
    """Return the rows whose ``valor`` cannot be parsed as a key."""
    return df.filter(parse_key(col("valor")).isNull())


def load_keys(
    spark: SparkSession,
    source: str | Sequence[str | int],
    column: str = "valor",
    by: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Load a pipe-delimited file or directory, or an inline list, and apply ``count_keys``.

    ``by`` names additional columns that distinguish multiple lists in one file. Invalid keys are
    dropped with a warning; a missing file raises an error. Files are read in parallel, one record
    per line, unless ``multiline`` is set to allow line breaks in quoted fields.
    """
    if isinstance(source, str):
        raw_df = read_key_file(Location(spark, source), column, by, multiline)
    else:
        raw_df = spark.createDataFrame(
            [(str(value),) for value in source], "valor string"
        )
    invalid_count, example = (
        get_invalid_keys(raw_df).agg(count("*"), F.max("valor")).first()
    )
    if invalid_count:
        log.warning(
            "%d values of the key list are no keys, for example %r",
            invalid_count,
            example,
        )
    return count_keys(raw_df, by)


def require_keys(keys_df: DataFrame | None) -> DataFrame:
    """Return the key list, or raise if it is None. An empty list is valid and matches no rows."""
    if keys_df is None:
        raise MissingKeys("this extract filters by a key list, and none was supplied")
    return keys_df
