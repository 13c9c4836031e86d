"""Read and write delimited UTF-8 files with a header and spreadsheet-compatible quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from leadsieve.schemas import TEXT, SchemaMismatch, schema_of
from leadsieve.sources.location import Location

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "recursiveFileLookup": True}

# A worksheet has 2**20 rows, one of which holds the header.
MAX_SPREADSHEET_ROWS = 2**20 - 1


def write_delimited(
    frame: DataFrame,
    target: Location,
    separator: str = ",",
    label: Column | None = None,
) -> None:
    """Overwrite ``target`` with delimited files that each have a header and fit in a worksheet.

    If ``label`` is given, the output is partitioned by its values.
    """
    writer = target.replacing_writer(frame, label).options(
        **_CSV_OPTIONS, sep=separator
    )
    writer.options(quoteAll=True, maxRecordsPerFile=MAX_SPREADSHEET_ROWS).csv(
        target.path
    )


def write_spreadsheet(
    frame: DataFrame,
    target: Location,
    identifiers: Sequence[str] = (),
    money: Sequence[str] = (),
) -> None:
    """Overwrite ``target`` with CSV files that open correctly in a spreadsheet application.

    Each file starts with a byte-order mark (BOM) so accented characters are decoded correctly.
    ``identifiers`` columns hold long numbers and are written as ``="123"`` to prevent scientific
    notation; ``money`` columns are formatted to two decimals.
    """

    def format_columns(pattern: str, names: Sequence[str]) -> dict[str, Column]:
        return {
            name: when(isnotnull(name), format_string(pattern, name)) for name in names
        }

    formatted_df = frame.withColumns(
        format_columns('="%s"', identifiers) | format_columns("%.2f", money)
    )
    # The BOM is prepended to the first column name, so that name must not be quoted.
    first_column, *other_columns = formatted_df.columns
    writer = target.replacing_writer(
        formatted_df.toDF(f"\N{BYTE ORDER MARK}{first_column}", *other_columns)
    )
    writer.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_SPREADSHEET_ROWS
    ).csv(target.path)


def read_spreadsheet(
    source: Location, columns: Sequence[str], identifiers: Sequence[str] = ()
) -> DataFrame:
    """Read ``write_spreadsheet`` output, stripping the ``="..."`` wrapper from ``identifiers``."""
    unwrapped_ids = {name: regexp_extract(name, '="(.*)"', 1) for name in identifiers}
    return read_delimited(source, columns).withColumns(unwrapped_ids)


def read_header(source: Location, separator: str = ",") -> list[str]:
    """Return the column names of a delimited file, or of the first file in a directory."""
    if not source.exists():
        raise FileNotFoundError(source.path)
    return (
        source.spark.read.options(**_CSV_READ_OPTIONS, sep=separator)
        .csv(source.path)
        .columns
    )


def read_delimited(
    source: Location,
    columns: Sequence[str],
    separator: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read ``columns`` as strings from a delimited file or directory; empty fields become null.

    All files must have the same header, containing every requested column. ``multiline`` allows
    line breaks in quoted fields, but each file is read by one task; otherwise large files are split.
    """
    header = read_header(source, separator)
    if missing := [name for name in columns if name not in header]:
        raise SchemaMismatch(f"{source.path}: the header {header} lacks {missing}")
    df = (
        source.spark.read.schema(schema_of(**dict.fromkeys(header, TEXT)))
        .options(
            **_CSV_READ_OPTIONS, sep=separator, enforceSchema=False, mode="FAILFAST"
        )
        .option("multiLine", multiline)
        .csv(source.path)
    )
    return df.select(
        [nullif(col(f"`{name}`"), lit("")).alias(name) for name in columns]
    )
