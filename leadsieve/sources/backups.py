"""Read and write extracts in a backup directory.

This library writes one directory per extract, with a subdirectory per partition, such as
``ventas/salida=2025_01``. It also reads standalone files written by other tools, such as
``ventas_2025_01.parquet`` or ``balances_0.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from leadsieve import schemas
from leadsieve.functions.keys import cast_key_strict
from leadsieve.functions.months import MONTH_LABEL_PATTERN, format_month_label
from leadsieve.sources.location import OUTPUT_LABEL, Location
from leadsieve.sources.tables import read_matching_tables

_MONTH_GLOB = "[0-9][0-9][0-9][0-9]_[0-9][0-9]"


def label_by_month(billing: DataFrame) -> DataFrame:
    """Add the column that ``store_extract`` uses to partition billing rows by month."""
    return billing.withColumn(OUTPUT_LABEL, format_month_label(col("periodo")))


def label_by_source_month(invoices: DataFrame) -> DataFrame:
    """Replace the invoices' source table name with a month partition column parsed from it."""
    source_month = regexp_extract("tabla_origen", MONTH_LABEL_PATTERN, 0)
    return invoices.withColumn(OUTPUT_LABEL, source_month).drop("tabla_origen")


def store_extract(rows: DataFrame, target: Location) -> DataFrame:
    """Write an extract, partitioned by ``OUTPUT_LABEL`` if present, and read it back.

    The previous backup is replaced only after the new one is fully written.
    """
    return target.publish(
        rows, col(OUTPUT_LABEL) if OUTPUT_LABEL in rows.columns else None
    )


def read_extract(
    backups: Location, name: str, schema: StructType, key: str
) -> DataFrame:
    """Read an extract's declared columns, raising if it is missing or fails schema validation.

    Databases often store taxpayer numbers as strings, so the ``key`` column is cast to bigint.
    """
    sources = [
        backups / file for file in _find_standalone_files(backups, name, "[0-9]*")
    ] or [backups / name]
    df = backups.spark.read.parquet(*[source.path for source in sources])
    if dict(df.dtypes).get(key, "bigint") != "bigint":
        df = df.withColumn(key, cast_key_strict(col(key)))
    schemas.check_schema(df.schema, schema, name)
    return df.select(schema.names)


def read_months(backups: Location, name: str) -> DataFrame:
    """Read all monthly partitions of a billing extract as one DataFrame; schemas must match."""
    if _find_standalone_files(backups, name, _MONTH_GLOB):
        return read_matching_tables(
            backups, f"{name}_{_MONTH_GLOB}.parquet", schemas.BILLING
        )
    return read_matching_tables(
        backups / name, f"{OUTPUT_LABEL}={_MONTH_GLOB}", schemas.BILLING
    )


def _find_standalone_files(backups: Location, name: str, suffix: str) -> list[str]:
    """List fallback files if the extract has no directory; if none, require a complete directory."""
    files = (
        [] if (backups / name).exists() else backups.names(f"{name}_{suffix}.parquet")
    )
    if not files:
        (backups / name).require_complete()
    return files
