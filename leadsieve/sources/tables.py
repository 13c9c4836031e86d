"""Readers for the raw tables and for unions of tables that match a name pattern."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, translate
from pyspark.sql.types import StructType

from leadsieve import schemas
from leadsieve.functions.months import MONTH_LABEL_PATTERN
from leadsieve.session import run_concurrently
from leadsieve.sources.delimited import read_delimited, read_header
from leadsieve.sources.dimensions import read_activity_dimension
from leadsieve.sources.key_lists import distinct_keys
from leadsieve.sources.location import Location

_MEMBER, _WRITTEN = "_member", "_written"


class Tables:
    """The raw tables in a directory, each a Parquet file or directory named ``<table>.parquet``.

    Tables are loaded lazily and validated against their declared schemas. Invoices and billing
    may instead be supplied as one table per month, ``<table>_YYYY_MM.parquet``, and the two
    dimension tables as ``<table>.csv``.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = Location(spark, data_dir)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table by name. If ``schema`` is given, validate and select its columns."""
        location = self.folder / f"{name}.parquet"
        if not location.exists():
            raise FileNotFoundError(f"table {name} is not at {location.path}")
        df = self.spark.read.parquet(location.path)
        if schema is None:
            return df
        schemas.check_schema(df.schema, schema, name)
        return df if df.columns == schema.names else df.select(schema.names)

    def open(self, *properties: str) -> None:
        """Load and validate tables concurrently, so an invalid one fails before any processing."""
        uncached = [name for name in properties if name not in vars(self)]
        run_concurrently(
            self.spark, [partial(getattr, self, name) for name in uncached]
        )

    @cached_property
    def invoices(self) -> DataFrame:
        """Individual invoices, with one row for each time an invoice is received."""
        derived_cols = {"tabla_origen": col(_MEMBER), "recibido_en": col(_WRITTEN)}
        return self._stacked("facturas", schemas.INVOICES, derived_cols)

    @cached_property
    def billing(self) -> DataFrame:
        """Billing summaries by establishment and month."""
        month = translate(regexp_extract(_MEMBER, MONTH_LABEL_PATTERN, 0), "_", "/")
        derived_cols = {"periodo": month, "cargado_en": col(_WRITTEN)}
        return self._stacked("facturacion", schemas.BILLING_LOADS, derived_cols)

    @cached_property
    def register(self) -> DataFrame:
        """The taxpayer register, by establishment."""
        return self.read("registro_rucs", schemas.REGISTER)

    @cached_property
    def cadastre(self) -> DataFrame:
        """The secondary register, by taxpayer."""
        return self.read("catastro", schemas.CADASTRE)

    @cached_property
    def payroll(self) -> DataFrame:
        """The employment register, by employer and employee."""
        return self.read("afiliados", schemas.PAYROLL)

    @cached_property
    def balances(self) -> DataFrame:
        """Financial statements, by company and account."""
        return self.read("balances", schemas.BALANCES)

    @cached_property
    def contacts(self) -> DataFrame:
        """The externally supplied contact list."""
        return self.read("contactos", schemas.CONTACTS)

    @cached_property
    def key_lists(self) -> DataFrame:
        """The raw, unparsed entries of the stored key lists."""
        return self.read("listas_claves", schemas.KEY_LISTS)

    @cached_property
    def activities(self) -> DataFrame:
        """The activity dimension, mapping each activity description to its commercial group."""
        if not self._has("actividades.parquet") and self._has("actividades.csv"):
            csv_file = self.folder / "actividades.csv"
            return read_activity_dimension(self.spark, csv_file.path).drop("valida")
        return self.read("actividades", schemas.ACTIVITIES)

    @cached_property
    def taxonomy(self) -> DataFrame:
        """The two-level commercial taxonomy."""
        if not self._has("categorias.parquet") and self._has("categorias.csv"):
            csv_file = self.folder / "categorias.csv"
            return read_delimited(csv_file, read_header(csv_file)).toDF(
                *schemas.TAXONOMY.names
            )
        return self.read("categorias", schemas.TAXONOMY)

    def keys(self, list_name: str) -> DataFrame:
        """Return the distinct keys (``clave``) of a stored key list."""
        return distinct_keys(self.key_lists.filter(col("lista") == list_name))

    def _has(self, name: str) -> bool:
        return (self.folder / name).exists()

    def _stacked(
        self, name: str, schema: StructType, derived_cols: Mapping[str, Column]
    ) -> DataFrame:
        """Read the table if it exists, otherwise union its monthly tables and add ``derived_cols``."""
        pattern = f"{name}_????_??.parquet"
        if self._has(f"{name}.parquet") or not self.folder.names(pattern):
            return self.read(name, schema)
        file_schema = StructType(
            [field for field in schema if field.name not in derived_cols]
        )
        source_table = regexp_extract(
            "_metadata.file_path", f".*/({name}_.{{7}})[.]parquet", 1
        )
        return (
            read_matching_tables(self.folder, pattern, file_schema, exact=False)
            .withColumns(
                {
                    _MEMBER: source_table,
                    _WRITTEN: col("_metadata.file_modification_time"),
                }
            )
            .withColumns(dict(derived_cols))
            .select(schema.names)
        )


def read_matching_tables(
    folder: Location, pattern: str, schema: StructType, exact: bool = True
) -> DataFrame:
    """Read all Parquet tables in ``folder`` that match a glob pattern as one DataFrame.

    Each table is validated against the schema, since Spark would otherwise fill a column missing
    from one month with nulls. Returns an empty DataFrame if nothing matches.
    """

    def validate_schema(location: Location) -> None:
        actual_schema = folder.spark.read.parquet(location.path).schema
        schemas.check_schema(actual_schema, schema, location.path, exact)

    locations = [folder / name for name in folder.names(pattern)]
    run_concurrently(
        folder.spark, [partial(validate_schema, location) for location in locations]
    )
    return folder.read_parts(locations, schema)
