"""Run a project's SQL scripts with Spark SQL against Parquet copies of the source tables.

This keeps the scripts working once the tables are too large for the database: scans, filters and
joins are distributed across the cluster, and a key list of any length becomes a semi join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadsieve.session import materialize, get_shared_dir
from leadsieve.sources.location import safe_label
from leadsieve.sources.scripts import replace_unquoted, returns_rows
from leadsieve.sources.tables import Tables

# MySQL CAST target types mapped to their Spark SQL equivalents.
CAST_TARGETS = {r"(?:UN)?SIGNED(?:\s+INTEGER)?": "BIGINT", "CHAR": "STRING"}

# Tables that are unions of monthly source tables, mapped to the column identifying the source.
UNION_LABEL_COLUMNS = {"facturas": "tabla_origen", "facturacion": "periodo"}

_KEY_TABLE = "_claves"


class Lake:
    """A Parquet-backed ``SqlSource``: ``name`` and ``schema.name`` resolve to ``name.parquet``.

    It is read-only and follows Spark SQL semantics: string comparisons are exact, and a grouped
    query must aggregate every column that is not in its GROUP BY.
    """

    def __init__(self, tables: Tables) -> None:
        self.spark = tables.spark
        self.tables = tables
        self._keys: DataFrame | None = None
        self._split: dict[str, DataFrame] = {}

    def prepare(
        self, statements: Sequence[str], split_by: str | None, slices: int
    ) -> None:
        """Reject non-query statements and partition union tables that are queried month by month.

        Partitioning takes one pass over the table. Each query then skips the other months' files.
        """
        self.execute(*(sql for sql in statements if not returns_rows(sql)))
        for name, column in UNION_LABEL_COLUMNS.items():
            monthly_queries = [
                sql for sql in statements if re.search(rf"\b{column}\s*=", sql, re.I)
            ]
            if sum(name in self._tables_named_in(sql) for sql in monthly_queries) > 2:
                df = self.tables.read(name)
                label = safe_label(col(column))
                self._split[name] = get_shared_dir(self.spark).store_temporarily(
                    df, label
                )

    def query(
        self,
        sql: str,
        split_by: str | None = None,
        slices: int = 0,
        setup: Sequence[str] = (),
    ) -> DataFrame:
        """Run a query. ``split_by`` and ``slices`` are ignored, as Spark splits the files itself."""
        self.execute(*setup)
        table_names = self._tables_named_in(sql)
        inputs = {
            name: self._split.get(name) or self.tables.read(name)
            for name in table_names
        }
        for name in inputs:
            sql = replace_unquoted(sql, rf"\b\w+\.(?={name}\b)", "")
        for type_pattern, spark_type in CAST_TARGETS.items():
            sql = replace_unquoted(
                sql, rf"\bAS\s+{type_pattern}\s*\)", f"AS {spark_type})"
            )
        if self._keys is not None:
            inputs[_KEY_TABLE] = self._keys
        if not inputs:
            raise FileNotFoundError(
                f"the query names no table of {self.tables.folder.path}"
            )

        # Expose the inputs as CTEs to avoid overwriting the session's temp views.
        sql_kwargs = {f"input_{name}": df for name, df in inputs.items()}
        ctes = ", ".join(f"`{name}` AS (TABLE {{input_{name}}})" for name in inputs)
        escaped_sql = sql.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM ({escaped_sql})", **sql_kwargs
        )

    def execute(self, *statements: str) -> None:
        """Raise if given any statement, since this source is read-only."""
        if statements:
            raise ValueError(
                f"without a database only queries can run, not: {statements[-1]}"
            )

    @contextmanager
    def key_list(self, keys: DataFrame, upload: bool = False) -> Iterator[str]:
        """Yield a key subquery for ``IN (...)``. The keys are materialized once for all queries."""
        self._keys = materialize(keys)
        try:
            yield f"SELECT clave FROM {_KEY_TABLE}"
        finally:
            self._keys = None

    def _tables_named_in(self, sql: str) -> list[str]:
        tokens = set(re.findall(r"\w+", sql.lower()))
        table_names = (
            name.removesuffix(".parquet")
            for name in self.tables.folder.names("*.parquet")
        )
        return [name for name in table_names if name.lower() in tokens]
