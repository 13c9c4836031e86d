"""Incremental table updates that can be safely interrupted at any step."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    input_file_name,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from leadsieve import schemas
from leadsieve.functions.months import MONTH_LABEL_PATTERN, format_month_label
from leadsieve.operators.changes import (
    BILLING_KEY,
    apply_changes,
    compute_changes,
    get_latest_billing,
)
from leadsieve.operators.joins import among, lookup
from leadsieve.operators.ranking import with_prefix_sums
from leadsieve.plans.funnel import Funnel
from leadsieve.plans.job_description import DEFAULT_PREFIX
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import run_concurrently, materialize, resolve_output_folder
from leadsieve.sources.location import OUTPUT_LABEL, Location
from leadsieve.sources.pieces import CHUNK_COLUMN, ROWS_PER_FILE, PiecewiseBackup
from leadsieve.sources.revisions import PartitionedTable, VersionedTable

# Maximum number of passes over the source per backup, regardless of the number of outputs.
MAX_BACKUP_PASSES = 16

_SOURCE = "tabla_origen"
# One row per output partition, with a hash of the names of its source tables.
_LEDGER_SCHEMA = schemas.schema_of(salida=schemas.TEXT, firma=schemas.LONG)


class InvoiceBackup:
    """A resumable backup of all invoice tables, partitioned by the month in each table's name.

    An output partition is complete once it is recorded in the ledger, which happens only after its
    data is committed. A rerun copies only the pending partitions, overwriting any existing data. To
    start a new backup instead of resuming one, use a new folder.
    """

    def __init__(self, folder: Location, prefix: str = DEFAULT_PREFIX) -> None:
        self.folder = folder
        self.prefix = prefix
        self._ledger = VersionedTable(folder / "_avance" / "terminadas", _LEDGER_SCHEMA)

    def run(
        self,
        invoices_df: DataFrame,
        max_outputs: int | None = None,
        outputs_per_pass: int = 12,
    ) -> DataFrame:
        """Copy the pending output partitions and return the names of any that remain.

        ``max_outputs`` limits the run to fit a maintenance window. Each pass over the source writes
        a batch of partitions, so an interruption loses at most one batch.
        """
        mapping_df = self._outputs_of(invoices_df)
        # Index-based output names shift when a table is added, so the ledger also tracks a source hash.
        expected_df = mapping_df.groupBy(OUTPUT_LABEL).agg(
            bit_xor(xxhash64(_SOURCE)).alias("firma")
        )
        pending_df = _with_row_index(
            expected_df.join(self._ledger.read(), _LEDGER_SCHEMA.names, "anti"),
            OUTPUT_LABEL,
        )
        num_to_copy = (
            pending_df.count()
            if max_outputs is None
            else min(max_outputs, pending_df.count())
        )
        outputs_per_pass = max(
            outputs_per_pass, math.ceil(num_to_copy / MAX_BACKUP_PASSES)
        )
        for start in range(0, num_to_copy, outputs_per_pass):
            last = min(start + outputs_per_pass, num_to_copy) - 1
            batch_df = pending_df.filter(col("place").between(start, last))
            self._copy(
                invoices_df,
                materialize(lookup(mapping_df, batch_df, OUTPUT_LABEL, "left_semi")),
            )
            unchanged_df = self._ledger.read().join(batch_df, OUTPUT_LABEL, "anti")
            self._ledger.add(unchanged_df.unionByName(batch_df.drop("place")))
        return pending_df.filter(col("place") >= num_to_copy).select(OUTPUT_LABEL)

    def contents(self) -> DataFrame:
        """Return the row count and total amount per source table in the completed partitions."""
        schema = schemas.schema_of(
            **schemas.get_column_types(schemas.INVOICES), salida=schemas.TEXT
        )
        stored_df = self.folder.read_parts(
            filter(Location.exists, [self.folder]), schema
        )
        completed_df = among(
            stored_df, OUTPUT_LABEL, self._ledger.read().select(OUTPUT_LABEL)
        )
        return completed_df.groupBy(_SOURCE, OUTPUT_LABEL).agg(*_count_and_total_aggs())

    def _outputs_of(self, invoices_df: DataFrame) -> DataFrame:
        """Map each source table to a partition by the month in its name, falling back to its index."""
        month = nullif(regexp_extract(_SOURCE, MONTH_LABEL_PATTERN, 0), lit(""))
        output_name = concat(
            lit(f"{self.prefix}_"), coalesce(month, col("place").cast("string"))
        )
        source_tables_df = _with_row_index(
            materialize(invoices_df.select(_SOURCE).distinct()), _SOURCE
        )
        return source_tables_df.select(_SOURCE, output_name.alias(OUTPUT_LABEL))

    def _copy(self, invoices_df: DataFrame, mapping_df: DataFrame) -> None:
        # A range predicate on the table name lets the scan skip the files of other tables.
        in_range = col(_SOURCE).between(
            *mapping_df.agg(F.min(_SOURCE), F.max(_SOURCE)).first()
        )
        batch_df = lookup(invoices_df.filter(in_range), mapping_df, _SOURCE, "inner")
        writer = batch_df.write.partitionBy(OUTPUT_LABEL).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder.path, mode="overwrite")


def _with_row_index(df: DataFrame, order_col: str) -> DataFrame:
    """Add a zero-based row index, ``place``, ordered by a unique column; materialize the result."""
    ranked_df = with_prefix_sums(
        df.withColumn("all", lit(0)), "all", order_col, place=lit(1)
    )
    return materialize(ranked_df.drop("all"))


def _count_and_total_aggs() -> list[Column]:
    return [
        count("*").alias("filas"),
        F.sum("total").cast(schemas.MONEY_SUM).alias("total"),
    ]


def compact_backup_chunks(
    backup: PiecewiseBackup, chunks_df: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact an invoice backup; return each output's chunk, row and file counts and total amount."""
    chunk_counts_df = chunks_df.groupBy(_SOURCE).agg(
        count_distinct(CHUNK_COLUMN).alias("piezas")
    )
    backup.merge(chunks_df, rows_per_file)
    compacted_df = backup.read().withColumn("file", input_file_name())
    compacted_stats_df = compacted_df.groupBy(_SOURCE).agg(
        *_count_and_total_aggs(), count_distinct("file").alias("archivos")
    )
    return materialize(chunk_counts_df.join(compacted_stats_df, _SOURCE))


class BillingStore:
    """The latest billing summary per establishment and month, partitioned by month.

    Deduplication depends only on row values, so merges are idempotent and loads can be applied
    in any order.
    """

    def __init__(self, folder: Location) -> None:
        self.table = PartitionedTable(
            folder / "facturacion_vigente", schemas.BILLING_LOADS
        )
        self.rejects = folder / "facturacion_rechazada"

    def merge(self, load_df: DataFrame, load_name: str) -> Sequence[str]:
        """Upsert one load, rewriting only the affected month partitions, and return their labels.

        Rows without an establishment id are quarantined under ``load_name``.
        """
        schemas.check_schema(load_df.schema, schemas.BILLING_LOADS, f"load {load_name}")
        load_df = load_df.select(schemas.BILLING_LOADS.names)
        has_id = isnotnull(BILLING_KEY[0])
        (self.rejects / f"carga={load_name}").write(load_df.filter(~has_id))

        valid_df = load_df.filter(has_id)
        affected_months = [
            label for (label,) in valid_df.select(_month_label()).distinct().collect()
        ]
        if affected_months:
            self.table.add(
                get_latest_billing(self.table.read(affected_months).union(valid_df)),
                _month_label(),
            )
        return sorted(affected_months)

    def read(self) -> DataFrame:
        """Read the current billing table."""
        return self.table.read()


def _month_label() -> Column:
    """Return the partition label. Malformed months share one label to bound the partition count."""
    month = col("periodo")
    is_valid_month = month.rlike(r"\A(19|20)[0-9]{2}/(0[1-9]|1[0-2])\z")
    return when(is_valid_month, format_month_label(month)).otherwise("otros")


def roll_base_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Advance the stored lead base by one month, to ``rules.months``, and return the changes.

    Each base is versioned by its last month, such as 202602, so the previous version stays
    readable until the merge is complete. Last month's base is computed only if it isn't stored.
    """
    folder = resolve_output_folder(spark, out_dir)
    base_table = VersionedTable(folder / "base_vigente", schemas.LEAD_BASE)
    old_rules = replace(rules, months=rules.months.shifted(-1))
    old_version, new_version = (
        int(rule_set.months.last.replace("/", "")) for rule_set in (old_rules, rules)
    )

    def load_or_build_old_base() -> DataFrame:
        if base_table.location(old_version).is_complete():
            return base_table.location(old_version).read(base_table.schema)
        return base_table.location(old_version).store(
            Funnel(spark, data_dir, old_rules).leads
        )

    old_df, new_df = run_concurrently(
        spark, [load_or_build_old_base, lambda: Funnel(spark, data_dir, rules).leads]
    )
    changes_df = (folder / "cambios" / str(new_version)).store(
        compute_changes(old_df, new_df, "numero_ruc")
    )
    base_table.location(new_version).write(
        apply_changes(old_df, changes_df, "numero_ruc")
    )
    return changes_df.select(
        "numero_ruc",
        "cambio",
        col("anterior.ingreso_estimado_2025").alias("ingreso_anterior"),
        col("nuevo.ingreso_estimado_2025").alias("ingreso_nuevo"),
    )
