"""Structured Streaming jobs over the incoming invoice stream."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_diff,
    isnull,
    last_day,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from leadsieve.functions.months import format_month_label, utc_date
from leadsieve.operators.extraction import listed_invoices
from leadsieve.operators.invoices import (
    INVOICE_KEY,
    SUMMARY_KEY,
    VERSION_ORDER,
    get_invalid_invoices,
    summary_key,
    get_valid_invoices,
    validate_invoices,
    with_mean_ticket,
)
from leadsieve.schemas import (
    DATE,
    DOUBLE,
    INT,
    INVOICES,
    LONG,
    MONEY,
    MONEY_SUM,
    TEXT,
    TIMESTAMP,
    get_column_types,
    schema_of,
)
from leadsieve.session import materialize, get_shared_dir
from leadsieve.sources.location import OUTPUT_LABEL, Location, empty_frame, safe_label
from leadsieve.sources.revisions import KeyedTable
from leadsieve.streaming.base import AggregateJob, StreamJob, append_to

# The latest version of an invoice, with its first arrival time and arrival count.
CURRENT_INVOICE = schema_of(
    ruc_vendedor=LONG,
    numero_comprobante=TEXT,
    id_establecimiento=LONG,
    fecha=DATE,
    total=MONEY,
    recibido_en=TIMESTAMP,
    primera_recepcion=TIMESTAMP,
    recepciones=LONG,
)
# Summaries need fewer buckets: they have far fewer rows and are also partitioned by month.
_BUCKETS_PER_SELLER_BUCKET = 16


class ListedInvoiceBackup(StreamJob):
    """Appends invoices of the listed establishments to a backup partitioned by source table."""

    def __init__(self, folder: Location, keys: DataFrame) -> None:
        super().__init__(folder)
        self.backup = folder / "facturas"
        self.keys = materialize(keys.select("clave").distinct())

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        listed_df = listed_invoices(stream_df, self.keys)
        labelled_df = listed_df.withColumn(
            OUTPUT_LABEL, safe_label(col("tabla_origen"))
        )
        return {
            "facturas": append_to(self.backup, labelled_df).partitionBy(OUTPUT_LABEL)
        }

    def read(self) -> DataFrame:
        spark = self.folder.spark
        schema = listed_invoices(empty_frame(spark, INVOICES), self.keys).schema
        return spark.read.schema(schema).parquet(self.backup.path).drop(OUTPUT_LABEL)


def _to_invoice_arrivals(stream_df: DataFrame) -> DataFrame:
    """Project each valid row to the ``CURRENT_INVOICE`` schema with an arrival count of 1."""
    arrival_cols = {"primera_recepcion": col("recibido_en"), "recepciones": lit(1)}
    return (
        get_valid_invoices(stream_df)
        .withColumns(arrival_cols)
        .select(CURRENT_INVOICE.names)
    )


def _merge_invoice_arrivals(receptions: DataFrame) -> DataFrame:
    """Merge arrivals into one row per invoice. The merge is commutative and associative."""
    version_cols = [name for name in VERSION_ORDER if name in CURRENT_INVOICE.names]
    merged_df = receptions.groupBy(*INVOICE_KEY).agg(
        F.max(struct(*version_cols)).alias("winner"),
        F.min("primera_recepcion").alias("primera_recepcion"),
        F.sum("recepciones").alias("recepciones"),
    )
    return merged_df.select("*", "winner.*").select(CURRENT_INVOICE.names)


class CurrentInvoices(StreamJob):
    """Maintains each invoice's latest version and arrival count, and quarantines invalid rows.

    The job has no streaming state. Each micro-batch writes its own per-invoice aggregates and the
    table merges them across batches, so the cost of a batch is independent of the table size.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.table = KeyedTable(
            folder / "tabla", CURRENT_INVOICE, INVOICE_KEY, _merge_invoice_arrivals
        )
        self.quarantine = folder / "cuarentena"

    def store_batch(self, receptions: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Must be idempotent, as Spark replays interrupted batches."""
        self.table.upsert(_merge_invoice_arrivals(receptions), batch_id)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "tabla": _to_invoice_arrivals(stream_df).writeStream.foreachBatch(
                self.store_batch
            ),
            "cuarentena": append_to(self.quarantine, get_invalid_invoices(stream_df)),
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid rows received so far, each with its rejection reason."""
        schema = schema_of(**get_column_types(INVOICES), motivo=TEXT)
        return self.folder.read_parts([self.quarantine], schema)


class LiveBilling(StreamJob):
    """Incrementally updates the monthly billing summaries as invoices arrive.

    Each micro-batch adds its invoices and retracts their previous versions, so no month is ever
    recomputed. There is no streaming state: invoices are stored once, hashed by key into
    ``buckets`` partitions, and summaries are partitioned by month and seller bucket. A batch reads
    only the partitions it affects.

    The bucket count is fixed by the first run on a folder. With ``expire``, superseded revisions
    written by the current run are deleted as the job progresses.
    """

    summary_schema = schema_of(
        numero_ruc=LONG,
        id_establecimiento=LONG,
        periodo=TEXT,
        numero_facturas=LONG,
        total_facturas=MONEY_SUM,
        ticket_promedio=DOUBLE,
    )

    def __init__(
        self, folder: Location, buckets: int = 32, expire: bool = False
    ) -> None:
        super().__init__(folder)
        bucket_count_file = folder / "_tramos"
        if not bucket_count_file.exists():
            bucket_count_file.write_text(str(buckets))
        buckets = int(bucket_count_file.read_text())

        def hash_bucket(key_cols: Sequence[str], num_buckets: int) -> Column:
            return pmod(xxhash64(*key_cols), lit(num_buckets)).cast("string")

        invoice_partition = hash_bucket(INVOICE_KEY, buckets)
        seller_bucket = hash_bucket(
            SUMMARY_KEY[:2], math.ceil(buckets / _BUCKETS_PER_SELLER_BUCKET)
        )
        summary_partition = concat_ws(
            "_", format_month_label(col("periodo")), seller_bucket
        )
        self.table = KeyedTable(
            folder / "tabla",
            CURRENT_INVOICE,
            INVOICE_KEY,
            _merge_invoice_arrivals,
            part=invoice_partition,
            expire=expire,
        )
        self.summary = KeyedTable(
            folder / "resumen",
            self.summary_schema,
            SUMMARY_KEY,
            part=summary_partition,
            expire=expire,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "tabla": _to_invoice_arrivals(stream_df).writeStream.foreachBatch(
                self.store_batch
            )
        }

    def store_batch(self, receptions: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Must be idempotent, as Spark replays interrupted batches."""
        self.store_invoices(receptions, batch_id)
        with get_shared_dir(self.folder.spark).scratch_folder() as scratch:
            deltas_df = scratch.store(self.movements(batch_id))
            self.summary.upsert(self.updated_summaries(deltas_df, batch_id), batch_id)

    def store_invoices(self, receptions: DataFrame, batch_id: int) -> None:
        """Upsert the merged arrivals into the invoice table, as the first step of a batch."""
        self.table.upsert(_merge_invoice_arrivals(receptions), batch_id)

    def movements(self, batch_id: int) -> DataFrame:
        """Return the net delta per summary key for a batch whose invoices are already stored."""
        batch_df = self.table.changed_in(batch_id)
        previous_df = self.table.look_up(
            batch_df, self.table.parts_changed_in(batch_id), before=batch_id
        )
        current_df = _merge_invoice_arrivals(previous_df.union(batch_df))
        return _sum_billing_deltas(
            _to_billing_deltas(current_df, 1).union(_to_billing_deltas(previous_df, -1))
        )

    def updated_summaries(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the affected summary rows with the deltas from ``movements`` applied."""
        partitions = [
            label
            for (label,) in deltas_df.select(self.summary.part).distinct().collect()
        ]
        previous_df = self.summary.look_up(
            deltas_df, partitions, before=batch_id
        ).select(deltas_df.columns)
        return with_mean_ticket(_sum_billing_deltas(previous_df.union(deltas_df)))

    def read(self) -> DataFrame:
        return self.summary.read().filter(col("numero_facturas") > 0)


def _to_billing_deltas(invoices_df: DataFrame, sign: int) -> DataFrame:
    return invoices_df.select(
        *summary_key(),
        lit(sign).alias("numero_facturas"),
        (col("total") * sign).alias("total_facturas"),
    )


def _sum_billing_deltas(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(*SUMMARY_KEY).agg(
        F.sum("numero_facturas").alias("numero_facturas"),
        F.sum("total_facturas").cast(MONEY_SUM).alias("total_facturas"),
    )


class ArrivalMonitor(AggregateJob):
    """Counts arrivals per UTC day: total, invalid, and late (received after the month of issue)."""

    key = ("dia_recepcion",)
    schema = schema_of(
        dia_recepcion=DATE, filas=LONG, invalidas=LONG, tardias=LONG, retraso_maximo=INT
    )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        arrival_date = col("dia_recepcion")
        issue_date = when(isnull("motivo"), col("fecha"))
        return (
            validate_invoices(stream_df)
            .withColumn("dia_recepcion", utc_date(col("recibido_en")))
            .groupBy(arrival_date)
            .agg(
                count("*").alias("filas"),
                count("motivo").alias("invalidas"),
                count_if(last_day(issue_date) < arrival_date).alias("tardias"),
                F.max(date_diff(arrival_date, issue_date)).alias("retraso_maximo"),
            )
        )
