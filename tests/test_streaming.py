"""Streaming results match batch results regardless of batching, arrival order and restarts."""

from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from leadsieve import schemas
from leadsieve.operators import invoices as batch
from leadsieve.operators.changes import get_latest_billing
from leadsieve.operators.extraction import listed_invoices
from leadsieve.operators.histories import filter_history_rows
from leadsieve.operators.scoring import score_histories
from leadsieve.sources.tables import Tables
from leadsieve.streaming.base import read_parquet_stream
from leadsieve.streaming.billing import BandSignals, LiveScores
from leadsieve.streaming.invoices import (
    ArrivalMonitor,
    CurrentInvoices,
    ListedInvoiceBackup,
    LiveBilling,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings


@pytest.fixture
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


def ingest_batch(job, df):
    """Append one file to the job's inbox, restart the job and process all available data."""
    inbox = job.folder / "inbox"
    df.coalesce(1).write.parquet(inbox.path, mode="append")
    return job.catch_up(read_parquet_stream(inbox, df.schema, files_per_batch=1))


def ingest_out_of_order_batches(job, df):
    """Ingest a DataFrame in three batches, split by row hash rather than event time."""
    for bucket in range(3):
        result = ingest_batch(job, df.filter(pmod(F.hash(*df.columns), 3) == bucket))
    return result


def make_invoice_row(invoice_number, month, total, received_day, establishment=10):
    received_at = datetime(2025, 6, received_day, tzinfo=UTC)
    return (
        invoice_number,
        1,
        establishment,
        "001",
        5,
        month,
        2025,
        None,
        None,
        Decimal(total),
        "t",
        received_at,
    )


def test_listed_invoices_are_appended_once(folder, tables):
    keys = tables.keys("establecimientos")
    backup = ingest_out_of_order_batches(
        ListedInvoiceBackup(folder, keys.union(keys)), tables.invoices
    )
    assert_same_rows(backup, listed_invoices(tables.invoices, keys))


def test_backup_handles_source_name_exceeding_directory_name_limit(folder, tables):
    keys = tables.keys("establecimientos")
    input_df = tables.invoices.withColumn("tabla_origen", lit("ñ" * 300))
    assert_same_rows(
        ingest_batch(ListedInvoiceBackup(folder, keys), input_df),
        listed_invoices(input_df, keys),
    )


def test_current_invoices_match_batch_deduplication(folder, tables):
    job = CurrentInvoices(folder)
    job.table.merge_every = 2
    arrival_stats = (
        batch.get_valid_invoices(tables.invoices)
        .groupBy(*batch.INVOICE_KEY)
        .agg(
            F.min("recibido_en").alias("primera_recepcion"),
            count("*").alias("recepciones"),
        )
    )
    latest_invoices = batch.get_latest_invoices(tables.invoices, with_buyer=False)
    expected = latest_invoices.join(arrival_stats, list(batch.INVOICE_KEY))
    assert_same_rows(ingest_out_of_order_batches(job, tables.invoices), expected)
    assert_same_rows(job.quarantined(), batch.get_invalid_invoices(tables.invoices))


def test_arrival_is_counted_once_when_failed_batch_is_replayed(spark, folder):
    class FailingJob(CurrentInvoices):
        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        ingest_batch(
            FailingJob(folder),
            make_df(spark, schemas.INVOICES, [make_invoice_row("A", 2, 20, 3)]),
        )
    older_invoice = make_df(spark, schemas.INVOICES, [make_invoice_row("A", 1, 10, 2)])
    assert collect_sorted_rows(
        ingest_batch(CurrentInvoices(folder), older_invoice), "total", "recepciones"
    ) == [(20, 2)]


def test_live_billing_matches_batch_monthly_summary(folder, tables):
    job = LiveBilling(folder)
    job.table.merge_every = job.summary.merge_every = 2
    expected = batch.build_monthly_summary(batch.get_latest_invoices(tables.invoices))
    assert_same_rows(ingest_out_of_order_batches(job, tables.invoices), expected)


@pytest.mark.parametrize(
    "before_the_stop", [LiveBilling.store_invoices, LiveBilling.store_batch]
)
def test_correction_is_applied_once_when_failed_batch_is_replayed(
    spark, folder, before_the_stop
):
    class FailingJob(LiveBilling):
        def store_batch(self, batch_df, batch_id):
            before_the_stop(self, batch_df, batch_id)
            raise RuntimeError("stopped by the test")

    def make_invoices_df(*invoices):
        return make_df(spark, schemas.INVOICES, invoices)

    ingest_batch(
        LiveBilling(folder),
        make_invoices_df(
            make_invoice_row("A", 1, 10, 2), make_invoice_row("B", 2, 5, 2)
        ),
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        ingest_batch(
            FailingJob(folder), make_invoices_df(make_invoice_row("A", 2, 20, 3))
        )
    stale_invoice = make_invoices_df(make_invoice_row("A", 3, 99, 1, establishment=11))
    assert collect_sorted_rows(ingest_batch(LiveBilling(folder), stale_invoice)) == [
        (1, 10, "2025/02", 2, 25, 12.5)
    ]


def test_resending_old_invoice_reads_only_affected_partitions(spark, folder):
    job = LiveBilling(folder, buckets=8)
    history = [
        make_invoice_row(str(n), 1 + n % 12, 10, 2, establishment=n % 5)
        for n in range(240)
    ]
    ingest_batch(job, make_df(spark, schemas.INVOICES, history))
    resent_invoice = make_invoice_row("0", 1, 15, 3, establishment=0)
    summary = ingest_batch(job, make_df(spark, schemas.INVOICES, [resent_invoice]))
    assert collect_sorted_rows(summary)[0] == (1, 0, "2025/01", 4, 45, 11.25)

    def get_scanned_partitions(df, table):
        files = [file for file in df.inputFiles() if table.folder.path in file]
        return {Path(file).parent.name for file in files}

    deltas = job.movements(1)
    assert len(get_scanned_partitions(job.table.read(), job.table)) == 8
    assert len(get_scanned_partitions(deltas, job.table)) == 1
    assert get_scanned_partitions(job.updated_summaries(deltas, 1), job.summary) == {
        "salida=2025_01_0"
    }
    assert not (folder / "_avance" / "tabla" / "state").exists()


def test_arrivals_are_counted_by_utc_day(spark, folder, tables):
    issue_dates_by_day = defaultdict(list)
    validated_rows = collect_sorted_rows(
        batch.validate_invoices(tables.invoices), "recibido_en", "fecha", "motivo"
    )
    for received_at, issue_date, rejection_reason in validated_rows:
        issue_dates_by_day[received_at.date()].append(
            None if rejection_reason else issue_date
        )
    expected = [
        (
            day,
            len(issue_dates),
            issue_dates.count(None),
            sum(
                issue_date < date(day.year, day.month, 1)
                for issue_date in issue_dates
                if issue_date
            ),
            max(
                ((day - issue_date).days for issue_date in issue_dates if issue_date),
                default=None,
            ),
        )
        for day, issue_dates in sorted(issue_dates_by_day.items())
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Guayaquil"}):
        assert (
            collect_sorted_rows(
                ingest_out_of_order_batches(ArrivalMonitor(folder), tables.invoices)
            )
            == expected
        )


def test_live_scores_match_batch_scores_of_latest_billing(folder, tables):
    scores = ingest_out_of_order_batches(LiveScores(folder), tables.billing)
    latest_billing = get_latest_billing(tables.billing)
    history_df = filter_history_rows(latest_billing).join(
        latest_billing.select("id_establecimiento", "periodo", "cargado_en"),
        ["id_establecimiento", "periodo"],
    )
    expected = score_histories(history_df, also={"ultima_carga": F.max("cargado_en")})
    assert_same_rows(scores, expected.select(scores.columns))


def test_late_rows_update_and_retract_signals(spark, folder):
    def ingest_and_collect_signals(*monthly_totals):
        loaded_at = datetime(2026, 1, 1, tzinfo=UTC)
        rows = [
            (ruc, 1, 1, month, 1, total, 1, loaded_at)
            for ruc, month, total in monthly_totals
        ]
        return collect_sorted_rows(
            ingest_batch(
                BandSignals(folder), make_df(spark, schemas.BILLING_LOADS, rows)
            )
        )

    ignored_rows = [(None, "2025/01", 9e6), (2, "2024/12", 9e6), (2, "2025/01", None)]
    assert ingest_and_collect_signals(
        (1, "2025/03", 499_999.996), (1, "2025/06", 600_000), *ignored_rows
    ) == [
        (1, 500_000, "2025/03", 500_000),
        (1, 1_000_000, "2025/06", 1_100_000),
    ]
    assert ingest_and_collect_signals((1, "2025/01", -200_000)) == [
        (1, 500_000, "2025/06", 900_000)
    ]
    assert ingest_and_collect_signals((1, "2025/05", -400_000.01)) == []
