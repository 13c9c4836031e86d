"""Tests that stored tables reach the same state however updates are batched or interrupted."""

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    to_timestamp,
)

from leadsieve import schemas
from leadsieve.operators.changes import apply_changes
from leadsieve.plans.definitions import load_definitions
from leadsieve.plans.funnel import Funnel
from leadsieve.plans.incremental import (
    BillingStore,
    InvoiceBackup,
    compact_backup_chunks,
    roll_base_forward,
)
from leadsieve.plans.invoices import clean_invoices
from leadsieve.sources.pieces import PiecewiseBackup
from leadsieve.sources.revisions import VersionedTable
from leadsieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    read_job_metrics,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_without_success_marker,
)


def test_every_invoice_row_is_kept_superseded_or_quarantined(spark, folder, odd_dir):
    clean_df = clean_invoices(spark, odd_dir, folder.path)
    quarantine_df = spark.read.parquet((folder / "cuarentena").path)
    counts = read_job_metrics(folder, "facturas_limpias")
    received_count = Tables(spark, odd_dir).invoices.count()
    assert counts.pop("recibidas") == sum(counts.values()) == received_count
    assert (counts["conservadas"], counts["en_cuarentena"]) == (
        clean_df.count(),
        quarantine_df.count(),
    )
    assert len(set(collect_sorted_rows(quarantine_df, "motivo"))) == 5
    assert "2025_12" in (folder / "facturas_limpias").labels()


def test_interrupted_backup_resumes_without_data_loss_or_duplicates(
    spark, folder, odd_dir
):
    invoices = Tables(spark, odd_dir).invoices
    pending_outputs = collect_sorted_rows(
        InvoiceBackup(folder).run(invoices, max_outputs=2)
    )
    committed_files = list_parquet_files(folder)
    write_without_success_marker(
        invoices.limit(7), folder.output(pending_outputs[0][0])
    )
    assert len(collect_sorted_rows(InvoiceBackup(folder).contents())) == 2

    assert InvoiceBackup(folder).run(invoices, outputs_per_pass=3).isEmpty()
    assert committed_files < list_parquet_files(folder)
    assert_same_rows(spark.read.parquet(folder.path).drop("salida"), invoices)
    assert collect_sorted_rows(
        InvoiceBackup(folder).contents(), "tabla_origen", "salida"
    ) == [
        ("", "resultado_0"),
        ("a mano/año=25%", "resultado_1"),
        ("copia_2025_02_b", "resultado_2025_02"),
        ("facturas_2025_01", "resultado_2025_01"),
        ("facturas_2025_02", "resultado_2025_02"),
        ("facturas_2025_13", "resultado_2025_13"),
        ("facturas_2026_01", "resultado_2026_01"),
    ]


def test_backup_scales_to_many_source_tables(spark, folder, odd_dir):
    table_name = concat(lit("caja_2025_01_"), col("till"))
    invoices = Tables(spark, odd_dir).invoices.limit(1)
    till_invoices = invoices.withColumn("till", explode(sequence(lit(0), lit(100_000))))
    assert (
        InvoiceBackup(folder)
        .run(till_invoices.withColumn("tabla_origen", table_name).drop("till"))
        .isEmpty()
    )
    assert InvoiceBackup(folder).contents().count() == 100_001


def test_chunks_are_compacted_into_bounded_files_before_cleanup(spark, folder, odd_dir):
    invoices = Tables(spark, odd_dir).invoices
    backup = PiecewiseBackup(folder, "facturas", invoices.schema, "tabla_origen")
    with backup.pieces(invoices, pmod(F.hash("total"), lit(3))) as chunks:
        summary_df = compact_backup_chunks(backup, chunks, rows_per_file=40)
        assert folder.names("_piezas*")
    assert folder.names() == ["facturas"]
    assert_same_rows(backup.read(), invoices)
    for row_count, file_count in collect_sorted_rows(summary_df, "filas", "archivos"):
        assert (
            math.ceil(row_count / 40)
            <= file_count
            <= (1 if row_count <= 40 else 2 * math.ceil(row_count / 40))
        )
    row_counts = sorted(
        pq.read_metadata(file).num_rows for file in list_parquet_files(backup.target)
    )
    assert 0 < row_counts[0] <= row_counts[-1] <= 40

    backup.merge(backup.read(), rows_per_file=40)
    assert (
        sorted(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(backup.target)
        )
        == row_counts
    )
    assert_same_rows(backup.read(), invoices)


def test_billing_merge_is_order_independent_and_idempotent(spark, folder, odd_dir):
    billing = Tables(spark, odd_dir).billing
    march_df = billing.filter(col("periodo") == "2025/03")
    restated_df = march_df.withColumns(
        {
            "total_facturas": lit(None).cast("double"),
            "cargado_en": to_timestamp(lit("2030")),
        }
    )
    same_timestamp_df = billing.withColumn(
        "numero_facturas", 20 - col("numero_facturas")
    )

    def get_precedence_key(row):
        columns = "cargado_en total_facturas numero_facturas ticket_promedio numero_ruc"
        sort_columns = [*columns.split(), "codigo_establecimiento"]
        return [(row[name] is not None, row[name] or 0) for name in sort_columns]

    all_loads_df = (
        billing.union(restated_df)
        .union(same_timestamp_df)
        .filter("id_establecimiento is not null")
    )
    sorted_rows = sorted(all_loads_df.collect(), key=get_precedence_key)
    expected_by_key = {
        (row.id_establecimiento, row.periodo): row for row in sorted_rows
    }

    store = BillingStore(folder)
    store.merge(restated_df, "restated")
    write_without_success_marker(billing, store.table.location(1).output("2031_01"))
    store.merge(same_timestamp_df, "resent")
    store.merge(billing, "full")
    previous_paths = {
        label: partition.path for label, partition in store.table.parts().items()
    }
    assert store.merge(restated_df, "restated") == ["2025_03"]

    assert sorted(store.read().collect(), key=str) == sorted(
        expected_by_key.values(), key=str
    )
    rewritten = [
        label
        for label, partition in store.table.parts().items()
        if partition.path != previous_paths[label]
    ]
    assert rewritten == ["2025_03"]
    assert previous_paths["2025_03"] in [
        location.path for location in store.table.superseded()
    ]
    rejected_df = spark.read.parquet((store.rejects / "carga=full").path)
    assert_same_rows(rejected_df, billing.filter("id_establecimiento is null"))


def test_roll_forward_updates_lead_base_and_records_changes(spark, folder, odd_dir):
    leads_sql = load_definitions()["contactable_base"]
    old_df = run_sql(leads_sql.replace("2025-01-01", "2024-12-01"), odd_dir)
    new_df = run_sql(leads_sql, odd_dir)
    before, after = (
        dict(collect_sorted_rows(df, "numero_ruc", "ingreso_estimado_2025"))
        for df in (old_df, new_df)
    )

    def get_change_type(ruc):
        return "alta" if ruc not in before else "permanece" if ruc in after else "baja"

    expected = [
        (ruc, get_change_type(ruc), before.get(ruc), after.get(ruc))
        for ruc in before | after
    ]
    schema = "numero_ruc bigint, cambio string, ingreso_anterior double, ingreso_nuevo double"
    result = roll_base_forward(spark, odd_dir, folder.path)
    assert_same_rows(result, make_df(spark, schema, expected))
    base_table = VersionedTable(folder / "base_vigente", schemas.LEAD_BASE)
    assert_same_rows(base_table.read(), new_df)
    changes = spark.read.parquet((folder / "cambios" / "202602").path)
    assert_same_rows(apply_changes(base_table.read(), changes, "numero_ruc"), new_df)

    write_without_success_marker(spark.range(1), base_table.location(202602))
    assert_same_rows(base_table.read(), old_df)


def test_roll_forward_starts_from_stored_base(spark, folder, odd_dir):
    new_df = Funnel(spark, odd_dir).leads
    base_table = VersionedTable(folder / "base_vigente", schemas.LEAD_BASE)
    base_table.location(202601).write(
        new_df.withColumn("numero_ruc", -col("numero_ruc"))
    )
    changes = roll_base_forward(spark, odd_dir, folder.path)
    counts = dict(collect_sorted_rows(changes.groupBy("cambio").count()))
    assert counts == dict.fromkeys(["alta", "baja"], new_df.count())
    assert_same_rows(base_table.read(), new_df)
