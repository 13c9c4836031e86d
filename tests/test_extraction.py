"""Tests for extraction jobs: output files, required keys and SQL queries."""

import json
import uuid
from dataclasses import replace

import pytest

from leadsieve.plans import extracts
from leadsieve.rules import Months
from leadsieve.sources.key_lists import MissingKeys
from leadsieve.sources.lake import Lake
from leadsieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    read_job_metrics,
    collect_sorted_rows,
)

SQL_SCRIPT = """
-- Sales by month; the last query has no month in its text.
SELECT id, total FROM ventas_2025_03 WHERE id IN ({claves});
CREATE VIEW notas AS SELECT id, nota FROM ventas_2025_03 WHERE nota <> 'a;b';
SELECT id, total FROM ventas_2025_03 WHERE id IS NULL;
select nota FROM notas;
DROP VIEW notas
"""


def test_rerun_removes_only_stale_month_partitions(spark, folder, odd_dir):
    sibling_dir = folder / "facturacion_anual"
    sibling_dir.write(spark.range(2))
    sibling_files = list_parquet_files(sibling_dir)
    extracts.extract_billing_months(
        spark, odd_dir, folder.path, Months("2024/12", "2025/01")
    )
    later_months = Months("2026/02", "2026/05")
    billing_df = extracts.extract_billing_months(
        spark, odd_dir, folder.path, later_months
    )
    assert (folder / "facturacion").labels() == ["2026_02", "2026_03"]
    assert set(collect_sorted_rows(billing_df, "periodo")) == {
        ("2026/02",),
        ("2026/03",),
    }
    assert list_parquet_files(sibling_dir) == sibling_files


def test_register_snapshot_is_idempotent(spark, folder, odd_dir):
    register_df = Tables(spark, odd_dir).register
    extracts.extract_register_snapshot(spark, odd_dir, folder.path)
    assert_same_rows(
        extracts.extract_register_snapshot(spark, odd_dir, folder.path), register_df
    )
    assert read_job_metrics(folder, "registro_rucs") == {"filas": register_df.count()}
    assert (folder / "registro_rucs").names("_*") == ["_SUCCESS"]


@pytest.mark.parametrize(
    "job",
    [
        extracts.extract_listed_sales,
        extracts.extract_listed_invoices,
        extracts.extract_representatives,
    ],
)
def test_keyed_extract_raises_without_keys(spark, folder, odd_dir, job):
    with pytest.raises(MissingKeys):
        job(spark, odd_dir, folder.path, keys=None)
    assert not folder.exists()


def test_top_taxpayers_are_sorted_by_amount_descending(spark, odd_dir):
    ranking = extracts.top_taxpayers_by_amount(spark, odd_dir).collect()
    amounts = [row.total_monto for row in ranking]
    assert len(amounts) > 3 and amounts == sorted(amounts, reverse=True)


def test_prepared_monthly_queries_do_not_rescan_source_table(spark, odd_dir):
    lake = Lake(Tables(spark, odd_dir))
    queries = [
        f"SELECT * FROM facturas WHERE tabla_origen = 'facturas_2025_0{n}'"
        for n in "123"
    ]
    expected_df = lake.query(queries[0])
    lake.prepare(queries, None, 0)
    assert_same_rows(lake.query(queries[0]), expected_df)
    assert not any(odd_dir in path for path in lake.query(queries[0]).inputFiles())
