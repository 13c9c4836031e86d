"""Tests for batch jobs on a small synthetic dataset with manually computed expected results."""

import csv
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from leadsieve.plans.catalog import batch_jobs
from leadsieve.rules import Months, Rules
from leadsieve.sources.location import Location
from tests.support import (
    read_job_metrics,
    collect_sorted_rows,
    run_jobs_concurrently,
    write_tables,
)

PERSON = "PERSONA NATURAL"
COMPANY = "SOCIEDAD"
POPULAR = "NEGOCIO POPULAR"
BAKER_RUC = 102030405001
SHOP, UNKNOWN = ("TIENDAS", "Pan"), (None, None)
SPECIAL_CHARS_NAME = ' Peña, "Niño"\ne hijos '
LOAD_TIMESTAMP = datetime(2025, 6, 1, tzinfo=UTC)


def make_register_row(
    ruc,
    establishment_number,
    taxpayer_type,
    regime,
    activity,
    status="ACTIVO",
    **extra_fields,
):
    return {
        "numero_ruc": ruc,
        "numero_establecimiento": establishment_number,
        "tipo_contribuyente": taxpayer_type,
        "clase_contribuyente": regime,
        "actividad_economica": activity,
        "estado_contribuyente": status,
        "estado_establecimiento": "ABIERTO",
        **extra_fields,
    }


def make_billing_row(
    ruc, establishment_number, establishment, month, total, invoices=1
):
    return (
        ruc,
        establishment_number,
        establishment,
        f"2025/{month:02}",
        invoices,
        total,
        total,
        LOAD_TIMESTAMP,
    )


def make_invoice_row(
    invoice_id, month, buyer_id, total, buyer_id_type="RUC", seller=2, establishment=20
):
    issue_date = (5, month, 2025)
    load_metadata = (f"facturas_2025_{month:02}", LOAD_TIMESTAMP)
    return (
        invoice_id,
        seller,
        establishment,
        "001",
        *issue_date,
        buyer_id_type,
        buyer_id,
        Decimal(total),
        *load_metadata,
    )


def make_balance_row(ruc, account, value):
    return {
        "ruc": ruc,
        "expediente": 1,
        "anio": 2024,
        "cuenta": account,
        "valor": value,
    }


KEY_LISTS = {
    "ventas": ["2", "002", "3", "9", "77", "x"],
    "representantes": ["2", "3", "20"],
    "establecimientos": ["20", "91", "10", "2", None],
}
TABLES = {
    "registro_rucs": [
        make_register_row(
            BAKER_RUC,
            1,
            PERSON,
            "RIMPE",
            "PAN",
            categoria="",
            razon_social=SPECIAL_CHARS_NAME,
        ),
        make_register_row(
            BAKER_RUC, 2, PERSON, "RIMPE", "PAN", "SUSPENDIDO", categoria=POPULAR
        ),
        make_register_row(2, 1, COMPANY, "RIMPE", "SAL", agente_retencion="SI"),
        make_register_row(3, 1, COMPANY, "GENERAL", "SAL"),
        make_register_row(3, 1, COMPANY, "GENERAL", "SAL"),
        make_register_row(
            4, 1, PERSON, "RIMPE", "PAN", "Suspendido", categoria="EMPRENDEDOR"
        ),
    ],
    "catastro": [
        {
            "numero_ruc": 3,
            "especial": "S",
            "estado_contribuyente": " activo",
            "obligado": "s",
        },
        {"numero_ruc": 8, "obligado": "S"},
    ],
    "facturacion": [
        make_billing_row(BAKER_RUC, 1, 10, 1, 100.004),
        make_billing_row(BAKER_RUC, 2, 11, 1, 7),
        make_billing_row(2, 1, 20, 1, 200_000, invoices=3),
        make_billing_row(2, 1, 20, 2, 300_000),
        make_billing_row(3, 1, 30, 1, 300_000),
        make_billing_row(4, 1, 40, 2, 50),
        make_billing_row(9, 1, 90, 1, 1),
        make_billing_row(2, 5, 21, 1, 2),
        make_billing_row(None, 1, 92, 1, 3),
        make_billing_row(4, 1, None, 3, 4),
    ],
    "facturas": [
        make_invoice_row("A", 1, "003", 150_000),
        make_invoice_row("B", 1, " 3", 10_000),
        make_invoice_row("C", 1, "9999999999999", 40_000, "CONSUMIDOR FINAL"),
        make_invoice_row("C", 1, "9999999999999", 40_000, "CONSUMIDOR FINAL"),
        make_invoice_row("D", 3, "8", 150_000),
        make_invoice_row("E", 3, "55", 50_000),
        make_invoice_row("A", 1, "2", -5, seller=6, establishment=91),
    ],
    "balances": [
        make_balance_row(2, "CUENTA_401", 9e5),
        make_balance_row(2, "cuenta_401", 8e5),
    ],
    "afiliados": [
        (3, "0102030405", "0000000", "099", " Ana@Example.test"),
        (3, " 102030405", "0000000", "098", "no tiene"),
        (3, "7", "022", None, None),
        (None, "102030405", "033", "099", "zoe@example.test"),
    ],
    "contactos": [
        {
            "numero_ruc": " 02",
            "telefono": 5.0,
            "telefono_representante": 0.0,
            "email": "A@b.test",
        },
        {
            "numero_ruc": "2",
            "telefono": 4.0,
            "email": "a@B.test",
            "email_representante": "s/n",
        },
    ],
    "listas_claves": [
        (value, name) for name, values in KEY_LISTS.items() for value in values
    ],
    "actividades": [("PAN", "TIENDAS", "Pan")],
}
EXPECTED = {
    "key_list_audit": [
        ("establecimientos", 5, 1, 0, 4, 1, 2),
        ("representantes", 3, 0, 0, 3, 1, 2),
        ("ventas", 6, 1, 1, 4, 1, 1),
    ],
    "withholding_profile": [
        (2, True, False, True, False, False, 1, 2, 500_002),
        (3, True, True, False, True, False, 1, 1, 300_000),
        (9, False, False, False, False, False, 0, 1, 1),
        (77, False, False, False, False, False, 0, 0, None),
    ],
    "register_vs_cadastre": [
        (2, "solo_registro", None, None, None, None),
        (3, "ambos", True, False, False, False),
        (4, "solo_registro", None, None, None, None),
        (8, "solo_catastro", None, None, None, None),
        (BAKER_RUC, "solo_registro", None, None, None, None),
    ],
    "orphan_billing": [
        (2, 5, 21, "2025/01", 2, "establecimiento_desconocido"),
        (4, 1, None, "2025/03", 4, "sin_id"),
        (9, 1, 90, "2025/01", 1, "ruc_desconocido"),
        (BAKER_RUC, 2, 11, "2025/01", 7, "suspendido"),
        (None, 1, 92, "2025/01", 3, "clave_nula"),
    ],
    "join_key_audit": [("informacion_general", 3, 1, None, 2, 1)],
    "buyer_concentration": [
        (2, 400_000, 40_000, 3, "3", 0.4),
        (6, -5, 0, 1, "2", None),
    ],
    "monthly_activity_trend": [
        ("TIENDAS", "2025/01", 1, 100.004, 100.004 / 800_100.004, None),
        ("TIENDAS", "2025/02", 1, 50, 50 / 300_050, 50 / 100.004),
        (None, "2025/01", 2, 800_000, 800_000 / 800_100.004, None),
        (None, "2025/02", 1, 300_000, 300_000 / 300_050, 0.375),
    ],
    "reconcile_invoices_billing": [
        (20, "2025/01", 3, 200_000, 3, 200_000, "cuadra"),
        (20, "2025/02", None, None, 1, 300_000, "solo_resumen"),
        (20, "2025/03", 2, 200_000, None, None, "solo_detalle"),
        (91, "2025/01", 1, -5, None, None, "solo_detalle"),
    ],
    "lead_contact_sheet": [
        (2, None, "", [4, 5], ["a@b.test"]),
        (4, None, "", [], []),
        (BAKER_RUC, SPECIAL_CHARS_NAME, "", [], []),
    ],
    "lost_records": [(20, 2, "RIMPE", COMPANY)],
    "sales_to_withholding_agents": [
        (2, "2025/01", "especial", 2, 1, 160_000),
        (2, "2025/01", "sin_ruc", 1, 0, 40_000),
        (2, "2025/03", "desconocido", 1, 1, 50_000),
        (2, "2025/03", "obligado", 1, 1, 150_000),
        (6, "2025/01", "agente_retencion", 1, 1, -5),
    ],
    "rimpe_tier_leads": [
        (2, COMPANY, "SAL", 500_000, None, True),
        (4, PERSON, "PAN", 50, "EMPRENDEDOR", False),
        (BAKER_RUC, PERSON, "PAN", 100.004, POPULAR, True),
    ],
    "enrich_lead_contacts": [
        (2, COMPANY, None, True, None, None, None),
        (3, COMPANY, None, False, "022", None, None),
        (4, PERSON, "0000000000", False, None, None, None),
        (BAKER_RUC, PERSON, "0102030405", False, None, "099", "ana@example.test"),
    ],
    "case_blind_changes": [
        (2, "seleccionado", "seleccionado", 2, 4, 500_000, 1_000_000, 900_000, 800_000),
        (3, "sin_contacto", "sin_contacto", 2, 2, 600_000, 600_000, None, None),
        (4, "seleccionado", "suspendido", 2, 0, 50, None, None, None),
        (BAKER_RUC, "seleccionado", "seleccionado", 1, 1, 100.004, 100.004, None, None),
    ],
    "export_leads_spreadsheet": [
        (
            str(BAKER_RUC),
            SPECIAL_CHARS_NAME,
            None,
            "RIMPE",
            PERSON,
            "PAN",
            None,
            "100.00",
            "100.00",
            *SHOP,
        ),
        (
            "2",
            None,
            None,
            "RIMPE",
            COMPANY,
            "SAL",
            "900000.00",
            "250000.00",
            "500000.00",
            *UNKNOWN,
        ),
        ("4", None, None, "RIMPE", PERSON, "PAN", None, "50.00", "50.00", *SHOP),
    ],
}
WRITER_JOBS = (
    "billing_from_invoices",
    "enrich_lead_contacts",
    "export_leads_spreadsheet",
    "lost_records",
    "predict_taxpayer_income",
    "rimpe_tier_leads",
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hand"), **TABLES)


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory) -> Location:
    return Location(spark, str(tmp_path_factory.mktemp("written")))


@pytest.fixture(scope="module")
def results(spark, data_dir, out):
    jobs = {name: batch_jobs()[name] for name in EXPECTED}
    jobs |= {
        name: partial(batch_jobs()[name], out_dir=out.path) for name in WRITER_JOBS
    }
    return run_jobs_concurrently(spark, jobs, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    def approx_row(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert collect_sorted_rows(results[name].result()) == [
        approx_row(row) for row in EXPECTED[name]
    ]


def test_jobs_write_expected_metrics_and_outputs(results, out):
    assert list(read_job_metrics(out, "registros_perdidos").values()) == [3, 2, 1]
    assert list(read_job_metrics(out, "contactos_enriquecidos").values()) == [1, 1]
    assert (out / "facturacion_reconstruida").labels() == ["2025_01", "2025_03"]
    selected_df = out.spark.read.parquet((out / "base_por_categoria").path)
    assert collect_sorted_rows(selected_df, "numero_ruc") == [(2,), (BAKER_RUC,)]


def test_income_prediction_covers_all_registered_taxpayers_and_preserves_known_incomes(
    results,
):
    actual = collect_sorted_rows(
        results["predict_taxpayer_income"].result(), "numero_ruc", "ingreso_conocido"
    )
    assert actual == [(2, 500_000), (3, 600_000), (4, 50), (BAKER_RUC, 100.004)]


def test_exported_csv_is_spreadsheet_compatible(results, out):
    names_by_ruc = {}
    for path in Path((out / "exportacion" / "hoja").path).glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfnumero_ruc,razon_social,")
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            names_by_ruc |= {
                row["numero_ruc"]: row["razon_social"]
                for row in csv.DictReader(csv_file)
            }
    assert names_by_ruc == {
        f'="{BAKER_RUC}"': SPECIAL_CHARS_NAME,
        '="2"': "",
        '="4"': "",
    }


def test_jobs_support_multi_year_month_ranges(spark, data_dir):
    jobs = batch_jobs()
    multi_year_rules = Rules(months=Months("2019/10", "2031/12"))
    gaps_df = jobs["missing_month_gaps"](
        spark, data_dir, rules=multi_year_rules
    ).filter("id_establecimiento = 20")
    assert collect_sorted_rows(gaps_df) == [
        (20, "2019/10", "2024/12", 63, "inicio"),
        (20, "2025/03", "2031/12", 82, "fin"),
    ]
    profile_df = jobs["withholding_profile"](spark, data_dir, rules=multi_year_rules)
    assert collect_sorted_rows(profile_df) == EXPECTED["withholding_profile"]
    completeness_df = jobs["stable_completeness_split"](
        spark, data_dir, rules=multi_year_rules
    )
    assert (
        dict(collect_sorted_rows(completeness_df, "id_establecimiento", "celdas"))[20]
        == 6
    )
