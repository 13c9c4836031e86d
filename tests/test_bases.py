"""Tests for the base build on hand-crafted data: stage outputs, resuming and reporting."""

import csv
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import format_string, lit

from leadsieve import IncomeBand, Months, Rules, schemas
from leadsieve.operators import audits, selection
from leadsieve.plans import stages
from leadsieve.plans.audits import check_stored_bases, quality_checks
from leadsieve.plans.bases import presented_key_list
from leadsieve.plans.build import BaseBuild
from leadsieve.plans.funnel import Funnel
from leadsieve.plans.reports import funnel_summary, write_report
from leadsieve.plans.stages import STAGES, read_base, read_extracts, write_extracts
from leadsieve.schemas import SchemaMismatch
from leadsieve.sources.key_lists import load_keys
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    read_job_metrics,
    make_df,
    collect_sorted_rows,
    write_tables,
    write_without_success_marker,
)

TWO_MONTH_RULES = Rules(months=Months("2025/01", "2025/02"))

# RUC -> (taxpayer type, class, activity, the two monthly amounts, expected funnel outcome).
CASES = {
    1: ("PERSONA NATURAL", "RIMPE", "PAN", (100, 100), "seleccionado"),
    2: ("PERSONA NATURAL", "GENERAL", "PAN", (300, 300), "persona_no_rimpe"),
    3: ("PERSONA NATURAL", "RIMPE", "PAN", (0, 5), "seleccionado"),
    4: ("SOCIEDAD", "GENERAL", "SAL", (250_000, 1), "seleccionado"),
    5: ("SOCIEDAD", "GENERAL", "SAL", (495_000, 495_000), "sin_contacto"),
    6: ("SOCIEDAD", "RIMPE", "SAL", (495_000, 495_001), "ingreso_fuera_de_banda"),
    7: ("SOCIEDAD", "GENERAL", "MUROS", (2_500_000, 2_500_000), "actividad_excluida"),
    8: ("", "RIMPE", None, (0, 0), "tipo_desconocido"),
    9: ("SOCIEDAD", "GENERAL", "SAL", (), "sin_establecimiento_activo"),
}


@pytest.fixture(scope="module")
def case_dir(tmp_path_factory) -> str:
    loaded_at = datetime(2025, 3, 1, tzinfo=UTC)
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        registro_rucs=[
            {
                "numero_ruc": ruc,
                "numero_establecimiento": 1,
                "nombre_fantasia_comercial": "LA ESQUINA del PAN PAN Y SAL S.A. SOL",
                "estado_contribuyente": "ACTIVO",
                "tipo_contribuyente": taxpayer_type,
                "clase_contribuyente": regime,
                "actividad_economica": activity,
                "identificacion_representante_legal": "P-77",
            }
            for ruc, (taxpayer_type, regime, activity, _, _) in CASES.items()
        ],
        facturacion=[
            (ruc, 1, 10 * ruc, month, 1, amount, 1, loaded_at)
            for ruc, case in CASES.items()
            for month, amount in zip(TWO_MONTH_RULES.months.labels, case[3])
        ],
        afiliados=[(4, "P-77")],
        listas_claves=[("4", "representantes")],
        contactos=[(" 004",), ("5.0",)],
        actividades=[("PAN", "TIENDAS"), ("MUROS", "CONSTRUCCION")],
    )


@pytest.fixture(scope="module")
def finished(spark, case_dir) -> BaseBuild:
    build = BaseBuild(spark, case_dir, rules=TWO_MONTH_RULES)
    build.run()
    return build


def test_each_taxpayer_has_expected_funnel_outcome(finished):
    outcomes = collect_sorted_rows(finished.funnel.verdicts, "numero_ruc", "motivo")
    assert outcomes == [(ruc, case[-1]) for ruc, case in CASES.items()]
    leads_df = finished.read(stages.CONTACTABLE)
    incomes = dict(collect_sorted_rows(leads_df, "numero_ruc", "ingreso_estimado_2025"))
    assert incomes == {1: 200, 3: 400, 4: 500_000}
    assert set(collect_sorted_rows(leads_df, "nombre_comercial")) == {
        ("PAN ESQUINA SAL",)
    }


def test_income_for_unknown_activity_is_imputed_from_global_median(finished):
    imputed_df = finished.read(stages.PROCESSED).filter("numero_ruc = 8")
    assert collect_sorted_rows(imputed_df, "precision", "ingreso_estimado") == [
        (0, 745_000)
    ]


def test_stages_record_metrics(finished):
    assert [read_job_metrics(finished.folder, stage) for stage in list(STAGES)[:3]] == [
        {"cedulas_no_numericas": 1},
        {"ingresos_imputados": 2},
        {"rucs_conservados": 5, "rucs_descartados": 3},
    ]
    assert read_job_metrics(finished.folder, stages.CONTACTABLE) == {
        "contactos_sin_clave_numerica": 1
    }


def test_income_bands_and_excluded_groups_are_configurable(finished):
    large_band = IncomeBand("grande", 990_001, 10**7)
    rules = Rules(income_bands=(large_band,), excluded_groups=("TIENDAS",))
    segment_df = selection.filter_commercial_segment(finished.funnel.taxpayers, rules)
    assert collect_sorted_rows(selection.to_leads(segment_df, rules), "numero_ruc") == [
        (6,),
        (7,),
    ]
    assert selection.to_leads(segment_df, Rules(excluded_groups=())).count() == 4


def test_resume_reuses_completed_stages_and_rebuilds_the_rest(
    spark, folder, case_dir, finished
):
    BaseBuild(spark, case_dir, folder.path, Rules(excluded_groups=("TIENDAS",))).run()
    partial_build = BaseBuild(spark, case_dir, folder.path, TWO_MONTH_RULES)
    partial_build.run(until=stages.PROCESSED, resume=True)
    assert partial_build.reused == []
    write_without_success_marker(spark.range(3), folder / stages.FILTERED)
    completed_files = list_parquet_files(
        folder / stages.CONSOLIDATED
    ) | list_parquet_files(folder / stages.PROCESSED)

    resumed_build = BaseBuild(spark, case_dir, folder.path, TWO_MONTH_RULES)
    resumed_build.run(resume=True)
    assert completed_files <= list_parquet_files(folder)
    assert [row[-1] for row in collect_sorted_rows(resumed_build.inventory())] == [
        True
    ] * 2 + [False] * 4
    for stage in STAGES:
        assert_same_rows(read_base(folder, stage), finished.read(stage))


def test_read_extracts_rejects_missing_extracts_and_schema_mismatches(
    spark, folder, case_dir
):
    with pytest.raises(FileNotFoundError, match="informacion_general"):
        read_extracts(folder)
    extracts = Funnel(spark, case_dir).extracts
    write_extracts(extracts, folder)
    (folder / "facturacion").output("2025_02").write(
        extracts.billing.drop("ticket_promedio")
    )
    with pytest.raises(SchemaMismatch, match="2025_02: ticket_promedio is missing"):
        read_extracts(folder)


def test_build_reads_database_extracts_with_string_keys(
    spark, folder, case_dir, finished
):
    backups = folder / "backups"
    info_df = finished.funnel.general_info
    write_extracts(finished.funnel.extracts, backups)
    build = BaseBuild(
        spark, case_dir, (folder / "bases").path, TWO_MONTH_RULES, backups.path
    )

    string_keys_df = info_df.withColumn(
        "numero_ruc", format_string("%013d", "numero_ruc")
    )
    (backups / "informacion_general").write(string_keys_df, lit("0"))
    assert_same_rows(
        build.run(until=stages.CONSOLIDATED), finished.read(stages.CONSOLIDATED)
    )

    (backups / "informacion_general").write(
        info_df.withColumn("numero_ruc", lit("S/N"))
    )
    with pytest.raises(Exception, match="not a numeric key: S/N"):
        read_extracts(backups).general_info.collect()


def test_build_reads_backups_in_flat_layout(spark, folder, case_dir, finished):
    extracts = finished.funnel.extracts
    backups = folder / "backups"
    files = {
        "informacion_general_0": extracts.general_info,
        "facturacion_2025_01": extracts.billing.filter("periodo = '2025/01'"),
        "facturacion_2025_02": extracts.billing.filter("periodo = '2025/02'"),
        "facturacion_anual_0": extracts.billing,
        "balances_0": extracts.balances,
        "cedula_representantes_0": extracts.representatives,
    }
    for name, df in files.items():
        (backups / f"{name}.parquet").write(df)
    build = BaseBuild(
        spark, case_dir, (folder / "bases").path, TWO_MONTH_RULES, backups.path
    )
    assert_same_rows(
        build.run(until=stages.CONSOLIDATED), finished.read(stages.CONSOLIDATED)
    )


def test_reusing_stored_build_requires_matching_rules_and_completed_stages(
    spark, folder, case_dir
):
    BaseBuild(spark, case_dir, folder.path, TWO_MONTH_RULES).run(
        until=stages.CONSOLIDATED
    )
    with pytest.raises(ValueError, match="other rules"):
        funnel_summary(spark, folder.path)
    with pytest.raises(FileNotFoundError, match="has not written base_procesada"):
        funnel_summary(spark, folder.path, TWO_MONTH_RULES)


def test_presented_key_list_round_trips(spark, folder, finished):
    keys_df = presented_key_list(
        spark, finished.folder.path, folder.path, TWO_MONTH_RULES
    )
    assert collect_sorted_rows(keys_df) == [
        (1, False),
        (3, False),
        (4, True),
        (5, False),
    ]
    loaded_df = load_keys(spark, (folder / "representantes.psv").path, "numero_ruc")
    assert collect_sorted_rows(loaded_df, "clave") == collect_sorted_rows(
        keys_df, "numero_ruc"
    )


def test_stored_leads_have_glossary_column_comments(finished):
    leads_df = read_base(finished.folder, stages.CONTACTABLE)
    comments = [field.metadata["comment"] for field in leads_df.schema]
    assert comments == [description for _, _, description in schemas.LEAD_GLOSSARY]


def test_quality_checks_do_not_modify_build_with_different_rules(
    spark, case_dir, finished
):
    before = list_parquet_files(finished.folder), stages.BuildStamp.read(
        finished.folder
    )
    assert quality_checks(spark, case_dir, finished.folder.path).count() == 11
    assert (
        list_parquet_files(finished.folder),
        stages.BuildStamp.read(finished.folder),
    ) == before


def test_integrity_checks_fail_on_invalid_data(spark):
    invalid_row = {
        "id_establecimiento": 1,
        "precision": 4,
        "ingreso_estimado": -1,
        "num_periodos": 15,
    }
    processed_df = make_df(spark, schemas.PROCESSED_BASE, [invalid_row, invalid_row])
    taxpayer_rows = [
        {"tipo_contribuyente": taxpayer_type}
        for taxpayer_type in ("PERSONA NATURAL", "SOCIEDAD")
    ]
    results_df = audits.run_integrity_checks(
        processed_df,
        make_df(spark, "ingreso_reportado double", [(-1,)]),
        make_df(spark, schemas.TAXPAYER_BASE, taxpayer_rows),
        make_df(spark, schemas.ACTIVITIES, [("PAN", ""), ("PAN", None)]),
    )
    assert collect_sorted_rows(results_df.filter("aprobado"), "control") == [
        ("base_vacia",)
    ]


def test_stored_base_with_undeclared_column_is_rejected(folder, finished):
    for stage in list(STAGES)[:3]:
        (folder / stage).write(finished.read(stage))
    (folder / stages.PROCESSED).write(
        finished.read(stages.PROCESSED).withColumn("x", lit(1))
    )
    with pytest.raises(SchemaMismatch, match="x is not declared"):
        check_stored_bases(folder, finished.funnel.tables.activities)


def test_report_is_readable_as_standard_csv(spark, folder):
    leads = [
        {
            "numero_ruc": ruc,
            "razon_social": 'UNO, "DOS"\nTRES',
            "tipo_contribuyente": "SOCIEDAD" if ruc else "PERSONA NATURAL",
            "tipo_actividad": "TIENDAS" if ruc else None,
            "ingreso_estimado_2025": 20_000_000.126,
            "ticket_promedio_2025": float(ruc),
        }
        for ruc in range(101)
    ]
    write_report(make_df(spark, schemas.LEAD_BASE, leads), folder)

    def read_sheet(name):
        rows = []
        for path in sorted(Path((folder / name).path).glob("*.csv")):
            with path.open(encoding="utf-8-sig", newline="") as csv_file:
                rows += csv.DictReader(csv_file)
        return rows

    assert [list(row.values())[1:] for row in read_sheet("por_tipo_actividad")] == [
        ["TIENDAS", "100", str(100 / 101), "20000000.13", "50.5", "true"],
        ["", "1", str(1 / 101), "20000000.13", "0.0", "false"],
        ["TOTAL", "101", "1", "20000000.13", "50", "false"],
    ]
    assert [row["rucs"] for row in read_sheet("por_tipo_contribuyente")] == [
        "100",
        "1",
        "101",
    ]
    assert [row["valor"] for row in read_sheet("generales")] == ["101", "2", "0"]
    assert [row["columna"] for row in read_sheet("glosario")] == schemas.LEAD_BASE.names
    assert [row["razon_social"] for row in read_sheet("base")] == [
        'UNO, "DOS"\nTRES'
    ] * 101
