"""End-to-end tests for CLI commands and their exit codes."""

import json
from pathlib import Path

import pytest

from leadsieve import schemas
from leadsieve.cli import main
from leadsieve.plans.stages import CONSOLIDATED, read_base
from leadsieve.sources.tables import Tables
from tests.odd_tables import TAXPAYERS
from tests.support import list_parquet_files, collect_sorted_rows

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_jobs_command_lists_job_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "funnel_summary               Count the taxpayers" in capsys.readouterr().out


def test_run_loads_rules_from_file(spark, folder, odd_dir):
    rules_file = folder / "rules.json"
    result_dir = folder / "result"
    rules_file.write_text(
        json.dumps({"months": ["2025/01", "2025/03"], "income_bands": [["x", 1, 2]]})
    )
    options = ["--data", odd_dir, "--rules", rules_file.path, "--save", result_dir.path]
    main(["run", "missing_month_gaps", *options])
    assert max(collect_sorted_rows(spark.read.parquet(result_dir.path), "hasta")) == (
        "2025/03",
    )


def test_run_rejects_unsupported_job_option(spark, odd_dir):
    with pytest.raises(SystemExit, match="takes no keys"):
        main(["run", "commercial_name", "--data", odd_dir, "--keys", "1"])


def test_failed_extract_returns_nonzero_exit_code(spark, folder, odd_dir):
    job_file = folder / "job.json"
    keys_file = folder / "claves.psv"
    extracts = {"ventas": {"receta": "listed_sales"}}
    job_file.write_text(json.dumps({"columna_psv": "ruc", "consultas": extracts}))
    keys_file.write_text(f"ruc\n0{TAXPAYERS[4]}\n")
    command = ["extract", job_file.path, "--data", odd_dir, "--out", folder.path]
    assert main(command) == 1
    assert main([*command, "--keys", keys_file.path]) == 0
    sales_df = spark.read.schema(schemas.BILLING).parquet((folder / "resultado").path)
    assert set(collect_sorted_rows(sales_df, "numero_ruc")) == {(TAXPAYERS[4],)}


def test_build_then_report_and_check(folder, odd_dir, capsys):
    assert main(["build", "--data", odd_dir, "--out", folder.path]) == 0
    assert main(["report", "--out", folder.path]) == 0
    assert "RUCs con balance 2024" in capsys.readouterr().out
    assert len((folder / "reporte").names()) == 5
    assert main(["check", "--out", folder.path]) == 1
    assert "periodos_fuera_de_rango" in capsys.readouterr().out


def test_example_projects_extract_and_build(folder, odd_dir):
    backups = folder / "backups"
    for project in ("lead_base.json", "withholding.json"):
        options = ["--data", odd_dir, "--out", backups.path]
        assert main(["extract", str(EXAMPLES_DIR / project), *options]) == 0
    assert (backups / "ventas_a_empresas").labels() == ["2025_01", "2025_02"]

    options = ["--data", odd_dir, "--backups", backups.path, "--out", folder.path]
    rules_args = ["--rules", str(EXAMPLES_DIR / "rules.json")]
    assert main(["build", *options, *rules_args, "--until", "base_procesada"]) == 0
    assert main(["run", "precision_histogram", "--data", folder.path, *rules_args]) == 0
    months = collect_sorted_rows(
        read_base(folder, CONSOLIDATED).dropna(subset="periodo"), "periodo"
    )
    assert min(months) == ("2025/02",)


def test_merge_stream_and_backup_commands_write_tables(spark, folder, odd_dir, capsys):
    inbox = folder / "inbox"
    out_dir = (folder / "out").path
    inbox.write(Tables(spark, odd_dir).billing.filter("periodo = '2025/05'"))
    main(["merge-billing", "--load", inbox.path, "--name", "mayo", "--out", out_dir])
    main(["stream", "establishment_scores", "--inbox", inbox.path, "--out", out_dir])
    main(["backup-invoices", "--data", odd_dir, "--out", (folder / "backup").path])
    stdout = capsys.readouterr().out
    assert (
        "months rewritten: 2025_05" in stdout and "unfinished outputs: none" in stdout
    )
    assert "ultima_carga" in stdout


def test_compact_invoices_merges_small_files_and_preserves_source(
    spark, folder, odd_dir
):
    invoices_df = spark.read.parquet(f"{odd_dir}/facturas.parquet")
    (folder / "pieces").write(invoices_df.repartition(9))
    main(
        ["compact-invoices", "--pieces", (folder / "pieces").path, "--out", folder.path]
    )
    assert len(list_parquet_files(folder / "facturas")) == len(
        set(collect_sorted_rows(invoices_df, "tabla_origen"))
    )
    assert len(list_parquet_files(folder / "pieces")) == 9
