"""Build, score and audit commercial lead bases on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from leadsieve import schemas
from leadsieve.plans.audits import check_build
from leadsieve.plans.build import BaseBuild
from leadsieve.plans.catalog import JOBS_BY_AREA, batch_jobs
from leadsieve.plans.incremental import BillingStore, InvoiceBackup
from leadsieve.plans.job_description import JobDescription, outcome_table, run_extracts
from leadsieve.plans.reports import REPORT, write_report
from leadsieve.plans.stages import CONTACTABLE, PREVIEW, STAGES, read_base
from leadsieve.rules import DEFAULT_RULES, Months, Rules
from leadsieve.session import build_session, tune_shuffle_partitions, materialize
from leadsieve.sources.database import Database
from leadsieve.sources.key_lists import load_keys, require_keys
from leadsieve.sources.location import Location
from leadsieve.sources.pieces import ROWS_PER_FILE, PiecewiseBackup
from leadsieve.sources.tables import Tables
from leadsieve.streaming.base import read_parquet_stream
from leadsieve.streaming.billing import BandSignals, LiveScores
from leadsieve.streaming.invoices import (
    ArrivalMonitor,
    CurrentInvoices,
    ListedInvoiceBackup,
    LiveBilling,
)

# Maps each streaming job name to its class and input schema.
STREAM_JOBS = {
    "listed_invoices": (ListedInvoiceBackup, schemas.INVOICES),
    "invoice_upsert": (CurrentInvoices, schemas.INVOICES),
    "monthly_billing": (LiveBilling, schemas.INVOICES),
    "arrival_delays": (ArrivalMonitor, schemas.INVOICES),
    "establishment_scores": (LiveScores, schemas.BILLING_LOADS),
    "band_entries": (BandSignals, schemas.BILLING_LOADS),
}

_OPTIONS = {
    "data": {
        "help": "folder of raw tables; for a report, the folder of a build will do"
    },
    "out": {"help": "folder to write to"},
    "rules": {"help": "JSON file of rules that replace the defaults"},
    "keys": {"nargs": "+", "help": "keys to filter by, or one .psv file of them"},
    "key-column": {
        "default": "numero_ruc",
        "help": "the column of keys in the .psv file",
    },
    "months": {
        "nargs": 2,
        "metavar": "YYYY/MM",
        "help": "the first and the last month",
    },
    "clean": {"help": "folder in which clean_invoices has stored its result"},
    "save": {"help": "new folder to store the returned rows in, as Parquet"},
    "only": {"help": "run just this extract"},
    "credentials": {"help": "file with the address and login of a MySQL database"},
    "jdbc-url": {"help": "address of any other database"},
    "one-connection": {
        "action": "store_true",
        "help": "let one task read a whole result",
    },
    "backups": {"help": "folder of extracts to start from, in place of the raw tables"},
    "until": {"choices": STAGES, "default": PREVIEW, "help": "the last stage to build"},
    "resume": {"action": "store_true", "help": "continue a build that was stopped"},
    "max-outputs": {"type": int, "help": "stop after this many outputs"},
    "pieces": {"help": "folder of an invoice backup that consists of many small files"},
    "rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the most rows in one file",
    },
    "load": {"help": "Parquet file or folder of billing rows"},
    "name": {"help": "what to file the load's rejected rows under"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "follow": {
        "action": "store_true",
        "help": "keep running rather than stop when caught up",
    },
    "buckets": {
        "type": int,
        "help": "parts to store invoices in; about one per 10 million",
    },
    "expire": {
        "action": "store_true",
        "default": None,
        "help": "remove superseded revisions",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leadsieve").setLevel(logging.INFO)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("leadsieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, required: str = "", optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("jobs", _list_jobs)
    run_parser = add_command(
        "run", _run, "data", "out rules months keys key-column clean save"
    )
    run_parser.add_argument("job", choices=batch_jobs(), metavar="JOB")
    extract_parser = add_command(
        "extract", _extract, "out", "data only keys credentials jdbc-url one-connection"
    )
    extract_parser.add_argument("description", help="JSON job description")
    add_command("build", _build, "data out", "rules backups until resume")
    add_command("check", _check, "out")
    add_command("report", _report, "out")
    add_command("backup-invoices", _backup_invoices, "data out", "max-outputs")
    add_command("compact-invoices", _compact_invoices, "pieces out", "rows-per-file")
    add_command("merge-billing", _merge_billing, "load name out")
    stream_parser = add_command(
        "stream", _stream, "inbox out", "rules keys key-column follow buckets expire"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the batch jobs."""
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:29}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one batch job and show its first rows."""
    spark = _create_session(options.data)
    job = batch_jobs()[options.job]
    months = Months(*options.months) if options.months else None
    job_kwargs = _build_job_arguments(
        job, spark, options, out_dir=options.out, months=months, clean_dir=options.clean
    )
    result = job(spark, options.data, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.parquet(options.save)
    result.show(truncate=40)


def _extract(options: argparse.Namespace) -> int:
    """Run the extracts in a job description; the exit status is 1 if any of them fails."""
    spark = _create_session(options.data)
    job = JobDescription.load(spark, options.description)
    database = Database(spark, options.jdbc_url) if options.jdbc_url else None
    if options.credentials:
        database = Database.from_credentials(Location(spark, options.credentials))
    outcomes = run_extracts(
        job,
        Tables(spark, options.data or "."),
        Location(spark, options.out),
        only=options.only,
        keys=_keys(spark, options.keys, job.key_column),
        database=database and replace(database, one_connection=options.one_connection),
    )
    outcome_table(spark, outcomes).show(len(outcomes), truncate=False)
    return int(any(outcome.cause for outcome in outcomes))


def _build(options: argparse.Namespace) -> None:
    """Build and write every table, from the consolidated base to the final leads."""
    spark = _create_session(options.backups or options.data)
    rules = _load_rules(spark, options.rules) or DEFAULT_RULES
    build = BaseBuild(spark, options.data, options.out, rules, options.backups)
    build.run(options.until, options.resume)
    build.inventory(options.until).show(truncate=False)


def _check(options: argparse.Namespace) -> int:
    """Run the integrity checks on a stored build; the exit status is 1 if any of them fails."""
    checks = materialize(
        check_build(Location(_create_session(options.out), options.out))
    )
    checks.orderBy("aprobado", "control").show(truncate=False)
    return int(not checks.filter("not aprobado").isEmpty())


def _report(options: argparse.Namespace) -> None:
    """Write a report on a build's final lead base to the build folder."""
    folder = Location(build_session(), options.out)
    write_report(read_base(folder, CONTACTABLE), folder / REPORT).show(truncate=False)


def _backup_invoices(options: argparse.Namespace) -> None:
    """Back up the invoice tables, or resume an interrupted backup."""
    spark = build_session()
    backup = InvoiceBackup(Location(spark, options.out))
    unfinished = backup.run(Tables(spark, options.data).invoices, options.max_outputs)
    print(f"unfinished outputs: {unfinished.count() or 'none'}")


def _compact_invoices(options: argparse.Namespace) -> None:
    """Compact an invoice backup's small files by source table, keeping the original files."""
    spark = _create_session(options.pieces)
    invoices = spark.read.option("recursiveFileLookup", True).parquet(options.pieces)
    folder = Location(spark, options.out)
    backup = PiecewiseBackup(folder, "facturas", invoices.schema, "tabla_origen")
    backup.merge(invoices, options.rows_per_file)
    print(f"outputs merged: {len(backup.target.labels())}")


def _merge_billing(options: argparse.Namespace) -> None:
    """Merge one load into the stored billing table."""
    spark = _create_session(options.load)
    store = BillingStore(Location(spark, options.out))
    months = store.merge(spark.read.parquet(options.load), options.name)
    print(f"months rewritten: {', '.join(months) or 'none'}")


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files in the input folder."""
    spark, (job_type, schema) = build_session(), STREAM_JOBS[options.job]
    job_kwargs = _build_job_arguments(
        job_type, spark, options, buckets=options.buckets, expire=options.expire
    )
    if job_type is ListedInvoiceBackup:
        require_keys(job_kwargs.get("keys"))
    job = job_type(Location(spark, options.out), **job_kwargs)
    input_stream = read_parquet_stream(Location(spark, options.inbox), schema)
    if options.follow:
        job.start(input_stream)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(input_stream).show(truncate=40)


def _create_session(input_path: str | None) -> SparkSession:
    """Create a session with shuffle partitions tuned to the input size."""
    spark = build_session()
    if input_path and Location(spark, input_path).exists():
        tune_shuffle_partitions(spark, Location(spark, input_path).size())
    return spark


def _build_job_arguments(
    job, spark: SparkSession, options: argparse.Namespace, **extra_kwargs: object
) -> dict:
    """Build keyword arguments from the provided options; exit if any is unsupported by the job."""
    candidates = {
        "rules": _load_rules(spark, options.rules),
        "keys": _keys(spark, options.keys, options.key_column),
        **extra_kwargs,
    }
    job_kwargs = {
        name: value for name, value in candidates.items() if value is not None
    }
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(f"{options.job} takes no {' and no '.join(unsupported)}")
    return job_kwargs


def _load_rules(spark: SparkSession, path: str | None) -> Rules | None:
    return (
        Rules.from_json(json.loads(Location(spark, path).read_text())) if path else None
    )


def _keys(
    spark: SparkSession, values: list[str] | None, column: str
) -> DataFrame | None:
    if not values:
        return None
    is_file = len(values) == 1 and values[0].endswith(".psv")
    return load_keys(spark, values[0] if is_file else values, column)
