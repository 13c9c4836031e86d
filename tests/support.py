"""Shared test helpers for building small tables, running DuckDB queries and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadsieve import schemas
from leadsieve.sources.location import Location

RAW_TABLE_SCHEMAS = {
    "facturas": schemas.INVOICES,
    "facturacion": schemas.BILLING_LOADS,
    "registro_rucs": schemas.REGISTER,
    "catastro": schemas.CADASTRE,
    "afiliados": schemas.PAYROLL,
    "balances": schemas.BALANCES,
    "contactos": schemas.CONTACTS,
    "listas_claves": schemas.KEY_LISTS,
    "actividades": schemas.ACTIVITIES,
    "categorias": schemas.TAXONOMY,
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Build a small DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate_column_function(spark: SparkSession, function, texts) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = make_df(spark, "position int, text string", enumerate(texts))
    return [
        value
        for _, value in collect_sorted_rows(df.select("position", function(df["text"])))
    ]


def write_tables(data_dir: Path, **tables) -> str:
    """Write all raw tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. Floats are compared last so rounding can't reorder rows."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    rows = zip(
        *[
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        ]
    )
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(float_mask, row), key=lambda cell: cell[0])
        return [
            (
                (1, 0)
                if value is None
                else (0, float(f"{value:.8g}") if is_float else value)
            )
            for is_float, value in cells
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows, expected_rows = (
        collect_sorted_rows(table, *actual.column_names) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{actual.column_names}: {row} != {expected_row}"


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return {field.name: format_type(field.type) for field in table.schema}


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_job_metrics(location: Location, report_name: str) -> dict:
    """Read a job's JSON metrics report."""
    return json.loads((location / "_informes" / f"{report_name}.json").read_text())


def list_parquet_files(location: Location) -> set[Path]:
    """List Parquet files recursively. Their names change whenever they are rewritten."""
    return set(Path(location.path).rglob("*.parquet"))


def run_jobs_concurrently(
    spark: SparkSession, jobs: dict, data_dir: str
) -> dict[str, Future]:
    """Run jobs in threads and return their futures. Small jobs mostly wait, so this saves minutes."""

    def run_job(job) -> pa.Table:
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def write_without_success_marker(df: DataFrame, target: Location) -> None:
    """Write Parquet without a ``_SUCCESS`` marker to simulate an interrupted job."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(target.path, mode="overwrite")


def count_jobs_and_shuffles(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Count the Spark jobs and shuffle stages that ``action`` triggers, including eager steps."""
    job_ids, stages = capture_jobs_and_stages(spark, action)
    return len(job_ids), sum(stage.shuffleWriteBytes() > 0 for stage in stages)


def capture_jobs_and_stages(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[list[int], list]:
    """Run ``action`` and return the IDs of the Spark jobs it triggers and their stage metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return job_ids, [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
