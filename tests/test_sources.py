"""Tests for file I/O: lossless round trips and clear errors for invalid input."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from leadsieve import schemas
from leadsieve.schemas import SchemaMismatch
from leadsieve.session import (
    INITIAL_PARTITIONS_SETTING,
    tune_shuffle_partitions,
    materialize,
    get_shared_dir,
)
from leadsieve.sources.delimited import (
    read_delimited,
    read_spreadsheet,
    write_delimited,
    write_spreadsheet,
)
from leadsieve.sources.dimensions import (
    OverlappingGroups,
    read_activity_dimension,
    read_category_taxonomy,
)
from leadsieve.sources.key_lists import load_keys
from leadsieve.sources.revisions import KeyedTable, VersionedTable
from leadsieve.sources.tables import Tables, read_matching_tables
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    write_without_success_marker,
)

EDGE_CASE_TEXTS = [
    'comma, "quote" and \\ backslash\\',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "  padded\t",
    " ",
    "#hash",
    '""',
    "ñandú | 😀",
    "null",
    "x" * 30_000,
]
KEY_VALUE_SCHEMA = schemas.schema_of(k=schemas.LONG, v=schemas.TEXT)


@pytest.mark.parametrize("separator", [",", "|"])
def test_delimited_round_trip_preserves_text(spark, folder, separator):
    df = make_df(
        spark, "a string, b string", zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS))
    )
    write_delimited(df.repartition(3), folder, separator)
    assert_same_rows(read_delimited(folder, ["a", "b"], separator), df)


def test_spreadsheet_export_preserves_text_and_writes_header_when_empty(spark, folder):
    df = make_df(
        spark, "a string, b string", zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS))
    )
    write_spreadsheet(df.repartition(3), folder)
    assert_same_rows(read_spreadsheet(folder, ["a", "b"]), df)
    write_spreadsheet(df.limit(0), folder)
    assert [file.read_bytes() for file in Path(folder.path).glob("*.csv")] == [
        b"\xef\xbb\xbfa,b\n"
    ]


def test_load_keys_preserves_empty_list_name(spark, folder):
    (folder / "claves.psv").write_text('lista|valor\n""|7\n|07\nventas|7')
    keys = load_keys(spark, (folder / "claves.psv").path, by=["lista"])
    assert collect_sorted_rows(keys) == [("", 7, 2), ("ventas", 7, 1)]


def test_activity_dimension_flags_rows_with_empty_required_fields(spark, folder):
    rows = [
        ("PAN", "TIENDAS", ""),
        ("QUESO", "", None),
        ("", "TIENDAS", "x"),
        ("", "", ""),
    ]
    write_delimited(make_df(spark, schemas.ACTIVITIES, rows), folder)
    assert collect_sorted_rows(read_activity_dimension(spark, folder.path)) == [
        ("PAN", "TIENDAS", None, True),
        ("QUESO", None, None, False),
        (None, "TIENDAS", "x", False),
        (None, None, None, False),
    ]


def test_activity_dimension_rejects_overlapping_groups_and_invalid_headers(
    spark, folder
):
    df = make_df(
        spark, schemas.ACTIVITIES, [("PAN", "TIENDAS", "a"), ("PAN", "FABRICAS", "b")]
    )
    write_delimited(df, folder)
    with pytest.raises(OverlappingGroups, match="PAN"):
        read_activity_dimension(spark, folder.path)
    write_delimited(df.withColumnRenamed("tipo_actividad", "grupo"), folder)
    with pytest.raises(SchemaMismatch, match="tipo_actividad"):
        read_activity_dimension(spark, folder.path)


def test_reads_taxonomy_from_spreadsheet_csv_export(spark, folder):
    lines = [
        "﻿Rubro,Subcategoría",
        '"A, B",Pan',
        '"A, B",Pan',
        "C,Pan",
        "C,Sal",
        "C,",
        "D,",
    ]
    (folder / "t.csv").write_text("\r\n".join(lines))
    assert collect_sorted_rows(
        read_category_taxonomy(spark, folder.path, ["Rubro", "Subcategoría"])
    ) == [
        ("A, B", "Pan", 2, True),
        ("C", "Pan", 1, True),
        ("C", "Sal", 1, False),
        ("C", None, 1, False),
        ("D", None, 1, False),
    ]


def test_load_keys_parses_integers_and_logs_invalid_values(spark, folder, caplog):
    lines = [
        "nota|rucs.a-buscar",
        "a|0100",
        "b| 100 ",
        "c|200",
        "d|3.0",
        "e|",
        "f|1) OR (1=1",
    ]
    (folder / "claves.psv").write_text("\n".join(lines))
    keys = load_keys(spark, (folder / "claves.psv").path, "rucs.a-buscar")
    assert collect_sorted_rows(keys) == [(100, 2), (200, 1)]
    assert "3 values of the key list are no keys" in caplog.text


def test_load_keys_accepts_inline_values_and_raises_on_missing_file(spark, folder):
    assert collect_sorted_rows(load_keys(spark, ["100", 100, "x", "300"])) == [
        (100, 2),
        (300, 1),
    ]
    with pytest.raises(FileNotFoundError):
        load_keys(spark, (folder / "claves.psv").path)


def test_raw_tables_are_validated_against_schema(spark, folder, odd_dir):
    balances = Tables(spark, odd_dir).balances
    (folder / "balances.parquet").write(
        balances.drop("cuenta").withColumn("ruc", lit("1"))
    )
    with pytest.raises(
        SchemaMismatch, match="ruc is string, not bigint; cuenta is missing"
    ):
        Tables(spark, folder.path).read("balances", schemas.BALANCES)
    with pytest.raises(FileNotFoundError, match="catastro"):
        Tables(spark, folder.path).read("catastro")


def test_monthly_tables_and_csv_dimensions_can_replace_consolidated_tables(
    spark, folder, odd_dir
):
    consolidated_tables = Tables(spark, odd_dir)
    billing = consolidated_tables.billing.filter(
        "periodo in ('2025/01', '2025/02')"
    ).drop("cargado_en")
    invoices = consolidated_tables.invoices.filter(
        "tabla_origen = 'facturas_2025_01'"
    ).drop("recibido_en")
    for month in ("01", "02"):
        month_df = billing.filter(col("periodo") == f"2025/{month}").drop("periodo")
        (folder / f"facturacion_2025_{month}.parquet").write(month_df)
    (folder / "facturas_2025_01.parquet").write(invoices.drop("tabla_origen"))
    write_delimited(consolidated_tables.activities, folder / "actividades.csv")
    write_delimited(consolidated_tables.taxonomy, folder / "categorias.csv")

    loaded_tables = Tables(spark, folder.path)
    assert_same_rows(loaded_tables.billing.drop("cargado_en"), billing)
    assert_same_rows(loaded_tables.invoices.drop("recibido_en"), invoices)
    assert loaded_tables.activities.columns == consolidated_tables.activities.columns
    assert loaded_tables.taxonomy.count() == consolidated_tables.taxonomy.count()


def test_read_matching_tables_filters_by_glob_and_validates_schema(spark, folder):
    for key, name in enumerate(["ventas_1", "ventas_2", "compras_1"]):
        (folder / name).write(make_df(spark, KEY_VALUE_SCHEMA, [(key, name)]))
    assert collect_sorted_rows(
        read_matching_tables(folder, "ventas_*", KEY_VALUE_SCHEMA)
    ) == [(0, "ventas_1"), (1, "ventas_2")]
    assert (
        read_matching_tables(folder, "pagos_*", KEY_VALUE_SCHEMA).schema
        == KEY_VALUE_SCHEMA
    )
    (folder / "ventas_3").write(spark.range(1).toDF("k"))
    with pytest.raises(SchemaMismatch, match="ventas_3"):
        read_matching_tables(folder, "ventas_*", KEY_VALUE_SCHEMA)


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_output_name_validation_prevents_path_traversal(folder, name):
    with pytest.raises(ValueError):
        folder / name


def test_write_refuses_to_overwrite_non_output_files(spark, folder):
    notes = folder / "notes.txt"
    notes.write_text("keep me")
    for target in (folder, notes):
        with pytest.raises(FileExistsError):
            target.write(spark.range(1))
    assert notes.read_text() == "keep me"


def test_uncommitted_revision_is_ignored_and_overwritten(spark, folder):
    table = VersionedTable(folder, KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.add(make_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]))
    write_without_success_marker(
        make_df(spark, KEY_VALUE_SCHEMA, [(2, "half")]), table.location(1)
    )
    assert collect_sorted_rows(table.read()) == [(1, "first")]
    assert table.add(make_df(spark, KEY_VALUE_SCHEMA, [(3, "second")])) == 1
    assert collect_sorted_rows(table.read()) == [(3, "second")]
    assert [location.path for location in table.superseded()] == [
        table.location(0).path
    ]


def test_keyed_table_reads_compacted_batches_instead_of_originals(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"], merge_every=2)
    batches = [[(1, "a"), (2, "b")], [(1, None)], [(3, "c")], [(2, "d")], [(3, "e")]]
    for batch_id, rows in [*enumerate(batches), (4, batches[4])]:
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "d"), (3, "e")]
    assert collect_sorted_rows(table.latest(table.history(before=3))) == [
        (1, None),
        (2, "b"),
        (3, "c"),
    ]
    active_dirs = {
        Path(file.removeprefix("file://")).parent for file in table.read().inputFiles()
    }
    assert len(active_dirs) == 2
    assert active_dirs.isdisjoint(
        Path(location.path) for location in table.superseded()
    )
    assert len(table.superseded()) == 5


def test_keyed_table_compacts_new_batches_without_rewriting_old_ones(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"], merge_every=2)
    for batch_id in range(7):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(batch_id, "own"), (99, str(batch_id))]),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        *((batch_id, "own") for batch_id in range(7)),
        (99, "6"),
    ]
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_dirs == {"lotes_0_3", "lotes_4_5", "revision=6"}
    assert collect_sorted_rows(table.history(before=6, since=4), "k") == [
        (4,),
        (5,),
        (99,),
    ]


def test_keyed_table_expires_only_superseded_dirs_from_current_run(spark, folder):
    for batch_ids in (range(2), range(2, 6)):
        table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"], merge_every=2, expire=True)
        for batch_id in batch_ids:
            table.upsert(
                make_df(spark, KEY_VALUE_SCHEMA, [(batch_id % 3, str(batch_id))]),
                batch_id,
            )
    assert collect_sorted_rows(table.read()) == [(0, "3"), (1, "4"), (2, "5")]
    remaining_dirs = [Path(location.path).name for location in table.superseded()]
    assert remaining_dirs == ["revision=0", "revision=1", "lotes_0_1"]


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).path.removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_shuffle_partitions_scale_with_input_unless_already_configured(spark):
    session = spark.newSession()
    for input_bytes, expected_partitions in [
        (2**20, None),
        (2**40, "16384"),
        (2**45, "16384"),
    ]:
        tune_shuffle_partitions(session, input_bytes)
        assert session.conf.get(INITIAL_PARTITIONS_SETTING, None) == expected_partitions


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
