"""Tests for warehouse tables, the reporting copy, views, extract files and scratch storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthplan import Assumptions
from hearthplan.analysis import dashboard, priorities
from hearthplan.loading.constraints import count_key_violations
from hearthplan.plans import loading, scoring
from hearthplan.plans.dashboard import kpi_rental_gain, refresh_dashboard
from hearthplan.plans.scoring import publish_priority_view
from hearthplan.schema import DEPARTMENT, ID, LABEL, SCORED_SCHEMA
from hearthplan.session import TABLE_FOLDERS
from hearthplan.sources import catalog
from hearthplan.sources.extract_files import ExtractFormat, read_extracts
from hearthplan.sources.reporting_copy import ReportingCopy
from hearthplan.sources.scratch import materialize, new_scratch_path, temporary_scratch
from hearthplan.sources.tables import Inputs
from hearthplan.sources.warehouse import Warehouse
from tests.support import assert_same_rows, new_session, physical_plan, values
from tests.tables import (
    create_arrow_table,
    certificate,
    create_df,
    make_text_certificate,
    write_tables,
)


def test_table_reads_latest_replace_and_subsequent_appends(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(0, 2))
    table.replace(spark.range(2, 4))
    table.append(spark.range(4, 5), tag="once")
    warehouse.table("numbers").append(spark.range(9, 10), tag="once")
    assert values(warehouse.table("numbers").read(), "id") == [2, 3, 4]


def test_keyed_table_supports_upserts_deletes_and_compaction(spark, tmp_path):
    session = new_session(spark, {TABLE_FOLDERS: "3"})
    table = Warehouse(session, str(tmp_path / "it's, here")).certificates

    def change(delete_condition=None, **labels):
        changes_df = create_df(
            session,
            "dpe_final",
            [
                certificate(certificate_id, label=label)
                for certificate_id, label in labels.items()
            ],
        )
        table.append(changes_df, gone=delete_condition)
        return len(table.folders()), dict(values(table.read(), ID, LABEL))

    assert change(a="G", b="G") == (1, {"a": "G", "b": "G"})
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert change(F.col(ID) == "a", a="G", b="F", c="F") == (2, {"b": "F", "c": "F"})
    assert change(a="C") == (3, {"a": "C", "b": "F", "c": "F"})
    assert change(F.lit(True), b="F") == (1, {"a": "C", "c": "F"})


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="annee_construction"):
        warehouse.certificates.append(create_df(spark, "dpe_staging", []))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(10, 20, numPartitions=2).filter(
        F.assert_true(F.col("id") < 19, "bad row").isNull()
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert values(table.read(), "id") == [0, 1]


def test_drop_deletes_only_files_written_by_current_run(spark, warehouse):
    previous_run = warehouse.table("numbers")
    current_run = warehouse.table("numbers")
    previous_run.replace(spark.range(2))
    previous_path = Path(*previous_run.folders())
    current_run.replace(spark.range(3))
    current_path = Path(*current_run.folders())
    current_run.drop()
    assert previous_path.exists() and not current_path.exists()
    assert warehouse.table("numbers").read().isEmpty()


def test_reporting_copy_partitioning_distinguishes_similar_department_codes(
    spark, warehouse
):
    codes = ["02", "2", "2A", "2a", "75", "75 ", "", None, "none", "a/b=%"]
    scored_df = priorities.scored(
        create_df(
            spark,
            "dpe_final",
            [certificate(repr(code), department=code) for code in codes],
        )
    )
    ReportingCopy(warehouse).replace(scored_df)
    reporting_copy = ReportingCopy(warehouse)
    assert reporting_copy.read().schema == SCORED_SCHEMA
    assert_same_rows(reporting_copy.read(), scored_df)
    assert values(reporting_copy.read(["02", "2a", None]), DEPARTMENT) == [
        None,
        "02",
        "2a",
    ]
    assert "PartitionFilters" in physical_plan(reporting_copy.read(["75"]))


def test_dashboard_refresh_writes_one_table_per_visual(spark, warehouse):
    certificates = [
        certificate("a"),
        certificate("b", label="F"),
        certificate("c", department="92"),
    ]
    dashboard.refresh(
        priorities.scored(create_df(spark, "dpe_final", certificates)), warehouse
    )
    assert values(
        dashboard.read_visual(warehouse, "cards"), "nombre_logements", "budget_total"
    ) == [(3, 105_000)]
    assert values(
        dashboard.read_visual(warehouse, "map"), LABEL, "nombre_logements"
    ) == [("F", 1), ("G", 2)]


def test_view_reflects_appends_to_warehouse_table(spark):
    warehouse = Warehouse.starting_from(
        create_df(spark, "dpe_final", [certificate("a")])
    )
    warehouse.certificates.register("growing")
    catalog.publish_priority_view(spark, "growing", "growing_scored")
    warehouse.certificates.append(create_df(spark, "dpe_final", [certificate("b")]))
    assert values(spark.table("growing_scored"), ID) == ["a", "b"]


def test_view_reflects_files_added_to_input_table(spark, tmp_path):
    publish_priority_view(
        spark, write_tables(tmp_path, dpe_final=[certificate("a")]), view="over_files"
    )
    pq.write_table(
        create_arrow_table("dpe_final", [certificate("b")]),
        tmp_path / "dpe_final.parquet" / "later.parquet",
    )
    assert values(spark.table("over_files"), ID) == ["a", "b"]


def test_reports_reflect_load_merge_and_rescore_without_copying_table(
    spark, warehouse, tmp_path
):
    def write_staging(folder, certificate_id):
        return write_tables(
            tmp_path / folder,
            dpe_staging=[
                make_text_certificate(certificate_id, import_row=1, source_file="f")
            ],
        )

    def get_rental_gain(session, **sources):
        return kpi_rental_gain(session, Inputs("unread", **sources)).first()[0]

    session = new_session(spark)
    warehouse_dir = warehouse.folder
    loading.load_typed_table(session, write_staging("monday", "a"), warehouse_dir)
    assert get_rental_gain(session, warehouse=warehouse_dir) == 10_800
    loading.merge_staging_into_final(
        session, write_staging("tuesday", "b"), warehouse_dir
    )
    scoring.rescore_with_assumptions(
        session, Inputs("unread", warehouse_dir), Assumptions(rent=20), permanent=True
    )
    refresh_dashboard(
        session, Inputs("unread", warehouse_dir), output_dir=warehouse_dir
    )
    scoring.snapshot_priority_view(
        session, Inputs("unread", warehouse_dir), output_dir=warehouse_dir
    )
    assert (
        get_rental_gain(session, view=catalog.PRIORITY_VIEW),
        get_rental_gain(session, copy=warehouse_dir),
    ) == (24_000, 21_600)
    assert (
        get_rental_gain(
            new_session(spark), warehouse=warehouse_dir, view=catalog.PRIORITY_VIEW
        )
        == 24_000
    )
    with pytest.raises(FileNotFoundError):
        get_rental_gain(session, warehouse=str(tmp_path / "mistyped"))


def test_permanent_view_of_catalog_table_persists_across_sessions(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path, dpe_final=[certificate("a")])
    generated_table_name = Path(
        loading.create_typed_table(spark, data_dir).inputFiles()[0]
    ).parent.name
    assert not spark.catalog.tableExists(generated_table_name)
    loading.create_typed_table(spark, data_dir, "lasting", warehouse.folder)
    publish_priority_view(
        new_session(spark),
        Inputs("unread", table="lasting"),
        view="lasting_view",
        permanent=True,
    )
    for sources in ({"view": "lasting_view"}, {"table": "lasting"}):
        assert (
            kpi_rental_gain(new_session(spark), Inputs("unread", **sources)).first()[0]
            == 10_800
        )


@pytest.mark.parametrize(
    ("separator", "encoding"), [(",", "cp1252"), ("\t", "iso-8859-15"), ("|", "UTF8")]
)
def test_extract_files_support_custom_separator_encoding_and_header(
    spark, tmp_path, separator, encoding
):
    lines = ["n°;nom_commune_ban", "a;Œuilly", 'b;"Évry;€"']
    (tmp_path / "extract.txt").write_bytes(
        "\n".join(lines).replace(";", separator).encode(encoding)
    )
    extract_format = ExtractFormat(separator, encoding, {"n°": ID})
    staging_df = loading.load_staging_text(
        spark, "unread", str(tmp_path), form=extract_format
    )
    assert values(staging_df, ID, "nom_commune_ban") == [
        ("a", "Œuilly"),
        ("b", f"Évry{separator}€"),
    ]
    with pytest.raises(ValueError, match="utf-16"):
        ExtractFormat(encoding="utf-16")


def test_read_extracts_uses_per_file_headers_across_splits(spark, tmp_path):
    # Synthetic files with deliberately malformed lines.
    valid_lines = [f"G;{number:04}" for number in range(500)]
    edge_case_lines = [
        'F;"a;""b"""',
        "",
        "F;cut;long",
        'F;st"ray',
        "etiquette_dpe;numero_dpe",
    ]
    (tmp_path / "long +é.csv").write_bytes(
        "\r\n".join(
            ["\ufeffetiquette_dpe;numero_dpe", *valid_lines, *edge_case_lines]
        ).encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"numero_dpe;spare\n z ;x\n")
    )
    (tmp_path / "headless.csv").write_text('"numero_dpe\nlost\n')

    records_df = read_extracts(
        new_session(spark, {"spark.sql.files.maxPartitionBytes": "700"}), str(tmp_path)
    )
    assert records_df.filter("reason IS NULL").orderBy("arrival").select(
        "file_name", ID, LABEL
    ).collect() == [
        *[("long +é.csv", f"{number:04}", "G") for number in range(500)],
        ("long +é.csv", 'a;"b"', "F"),
        ("packed.csv.gz", " z ", None),
    ]
    assert values(
        records_df.filter("reason IS NOT NULL"), "reason", "file_name", "line_text"
    ) == [
        ("broken_quoting", "long +é.csv", 'F;st"ray'),
        ("unreadable_header", "headless.csv", "lost"),
        ("wrong_field_count", "long +é.csv", "F;cut;long"),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(shared_spark):
    with temporary_scratch(shared_spark):
        scratch_file = Path(
            materialize(shared_spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        checkpoint_dir = (
            shared_spark.conf.get("spark.checkpoint.dir", None)
            or shared_spark.sparkContext.getCheckpointDir()
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not scratch_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "table")
