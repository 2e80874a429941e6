"""Check warehouse state after a load succeeds, is rejected, or is interrupted at any write."""

import pytest
from pyspark.sql import functions as F
from hearthplan.analysis import priorities
from hearthplan.loading import changes
from hearthplan.loading.constraints import ConstraintViolation
from hearthplan.plans.dashboard import reload_to_dashboard
from hearthplan.plans.loading import extract_to_priority_table, insert_clean_rows
from hearthplan.schema import AREA, ID, LABEL, STAGING_SCHEMA
from hearthplan.sources import catalog
from hearthplan.sources.reporting_copy import ReportingCopy
from hearthplan.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    stopped_at,
    values,
    watching_shuffles,
)
from tests.tables import (
    certificate,
    create_df,
    make_message,
    make_text_certificate,
    write_tables,
)


def imports(spark, **batches):
    rows = [
        row | {"source_file": source_file}
        for source_file, batch in batches.items()
        for row in batch
    ]
    return create_df(
        spark, "dpe_staging", [row | {"import_row": i} for i, row in enumerate(rows)]
    )


@pytest.mark.parametrize(
    "table", ["staging", "rejected_rows", "certificates", "reporting_copy"]
)
def test_pipeline_rerun_produces_same_tables_after_interrupted_write(
    spark, warehouse, tmp_path, table
):
    portal_rows = [
        make_text_certificate("kept", label="C"),
        make_text_certificate("kept", area="50"),
        make_text_certificate("kept", area="99"),
        make_text_certificate("overlong", commune="x" * 101),
        make_text_certificate("overlong"),
        make_text_certificate(None),
    ]
    data_dir = write_tables(
        tmp_path,
        dpe_portal=[row | {"portal_row": i} for i, row in enumerate(portal_rows)],
    )
    staging = warehouse.table("staging", STAGING_SCHEMA)

    with stopped_at(warehouse.path(table)):
        extract_to_priority_table(spark, data_dir, output_dir=warehouse.folder)
    assert staging.read().count() == (
        5 if table in ("rejected_rows", "certificates") else 0
    )

    ranked_df = extract_to_priority_table(spark, data_dir, output_dir=warehouse.folder)
    assert values(ranked_df, *ranked_df.columns) == [
        ("Aubelle", "75011", "G", 0.5456, 40_000, 10_800, 1)
    ]
    quarantine_df = warehouse.table("rejected_rows").read()
    assert values(quarantine_df, ID, "reason") == [
        (None, "null_id"),
        ("overlong", "too_long"),
    ]
    for loaded_df in (
        warehouse.certificates.read(),
        spark.table(catalog.PRIORITY_VIEW),
        ReportingCopy(warehouse).read(),
    ):
        assert values(loaded_df, ID, AREA) == [("kept", 50)]
    assert staging.read().isEmpty()


def test_incremental_refresh_matches_full_rebuild(spark, warehouse):
    reporting_copy = ReportingCopy(warehouse)
    reporting_copy.replace(
        priorities.scored(
            create_df(spark, "dpe_final", map(certificate, ["gone", "moved", "same"]))
        )
    )
    messages = [
        make_message(1, "gone", 0, withdrawn=True),
        make_message(2, "moved", 0, department="92"),
        make_message(3, "new", 0),
    ]
    feed_df = create_df(spark, "dpe_feed", messages)

    changes_df = changes.refresh_reporting_copy(reporting_copy, feed_df)
    assert values(changes_df, ID, "change_kind") == [
        ("gone", "removed"),
        ("moved", "changed"),
        ("new", "added"),
    ]
    assert changes.refresh_reporting_copy(reporting_copy, feed_df).isEmpty()
    expected_rows = [
        certificate("moved", department="92"),
        certificate("same"),
        certificate("new"),
    ]
    assert_same_rows(
        reporting_copy.read(),
        priorities.scored(create_df(spark, "dpe_final", expected_rows)),
    )
    assert values(reporting_copy.read(["75"]), ID) == ["new", "same"]


def test_late_arriving_message_splits_validity_period(spark, warehouse):
    def record_and_get_periods(*messages):
        history_df = changes.record_history(
            create_df(spark, "dpe_feed", messages), warehouse
        )
        return values(history_df, F.day("valid_from"), F.day("valid_to"), LABEL)

    assert record_and_get_periods(
        make_message(1, "a", 0), make_message(2, "a", 9, withdrawn=True)
    ) == [(1, 10, "G")]
    assert record_and_get_periods(
        make_message(3, "a", 4, label="F"), make_message(1, "a", 0)
    ) == [(1, 5, "G"), (5, 10, "F")]


def test_insert_quarantines_invalid_rows_or_rejects_batch_in_strict_mode(
    spark, warehouse, tmp_path
):
    certificate_ids = ["new", "new", "loaded", None, None, "x" * 51]
    staging_rows = [
        make_text_certificate(numero_dpe, import_row=i, source_file="f")
        for i, numero_dpe in enumerate(certificate_ids)
    ]
    data_dir = write_tables(
        tmp_path, dpe_final=[certificate("loaded")], dpe_staging=staging_rows
    )
    with pytest.raises(
        ConstraintViolation,
        match="already_loaded: 1 rows, null_id: 2 rows, too_long: 1 rows",
    ):
        insert_clean_rows(spark, data_dir, "accounted", warehouse.folder, strict=True)
    assert values(spark.table("accounted"), ID) == ["loaded"]

    assert values(
        insert_clean_rows(spark, data_dir, "accounted", warehouse.folder), ID
    ) == ["loaded", "new"]
    expected_rejects = [
        (2, "already_loaded"),
        (3, "null_id"),
        (4, "null_id"),
        (5, "too_long"),
    ]
    assert (
        values(warehouse.table("rejected_rows").read(), "import_row", "reason")
        == expected_rejects
    )


def test_reload_resumes_after_interruption_and_persists_state_across_runs(
    spark, warehouse, tmp_path
):
    def reload_and_get_rents(run_name, numero_dpe):
        tables = {
            "dpe_final": [certificate("a")],
            "dpe_staging": [make_text_certificate(numero_dpe, import_row=1)],
        }
        dashboard_df = reload_to_dashboard(
            spark,
            write_tables(tmp_path / run_name, **tables),
            output_dir=warehouse.folder,
        )
        return dict(
            values(
                dashboard_df.filter("visual = 'cards'"), "stage", "gain_financier_total"
            )
        )

    with stopped_at(warehouse.path("reporting_copy"), skip=1):
        reload_and_get_rents("stopped", "b")
    assert reload_and_get_rents("monday", "b") == {
        "initial": 10_800,
        "merged": 21_600,
        "rescored": 24_000,
    }
    assert reload_and_get_rents("tuesday", "c") == {
        "initial": 24_000,
        "merged": 36_000,
        "rescored": 36_000,
    }


def read_new_rows(spark, directory, previous_files):
    return spark.read.parquet(*map(str, list_parquet_files(directory) - previous_files))


def test_refresh_rewrites_only_affected_department_partitions(strained, tmp_path):
    reporting_copy = ReportingCopy(Warehouse(strained, str(tmp_path)))
    certificates = [
        certificate(numero_dpe, department=code)
        for numero_dpe, code in zip("abcd", ["75", "92", "93", "93"])
    ]
    reporting_copy.replace(
        priorities.scored(create_df(strained, "dpe_final", certificates))
    )
    files_before, feed_df = list_parquet_files(tmp_path), create_df(
        strained, "dpe_feed", [make_message(1, "a", 0, department="92")]
    )
    with watching_shuffles(strained) as shuffles:
        changes.refresh_reporting_copy(reporting_copy, feed_df)
    assert not shuffles and files_before < list_parquet_files(tmp_path)
    assert {
        file.parent.name for file in list_parquet_files(tmp_path) - files_before
    } == {"department=is-75", "department=is-92"}
    assert values(reporting_copy.read(["75", "92"]), ID, "code_departement_ban") == [
        ("a", "92"),
        ("b", "92"),
    ]
    files_before = list_parquet_files(tmp_path)
    changes.refresh_reporting_copy(reporting_copy, feed_df)
    assert (
        list_parquet_files(tmp_path) == files_before
        and reporting_copy.read().count() == 4
    )


def test_history_appends_only_new_messages_and_shortened_periods(spark, warehouse):
    messages = [make_message(i, "ab"[i % 2], 10 * i) for i in range(8)]
    changes.record_history(create_df(spark, "dpe_feed", messages), warehouse)
    files_before = list_parquet_files(warehouse.folder)
    changes.record_history(create_df(spark, "dpe_feed", messages), warehouse)
    assert list_parquet_files(warehouse.folder) == files_before
    changes.record_history(
        create_df(spark, "dpe_feed", [*messages, make_message(99, "a", 25)]), warehouse
    )
    assert values(
        read_new_rows(spark, warehouse.folder, files_before), "message_id"
    ) == [2, 99]
