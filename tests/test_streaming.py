"""Test streaming jobs across batches and mid-batch failures against their reference SQL over the full input."""

import math
from functools import partial

import pyarrow.parquet as pq
import pytest

from hearthplan.plans import feed
from hearthplan.schema import FEED_SCHEMA, ID
from hearthplan.session import REPLAY_ROWS, TABLE_FOLDERS
from hearthplan.sources.arrivals import Inbox, read_arrivals
from hearthplan.sources.warehouse import Warehouse
from hearthplan.streaming import figures, monitors
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    new_session,
    run_sql,
    get_reference_sql,
    stopped_at,
    values,
    watching_shuffles,
)
from tests.tables import (
    EdgeCaseTables,
    create_arrow_table,
    certificate,
    create_df,
    make_message,
    make_text_certificate,
    write_tables,
)

# Each case: the job, its streaming source tables with their arrival-order column (if any), and the last table it writes.
STREAMING_JOB_CASES = [
    (feed.stream_load_first_seen, {"dpe_staging": "import_row"}, "certificates"),
    (feed.stream_upsert_certificates, {"dpe_feed": None}, "accepted_changes"),
    (feed.stream_score_messages, {"dpe_feed": None}, "scored_messages"),
    (feed.stream_dashboard_kpis, {"dpe_feed": None}, "counted_states"),
    (feed.stream_weekly_intake, {"dpe_feed": None}, "weekly_intake"),
    (feed.stream_label_alerts, {"dpe_feed": "sent_at"}, "known_labels"),
    (
        feed.stream_works_confirmation,
        {"dpe_feed": None, "renovations": None},
        "works_and_followers",
    ),
]


def split_into_three_batches(rows, order_col):
    if order_col is None:
        return [rows[batch_id::3] for batch_id in range(3)]
    sort_keys = sorted({row[order_col] for row in rows})
    return [
        [
            row
            for row in rows
            if sort_keys.index(row[order_col]) * 3 // len(sort_keys) == batch_id
        ]
        for batch_id in range(3)
    ]


@pytest.mark.parametrize(
    ("job", "streamed", "last_table"),
    STREAMING_JOB_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_JOB_CASES],
)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, warehouse, tmp_path, job, streamed, last_table
):
    tables = EdgeCaseTables(seed=2).all()
    batches_by_table = {
        name: split_into_three_batches(tables.pop(name), order_col)
        for name, order_col in streamed.items()
    }
    data_dir = write_tables(tmp_path, **tables)
    replay_options = {"deliveries": 1} if any(streamed.values()) else {}
    run_job = partial(
        job, spark, data_dir, output_dir=warehouse.folder, **replay_options
    )

    for batch_id in range(3):
        for name, batches in batches_by_table.items():
            pq.write_table(
                create_arrow_table(name, batches[batch_id]),
                tmp_path / f"{name}.parquet" / f"arrival-{batch_id}.parquet",
            )
        if batch_id > 0:
            with stopped_at(warehouse.path(last_table), written=batch_id == 2):
                run_job()
        result_df = run_job()
    assert_same_rows(result_df, run_sql(get_reference_sql(job), data_dir))


def test_backlog_is_processed_in_bounded_batches(strained, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dpe_feed=[
            make_message(1, "a", 0),
            make_message(1, "a", 0),
            make_message(2, "b", 0),
        ],
    )
    warehouse = Warehouse(strained)
    assert values(
        feed.stream_score_messages(strained, data_dir, output_dir=warehouse.folder),
        "message_id",
    ) == [1, 2]
    assert len(monitors.scored_messages(warehouse).folders()) == 2


def test_resumed_replay_includes_new_message_at_last_processed_timestamp(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path, dpe_feed=[make_message(1, "a", 0, label="G")])
    run_job = partial(
        feed.stream_label_alerts,
        spark,
        data_dir,
        deliveries=1,
        output_dir=warehouse.folder,
    )
    assert run_job().isEmpty()
    pq.write_table(
        create_arrow_table("dpe_feed", [make_message(2, "a", 0, label="C")]),
        tmp_path / "dpe_feed.parquet" / "later",
    )
    assert values(run_job(), "label_before", "label_after") == [("G", "C")]


def test_invalid_rows_are_quarantined_with_reason(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dpe_feed=[
            make_message(1, None, 0),
            make_message(2, "long", 0, label="x" * 11),
            make_message(3, "sound", 0),
        ],
        dpe_staging=[
            {"import_row": 1, ID: "long", "etiquette_dpe": "x" * 11},
            {"import_row": 2, ID: "long"},
        ],
    )
    assert feed.stream_load_first_seen(
        spark, data_dir, output_dir=warehouse.folder
    ).isEmpty()
    assert values(
        warehouse.table("rejected_arrivals").read(), "import_row", "reason"
    ) == [(1, "too_long")]

    assert values(
        feed.stream_upsert_certificates(spark, data_dir, warehouse.folder), ID
    ) == ["sound"]
    rejected_df = warehouse.table("rejected_messages").read()
    assert values(rejected_df, "message_id", "reason") == [
        (1, "null_id"),
        (2, "too_long"),
    ]


def test_running_query_updates_kpis_per_batch_and_recovers_from_extreme_area(
    spark, warehouse
):
    inbox = Inbox(spark, warehouse.path("inbox"))
    stream_df = read_arrivals(spark, inbox.path, FEED_SCHEMA)
    query = figures.track_key_figures(stream_df, warehouse, every="100 milliseconds")

    def process_message(message):
        inbox.append(create_df(spark, "dpe_feed", [message]))
        query.processAllAvailable()
        return values(figures.live_figures(warehouse), "etiquette_dpe", "budget_total")

    try:
        assert process_message(make_message(1, "a", 1)) == [("G", 40_000)]
        assert process_message(make_message(2, "a", 2, label="F")) == [("F", 25_000)]
        assert process_message(make_message(3, "a", 4, withdrawn=True)) == []
        assert process_message(make_message(4, "a", 3)) == []
        assert process_message(make_message(5, "b", 0, area=0.0001)) == [("G", 0.08)]
        assert process_message(make_message(6, "absurd", 0, area=1e30)) == [("G", 8e32)]
        assert process_message(make_message(7, "worse", 0, area=1e308)) == [
            ("G", math.inf)
        ]
        assert process_message(make_message(8, "worse", 1, withdrawn=True)) == [
            ("G", 8e32)
        ]
        assert process_message(make_message(9, "absurd", 1, withdrawn=True)) == [
            ("G", 0.08)
        ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job",
    [feed.stream_load_first_seen, feed.stream_label_alerts, feed.stream_weekly_intake],
)
def test_resumed_stream_processes_late_rows_and_ignores_duplicates(
    spark, warehouse, tmp_path, job
):
    def make_staging_row(import_row, numero_dpe, **overrides):
        return make_text_certificate(
            numero_dpe,
            area=str(import_row),
            import_row=import_row,
            source_file="f",
            **overrides,
        )

    initial_rows = {
        "dpe_staging": [
            make_staging_row(1, "a"),
            make_staging_row(10, "b"),
            make_staging_row(12, "c"),
        ],
        "dpe_feed": [
            make_message(1, "x", 1, label="C"),
            make_message(2, "y", 300, label="D"),
        ],
    }
    late_rows = {
        "dpe_staging": [
            make_staging_row(5, "new"),
            make_staging_row(6, "b"),
            make_staging_row(7, "c", label="x" * 11),
            make_staging_row(1, "a"),
        ],
        "dpe_feed": [
            make_message(3, "z", 5, label="B"),
            make_message(1, "x", 1, label="C"),
        ],
    }
    data_dir = write_tables(
        tmp_path,
        dpe_final=[certificate(numero_dpe) for numero_dpe in "xyz"],
        **initial_rows,
    )
    job(spark, data_dir, output_dir=warehouse.folder)
    for name, rows in late_rows.items():
        pq.write_table(
            create_arrow_table(name, rows),
            tmp_path / f"{name}.parquet" / "later.parquet",
        )
    assert_same_rows(
        job(spark, data_dir, output_dir=warehouse.folder),
        run_sql(get_reference_sql(job), data_dir),
    )


def test_weekly_intake_deduplicates_without_watermark(spark, warehouse):
    inbox = Inbox(spark, warehouse.path("inbox"))
    inbox.append(create_df(spark, "dpe_feed", [make_message(1, "a", 0)]))
    query = monitors.count_weekly_intake(
        read_arrivals(spark, inbox.path, FEED_SCHEMA), warehouse
    )
    query.awaitTermination()
    assert "watermark" not in query.lastProgress.eventTime
    assert "dedupe" in [
        state.operatorName for state in query.lastProgress.stateOperators
    ]


def test_long_replay_uses_small_batches_and_compacts_output(spark, tmp_path):
    session = new_session(
        spark,
        {REPLAY_ROWS: "1", TABLE_FOLDERS: "2", "spark.sql.shuffle.partitions": "2"},
    )
    messages = [make_message(i, "a", i, label="GC"[i % 2]) for i in range(8)]
    data_dir = write_tables(tmp_path, dpe_feed=messages)
    warehouse = Warehouse(session)
    alerts_df = feed.stream_label_alerts(session, data_dir, output_dir=warehouse.folder)
    assert values(alerts_df, "message_id") == list(range(1, 8))
    assert len(warehouse.table("inbox/feed").folders()) == 4
    assert all(
        len(warehouse.table(name).folders()) <= 2
        for name in ("label_alerts", "known_labels")
    )


@pytest.mark.parametrize(
    "job",
    [
        partial(feed.stream_load_first_seen, deliveries=1),
        partial(feed.stream_label_alerts, deliveries=1),
        feed.stream_upsert_certificates,
        feed.stream_score_messages,
        feed.stream_dashboard_kpis,
    ],
)
def test_batch_does_not_shuffle_stored_state_and_idle_run_writes_nothing(
    spark, warehouse, tmp_path, job
):
    session = new_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    tables = {
        "dpe_feed": [make_message(1, "a", 0)],
        "dpe_staging": [make_text_certificate("a", import_row=1)],
    }
    data_dir = write_tables(tmp_path, dpe_final=[certificate("loaded")], **tables)
    job(session, data_dir, output_dir=warehouse.folder)
    for name, row in {
        "dpe_feed": make_message(2, "a", 1),
        "dpe_staging": make_text_certificate("b", import_row=2),
    }.items():
        pq.write_table(
            create_arrow_table(name, [row]),
            tmp_path / f"{name}.parquet" / "later.parquet",
        )
    with watching_shuffles(session) as shuffled_tables:
        job(session, data_dir, output_dir=warehouse.folder)
    # Allowed shuffles: inbox and archive keys are compared once per run; the ledger has one row per department and label.
    assert shuffled_tables <= {"imports", "feed", "ledger"}
    files_before = list_parquet_files(warehouse.folder)
    job(session, data_dir, output_dir=warehouse.folder)
    assert list_parquet_files(warehouse.folder) == files_before
