"""Incremental and streaming jobs.

Each ``stream_`` job runs a streaming query until all available data is processed, then returns its output.
Rerunning with the same ``output_dir`` processes only the rows added since the last run. The two jobs that
require ordered input replay the table in ``deliveries`` batches; the others stream its files in place.
To run a query continuously, start it directly from :mod:`hearthplan.streaming`.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.analysis import priorities, trends
from hearthplan.loading import changes
from hearthplan.policy import PARIS_REGION, DEFAULT_ASSUMPTIONS, Assumptions, Scope
from hearthplan.schema import FEED_SCHEMA, FINISHED_WORKS_SCHEMA, STAGING_SCHEMA
from hearthplan.sources.arrivals import Inbox, replay_in_order
from hearthplan.sources.reporting_copy import ReportingCopy
from hearthplan.sources.tables import DataDir, read_table, read_tables, stream_table
from hearthplan.sources.warehouse import Warehouse
from hearthplan.streaming import alerts, confirmations, figures, loads, monitors


def _read_feed_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return stream_table(spark, data_dir, "dpe_feed", FEED_SCHEMA)


def certificate_history(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each certificate so that past reports can be audited.

    Returns one row per version, valid until the next change or withdrawal. Rerunning with the same
    ``output_dir`` places late-arriving messages in the correct validity period.
    """
    return changes.record_history(
        read_table(spark, data_dir, "dpe_feed"), Warehouse(spark, output_dir)
    )


def key_figures_by_month(
    spark: SparkSession,
    data_dir: DataDir,
    first_month: date = date(2024, 1, 1),
    months: int = 24,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the five KPIs per department as of each past month end."""
    tables = read_tables(spark, data_dir, "dpe_final", "dpe_feed")
    return trends.monthly_kpis(*tables, first_month, months, assumptions)


def snapshot_delta_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the reporting copy from the change feed without rescoring every dwelling.

    Returns the dwellings that were added, removed or changed on the dashboard, with their scores before
    and after the refresh.
    """
    certificates_df, feed_df = read_tables(spark, data_dir, "dpe_final", "dpe_feed")
    reporting_copy = ReportingCopy(Warehouse(spark, output_dir))
    if not reporting_copy.exists():
        reporting_copy.replace(priorities.scored(certificates_df, assumptions))
    return changes.refresh_reporting_copy(reporting_copy, feed_df, assumptions)


def stream_load_first_seen(
    spark: SparkSession,
    data_dir: DataDir,
    deliveries: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Append incoming staging rows to the typed table, keeping only the first occurrence of each ID.

    Returns the appended rows. If the first row for an ID is invalid, it is quarantined and later rows
    with that ID are still ignored.
    """
    staging_df, certificates_df = read_tables(
        spark, data_dir, "dpe_staging", "dpe_final"
    )
    warehouse = Warehouse.starting_from(certificates_df, output_dir)
    inbox = Inbox(spark, warehouse.path("inbox/imports"), STAGING_SCHEMA)
    start_query = partial(loads.load_first_seen, warehouse=warehouse)
    replay_in_order(
        staging_df, "import_row", F.col("import_row"), inbox, start_query, deliveries
    )
    return loads.read_first_seen_rows(warehouse)


def stream_upsert_certificates(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert the streaming change feed into the typed table and return the table.

    The latest change by event time takes precedence, regardless of arrival order. Messages with a missing
    ID or text exceeding the maximum length are quarantined.
    """
    warehouse = Warehouse.starting_from(
        read_table(spark, data_dir, "dpe_final"), output_dir
    )
    loads.apply_changes(
        _read_feed_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.certificates.read()


def stream_score_messages(
    spark: SparkSession,
    data_dir: DataDir,
    scope: Scope = PARIS_REGION,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each incoming in-scope certificate with its cost, gains and score.

    Each correction produces its own row; redelivered messages are deduplicated.
    """
    warehouse = Warehouse(spark, output_dir)
    monitors.score_messages(
        _read_feed_stream(spark, data_dir), warehouse, scope, assumptions
    ).awaitTermination()
    return monitors.scored_messages(warehouse).read()


def stream_dashboard_kpis(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the five KPIs by department and label for the certificates in the feed.

    Only the latest state of each certificate is aggregated, so a correction replaces its contribution and
    a withdrawal removes it.
    """
    warehouse = Warehouse(spark, output_dir)
    figures.track_key_figures(
        _read_feed_stream(spark, data_dir), warehouse, assumptions
    ).awaitTermination()
    return figures.live_figures(warehouse)


def stream_weekly_intake(
    spark: SparkSession,
    data_dir: DataDir,
    late_after_days: float = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor feed volume and late arrivals by department and event-time week.

    Counts on-time messages, on-time messages labelled F or G, and messages sent more than
    ``late_after_days`` days after the change. Withdrawals are excluded.
    """
    warehouse = Warehouse(spark, output_dir)
    monitors.count_weekly_intake(
        _read_feed_stream(spark, data_dir), warehouse, late_after_days
    ).awaitTermination()
    return monitors.weekly_intake(warehouse).read()


def stream_label_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    deliveries: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit a landlord alert when a label change affects whether, or until when, a dwelling may be let.

    Returns one row per message that changes a known label from or to F or G. Out-of-order messages older
    than one already accepted for the same certificate are ignored.
    """
    feed_df, certificates_df = read_tables(spark, data_dir, "dpe_feed", "dpe_final")
    warehouse = Warehouse(spark, output_dir)
    inbox = Inbox(spark, warehouse.path("inbox/feed"), FEED_SCHEMA)
    start_query = partial(
        alerts.raise_label_alerts, certificates=certificates_df, warehouse=warehouse
    )
    replay_in_order(
        feed_df, "message_id", F.unix_micros("sent_at"), inbox, start_query, deliveries
    )
    return alerts.label_alerts(warehouse).read()


def stream_works_confirmation(
    spark: SparkSession,
    data_dir: DataDir,
    within_days: int = 180,
    output_dir: str | None = None,
) -> DataFrame:
    """Match completed renovations to the replacement certificates required to lift the letting ban.

    Returns one row per renovation and replacement certificate issued within ``within_days`` days of
    completion. A renovation with no match yet has a single row with null certificate columns.
    """
    warehouse = Warehouse(spark, output_dir)
    renovations_df = stream_table(spark, data_dir, "renovations", FINISHED_WORKS_SCHEMA)
    confirmations.confirm_works(
        renovations_df, _read_feed_stream(spark, data_dir), warehouse, within_days
    ).awaitTermination()
    return confirmations.confirmations(warehouse)
