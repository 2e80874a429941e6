"""Apply the change feed, in which each message is a full-row upsert or a withdrawal of a certificate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import with_metrics
from hearthplan.functions.scoring import is_scorable
from hearthplan.loading.constraints import accepted, with_rejection_reason
from hearthplan.operators.ordered import (
    with_window_columns,
    first_row_per_group,
    next_value,
)
from hearthplan.operators.skew import lookup_join, split_by_candidate_keys
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import AREA, CONSUMPTION, ID, LABEL, SCORE, SCORED_SCHEMA
from hearthplan.sources.reporting_copy import ReportingCopy
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import Warehouse


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per id by event time, not arrival order. The highest message id breaks ties."""
    return first_row_per_group(
        messages, [ID], [F.desc("changed_at"), F.desc("message_id")]
    )


def refresh_reporting_copy(
    reporting_copy: ReportingCopy,
    feed: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Apply the feed to the reporting copy and return the dwellings added, removed or changed.

    Only certificates in the feed are rescored, and only departments with a changed certificate
    are rewritten.
    """
    scored_row = F.struct(*SCORED_SCHEMA.names)
    latest_df = with_metrics(
        get_latest_messages(accepted(with_rejection_reason(feed))), assumptions
    )
    after_df = materialize(
        latest_df.select(
            ID, F.when(~F.col("withdrawn") & is_scorable(), scored_row).alias("after")
        )
    )
    before_df = split_by_candidate_keys(reporting_copy.read(), after_df, ID)[0].select(
        ID, scored_row.alias("before")
    )
    changes = materialize(
        after_df.join(before_df, ID, "left").filter("NOT before <=> after")
    )
    reporting_copy.exchange(
        *[
            changes.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("before", "after")
        ]
    )
    change_kind = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .otherwise("changed")
    )
    return changes.select(
        ID,
        change_kind.alias("change_kind"),
        F.col(f"before.{SCORE}").alias("score_before"),
        F.col(f"after.{SCORE}").alias("score_after"),
    )


def record_history(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge messages into the SCD Type 2 history table and return every version with its validity period.

    The table also retains withdrawals and superseded messages, so a late-arriving message still splits
    the correct period. Only new messages and the periods they shorten are written.
    """
    versions = feed.filter(F.col(ID).isNotNull()).select(
        "message_id",
        ID,
        F.col("changed_at").alias("valid_from"),
        "withdrawn",
        LABEL,
        AREA,
        CONSUMPTION,
    )
    history = warehouse.keyed_table(
        "history",
        versions.withColumn("valid_to", F.col("valid_from")).schema,
        "message_id",
    )
    versions = versions.dropDuplicates(["message_id"])
    if not history.exists():
        history.replace(_with_validity_periods(versions))
    elif not (
        new_versions := materialize(
            versions.join(history.of(versions), "message_id", "anti")
        )
    ).isEmpty():
        affected_keys = lookup_join(
            history.read().select("message_id", ID),
            new_versions.select(ID).distinct(),
            [ID],
            "semi",
        )
        stored_versions = (
            history.of(affected_keys)
            .withColumn("stored", F.struct("valid_to"))
            .drop("valid_to")
        )
        periods = _with_validity_periods(
            materialize(
                stored_versions.unionByName(new_versions, allowMissingColumns=True)
            )
        )
        history.append(periods.filter("NOT stored <=> struct(valid_to)"))
    periods = history.read().filter("NOT withdrawn AND NOT valid_to <=> valid_from")
    return periods.select(
        ID, "valid_from", "valid_to", "message_id", LABEL, AREA, CONSUMPTION
    )


def _with_validity_periods(versions: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the next version's ``valid_from``.

    A message superseded at the same timestamp gets a zero-length period.
    """
    return with_window_columns(
        versions, [ID], ["valid_from", "message_id"], valid_to=next_value("valid_from")
    )
