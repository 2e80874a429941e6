"""Alerts for corrections that move a certificate into, out of or between labels subject to a rental ban."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from hearthplan.functions.scoring import is_poor_label
from hearthplan.operators.ordered import (
    with_window_columns,
    first_row_per_group,
    preceding_max,
)
from hearthplan.policy import LABELS
from hearthplan.schema import ID, LABEL, get_feed_column_types, build_schema
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import TableFolder, Warehouse
from hearthplan.streaming.batches import start_foreach_batch

_VERSION_COLUMNS = ["changed_at", "sent_at", "message_id"]
_LABEL_STATE_SCHEMA = build_schema(get_feed_column_types(ID, *_VERSION_COLUMNS, LABEL))
_ALERT_SCHEMA = build_schema(
    get_feed_column_types("message_id", ID, "changed_at")
    | {"label_before": StringType(), "label_after": StringType()}
)


def label_alerts(warehouse: Warehouse) -> TableFolder:
    return warehouse.table("label_alerts", _ALERT_SCHEMA)


def raise_label_alerts(
    feed: DataFrame,
    certificates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append alerts to :func:`label_alerts`. On the first run, ``certificates`` provides the initial labels.

    Messages are processed in arrival order: by batch, then by ``sent_at``. A message that took effect
    before an already accepted one is stale and ignored. The previous label is therefore that of the
    preceding message with the highest version, a running maximum that needs no loop over messages.
    """
    state_table = warehouse.keyed_table("known_labels", _LABEL_STATE_SCHEMA)
    alerts_table = label_alerts(warehouse)
    has_id_and_label = F.col(ID).isNotNull() & F.col(LABEL).isin(*LABELS)
    if not state_table.exists():
        initial_labels_df = certificates.filter(has_id_and_label).select(ID, LABEL)
        state_table.replace(
            state_table.read().unionByName(initial_labels_df, allowMissingColumns=True)
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        messages_df = (
            batch_df.filter(has_id_and_label & ~F.col("withdrawn"))
            .select(*_LABEL_STATE_SCHEMA.names)
            .distinct()
        )
        state_df = state_table.of(batch_df).withColumn("new", F.lit(False))
        labels_df = materialize(
            state_df.unionByName(messages_df.withColumn("new", F.lit(True)))
        )
        alerts_table.append(_build_alerts(labels_df), tag)
        state_table.append(
            first_row_per_group(
                labels_df, [ID], [*map(F.desc, _VERSION_COLUMNS), "new"]
            ).filter("new"),
            tag,
        )

    return start_foreach_batch(feed, process_batch, warehouse, "label_alerts", every)


def _build_alerts(labels_df: DataFrame) -> DataFrame:
    """Build label change alerts. Any message supersedes an unversioned initial label; duplicates tie and are ignored."""
    versioned_label = F.struct(*_VERSION_COLUMNS, LABEL)
    return (
        with_window_columns(
            labels_df,
            [ID],
            ["new", "sent_at", "message_id"],
            before=preceding_max(versioned_label),
        )
        .filter(F.col("new") & (versioned_label > F.col("before")))
        .select("message_id", ID, "changed_at", f"before.{LABEL}", LABEL)
        .toDF(*_ALERT_SCHEMA.names)
        .filter("label_before != label_after")
        .filter(is_poor_label("label_before") | is_poor_label("label_after"))
    )
