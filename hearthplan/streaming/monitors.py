"""Change feed monitoring: per-message scores and weekly message counts."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from hearthplan.analysis.priorities import scorable, with_metrics
from hearthplan.functions.dates import MICROS_PER_DAY, micros_between, utc_date
from hearthplan.functions.scoring import is_poor_label
from hearthplan.loading.cleaning import filter_to_scope
from hearthplan.policy import PARIS_REGION, DEFAULT_ASSUMPTIONS, Assumptions, Scope
from hearthplan.schema import (
    DEPARTMENT,
    METRIC_COLUMNS,
    ID,
    LABEL,
    get_feed_column_types,
    build_schema,
)
from hearthplan.sources.warehouse import TableFolder, Warehouse
from hearthplan.streaming.batches import start_foreach_batch

_SCORED_MESSAGE_SCHEMA = build_schema(
    get_feed_column_types("message_id", ID, "changed_at", DEPARTMENT, LABEL)
    | dict.fromkeys(METRIC_COLUMNS, DoubleType())
)
_WEEKLY_INTAKE_SCHEMA = build_schema(
    {"week_start": DateType(), DEPARTMENT: StringType()}
    | dict.fromkeys(["n_on_time", "n_poor", "n_late"], LongType())
)


def scored_messages(warehouse: Warehouse) -> TableFolder:
    return warehouse.table("scored_messages", _SCORED_MESSAGE_SCHEMA)


def score_messages(
    feed: DataFrame,
    warehouse: Warehouse,
    scope: Scope = PARIS_REGION,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Score each in-scope message once and append it to :func:`scored_messages`.

    Duplicates may arrive at any time, so the state store retains the id of every scored message.
    """
    output_table = scored_messages(warehouse)
    eligible_df = scorable(filter_to_scope(feed, scope)).filter(
        ~F.col("withdrawn") & F.col(ID).isNotNull()
    )
    scored_df = _deduplicate_messages(
        with_metrics(eligible_df, assumptions).select(*_SCORED_MESSAGE_SCHEMA.names)
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if output_table.has(tag):
            # Spark commits streaming state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            output_table.append(batch_df, tag)

    return start_foreach_batch(
        scored_df, process_batch, warehouse, "scored_messages", every
    )


def weekly_intake(warehouse: Warehouse) -> TableFolder:
    return warehouse.table("weekly_intake", _WEEKLY_INTAKE_SCHEMA)


def count_weekly_intake(
    feed: DataFrame,
    warehouse: Warehouse,
    late_after_days: float = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`weekly_intake`: counts of on-time, on-time F or G, and late messages per department and UTC week.

    Late messages are counted rather than dropped, so no week is ever finalized. The state holds one row
    per week and department, plus the id of every message.
    """
    is_late = micros_between("changed_at", "sent_at") > round(
        late_after_days * MICROS_PER_DAY
    )
    week_start = F.trunc(utc_date("changed_at"), "week")
    messages_df = feed.filter("NOT withdrawn").select(
        "message_id",
        week_start.alias("week_start"),
        DEPARTMENT,
        is_poor_label().alias("poor"),
        is_late.alias("late"),
    )
    counts_df = (
        _deduplicate_messages(messages_df)
        .groupBy("week_start", DEPARTMENT)
        .agg(
            F.count_if(~F.col("late")).alias("n_on_time"),
            F.count_if(~F.col("late") & F.col("poor")).alias("n_poor"),
            F.count_if("late").alias("n_late"),
        )
    )
    output_table = weekly_intake(warehouse)

    # Every batch contains all the counts, so the write is idempotent. Do not skip a replayed batch by
    # its tag: Spark commits streaming state only when the batch is consumed.
    def process_batch(batch_df: DataFrame, tag: str) -> None:
        output_table.replace(batch_df)
        output_table.prune(keep=2)

    return start_foreach_batch(
        counts_df,
        process_batch,
        warehouse,
        "weekly_intake",
        every,
        output_mode="complete",
    )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Drop duplicate messages, however late they arrive. There is no watermark, so ids are never evicted from state.

    Each Arrow batch is deduplicated before the shuffle, which would otherwise send all copies of a message to one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates(["message_id"])
