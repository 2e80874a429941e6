"""Match completed works to the replacement certificates issued afterwards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from hearthplan.functions.dates import MICROS_PER_DAY
from hearthplan.operators.skew import salted_join
from hearthplan.schema import ID, LABEL, REPLACED_ID, build_schema
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import TableFolder, Warehouse
from hearthplan.streaming.batches import start_foreach_batch

# A completed work or a message that may confirm one: event id, certificate id and event time in epoch microseconds.
_EVENT_SCHEMA = build_schema(
    {
        "is_work": BooleanType(),
        "key": LongType(),
        ID: StringType(),
        "at": LongType(),
        LABEL: StringType(),
    }
)
_MATCH_SCHEMA = build_schema(
    {
        "work_id": LongType(),
        "message_id": LongType(),
        "new_label": StringType(),
        "wait_days": IntegerType(),
    }
)


def _get_tables(warehouse: Warehouse) -> tuple[TableFolder, TableFolder]:
    return warehouse.table("works_and_followers", _EVENT_SCHEMA), warehouse.table(
        "confirmations", _MATCH_SCHEMA
    )


def confirm_works(
    works: DataFrame,
    feed: DataFrame,
    warehouse: Warehouse,
    within_days: int = 180,
    every: str | None = None,
) -> StreamingQuery:
    """Append a match whenever a message replaces a certificate within ``within_days`` after its works complete.

    Either side may arrive first, and the other may be arbitrarily late, so a watermarked join would
    drop events. Both sides are therefore stored in a table, from which each batch reads only the time
    range that its own rows can match.
    """
    window_micros = within_days * MICROS_PER_DAY
    events_table, matches_table = _get_tables(warehouse)
    work_events_df = works.select(
        F.lit(True), "work_id", ID, F.unix_micros("completed_at"), F.lit(None)
    )
    issued_df = feed.filter("NOT withdrawn")
    message_events_df = issued_df.select(
        F.lit(False), "message_id", REPLACED_ID, F.unix_micros("changed_at"), LABEL
    )
    events_df = (
        work_events_df.union(message_events_df)
        .toDF(*_EVENT_SCHEMA.names)
        .dropna(subset=[ID, "at"])
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        start, end = batch_df.agg(
            F.min("at") - window_micros, F.max("at") + window_micros
        ).first()
        history_df = events_table.read().filter(F.col("at").between(start, end))
        new_events_df = materialize(
            batch_df.distinct().join(history_df, ["is_work", "key"], "anti")
        )
        new_work_matches_df = _match_works_to_messages(
            new_events_df, history_df.unionByName(new_events_df), window_micros
        )
        matches_table.append(
            new_work_matches_df.union(
                _match_works_to_messages(history_df, new_events_df, window_micros)
            ),
            tag,
        )
        events_table.append(new_events_df, tag)

    return start_foreach_batch(
        events_df, process_batch, warehouse, "confirmations", every
    )


def confirmations(warehouse: Warehouse) -> DataFrame:
    """Return one row per work and confirming message, or a single row with nulls for an unconfirmed work."""
    events_df, matches_df = (table.read() for table in _get_tables(warehouse))
    works_df = events_df.filter("is_work").select(F.col("key").alias("work_id"))
    unmatched_df = works_df.join(
        matches_df.select("work_id").distinct(), "work_id", "anti"
    )
    return matches_df.unionByName(unmatched_df, allowMissingColumns=True)


def _match_works_to_messages(
    work_source_df: DataFrame, message_source_df: DataFrame, window_micros: int
) -> DataFrame:
    """Join on certificate id and time bucket, so each work is compared only with messages close in time."""

    def floor_to_bucket(event_time: Column) -> Column:
        return event_time - F.pmod(event_time, F.lit(window_micros + 1))

    event_time = F.col("at")
    candidate_buckets = F.array_distinct(
        F.array(
            floor_to_bucket(event_time), floor_to_bucket(event_time + window_micros)
        )
    )
    works_df = work_source_df.filter("is_work").select(
        ID, "key", event_time, F.explode(candidate_buckets)
    )
    messages_df = message_source_df.filter("NOT is_work").select(
        ID, "key", event_time, LABEL, floor_to_bucket(event_time).alias("stretch")
    )
    return (
        salted_join(
            works_df.toDF(ID, "work_id", "completed", "stretch"),
            messages_df,
            [ID, "stretch"],
        )
        .filter((event_time - F.col("completed")).between(0, window_micros))
        .selectExpr(
            "work_id", "key", LABEL, f"int((at - completed) div {MICROS_PER_DAY})"
        )
        .toDF(*_MATCH_SCHEMA.names)
    )
