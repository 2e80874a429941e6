"""Incremental loads into the typed table from streaming imports and the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthplan.loading.changes import get_latest_messages
from hearthplan.loading.cleaning import convert_types, deduplicate_keep_first
from hearthplan.loading.constraints import (
    accepted,
    get_rejected_rows,
    with_rejection_reason,
)
from hearthplan.loading.loads import typed_rows
from hearthplan.schema import (
    ID,
    STAGING_SCHEMA,
    get_feed_column_types,
    build_schema,
    with_text_column,
)
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import KeyedTable, Warehouse
from hearthplan.streaming.batches import start_foreach_batch

_VALIDATED_IMPORT_SCHEMA = with_text_column(STAGING_SCHEMA, "reason")


def _get_first_seen_table(warehouse: Warehouse) -> KeyedTable:
    """Return the state table holding the first row seen for each id and the tag of its batch."""
    return warehouse.keyed_table(
        "first_imports", with_text_column(_VALIDATED_IMPORT_SCHEMA, "batch")
    )


def load_first_seen(
    imports: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load the first row for each id, ordered by ``import_row``, into the typed table.

    Duplicates are detected no matter how late they arrive. An out-of-order row with a lower
    ``import_row`` replaces the row previously selected for its id.
    """
    target_table = warehouse.certificates
    first_seen_table = _get_first_seen_table(warehouse)
    quarantine_table = warehouse.table("rejected_arrivals", _VALIDATED_IMPORT_SCHEMA)
    has_id = F.col(ID).isNotNull()

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        seen_df = first_seen_table.of(batch_df).select(
            ID, F.struct("import_row", "batch").alias("seen")
        )
        loaded_df = target_table.of(batch_df).select(ID, F.lit(True).alias("loaded"))
        # A replayed batch finds its own rows in the first-seen table and must select them again.
        is_first_row = (F.col("import_row") < F.col("seen.import_row")) | (
            F.col("seen.batch") == tag
        )
        first_rows_df = (
            deduplicate_keep_first(batch_df.filter(has_id), "import_row")
            .join(seen_df, ID, "left")
            .join(loaded_df, ID, "left")
            .filter(F.coalesce(is_first_row, F.col("loaded").isNull()))
            .drop("seen", "loaded")
        )
        validated_df = materialize(
            with_rejection_reason(first_rows_df.unionByName(batch_df.filter(~has_id)))
        )
        quarantine_table.append(get_rejected_rows(validated_df), tag)
        first_seen_table.append(
            validated_df.filter(has_id).withColumn("batch", F.lit(tag)), tag
        )
        target_table.append(
            convert_types(validated_df.filter(has_id)),
            tag,
            gone=F.col("reason").isNotNull(),
        )

    return start_foreach_batch(imports, process_batch, warehouse, "first_seen", every)


def read_first_seen_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows loaded by :func:`load_first_seen`."""
    return typed_rows(_get_first_seen_table(warehouse).read())


def apply_changes(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert and delete certificates in the typed table, and quarantine invalid messages.

    Each batch writes only the rows it changes. A separate table tracks the latest version of every
    certificate, including withdrawn ones, so an older message cannot overwrite a newer one.
    """
    versions_table = warehouse.keyed_table(
        "accepted_changes",
        build_schema(get_feed_column_types(ID, "changed_at", "message_id")),
    )
    quarantine_table = warehouse.table("rejected_messages")
    version = F.struct("changed_at", "message_id")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        validated_df = with_rejection_reason(batch_df)
        latest_df = get_latest_messages(accepted(validated_df)).join(
            versions_table.of(batch_df).select(ID, version.alias("known")), ID, "left"
        )
        changes_df = materialize(
            latest_df.filter(F.col("known").isNull() | (version > F.col("known")))
        )
        quarantine_table.append(get_rejected_rows(validated_df), tag)
        warehouse.certificates.append(changes_df, tag, gone=F.col("withdrawn"))
        versions_table.append(changes_df, tag)

    return start_foreach_batch(feed, process_batch, warehouse, "changes", every)
