"""Shared helper for starting streaming queries with idempotent micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthplan.sources.scratch import temporary_scratch
from hearthplan.sources.warehouse import Warehouse


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    job_name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and a tag that is stable across replays.

    A handler should tag all its writes and update its state last. After a stop at any point, the
    replay then sees the previous state and skips writes that are already committed. The checkpoint is
    stored in the warehouse. If ``every`` gives a trigger interval, such as '1 minute', the query keeps
    running; otherwise it processes the available data and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            batch_handler(batch_df, f"{job_name}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.option(
            "checkpointLocation", warehouse.path(f"checkpoints/{job_name}")
        )
        .outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
