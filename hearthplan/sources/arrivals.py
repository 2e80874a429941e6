"""Ordered file streams, and replay of archived tables through them."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearthplan.operators.skew import lookup_join
from hearthplan.session import REPLAY_ROWS, get_shuffle_partitions, get_tuning_setting
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import TableFolder


class Inbox(TableFolder):
    """Landing table for a file stream. Never compacted, since the stream would read compacted files as new data."""

    def is_crowded(self) -> bool:
        return False


def read_arrivals(
    spark: SparkSession, inbox_path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that appear under ``inbox_path``, one subfolder per delivery.

    Each micro-batch reads all available files, so a delivery is never split and processed out of order.
    """
    return spark.readStream.schema(schema).parquet(f"{inbox_path}/*")


def replay_in_order(
    archive_df: DataFrame,
    key: str,
    arrival_order: Column,
    inbox: Inbox,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int,
) -> None:
    """Backfill a streaming job that requires ordered input from an unordered table.

    Rows whose ``key`` is not yet in the inbox, regardless of age, are split by ``arrival_order``, an integer
    that increases over time, into ``deliveries`` batches of roughly equal size, or more if required by
    ``spark.hearthplan.replayRowsPerPartition``. After each batch is appended, ``start_query`` resumes
    the job from its checkpoint to process it.
    """
    spark = inbox.spark
    pending_df = archive_df.select(*inbox.schema.names, arrival_order.alias("_arrival"))

    def process_available() -> None:
        start_query(read_arrivals(spark, inbox.path, inbox.schema)).awaitTermination()

    if inbox.exists():
        process_available()
        pending_df = materialize(
            lookup_join(pending_df, inbox.read().select(key).distinct(), [key], "anti")
        )
    min_batches = math.ceil(
        pending_df.count()
        / get_shuffle_partitions(spark)
        / get_tuning_setting(spark, REPLAY_ROWS)
    )
    if not min_batches:
        return
    if min_batches > deliveries:
        # Sort before materializing so that each batch scans only its own range.
        pending_df, deliveries = (
            materialize(pending_df.orderBy("_arrival")),
            min_batches,
        )
    probabilities = [step / deliveries for step in range(1, deliveries)]
    boundaries = (
        pending_df.approxQuantile("_arrival", probabilities, 0.02 / deliveries)
        if probabilities
        else []
    )
    for low, high in pairwise([-math.inf, *sorted(set(boundaries)), math.inf]):
        inbox.append(
            pending_df.filter(
                (F.col("_arrival") > low) & (F.col("_arrival") <= high)
            ).drop("_arrival")
        )
        process_available()
