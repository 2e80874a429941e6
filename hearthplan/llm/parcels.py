"""Pack many small rows into a few large ones for shuffling.

Each ``parcel`` value is a serialized Arrow batch holding one input batch's rows for one bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthplan.llm.blocks import run_offsets
from hearthplan.session import get_shuffle_partitions

PACKED_BATCH_SCHEMA = "bucket int, n_rows long, parcel binary"

_BUCKET_BYTES = 2**25


def estimate_bucket_count(spark: SparkSession, total_bytes: int) -> int:
    """Return a multiple of the shuffle partition count large enough for each bucket to fit in worker memory."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(total_bytes / n_partitions / _BUCKET_BYTES))


def serialize_by_bucket(
    batch: pa.RecordBatch, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize the batch into one payload per non-empty bucket, preserving row order within each bucket."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    batch, offsets = batch.take(order), run_offsets(bucket_ids[order])
    payloads = [
        batch.slice(start, end - start).serialize().to_pybytes()
        for start, end in zip(offsets, offsets[1:])
    ]
    columns = [
        bucket_ids[order[offsets[:-1]]].astype(np.int32),
        np.diff(offsets),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "n_rows", "parcel"])


def deserialize_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> pa.RecordBatch:
    """Deserialize all ``parcel`` payloads into a single record batch, skipping nulls."""
    buffers = (
        payload.as_buffer()
        for batch in batches
        for payload in batch["parcel"].drop_null()
    )
    decoded_batches = [pa.ipc.read_record_batch(buffer, schema) for buffer in buffers]
    return (
        pa.concat_batches(decoded_batches)
        if decoded_batches
        else pa.RecordBatch.from_pylist([], schema)
    )


def map_buckets(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute buckets evenly across partitions and apply ``func`` to each bucket's rows."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from filter(len, func(batches))

    partitioned_df = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)
