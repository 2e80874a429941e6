"""Scratch storage shared by all executors, used to materialize intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthplan.sources import filesystem

# Maps each shared checkpoint directory to this process's scratch folder within it.
_app_scratch_folders: dict[str, str] = {}
_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(
        filesystem.make_temporary_folder(spark, tempfile.gettempdir(), "hearthplan-")
    )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``. What is written there lasts until the application exits."""
    parent = _enclosing_folder.get()
    if parent is None:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _app_scratch_folders:
            _app_scratch_folders[checkpoint_dir] = filesystem.make_temporary_folder(
                spark, checkpoint_dir, "hearthplan-"
            )
        parent = _app_scratch_folders[checkpoint_dir]
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of it.

    This truncates the lineage and survives executor loss. Unlike a row-based checkpoint, the table
    supports column pruning and has a known size, which Spark uses to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit. Save or collect results before leaving the block."""
    folder = new_scratch_path(spark, "block")
    token = _enclosing_folder.set(folder)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        filesystem.remove(spark, folder)
