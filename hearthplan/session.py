"""SparkSession setup with recommended settings, plus the library's own tuning settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Minimum row count for a key to be treated as hot and split across tasks.
HOT_KEY_ROWS = "spark.hearthplan.hotKeyRows"
# Distributed graph contraction runs until at most this many edges remain.
TASK_EDGES = "spark.hearthplan.taskEdges"
# Maximum measured size, in bytes, for broadcasting an entire lookup table.
BROADCAST_BYTES = "spark.hearthplan.broadcastBytes"
# Maximum micro-batch size when streaming a table, in bytes per shuffle partition.
BATCH_BYTES = "spark.hearthplan.batchBytesPerPartition"
# Target batch size when replaying a table in order, in rows per shuffle partition.
REPLAY_ROWS = "spark.hearthplan.replayRowsPerPartition"
# A table is compacted into a single folder once appends bring it to this many folders.
TABLE_FOLDERS = "spark.hearthplan.tableFolders"
# Maximum number of unknowns for solving a linear system in one task. Larger systems use a distributed solver.
TASK_UNKNOWNS = "spark.hearthplan.taskUnknowns"

_TUNING_DEFAULTS = {
    HOT_KEY_ROWS: 50_000,
    TASK_EDGES: 250_000,
    BROADCAST_BYTES: 64 * 2**20,
    BATCH_BYTES: 128 * 2**20,
    REPLAY_ROWS: 1_000_000,
    TABLE_FOLDERS: 30,
    TASK_UNKNOWNS: 3000,
}

_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams retain message IDs indefinitely, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    return (
        SparkSession.builder.appName("hearthplan")
        .config(map=_RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_tuning_setting(spark: SparkSession, setting: str) -> int:
    """Return the session's value for a library tuning setting, or its default."""
    return int(spark.conf.get(setting, str(_TUNING_DEFAULTS[setting])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Streams started inside the block keep the override."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
