"""Hot-key detection and skew-tolerant joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    get_shuffle_partitions,
    get_tuning_setting,
)
from hearthplan.sources.scratch import materialize

# Expected sample size for a key at the hot-key threshold, which estimates its row count to within about 10%.
_HOT_KEY_SAMPLE_ROWS = 100
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 32


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot values of ``keys``, or None if there are none.

    A key is hot if it has at least ``spark.hearthplan.hotKeyRows`` rows and at least half the rows of
    an average shuffle partition. There are therefore at most two per shuffle partition, which bounds
    what is collected here and what callers broadcast. Without ``keys``, all rows count as one key.

    Hot keys are detected from a sample, which affects how rows are routed but never the result.
    Sampling scans ``df``, so materialize it first if it is expensive to compute.
    """
    hot_threshold = get_tuning_setting(df.sparkSession, HOT_KEY_ROWS)
    if not _has_min_rows(df, hot_threshold):
        return None
    if not keys:
        return F.lit(True)

    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_threshold)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        df.select(key_hash.alias("digest"))
        .sample(fraction, seed=1)
        .groupBy("digest")
        .count()
    )
    half_partition_rows = key_counts.agg(
        F.sum("count") / get_shuffle_partitions(df.sparkSession) / 2
    ).scalar()
    hot_keys = key_counts.filter(
        F.col("count")
        >= F.greatest(half_partition_rows, F.lit(hot_threshold * fraction))
    ).collect()
    return key_hash.isin([key.digest for key in hot_keys]) if hot_keys else None


def _has_min_rows(df: DataFrame, min_rows: int) -> bool:
    """Check for at least ``min_rows`` rows. Unlike ``isEmpty``, ``take`` reads only as many partitions as it needs."""
    return bool(df.select(F.lit(True)).offset(min_rows - 1).take(1))


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the join keys to common types as a join would, since equal numbers of different types hash differently."""
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return left, right
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    key_casts = {key: F.col(key).cast(common_schema[key].dataType) for key in keys}
    return left.withColumns(key_casts), right.withColumns(key_casts)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of any size that has one row per key.

    Rows with a hot key avoid a shuffle through a broadcast join with their few matching lookup rows.
    All other rows use a regular join. ``how`` is 'inner', 'left', 'semi' or 'anti'.
    """
    join = join_groups if nulls_match else _equi_join
    df, lookup_df = _align_key_types(df, lookup_df, keys)
    if not nulls_match and how in ("inner", "semi"):
        df = df.dropna(subset=list(keys))
    is_hot = hot_key_filter(df, keys)
    if is_hot is None:
        return join(df, lookup_df, keys, how)
    hot_df = join(df.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)), keys, how)
    return join(df.filter(~is_hot), lookup_df, keys, how).unionByName(hot_df)


def small_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Broadcast-join a ``lookup_df`` expected to be small, falling back to :func:`lookup_join` if it is too large."""
    lookup_df = materialize(lookup_df)
    estimated_bytes = (
        lookup_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    if estimated_bytes > get_tuning_setting(df.sparkSession, BROADCAST_BYTES):
        return lookup_join(df, lookup_df, keys, how, nulls_match)
    return (join_groups if nulls_match else _equi_join)(
        df, F.broadcast(lookup_df), keys, how
    )


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key is not.

    Only the first part then needs a join. ``keys_df`` is broadcast as a Bloom filter of at most
    2**20 rows, with a false positive rate below 0.1% for up to a million keys.
    """
    key_hash = f"xxhash64({key})"
    slot = F.expr(f"shiftrightunsigned({key_hash}, 44)")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (slot == F.col("_slot")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, where either side may repeat a key any number of times.

    Hot keys are salted over a square grid of tasks: each left row is replicated across one grid row
    and each right row across one grid column, so every pair is joined exactly once.
    """
    left, right = _align_key_types(left, right, keys)
    is_hot = hot_key_filter(left.select(*keys).union(right.select(*keys)), keys)
    if is_hot is None:
        return left.join(right, list(keys))
    num_salts = (
        F.when(is_hot, math.isqrt(get_shuffle_partitions(left.sparkSession)) + 1)
        .otherwise(1)
        .cast("long")
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), num_salts))
        return salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    salt_cols = ["_grid_row", "_grid_column"]
    return (
        add_salt(left, *salt_cols)
        .join(add_salt(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def with_group_aggregates(
    df: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one task, as a window would."""
    return lookup_join(
        df, df.groupBy(*group_keys).agg(*aggregates), group_keys, nulls_match=True
    )
