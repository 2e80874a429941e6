"""Skew-tolerant window operations for groups of any size: top-N rows, running totals and ranks.

A Spark window sorts each group in a single task, so only regular groups use one directly. A hot
group is range-partitioned into consecutive slices. Each slice is processed independently, and its
partial results are then merged with a one-row summary of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthplan.operators.skew import hot_key_filter, join_groups, lookup_join
from hearthplan.session import get_shuffle_partitions
from hearthplan.sources.scratch import materialize

SortKeys = Sequence[Column | str]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FOLLOWING_FRAME = (1, Window.unboundedFollowing)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class MergeableWindowFunction:
    """A window function that can be computed per slice of a group and then merged."""

    within: Callable[
        [WindowSpec], Column
    ]  # computes the partial result within a row's own slice
    summary: Column  # per-slice aggregate that the other slices depend on
    across: Callable[
        [str, WindowSpec], Column
    ]  # combines the ordered summaries into a slice's carry-in value
    merge: Callable[
        [Column, Column], Column
    ]  # combines the partial result and carry-in into the final result


def _build_window_aggregate(
    aggregate: Callable[[Column | str], Column],
    value: Column | str,
    frame: tuple[int, int],
    merge: Callable[[Column, Column], Column],
) -> MergeableWindowFunction:
    slice_frame = _UNBOUNDED_FRAME if frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
    return MergeableWindowFunction(
        within=lambda window: aggregate(value).over(window.rowsBetween(*frame)),
        summary=aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*slice_frame)
        ),
        merge=merge,
    )


def running_total(value: Column | str) -> MergeableWindowFunction:
    """Sum a non-null value from the start of the group through the current row."""
    return _build_window_aggregate(
        F.sum,
        value,
        _CUMULATIVE_FRAME,
        lambda partial, carry: partial + F.coalesce(carry, F.lit(0)),
    )


def preceding_sum(value: Column | str) -> MergeableWindowFunction:
    """Sum a non-null value over the group's preceding rows; null for the first row."""
    return _build_window_aggregate(
        F.sum,
        value,
        _PRECEDING_FRAME,
        lambda partial, carry: F.coalesce(partial + carry, partial, carry),
    )


def group_row_number() -> MergeableWindowFunction:
    """Number the rows within each group, starting at 1."""
    return running_total(F.lit(1))


def group_sum(value: Column | str) -> MergeableWindowFunction:
    return _build_window_aggregate(
        F.sum, value, _UNBOUNDED_FRAME, lambda partial, overall: overall
    )


def group_min(value: Column | str) -> MergeableWindowFunction:
    return _build_window_aggregate(
        F.min, value, _UNBOUNDED_FRAME, lambda partial, overall: overall
    )


def preceding_max(value: Column | str) -> MergeableWindowFunction:
    """Compute the maximum over the group's preceding rows; null for the first row."""
    return _build_window_aggregate(F.max, value, _PRECEDING_FRAME, F.greatest)


def preceding_min(value: Column | str) -> MergeableWindowFunction:
    """Compute the minimum over the group's preceding rows; null for the first row."""
    return _build_window_aggregate(F.min, value, _PRECEDING_FRAME, F.least)


def preceding_bit_or(value: Column | str) -> MergeableWindowFunction:
    """Compute the bitwise OR over the group's preceding rows; zero or null for the first row."""
    return _build_window_aggregate(
        F.bit_or,
        value,
        _PRECEDING_FRAME,
        lambda partial, carry: F.zeroifnull(partial).bitwiseOR(F.zeroifnull(carry)),
    )


def next_value(column: str) -> MergeableWindowFunction:
    """Find the group's next non-null value, or null if there is none. ``column`` must be non-decreasing in sort order."""
    return MergeableWindowFunction(
        within=F.expr(f"lead({column}) IGNORE NULLS").over,
        summary=F.min(column),
        across=lambda summary, window: F.min(summary).over(
            window.rowsBetween(*_FOLLOWING_FRAME)
        ),
        merge=F.coalesce,
    )


def with_window_columns(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: SortKeys,
    **window_funcs: MergeableWindowFunction,
) -> DataFrame:
    """Add a column for each of ``window_funcs``, computed per group. Without ``group_keys``, all rows form one group.

    Rows that tie on ``order_by`` stay in the same task. ``df`` is scanned more than once.
    """
    if not group_keys:
        return _apply_sliced_window(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, window_funcs
        ).drop("_all")
    is_hot = hot_key_filter(df, group_keys)
    if is_hot is None:
        return _apply_window(df, group_keys, order_by, window_funcs)
    regular_df = _apply_window(df.filter(~is_hot), group_keys, order_by, window_funcs)
    return regular_df.unionByName(
        _apply_sliced_window(df.filter(is_hot), group_keys, order_by, window_funcs)
    )


def _apply_window(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: SortKeys,
    window_funcs: dict[str, MergeableWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    return df.withColumns(
        {name: func.within(window) for name, func in window_funcs.items()}
    )


def _apply_sliced_window(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: SortKeys,
    window_funcs: dict[str, MergeableWindowFunction],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slice IDs to keep them consistent across both uses.
    sliced_df = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = ["_slice", *group_keys]
    summary_window = Window.partitionBy(*group_keys).orderBy("_slice")
    carry_cols = {name: f"_carried_{name}" for name in window_funcs}

    # At most one row per slice plus one per hot group: three times the number of shuffle partitions.
    summaries = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *[
                func.summary.alias(carry_cols[name])
                for name, func in window_funcs.items()
            ]
        )
        .withColumns(
            {
                carry_cols[name]: func.across(carry_cols[name], summary_window)
                for name, func in window_funcs.items()
            }
        )
    )
    repartitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    partial_results = _apply_window(
        repartitioned_df, slice_keys, order_by, window_funcs
    )
    return (
        join_groups(partial_results, F.broadcast(summaries), slice_keys)
        .withColumns(
            {
                name: func.merge(F.col(name), F.col(carry_cols[name]))
                for name, func in window_funcs.items()
            }
        )
        .drop("_slice", *carry_cols.values())
    )


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: SortKeys,
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``row_number_col``.

    For a small ``n``, Spark applies the group limit in each task before the shuffle, so even a hot
    group shuffles only a few rows per task. A larger ``n`` falls back to :func:`with_window_columns`.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = df.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
        )
    else:
        numbered_df = with_window_columns(
            df, group_keys, order_by, **{row_number_col: group_row_number()}
        )
    return numbered_df.filter(F.col(row_number_col) <= n)


def first_row_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Return the first row of each group, never mixing column values from different rows."""
    return top_n_per_group(df, group_keys, order_by, 1, "_place").drop("_place")


def with_rank(
    df: DataFrame,
    group_keys: Sequence[str],
    value: Column,
    rank_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rank_col``, the rank by descending ``value``. Ties share a rank; a row counts as ``weight`` rows if given.

    Hot groups are first aggregated to their distinct values to avoid sorting large numbers of ties.
    Without ``group_keys``, a single global window is used only if the row count is below the hot-key threshold.
    """
    df = df.withColumns(
        {"_value": value, "_weight": F.lit(1) if weight is None else weight}
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("_value"))
    if weight is None:
        rank = F.rank().over(rank_window).cast("long")
    else:
        tie_window = Window.partitionBy(*group_keys, "_value")
        rank = (
            F.sum("_weight").over(rank_window.rangeBetween(*_CUMULATIVE_FRAME))
            - F.sum("_weight").over(tie_window)
            + 1
        )
    is_hot = hot_key_filter(df, group_keys)
    if is_hot is None:
        return df.withColumn(rank_col, rank).drop("_value", "_weight")

    value_weights = materialize(
        df.filter(is_hot)
        .groupBy(*group_keys, "_value")
        .agg(F.sum("_weight").alias("_weight"))
    )
    rank_lookup = with_window_columns(
        value_weights, group_keys, [F.desc("_value")], _through=running_total("_weight")
    )
    rank_lookup = materialize(
        rank_lookup.select(
            *group_keys,
            "_value",
            (F.col("_through") - F.col("_weight") + 1).alias(rank_col),
        )
    )
    hot_df = lookup_join(
        df.filter(is_hot), rank_lookup, [*group_keys, "_value"], nulls_match=True
    )
    return (
        df.filter(~is_hot)
        .withColumn(rank_col, rank)
        .unionByName(hot_df)
        .drop("_value", "_weight")
    )
